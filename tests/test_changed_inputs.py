"""Workbooks that change, differ in their columns or are missing, and checks of the indicator sheet and of names."""

import pytest

from small_workbooks import INDICATOR_ROWS, cells, codes, indicator
from tabstar import jobs
from tabstar.operators.storage import publish_table, read_published
from tabstar.plans.origins import canonical_names
from tabstar.plans.warehouse import Warehouse
from tabstar.sources.tables import TourismInputs


def warehouse(spark, table):
    return Warehouse(TourismInputs(tourism_cells=table, indicator_cells=indicator(spark, INDICATOR_ROWS), country_codes=codes(spark)))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_unfinished_version_is_not_read(spark, scratch):
    publish_table(spark.range(3), scratch, "t")
    # A stop before the end leaves a version without its marker.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/v00000002")
    assert read_published(spark, scratch, "t").count() == 3
    publish_table(spark.range(5), scratch, "t")
    assert read_published(spark, scratch, "t").count() == 5


def test_missing_inputs_fail(spark, scratch):
    for name, table in (("tourism_cells", cells(spark)), ("indicator_cells", indicator(spark, INDICATOR_ROWS)), ("country_codes", codes(spark))):
        table.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(Exception, match="revision_feed"):
        jobs.upsert_revisions(spark, scratch)
