"""Sheets with too many rows to broadcast are labelled in the JVM, and trimming knows every white-space character."""

from pyspark.sql import functions as F
from small_workbooks import cells

from tabstar.functions.text import WS, clean_text
from tabstar.plans import facts, staging


def test_labelling_many_rows_needs_no_python_worker(spark, monkeypatch):
    monkeypatch.setattr(staging, "ROW_LABELS_BROADCAST_ROWS", 0)
    plan = staging.observations(cells(spark))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "collect_list" in plan


def test_loadable_cells_are_those_without_a_reason(spark, monkeypatch):
    tourism = cells(spark)
    rows = staging.data_rows(tourism).select(
        "file_path", "row_no", F.lit(202001).alias("time_id"), (F.col("row_no") % 2 == 0).alias("known_month"), F.lit(1).alias("municipality_id")
    )
    columns = staging.origin_columns(tourism).select("file_path", "col_no", F.lit("arrivals").alias("measure"), F.when(F.col("col_no") > 6, 1).alias("country_id"))
    expected = sorted(map(str, facts.keyed_cells(tourism, rows, columns).where("reason is null").collect()))
    for limit in (staging.ROW_LABELS_BROADCAST_ROWS, 0):
        monkeypatch.setattr(staging, "ROW_LABELS_BROADCAST_ROWS", limit)
        assert expected and sorted(map(str, facts.keyed_cells(tourism, rows, columns, loadable=True).collect())) == expected


def test_trimming_removes_exactly_the_white_space_characters(spark):
    points = [p for p in range(1, 0x10000) if not 0xD800 <= p < 0xE000]
    df = spark.createDataFrame([(chr(p),) for p in points], "c string")
    assert df.where((clean_text("c") == "") != F.col("c").rlike(f"^{WS}$")).count() == 0
    assert df.where(clean_text(F.concat("c", F.lit("a b"), "c")) != F.when(F.col("c").rlike(f"^{WS}$"), "a b").otherwise(F.concat("c", F.lit("a b"), "c"))).count() == 0
