"""Physical plans: no Python in the fact path, pushed-down scans, no single-task window over cells."""

import os
import re

from tabstar.plans.warehouse import Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark, data_root):
    wh = Warehouse.from_folder(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(wh.fact)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "tourism_cells" in line]
    assert scans
    for line in scans:
        # Only the columns the cell path needs are read, and the filters reach the scan.
        assert "sheet_name" not in line.split("ReadSchema")[-1]
        assert "PushedFilters: [" in line and "PushedFilters: []" not in line
    # The fill-down runs once, before its rows are stored. Its windows over cells are partitioned by workbook
    # (and block), never global.
    text = plan_text(wh.data_rows)
    fills = re.findall(r"Window \[last\([^\n]*?windowspecdefinition\(([^)]*)", text)
    assert fills
    for spec in fills:
        assert spec.startswith("file_path"), spec
