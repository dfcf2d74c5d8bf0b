"""Which of several delivered counts is kept."""

from datetime import datetime

from tabstar.plans.deliveries import latest_counts


def test_latest_workbook_then_path_row_and_column(spark):
    days = {"b": 1, "a": 2, "c": 2}
    books = spark.createDataFrame([(p, datetime(2024, 1, d)) for p, d in days.items()], "file_path string, modified_at timestamp_ntz")
    cells = [(1, "b", 1048576, 16384, 1), (1, "a", 9, 9, 2), (1, "c", 5, 16384, 3), (1, "c", 6, 6, 4), (1, "c", 6, 7, 5), (2, "b", 1048576, 16384, 6)]
    keyed = spark.createDataFrame(
        [(202001, 1, m, "arrivals", *rest) for m, *rest in cells],
        "time_id long, country_id long, municipality_id long, measure string, file_path string, row_no int, col_no int, value long",
    )
    found = {r.municipality_id: (r.value, *r.stamp) for r in latest_counts(keyed, books).collect()}
    assert found == {1: (5, datetime(2024, 1, 2), "c", 6, 7), 2: (6, datetime(2024, 1, 1), "b", 1048576, 16384)}
    plan = latest_counts(keyed, books)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
