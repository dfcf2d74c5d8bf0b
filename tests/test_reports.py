"""Reports, withdrawals and file checks on a few hand-worked rows."""

from datetime import datetime
from functools import partial
from tabstar.plans.withdrawals import apply_withdrawals, count_history

FACT = "time_id long, country_id long, municipality_id long, arrivals long, overnights long"
ROWS = [(202201, 1, 1, 4, 10), (202301, 1, 1, 0, 3), (202501, 1, 1, 5, None), (202301, 2, 1, 6, 6), (202312, 2, 1, 2, 6), (202301, 3, 1, None, 12)]


def rows(df):
    return {tuple(r) for r in df.collect()}


def fact(spark):
    return spark.createDataFrame(ROWS, FACT)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def messages(spark):
    """Corrections and withdrawals of the keys of two origins; ids give the order of equal times."""
    key = "time_id long, country_id long, municipality_id long"
    day = partial(datetime, 2024, 1)
    revised = [
        (1, day(1), "arrivals", 7, 202201, 1, 1, None), (2, day(1), "arrivals", 8, 202201, 1, 1, None), (3, day(3), "overnights", 9, 202201, 1, 1, None),
        (4, day(2), "arrivals", 6, 202301, 2, 1, None), (5, day(4), "arrivals", 1, 202301, 2, 1, "bad_value"),
    ]
    withdrawn = [(1, day(2), 202201, 1, 1, None), (2, day(5), 202301, 3, 1, None), (3, day(5), 202312, 2, 1, "unknown_origin")]
    return (
        spark.createDataFrame(revised, f"revision_id long, received_at timestamp_ntz, measure string, value long, {key}, reason string"),
        spark.createDataFrame(withdrawn, f"withdrawal_id long, received_at timestamp_ntz, {key}, reason string"),
    )


def test_withdrawn_keys_start_anew(spark):
    found = rows(apply_withdrawals(fact(spark), *messages(spark)))
    assert found == {(202201, 1, 1, None, 9), (202301, 1, 1, 0, 3), (202501, 1, 1, 5, None), (202301, 2, 1, 6, 6), (202312, 2, 1, 2, 6)}


def test_history_of_a_count(spark):
    long = fact(spark).selectExpr("time_id", "country_id", "municipality_id", "stack(2, 'arrivals', arrivals, 'overnights', overnights) as (measure, value)").where("value is not null")
    found = {(m, v, a and a.day, b and b.day) for m, t, c, _, v, a, b in rows(count_history(long, *messages(spark))) if (t, c) in ((202201, 1), (202301, 2))}
    assert found == {("arrivals", 4, None, 1), ("arrivals", 8, 1, 2), ("overnights", 10, None, 2), ("overnights", 9, 3, None), ("arrivals", 6, None, None), ("overnights", 6, None, None)}


def test_only_changed_counts_are_put_in_order(spark):
    long = spark.createDataFrame([("arrivals", 202201, 1, 1, 4), ("arrivals", 202501, 1, 1, 5)], "measure string, time_id long, country_id long, municipality_id long, value long")
    history = count_history(long, *messages(spark))
    assert ("arrivals", 202501, 1, 1, 5, None, None) in rows(history)
    assert "LeftAnti" in plan(history)
