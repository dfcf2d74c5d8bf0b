"""Monthly series of each municipality: forecasts, and months that stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstar.operators.storage import store

MEASURES = ("arrivals", "overnights")
YEAR_MONTHS = 12
# Years of the past that a forecast looks at, and how many years' weight the common season has beside the own one.
FORECAST_YEARS = 4
COMMON_YEARS = 2.0
# A month stands out when it is so many times farther from its usual value than the municipality's months usually are.
UNUSUAL_SCORE = 6.0
LEAST_SPREAD = 0.05


def _month_number(time_id: str = "time_id") -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.floor(F.col(time_id) / 100) * YEAR_MONTHS + F.col(time_id) % 100 - 1


def forecast_overnights(fact: DataFrame, last_month: int | None = None) -> DataFrame:
    """Overnight stays of the twelve months after ``last_month`` beside those that came, per municipality.

    The forecast is the municipality's level of the last twelve months times the month's season. The season is
    the median over four years of the month's part in the yearly level, drawn towards that of all municipalities,
    the more so the fewer years there are. Medians keep single wrong months from spoiling a forecast. By default ``last_month`` is the month a year before the latest one. Nothing after it is used.
    """
    monthly = store(fact.groupBy("time_id", "municipality_id").agg(F.sum("overnights").alias("value")).withColumn("month", _month_number()), "monthly")
    if last_month is None:
        end = monthly.agg(F.max("month")).scalar() - YEAR_MONTHS
    else:
        end = F.lit(last_month // 100 * YEAR_MONTHS + last_month % 100 - 1)
    values = monthly.where("value is not null").withColumn("end", end)
    past = values.withColumns({"age": F.floor((F.col("end") - F.col("month")) / YEAR_MONTHS), "place": F.pmod("month", F.lit(YEAR_MONTHS))})
    past = past.where((F.col("month") <= F.col("end")) & (F.col("age") < FORECAST_YEARS))

    year = Window.partitionBy("municipality_id", "age")
    # The season of all whole years together: twelve rows, and before that one for each of a few years and months.
    whole = past.withColumn("months", F.count("*").over(year)).where(F.col("months") == YEAR_MONTHS).groupBy("age", "place").agg(F.sum("value").alias("value"))
    parts = whole.withColumn("part", F.try_divide("value", F.avg("value").over(Window.partitionBy("age"))))
    common = parts.groupBy("place").agg(F.median("part").alias("common"))
    past = past.join(F.broadcast(common), "place", "left").withColumn("common", F.coalesce("common", F.lit(1.0)))
    past = past.withColumn("level", F.try_divide(F.sum("value").over(year), F.sum("common").over(year)))
    months = past.groupBy("municipality_id", "place").agg(
        F.median(F.try_divide("value", "level")).alias("own"), F.count(F.try_divide("value", "level")).alias("years"),
        F.first("common").alias("common"), F.max(F.when(F.col("age") == 0, F.col("value"))).alias("latest"), F.first("end").alias("end"),
    )
    season = (F.col("years") * F.coalesce("own", F.lit(0.0)) + COMMON_YEARS * F.col("common")) / (F.col("years") + COMMON_YEARS)
    months = months.withColumn("season", season)
    levels = months.where("latest is not null").groupBy("municipality_id", "end").agg(F.median(F.try_divide("latest", "season")).alias("now"))
    coming = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(YEAR_MONTHS))).alias("ahead")).withColumn("month", F.col("end") + F.col("ahead"))
    coming = coming.withColumn("place", F.pmod("month", F.lit(YEAR_MONTHS))).join(F.broadcast(common), "place", "left")
    coming = coming.join(months.select("municipality_id", "place", "season"), ["municipality_id", "place"], "left")
    forecast = F.greatest(F.coalesce(F.col("now") * F.coalesce("season", "common", F.lit(1.0)), F.lit(0.0)), F.lit(0.0))
    time_id = F.floor(F.col("month") / YEAR_MONTHS) * 100 + F.col("place") + 1
    found = coming.select(time_id.cast("bigint").alias("time_id"), "municipality_id", forecast.alias("forecast"))
    return found.join(values.select("time_id", "municipality_id", F.col("value").cast("bigint").alias("actual")), ["time_id", "municipality_id"], "left")


def unusual_months(fact: DataFrame, score: float = UNUSUAL_SCORE) -> DataFrame:
    """Months far from what the municipality's own year and season lead one to expect.

    Everything is measured by medians of logarithms, so a few wrong months don't hide themselves.
    """
    sums = fact.groupBy("municipality_id", "time_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    rows = sums.unpivot(["municipality_id", "time_id"], list(MEASURES), "measure", "value").where("value >= 0")
    series = ["measure", "municipality_id"]
    # Dealt out by series once; all windows lie within it.
    rows = rows.repartition(*series).withColumn("x", F.log1p("value"))
    year, name = F.floor(F.col("time_id") / 100), F.col("time_id") % 100
    rows = rows.withColumn("x", F.col("x") - F.median("x").over(Window.partitionBy(*series, year)))
    rows = rows.withColumn("rest", F.col("x") - F.median("x").over(Window.partitionBy(*series, name)))
    spread = F.greatest(F.median(F.abs("rest")).over(Window.partitionBy(*series)), F.lit(LEAST_SPREAD))
    rows = rows.withColumn("score", F.col("rest") / spread).where(F.abs("score") > score)
    return rows.select(*series, "time_id", F.col("value").cast("bigint").alias("value"), F.exp("rest").alias("ratio"), "score")
