"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoints go once no result refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cell tables compress to a couple of bytes per row (dictionary-encoded paths
    # and sheet names), so a default 128 MB split expands to tens of millions of
    # rows per task. Smaller splits and a lower per-file open cost keep scan
    # tasks short and let a small table still spread over every core.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "1m",
}


def get_session(master: str | None = None, app_name: str = "tabstar", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
