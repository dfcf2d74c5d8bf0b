"""Shared storage: lineage cuts, run folders and tables published in one step.

All paths live under the folder the session names in ``spark.checkpoint.dir``
(a shared file system on a cluster), never under a machine-local temporary
folder. Only a local session with no such setting gets a fresh folder of its
own, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = "tabstar"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint root of the session, set up for a local session when missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tabstar jobs")
        root = tempfile.mkdtemp(prefix="tabstar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder unique to this application run, under the shared root."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_root(spark), _PACKAGE_DIR, app, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under this run's folder."""
    return run_dir(spark, *parts, uuid.uuid4().hex[:12])


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Executors can be lost at any time; a reliable checkpoint survives that,
    unlike a cache or a local checkpoint.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet into this run's folder and read them back.

    For as many rows as there are cells: Parquet takes a small part of the disk that a checkpoint takes.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which either exists or doesn't."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of table ``name`` and return its path.

    A version counts once Spark has put its ``_SUCCESS`` marker in place, in one step. Until then, and
    after a stop on the way, readers see the version before. Earlier versions stay readable.
    """
    spark = df.sparkSession
    last = max((int(v[1:]) for v in folder_names(spark, f"{root}/{name}") if v[1:].isdigit()), default=0)
    target = f"{root}/{name}/v{last + 1:08d}"
    df.write.partitionBy(*(partition_by or [])).parquet(target)
    return target


def current_table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the last complete version."""
    for version in sorted(folder_names(spark, f"{root}/{name}"), reverse=True):
        if path_exists(spark, f"{root}/{name}/{version}/_SUCCESS"):
            return f"{root}/{name}/{version}"
    return None


def read_published(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """The last complete version. With a schema, a table never published reads as empty."""
    path = current_table_path(spark, root, name)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no published version of {name} under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
