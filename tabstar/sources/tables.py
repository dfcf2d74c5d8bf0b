"""Named input tables of the tourism warehouse, read from one folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("cell_text", T.StringType()),
    ]
)

COUNTRY_CODE_SCHEMA = T.StructType(
    [
        T.StructField("name_en", T.StringType()),
        T.StructField("name_sl", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("eu_member", T.BooleanType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
    ]
)

SOURCE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("measure", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)

TABLES = ("tourism_cells", "indicator_cells", "country_codes", "source_files", "revision_feed", "revision_withdrawals", "file_checksums")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def optional_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> tuple[DataFrame, str | None]:
    """The table, or an empty one of the given schema plus the reason when it cannot be read."""
    try:
        return read_table(spark, folder, name), None
    except AnalysisException as exc:
        return spark.createDataFrame([], schema), f"{type(exc).__name__}: {exc}"


class TourismInputs:
    """The raw inputs: cell tables of the workbooks, the code list, file listing and revision feed.

    A table is read when a job first asks for it, and a missing one fails that job. ``replaced`` gives
    tables to use in place of those in the folder.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str = "", indicator_problem: str | None = None, **replaced: DataFrame | None):
        self.spark = spark
        self.folder = folder
        self.indicator_problem = indicator_problem
        self._tables = {name: df for name, df in replaced.items() if df is not None}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            if self.spark is None:
                raise ValueError(f"this job needs the table {name}")
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, optional_indicator: bool = False) -> "TourismInputs":
        """The inputs in ``folder``. Only with ``optional_indicator`` may the indicator table be missing."""
        if not optional_indicator:
            return cls(spark, folder)
        indicator, problem = optional_table(spark, folder, "indicator_cells", CELL_SCHEMA)
        return cls(spark, folder, problem, indicator_cells=indicator)
