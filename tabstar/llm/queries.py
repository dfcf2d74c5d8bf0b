"""The operators applied to whole tables with production parameters.

Each job takes a session and a folder that holds the input tables as Parquet files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstar.llm.bytepair import token_report
from tabstar.llm.hamming import nearest_codes, sign_codes
from tabstar.llm.hilbert import nearest_by_product
from tabstar.llm.html import extract_text
from tabstar.llm.packing import pack_documents
from tabstar.llm.pii import pii_report
from tabstar.llm.quality import score_documents
from tabstar.llm.repeats import repeat_report
from tabstar.llm.simhash import near_duplicate_report
from tabstar.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# One document in five is kept out of training, so that its score can be held against its label.
FOLDS = 5
# Every twentieth vector asks for its nearest neighbours among all others.
QUERY_STEP = 20


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with positions."""
    return pii_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents by fingerprint."""
    return near_duplicate_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that hold every document's tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document against those labelled as good, and which ones are drawn."""
    return score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product to every twentieth vector, found approximately."""
    found = nearest_by_product(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors whose components' signs differ least from every twentieth vector's, exactly."""
    codes = sign_codes(_table(spark, folder, "embeddings"))
    queries = codes.where(F.col("id") % QUERY_STEP == 0).withColumnRenamed("id", "query_id")
    return nearest_codes(codes, queries).select("query_id", "rank", F.col("id").alias("vec_id"), F.col("far").alias("distance"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text they decode to."""
    return token_report(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return repeat_report(_table(spark, folder, "documents"))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its own label was kept out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0
    scored = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
