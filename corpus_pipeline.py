"""Clean a document corpus and pack it for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the input
tables. It returns documents with the same columns, and the last one training sequences. Stages are
written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstar.llm.packing import pack_documents
from tabstar.llm.pii import mask_pii
from tabstar.llm.quality import keep_quality
from tabstar.llm.queries import tokenizer_file
from tabstar.llm.repeats import cut_repeats
from tabstar.llm.simhash import drop_near_duplicates
from tabstar.operators.storage import fresh_dir


def worth_learning(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read like those labelled as good. Junk and toxic ones go."""
    return keep_quality(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of the texts that still occur more than once."""
    return cut_repeats(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_pii(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences. Each row holds the ids of one piece and its place."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", worth_learning),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
