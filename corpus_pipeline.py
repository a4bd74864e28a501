"""Clean a corpus and pack it for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import packing, quality, simhash, suffixes, surrogates
from shopflow.llm.queries import surrogate_key, tokenizer_file
from shopflow.llm.tables import stored, table

# Bytes of text encoded at once when packing; executors still hold memory of the stages before.
PACKED_BYTES = 4 << 20


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the text is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't read like trusted text of their language."""
    rejected = quality.judge(docs, table(spark, folder, "labels")).where("not kept")
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    extra = simhash.near_duplicates(docs, shingle=3, bits=3).where("doc_id <> component_id")
    return docs.join(extra, docs["doc_id"] == extra["doc_id"], "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that occurred before."""
    return _measured(suffixes.without_repeats(docs, words=50))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return _measured(surrogates.without_personal_data(docs, surrogate_key(spark)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of the documents into sequences of at most 4096."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), end=1, capacity=4096, block_bytes=PACKED_BYTES)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
