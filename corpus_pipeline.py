"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  ``run`` applies them in order to the ``documents`` table,
with every intermediate result written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.packing import packed_sequences
from wardwatch.llm.quality_rules import good_documents
from wardwatch.llm.repeated_spans import with_unique_text
from wardwatch.llm.secret_ownership import without_secrets
from wardwatch.llm.similar_documents import one_per_group
from wardwatch.sources.staging import staged


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the text now is."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts that nearly always fail."""
    return good_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its runs of five words."""
    return one_per_group(docs, shingle=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that documents share."""
    return _measured(with_unique_text(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace live-looking secrets by a placeholder."""
    return _measured(without_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
