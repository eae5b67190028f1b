"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. All but the last return the
columns of their input, whatever they are; rows and values are never changed, only left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.decontamination import find_contamination
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.store import stored


def _with_row(docs: DataFrame) -> DataFrame:
    """Id and text with the whole row beside them, so that added columns cannot clash with any."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with a low quality score. Without labels to learn from all stay."""
    return queries.quality_scores(spark, _with_row(docs), sf_dir).where(F.col("score") >= queries.GOOD).select("row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents. Without labels to learn from all stay."""
    return queries.toxicity_scores(spark, _with_row(docs), sf_dir).where(F.col("score") <= queries.TOXIC).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat an id are one document and stay or go together. Of equal texts
    without an id all stay unless one with an id has the same text.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat much of the benchmark."""
    return find_contamination(_with_row(docs), queries.table(spark, sf_dir, "benchmark")).where("NOT contaminated").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
