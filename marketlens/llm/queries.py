"""The corpus operators applied to whole tables, with their production parameters.

Each function takes a session and the folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.collocations import find_collocations
from marketlens.llm.decontamination import find_contamination
from marketlens.llm.labelled import fold
from marketlens.llm.language_id import identify_languages
from marketlens.llm.language_model import score_texts
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.personal_data import CERTAIN, find_personal_data
from marketlens.llm.quality import score_quality
from marketlens.llm.sharding import shard_by_bytes
from marketlens.llm.store import new_folder
from marketlens.llm.toxicity import score_toxicity
from marketlens.llm.vector_links import link_vectors
from marketlens.llm.web_archives import read_archives, write_archives
from marketlens.llm.whitening import whiten


#: Least quality score of a document that is worth keeping, and toxicity score that it must not pass.
GOOD, TOXIC = 0.3, 0.5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe the records read back from them."""
    files = write_archives(table(spark, tables_dir, "pages"), new_folder(spark, "warc"))
    full = F.col("payload").isNotNull()
    return read_archives(files).select(
        "page_id",
        F.when(full, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return shard_by_bytes(table(spark, tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every document that repeats passages of the benchmark."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the documents."""
    held_out = fold("doc_id", 4) == 2
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labelled = docs.where(~held_out & F.col("lang").isNotNull())
    return identify_languages(docs.drop("lang"), labelled).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("language") != "und").alias("clear"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under models of four fifths of the documents."""
    held_out = fold("doc_id", 5) == 1
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add quality scores to documents, learnt from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return score_quality(docs, labels)


def toxicity_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the probability of toxic content, learnt from four fifths of the labels.

    The chain first judges whether a text is junk, then whether it is toxic. It learns from all
    documents of the table, so ``docs`` may have lost any of them.
    """
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scored = score_toxicity(docs, labels, ["junk", "toxic"], learn_from=table(spark, tables_dir, "documents"))
    return scored.withColumn("score", F.col("scores")[1]).drop("scores")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_scores(spark, docs, tables_dir).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it is toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity_scores(spark, docs, tables_dir).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") > TOXIC).cast("int").alias("predicted")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 main components of all different ones, one row per component."""
    rows = whiten(table(spark, tables_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def of_kinds(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    return found.select(
        "doc_id",
        *(F.size(of_kinds(name)).cast("long").alias(f"n_{name}") for name in CERTAIN),
        F.sha2(listed(of_kinds(*CERTAIN)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return find_collocations(table(spark, tables_dir, "documents"))
