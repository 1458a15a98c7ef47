"""The corpus operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drytrace.llm import (
    archives, byte_pairs, credentials, language, licenses, mixing, neighbours, quality, repeated_passages, similarity_join, token_counts,
)
from drytrace.llm.stored import stored
from drytrace.sources.tables import load


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written as archives with one compressed member per record, read back through the offset index."""
    return archives.archive_round_trip(load(spark, folder, "pages"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return neighbours.similar_groups(load(spark, folder, "embeddings"), threshold=0.9)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_licenses(load(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether their quality suffices."""
    documents = load(spark, folder, "documents")
    model = quality.train_quality_model(documents, load(spark, folder, "labels"))
    return quality.judge_quality(documents, model)


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the token ids of all documents and of the texts decoded from them."""
    return byte_pairs.round_trip_digests(load(spark, folder, "documents"), byte_pairs.vocabulary_path(tokenizers, "byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similarity_join.jaccard_groups(load(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of the labelled ones."""
    return language.identify_held_out(load(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents, told apart by how many sources hold them."""
    return credentials.scan_secrets(load(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    return mixing.mixed_amounts(load(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of all documents."""
    return token_counts.count_tokens(load(spark, folder, "documents"), byte_pairs.vocabulary_path(tokenizers, "word_bpe_49k.json"))


def passages_kept_once(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because an earlier one holds the same 50 words in a row, and a digest of the rest."""
    kept = repeated_passages.drop_repeated_passages(load(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_groups_kept(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with the input's columns.

    The smallest id stays; a row without an id stays only if no row of its group has one.  Rows are told apart by their
    place, so different texts that share an id both stay.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    numbered = stored(documents.select(F.monotonically_increasing_id().alias("row"), document))
    groups = similarity_join.jaccard_groups(numbered.select("row", f"document.`{text_column}`"), "row", text_column)
    others = stored(groups.where("row <> component_id").select("row", F.col("component_id").alias("group")))
    members = others.unionByName(others.select(F.col("group").alias("row"), "group").distinct())
    own_id = F.col(f"document.`{id_column}`")
    first = (members.join(numbered.select("row", own_id.isNull().alias("nameless"), own_id.alias("id")), "row")
             .groupBy("group").agg(F.min(F.struct("nameless", "id", "row")).alias("first")))
    dropped = members.join(first, "group").where("row <> first.row").select("row")
    return numbered.join(dropped, "row", "left_anti").select("document.*")
