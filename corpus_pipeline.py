"""From raw documents to token ids in five stages: quality, near duplicates, secrets, source mix, encoding.

Each stage takes (spark, docs, folder) and gives the documents that the next one works on.  ``run`` writes the result
of each stage as Parquet in the shared checkpoint folder before the next one reads it, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drytrace.llm.byte_pairs import encode_documents, vocabulary_path
from drytrace.llm.credentials import redact_secrets
from drytrace.llm.mixing import mix_documents
from drytrace.llm.quality import judge_quality, train_quality_model
from drytrace.llm.queries import document_groups_kept
from drytrace.session import scratch_path
from drytrace.sources.tables import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed limits or that the quality model rejects."""
    return judge_quality(docs, train_quality_model(docs, load(spark, folder, "labels")), keep_columns=True)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    return document_groups_kept(docs)


def replace_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that only few sources hold; every document stays."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight asks for, repeating or leaving out documents."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, vocabulary_path(None, "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", replace_live_secrets),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, out = load(spark, folder, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
