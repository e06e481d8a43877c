"""From raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage takes the documents that the one before left, with their columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; the last returns the
packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.near_duplicates import keep_one_of_each
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import keep_good
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.secrets import find_secrets, redact
from tripmart.llm.shared import shared_folder
from tripmart.llm.tokens import tokenizer_file

#: Bytes of a passage that counts as repeated: about 35 words.
PASSAGE = 200


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers in their language and source."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    return keep_one_of_each(docs, words=5, percent=80)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur in several places; a text of nothing else becomes empty."""
    kept = remove_repeats(docs, length=PASSAGE, whole_characters=True)
    text = F.col("kept_bytes").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*((changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns))


def secret_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    clean = redact(docs, find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, capacity=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate documents", near_dedup),
    ("repeated passages", passage_dedup),
    ("secrets", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{shared_folder(docs)}/corpus-{uuid.uuid4().hex}"
    files = spark._jvm.org.apache.hadoop.fs.Path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
        if k:
            files.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{k - 1}"), True)
    return docs
