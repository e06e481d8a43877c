"""The corpus operators applied to whole input tables.

Each job takes a session and the folder that holds the input tables. Where an
operator gives texts, ids or spans, the job reports digests of them, so that two
runs can be compared without storing the texts again. Tokenizer files come from
the folder named by the environment's TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.alignment import align_tokens, count_links, score_links
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.pages import extract_text
from tripmart.llm.personal import KINDS, find_personal_data
from tripmart.llm.quality import quality
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.secrets import RULES, find_secrets
from tripmart.llm.shared import cut, stored
from tripmart.llm.tokens import count_tokens, encode_documents, tokenizer_file
from tripmart.llm.vectors import near_duplicate_vectors
from tripmart.llm.word_tries import encode_texts

#: Secret rules whose matches are counted and digested on their own.
BASE_RULES = ("assign", "access", "hex")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column, kind: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[kind], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s[kind] == name)).cast("long").alias(f"n_{name}")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more as links, and the groups that links connect."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.9)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_text(_table(spark, folder, "pages"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *(_count(F.col("known"), "kind", k) for k in KINDS),
                        F.sha2(_listed(F.col("known"), "kind"), 256).alias("base_sha256"),
                        _listed(F.concat("known", "found"), "kind").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document.

    The ledger in the warehouse keeps what earlier runs found, so that only new
    contents and changed rules are scanned.
    """
    ledger = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/secret_ledger"
    found = find_secrets(_table(spark, folder, "documents"), rules=RULES, ledger=ledger)
    base = F.filter("findings", lambda f: f["rule"].isin(*BASE_RULES))
    return found.select("doc_id", *(_count(F.col("findings"), "rule", r) for r in BASE_RULES),
                        F.sha2(_listed(base, "rule"), 256).alias("base_sha256"),
                        _listed(F.col("findings"), "rule").alias("spans"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingles are at least 85 % alike, as groups with one document to keep."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    encoded = encode_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and where it must end to fit a context of 2048."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that also occur elsewhere."""
    kept = remove_repeats(_table(spark, folder, "documents"), length=400)
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row per piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                            {"<|endoftext|>": 50256}, capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return quality(_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, and how usual those matches are in the whole table."""
    aligned = align_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                           tokenizer_file("piece_bpe_32k.model"), with_overlaps=False)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    # the links are read twice, to count them and to look their counts up
    with stored(aligned.select("doc_id", "n_a", "n_b", digest, "links")) as rows:
        return cut(score_links(rows, count_links(rows)).select(
            "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
            "groups_sha256"))


def _joined(ids: Column) -> Column:
    """Decimal ids, joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")


def document_trie_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, special tokens among them, and the text they decode to, as digests."""
    encoded = encode_texts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                           {"<|endoftext|>": 50256})
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(_joined(F.col("token_ids")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
