"""Token ids, counts and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tripmart.llm import tokens
from tripmart.llm.packing import pack_documents, piece_lengths


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    alphabet = " \n\t\x1c\x85\xa0abcXYZ'st.,é漢0９́İΣ"
    out = [None, "", " ", "a  b", " a b ", "a \n b\n\n c", "<|endoftext|> hi x<|endoftext|>", "don't we'll I'M", "a" * 300,
           "0123 4567", "the cat, thethethe. " * 700, "東京 は 12３４ ½ x"]
    return out + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_ids_equal_the_library_and_decode_to_the_text(docs, texts):
    ranks = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("library", pat_str=tokens.SPLIT, special_tokens={}, mergeable_ranks={
        token: rank for rank, token in tokens._byte_bpe(ranks).tokens.items()})
    for r in tokens.encode_documents(docs, ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert bytes(r["token_ids"]) == packed(library.encode_ordinary(text)), repr(text)
        assert bytes(r["decoded"]) == text.encode()
        assert r["n_tokens"] == len(r["token_ids"]) // 4


def test_counts_equal_the_library(docs, texts):
    definition = tokens.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    for r in tokens.count_tokens(docs, definition, limit=5).collect():
        text = texts[r["doc_id"]] or ""
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), repr(text)
        assert r["over_limit"] == (r["n_tokens"] > 5)
        assert r["n_bytes"] == len(text.encode())
        assert len(library.encode(text[: r["fitting_chars"]], add_special_tokens=False).ids) <= 5


def test_longest_fitting_prefix_of_plain_text():
    counts = tokens._prefix_counts(tokens.tokenizer_file("word_bpe_49k.json").decode())
    text = "Unbelievable counterintuitiveness, re-evaluated:  xyzzyish thonblestnd"
    whole = [counts.count(text[:i]) for i in range(len(text) + 1)]
    for limit in range(1, whole[-1] + 2):
        assert counts.fitting(text, limit) == max(i for i, n in enumerate(whole) if n <= limit)


def test_packing_holds_each_id_once_with_little_padding(docs, texts):
    ranks = tokens.tokenizer_file("byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs, ranks, {"<|endoftext|>": 50256}, capacity=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["token_ids"]) == 4 * r["length"] > 0
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(documents) == set(range(len(texts)))
    for key, pieces in documents.items():
        pieces.sort(key=lambda r: r["start"])
        want = packed([*library.encode(texts[key] or "", add_special_tokens=False).ids, 0])
        assert b"".join(r["token_ids"] for r in pieces) == want, repr(texts[key])
        assert {r["doc_tokens"] for r in pieces} == {len(want) // 4}
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert sum(r["length"] for r in pieces) <= 64
    used = sum(r["length"] for r in rows)
    assert used >= 0.97 * 64 * len(sequences)


def test_piece_lengths_add_up_and_waste_little():
    for total in [*range(1, 1100), 5000]:
        lengths = piece_lengths(total, 1024)
        assert sum(lengths) == total
        assert all(1024 - 1024 // n * n <= 0.02 * 1024 or n == 1024 // (1024 // n) for n in lengths)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert tokens.encode_documents(none, tokens.tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert tokens.count_tokens(none, tokens.tokenizer_file("word_bpe_49k.json")).count() == 0
    assert pack_documents(none, tokens.tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
