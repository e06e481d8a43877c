"""Trie-based encoding against the tokenizer library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from tripmart.llm.tokens import tokenizer_file
from tripmart.llm.word_tries import Trie, encode_texts

SPECIAL = {"<|endoftext|>": 50256}


def test_ids_and_decoded_text_equal_the_library(spark):
    rng = random.Random(2)
    alphabet = " \n\t\x1c\x85abcXYZ'st.,é漢0９́ "
    texts = [None, "", " ", "a  b ", "<|endoftext|>", "x <|endoftext|><|endoftext|>  y", "don't we'll I'M", "a" * 5000,
             "日本語" * 3000, "-" * 700, "same", "same", "car cart carts cartoon care"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    rows = {r["doc_id"]: r for r in encode_texts(docs.repartition(3), tokenizer_file("byte_bpe_50k.tiktoken"),
                                                 SPECIAL).collect()}
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["token_ids"] == ids, repr(text)
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_special_strings_are_plain_text_unless_named(spark):
    docs = spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string")
    row = encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).first()
    assert len(row["token_ids"]) > 1
    assert row["decoded"] == "<|endoftext|>"


def test_a_table_without_rows_gives_none(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect() == []


def test_a_trie_holds_each_shared_prefix_once():
    edges = Trie([b"cart", b"car", b"care", b"dog"]).edges
    label, below, is_word = edges[ord("c")]
    assert (label, is_word, sorted(below)) == (b"car", True, [ord("e"), ord("t")])
    assert edges[ord("d")][0] == b"dog"
