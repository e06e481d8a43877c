"""Alignment of two tokenizers against a walk over both token lists."""

from __future__ import annotations

import functools
import random
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tripmart.llm import alignment
from tripmart.llm.tokens import tokenizer_file

RANKS, MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    alphabet = " \n\tabcdeXY'.,é漢日0 "
    out = [None, "", " ", "one  two", "▁marked", "<|endoftext|> <s> hi", "ab" * 3000, "the same text", "the same text"]
    return out + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(400)]


@pytest.fixture(scope="module")
def aligned(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    return alignment.align_tokens(docs.repartition(3), tokenizer_file(RANKS), tokenizer_file(MODEL)).cache()


@functools.cache
def byte_level() -> Tokenizer:
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    library.encode_special_tokens = True
    return library


def both_sides(text: str) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    """Ids and bytes by the libraries, none where the bytes differ from the text after a space."""
    encoded = byte_level().encode(f" {text}", add_special_tokens=False)
    symbols = {chr(256 + i): b for i, b in enumerate(
        b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))}
    a = [(i, bytes(symbols.get(c, ord(c)) for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
    model = alignment._segments(tokenizer_file(MODEL)).model
    b = [(i, alignment.piece_bytes(model.id_to_piece(i))) for i in model.encode(text)]
    same = text and all(b"".join(t for _, t in side) == f" {text}".encode() for side in (a, b))
    return (a, b) if same else ([], [])


def linked(links: bytes) -> list[tuple[int, int]]:
    return list(struct.iter_unpack("<ii", links))


def ranges(side: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
    ends = [0]
    for _, token in side:
        ends.append(ends[-1] + len(token))
    return list(zip(ends, ends[1:], strict=False))


def test_groups_and_overlaps_equal_a_comparison_of_all_tokens(aligned, texts):
    rows = {r["doc_id"]: r for r in aligned.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        a, b = both_sides(text or "")
        at, bt = ranges(a), ranges(b)
        assert [(o["a"], o["b"]) for o in rows[i]["overlaps"]] == [
            (x, y) for x, (s, e) in enumerate(at) for y, (f, g) in enumerate(bt) if s < g and f < e], repr(text)
        cuts = sorted({e for _, e in at} & {e for _, e in bt})
        groups = [[[t for (t, _), (_, e) in zip(side, of, strict=True) if begin < e <= end]
                   for side, of in ((a, at), (b, bt))] for begin, end in zip([0, *cuts], cuts, strict=False)]
        assert rows[i]["groups"] == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups), repr(text)
        assert linked(rows[i]["links"]) == [(x[-1], y[-1]) for x, y in groups]
        assert (rows[i]["n_a"], rows[i]["n_b"]) == (len(a), len(b))


def test_scores_follow_from_counts_over_the_whole_table(aligned):
    links = aligned.select("doc_id", "links").cache()
    pairs = {r["doc_id"]: linked(r["links"]) for r in links.collect()}
    counts = Counter(p for of in pairs.values() for p in of)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    scored = alignment.score_links(links, alignment.count_links(links))
    assert scored.columns == ["doc_id", "n_links", "n_best", "count_sum"]
    assert {r["doc_id"]: tuple(r)[1:] for r in scored.collect()} == {
        i: (len(of), sum(counts[p] == most[p[1]] for p in of), sum(counts[p] for p in of)) for i, of in pairs.items()}


def test_a_table_without_rows_gives_none(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, tokenizer_file(RANKS), tokenizer_file(MODEL), with_overlaps=False)
    links = aligned.select("doc_id", "links")
    assert aligned.columns == ["doc_id", "n_a", "n_b", "groups", "links"]
    assert alignment.score_links(links, alignment.count_links(links)).collect() == []
