"""Near-duplicate grouping against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tripmart.llm import near_duplicates as nd

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int) -> set:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def expected(rows: list[tuple], size: int, percent: int) -> dict:
    sets = [shingles(t, size) for _, t in rows]
    parent = {i: i for i, _ in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(rows[i][0]), top(rows[j][0])))
                parent[y] = x
    return {i: (len(s), top(i)) for (i, _), s in zip(rows, sets, strict=True)}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    base = [[f"b{rng.randrange(4000)}" for _ in range(rng.randrange(60, 300))] for _ in range(12)]
    out = [edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3, 5, 9])) for _ in range(250)]
    out += ["", None, "  \t\n ", "one", "ONE", "one two", "One  Two\n", "É a b", "é a b", "a b c d", "x " * 5000]
    return [(i * 3 + 1, t) for i, t in enumerate(out)]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 4_000_000), (5, 80, 4_000_000), (3, 85, 3000)])
def test_groups_equal_those_of_all_pairs(spark, rows, monkeypatch, words, percent, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in nd.near_duplicates(docs, words=words, percent=percent).collect()}
    assert got == expected(rows, words, percent)


def test_odd_rows_have_defined_results(spark):
    rows = [(None, "a b c d", 1), (None, "a b c d", 1), (5, "a b c d", 2), (5, "a b c d", 2), (9, "A B C D", 3),
            (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted(map(tuple, nd.near_duplicates(docs).collect()), key=str)
    want = [(None, 1, None, True)] * 2 + [(5, 1, 5, True)] * 2 + [(9, 1, 5, False), (7, 0, 7, True)]
    assert got == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(docs).collect() == []
