"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tripmart.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(occurrences: list[str | None]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("set_words", [5000, 8])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, set_words):
    monkeypatch.setattr(spelling, "SET_WORDS", set_words)  # sets beyond this are split again
    rng = random.Random(set_words)
    vocabulary = ["".join(rng.choice("abé") for _ in range(rng.randrange(3, 9))) for _ in range(300)]
    occurrences = [None, "", *(w for w in vocabulary for _ in range(int(rng.paretovariate(0.6)) % 50)),
                   *["x" * 3000] * 3, *["x" * 3001] * 7]
    words = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int").repartition(3)
    rows = spelling.spelling_variants(words).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == expected(occurrences)
    assert len(rows) == len({r["word"] for r in rows})


def test_chains_of_forms_lead_to_their_end(spark):
    occurrences = [w for w, n in (("centre", 3), ("centra", 6), ("contra", 12), ("contro", 24), ("other", 5))
                   for _ in range(n)]
    rows = spelling.spelling_variants(spark.createDataFrame([(w,) for w in occurrences], "word string")).collect()
    assert {r["word"]: r["root"] for r in rows} == {
        "centre": "contro", "centra": "contro", "contra": "contro", "contro": "contro", "other": "other"}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été d'HIVER, x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, spelling.find_words(docs).collect())) == sorted(
        (1, w) for w in ["Été", "d", "hiver", "x", "y"])


def test_a_table_without_words_gives_none(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
