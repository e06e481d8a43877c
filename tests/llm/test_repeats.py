"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.llm import repeats


def expected(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choice("abcdefghij éß\n") for _ in range(n))

    common = [prose(n) for n in (80, 120, 150, 300, 99, 100, 101, 700)]
    out = []
    for _ in range(120):
        parts = [prose(rng.randrange(0, 200))]
        for _ in range(rng.randrange(0, 3)):
            piece = rng.choice(common)
            cut = rng.randrange(0, 40)
            parts += [piece[cut:], prose(rng.randrange(0, 90))]
        out.append("".join(parts))
    whole = prose(500)
    out += [whole, whole, "x" * 99, "x" * 99, "x" * 100, "x" * 101, "ab" * 400, None, "", common[3], common[3]]
    return out


@pytest.mark.parametrize("bucket", [30_000, 7, 2])  # frequent passages, and their parts, begin at this many places
def test_removes_what_all_windows_show(spark, texts, monkeypatch, bucket):
    monkeypatch.setattr(repeats, "BUCKET_SUFFIXES", bucket)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = repeats.remove_repeats(docs, length=100).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    assert [tuple(r)[1:] for r in sorted(got.collect())] == [
        (a, b, c, bytearray(d)) for a, b, c, d in expected(texts, 100)]


def test_no_task_merges_all_places_of_a_frequent_passage(spark, monkeypatch):
    merged = repeats._merged

    def bounded(length):
        merge = merged(length)

        def run(group):
            assert sum(len(t) // 24 for t in group["texts"]) <= 40
            return merge(group)

        return run

    monkeypatch.setattr(repeats, "BUCKET_SUFFIXES", 20)
    monkeypatch.setattr(repeats, "_merged", bounded)
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    passage = prose(150)
    texts = [prose(90) + passage + prose(90) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeats.remove_repeats(docs, length=100).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    assert [tuple(r)[1:] for r in sorted(got.collect())] == [
        (a, b, c, bytearray(d)) for a, b, c, d in expected(texts, 100)]


def test_equal_surroundings_are_merged_once(spark, monkeypatch):
    """A line that fills many texts has many places, but few that differ as far as their windows reach."""
    def unused(pieces, length):
        raise AssertionError("the places were not merged")

    monkeypatch.setattr(repeats, "BUCKET_SUFFIXES", 100)
    monkeypatch.setattr(repeats, "_repeated_pieces", unused)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    line = prose(70)
    texts = [prose(90) + line * 12 + prose(90) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeats.remove_repeats(docs, length=100).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    assert [tuple(r)[1:] for r in sorted(got.collect())] == [
        (a, b, c, bytearray(d)) for a, b, c, d in expected(texts, 100)]


def test_merged_runs_are_the_sorted_suffixes(texts):
    rng = random.Random(4)
    suffixes = [t.encode()[i:][:60] for t in texts if t for i in range(0, len(t), 7)]
    runs = [[] for _ in range(5)]
    for s in suffixes:
        runs[rng.randrange(4)].append(s)
    runs = [sorted(r) for r in runs]
    got, before = [], b""
    for run, place, known in repeats.merge_runs([repeats.front_coded(r) for r in runs]):
        suffix = runs[run][place]
        if got:
            assert known == repeats.shared_prefix(before, suffix)
        got.append(suffix)
        before = suffix
    assert got == sorted(suffixes)


def test_odd_rows_and_whole_characters(spark):
    passage = "é" * 60
    rows = [(None, "a" + passage + "b", "x"), (None, "cd" + passage, "y"), (1, None, None), (1, "short", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")
    got = repeats.remove_repeats(docs, length=101, whole_characters=True)
    kept = sorted((r["row"]["n_bytes"] or "", r["kept_bytes"].decode()) for r in got.collect())
    assert kept == [("", ""), ("x", "ab"), ("y", "cd"), ("z", "short")]
    assert repeats.remove_repeats(docs.where(F.lit(False))).collect() == []
