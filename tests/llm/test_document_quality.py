"""Text statistics against plain Python, and outliers planted among ordinary texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripmart.llm.quality import keep_good, quality


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_statistics_equal_those_of_python(spark):
    rng = random.Random(6)
    parts = ["a", "b", "c", "é#", "😀", "<p>", "$", "\t", "\n", "\n\n", "\x0b", "\x85", " "]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(200))) for _ in range(300)]
    texts += [None, "", " \n ", "a b", "a b c", "a b c a b c", "a a a a a", "x y " * 9000, "line\n" * 60, "#" * 30_000]
    rows = [(i, t, "en", "s", "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, stats string")
    got = {r[0]: tuple(r)[1:7] for r in quality(docs.repartition(3)).collect()}
    assert got == {i: expected(t) for i, t, *_ in rows}


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    ordinary = [" ".join(word() for _ in range(int(rng.lognormvariate(5.5, 0.6)) + 50)) for _ in range(900)]
    odd = [" ".join(word() + "###%%%" for _ in range(200)) for _ in range(60)]
    rows = [(i, t, ("en", None)[i % 2], ("a", "b", None)[i % 3]) for i, t in enumerate(ordinary + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    kept = {r[0] for r in quality(docs).where("kept").collect()}
    assert not kept & set(range(900, 960))
    assert len(kept) >= 897
    good = keep_good(docs)
    assert good.columns == docs.columns
    assert {r[0] for r in good.collect()} == kept


def test_a_growing_source_changes_verdicts_only_gradually(spark):
    rng = random.Random(8)

    def rows(count, source, words, size):
        return [(" ".join("x" * rng.randrange(2, size) + str(rng.randrange(10**6)) for _ in range(
            int(rng.lognormvariate(words, 0.4)) + 50)), "en", source) for _ in range(count)]

    large, small = rows(600, "large", 5.0, 6), rows(202, "small", 6.0, 9)

    def distances(count):
        texts = [(i, *r) for i, r in enumerate(large + small[:count])]
        docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
        return {r.doc_id: r.distance for r in quality(docs.repartition(3)).where("NOT base_failed").collect()}

    before, after = distances(198), distances(202)
    assert len(before) == 798
    assert max(abs(after[i] - d) / (1 + d) for i, d in before.items()) < 0.15


def test_few_odd_texts_of_a_source_of_their_own_go(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    texts = [(" ".join(word() for _ in range(200)), "main") for _ in range(400)]
    texts += [(" ".join(word() + "###%%%" for _ in range(200)), f"tiny{i % 3}") for i in range(30)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert {r[0] for r in quality(docs).where("NOT kept").collect()} == set(range(400, 430))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality(docs).collect() == []
