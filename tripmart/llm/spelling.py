"""Spelling variants: words one edit apart, and the frequent word that each rare one probably stands for.

The vocabulary is an automaton that accepts its words. Composed with a transducer
that makes exactly one edit, and with the vocabulary again, it accepts all pairs of
near words. The composition is never built: its paths are walked, one set of initial
states at a time. A set holds the words that agree on what comes before and after
the places where its edits may lie; a set too large for one task is split by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import cut

#: Words that one set of initial states may hold before it is split, and words that one task takes on average.
SET_WORDS = 5_000
TASK_WORDS = 50_000


def find_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, with A-Z in lower case: the id column and ``word``."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


class Acceptor:
    """A minimal automaton: equal sets of word endings share one state.

    A state is (a word ends here, its arcs by symbol, number of endings). An arc
    holds the next state and how many endings come before its own in sorted order,
    so that a path's sum is the number of the word that it spells.
    """

    def __init__(self):
        self.states: list[tuple[bool, dict[str, tuple[int, int]], int]] = []
        self.known: dict[tuple, int] = {}

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        kind = final, *arcs.items()
        if kind not in self.known:
            numbered, before = {}, int(final)
            for symbol, state in arcs.items():
                numbered[symbol] = state, before
                before += self.states[state][2]
            self.known[kind] = len(self.states)
            self.states.append((final, numbered, before))
        return self.known[kind]

    def add(self, words: list[str]) -> int:
        """The initial state for distinct words in sorted order."""
        path: list[list] = [[False, {}]]  # states that later words may still change
        last = ""
        for word in [*words, ""]:
            shared = next((i for i, (x, y) in enumerate(zip(last, word, strict=False)) if x != y),
                          min(len(last), len(word)))
            while len(path) > shared + 1:
                state = self._state(*path.pop())
                path[-1][1][last[len(path) - 1]] = state
            path += [[False, {}] for _ in word[shared:]]
            if word or "" in words[:1]:
                path[-1][0] = True
            last = word
        return self._state(*path[0])

    def same_endings(self, p: int, q: int, i: int, j: int) -> Iterator[tuple[int, int]]:
        """Numbers of the words that go on alike from two states, after the edit."""
        left = [(p, q, i, j)]
        while left:
            p, q, i, j = left.pop()
            if p == q:
                size = self.states[p][2]
                yield from zip(range(i, i + size), range(j, j + size), strict=True)
                continue
            (p_final, p_arcs, _), (q_final, q_arcs, _) = self.states[p], self.states[q]
            if p_final and q_final:
                yield i, j
            for symbol in p_arcs.keys() & q_arcs.keys():
                (p2, a), (q2, b) = p_arcs[symbol], q_arcs[symbol]
                left.append((p2, q2, i + a, j + b))

    def replaced(self, start: int, places: int) -> Iterator[tuple[int, int]]:
        """Pairs that differ in one symbol among the first ``places``."""
        left = [(start, 0, 0)]
        while left:
            p, i, depth = left.pop()
            arcs = [*self.states[p][1].items()]
            for k, (_, (q, a)) in enumerate(arcs):
                for _, (r, b) in arcs[k + 1 :]:
                    yield from self.same_endings(q, r, i + a, i + b)
                if depth + 1 < places:
                    left.append((q, i + a, depth + 1))

    def inserted(self, start: int, longer: int, places: int) -> Iterator[tuple[int, int]]:
        """Pairs of a word and a longer one with one more symbol, at the last place that gives it, among ``places``."""
        left = [(start, longer, 0, 0, 0)]
        while left:
            p, q, i, j, depth = left.pop()
            (p_final, p_arcs, _), (_, q_arcs, _) = self.states[p], self.states[q]
            for more, (r, b) in q_arcs.items():
                r_final, r_arcs, _ = self.states[r]
                if p_final and r_final:
                    yield i, j + b
                for symbol in p_arcs.keys() & r_arcs.keys():
                    if symbol != more:
                        (p2, a), (r2, c) = p_arcs[symbol], r_arcs[symbol]
                        yield from self.same_endings(p2, r2, i + a, j + b + c)
                if more in p_arcs and depth + 1 < places:
                    p2, a = p_arcs[more]
                    left.append((p2, r, i + a, j + b, depth + 1))


def near_pairs(words: list[str], size: int, begin: int, end: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart, the shorter of ``size`` symbols, whose first difference lies in [begin, end).

    All words have ``size`` symbols or one more, and agree outside that range.
    """
    kept = max(0, size - end)
    acceptor = Acceptor()
    sides = [sorted(w for w in words if len(w) == n) for n in (size, size + 1)]
    starts = [acceptor.add([w[begin : len(w) - kept] for w in side]) for side in sides]
    for i, j in acceptor.replaced(starts[0], end - begin):
        yield sides[0][i], sides[0][j]
    for i, j in acceptor.inserted(*starts, end - begin):
        yield sides[0][i], sides[1][j]


def _split(sets: DataFrame) -> DataFrame:
    """Each set as two: edits before the middle of its range, and edits from there on."""
    middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
    halves = F.array(F.struct("begin", middle.alias("end")), F.struct(middle.alias("begin"), "end"))
    after = F.greatest(F.lit(0), F.col("size") - F.col("end"))
    return sets.select("word", "n", "size", F.inline(halves)).withColumns({
        "before": F.substring("word", F.lit(1), F.col("begin")),
        "after": F.substring("word", F.length("word") - after + 1, after),
    })


#: What identifies a set: the shorter word's length, where edits may lie, and the text on both sides of that.
KEY = ["size", "begin", "end", "before", "after"]


def _sets(words: DataFrame) -> DataFrame:
    """Each word in every set of initial states that may hold a near word of it."""
    length = F.length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    sets, done = _split(whole.select("*", F.lit(0).alias("begin"), (F.col("size") + 1).alias("end"))), None
    while True:
        sets = cut(sets)
        sizes = sets.groupBy(KEY).count()
        large = sizes.where((F.col("count") > SET_WORDS) & (F.col("end") - F.col("begin") > 1)).drop("count")
        if large.isEmpty():
            return sets if done is None else done.union(sets)
        small = sets.join(large, KEY, "left_anti").select(sets.columns)
        done = small if done is None else done.union(small)
        sets = _split(sets.join(large, KEY, "left_semi"))


def _pairs_of_task(rows: pd.DataFrame) -> pd.DataFrame:
    n = dict(zip(rows["word"], rows["n"], strict=True))
    found = [pair for (size, begin, end, *_), words in rows.groupby(KEY)["word"] if len(words) > 1
             for pair in near_pairs([*words], size, begin, end)]
    return pd.DataFrame([(a, n[a], b, n[b]) for a, b in found], columns=["a", "a_n", "b", "b_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced code point.

    ``words`` has distinct words as ``word`` and a number ``n`` for each. Columns:
    ``a``, ``a_n``, ``b``, ``b_n``; each pair is given once.
    """
    sets = _sets(words)
    tasks = max(1, sets.count() // TASK_WORDS)
    placed = sets.withColumn("task", F.pmod(F.xxhash64(*KEY), F.lit(tasks)))
    return placed.groupBy("task").applyInPandas(_pairs_of_task, "a string, a_n long, b string, b_n long")


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Group spelling variants under the frequent words that they probably stand for.

    ``words`` has a row per occurrence; NULL words, those of fewer than
    ``least_length`` code points and those with fewer than ``least_count``
    occurrences are left out. A word's form is its most frequent near word (of
    equally frequent ones the first in code-point order), if that has at least
    ``ratio`` times, and never fewer than twice, its own occurrences. Returns one
    row per word: ``word``, ``form`` (or NULL), ``root`` (the end of the chain of
    forms, the word itself where there is none), ``n`` (occurrences), ``n_near``
    (near words) and ``form_n`` (or NULL).
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that chains of forms are short")
    counts = words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
    counts = cut(counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    pairs = near_words(counts)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = pairs.select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counts.join(near, "word", "left")
    has_form = -F.col("best.n") >= F.col("n") * ratio
    forms = cut(joined.select("word", F.when(has_form, F.col("best.word")).alias("form"), "n",
                              F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(has_form, -F.col("best.n")).alias("form_n")))
    roots = _ends(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")


def _ends(steps: DataFrame) -> DataFrame:
    """Where each chain of steps from ``word`` to ``root`` ends; every round doubles the length of a step."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps
