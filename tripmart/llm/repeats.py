"""Repeated passages, found by a distributed merge sort of text suffixes.

A string of ``length`` bytes that occurs twice is found through an anchor: the
position of the least hash among its 32-byte substrings, which is the same in
both places. Only suffixes that begin at anchors are sorted, about one in 180,
and only those whose surroundings occur elsewhere. Each task sorts its own
suffixes and sends them front-coded: a suffix is stored as the length of the
prefix that it shares with the one before, and the rest. The receiving task
merges the sorted runs with a loser tree that compares two suffixes only beyond
the prefix they are known to share.

The merge has two levels. First, places whose surroundings are the same as far as
their windows reach are grouped: they all repeat, and one of them stands for the
group in the merge. Suffixes that begin with the same bytes then meet in one task.
Where even the distinct ones are too many for that, the windows at their anchors are
counted by hash instead, which any number of tasks can share.
"""

from __future__ import annotations

import contextlib
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import BASE, RollingHash, chunks, cut, mixed, stored

#: Bytes hashed to choose anchors.
SEED = 32
#: Suffixes that one merging task takes, on average, and the most that may begin with the same ``SEED`` bytes.
BUCKET_SUFFIXES = 30_000
LENGTH = 400

PIECES_AND_RUNS = pa.schema([("bucket", pa.int64()), ("run", pa.binary()), ("texts", pa.binary()),
                             ("text_hash", pa.binary()), ("at", pa.int32()), ("first", pa.int32()),
                             ("piece", pa.binary())])


def anchors(text: RollingHash, begin: int, end: int, length: int, seeds: np.ndarray) -> np.ndarray:
    """Anchors of all ``length``-byte windows in [begin, end): rows of position, first and last window start."""
    n = end - begin - length + 1
    if n <= 0:
        return np.zeros((0, 3), np.int64)
    width = length - SEED + 1
    order = (seeds[begin : end - SEED + 1] & np.uint64(0xFFFFFFFF00000000)) | np.arange(end - begin - SEED + 1,
                                                                                      dtype=np.uint64)
    # least value of each run of ``width``: the end of one block joined with the beginning of the next
    padded = np.full(-(-len(order) // width) * width + width, 0xFFFFFFFFFFFFFFFF, np.uint64)
    padded[: len(order)] = order
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    last = np.concatenate((first[1:] - 1, [n - 1]))
    return np.column_stack((at[first], first, last))


def _surroundings(text: RollingHash, begin: int, found: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hashes of the half window after and before each anchor, where a window holds it; else 0.

    Every window holds one of the two halves, so windows that are equal share a
    hash. The third array hashes all bytes that the anchor's windows cover.
    """
    half = length // 2
    at, first, last = found[:, 0] + begin, found[:, 1] + begin, found[:, 2] + begin
    after, before = np.zeros((2, len(at)), np.uint64)
    some = last > at - half
    after[some] = text.of(at[some], at[some] + half)
    some = first <= at - half
    before[some] = mixed(text.of(at[some] - half, at[some]) + np.uint64(BASE))
    return after, before, text.of(first, last + length)


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            out, counts = [], []
            for a, b in chunks(texts):
                text = RollingHash(np.frombuffer(b"".join(texts[a:b]), np.uint8))
                seeds, begin = text.of_all(SEED), 0
                for t in texts[a:b]:
                    found = anchors(text, begin, begin + len(t), length, seeds)
                    out.append(np.column_stack((found, *(x.astype(np.int64) for x in
                                                         _surroundings(text, begin, found, length)),
                                                seeds[begin + found[:, 0]].astype(np.int64))))
                    counts.append(len(found))
                    begin += len(t)
            if not counts:
                continue
            rows = np.concatenate(out)
            owner = np.repeat(np.arange(len(counts)), counts)
            columns = [batch.column(c).take(pa.array(owner)) for c in ("text_hash", "carrier")]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(rows[:, k].astype(np.int32)) for k in range(3)),
                 *(pa.array(rows[:, k]) for k in (3, 4, 5)), pa.array(rows[:, 6].astype(np.int32))],
                ["text_hash", "carrier", "at", "first", "last", "after", "before", "covered", "seed"],
            )

    return run


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    step = 16
    while a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    while step > 1:  # the first difference lies in the next ``step`` bytes
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return known


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Prefix shared with the suffix before, and the rest of each, for sorted suffixes."""
    shared = [0] * len(suffixes)
    for i in range(1, len(suffixes)):
        shared[i] = shared_prefix(suffixes[i - 1], suffixes[i])
    return shared, [s[k:] for s, k in zip(suffixes, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted front-coded runs: yields run, place in it, and prefix shared with the one yielded before.

    The tree's inner nodes hold the loser of each match with the prefix that it
    shares with the winner. Against a new contender the longer such prefix wins
    without looking at the strings; equal ones are compared beyond it.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    place, text = [0] * size, [b""] * size
    live = [k < len(runs) and bool(runs[k][1]) for k in range(size)]
    for k, (_, rests) in enumerate(runs):
        text[k] = rests[0] if rests else b""
    losers: list[tuple[int, int]] = [(0, 0)] * size

    def match(a: int, known_a: int, b: int, known_b: int) -> tuple[int, int, int, int]:
        """Winner and loser, each with its prefix shared with the last output, for the loser with the winner."""
        if not live[b]:
            return a, known_a, b, 0
        if not live[a]:
            return b, known_b, a, 0
        if known_a != known_b:
            return (a, known_a, b, known_b) if known_a > known_b else (b, known_b, a, known_a)
        x, y = text[a], text[b]
        shared = shared_prefix(x, y, known_a)
        if x[shared : shared + 1] <= y[shared : shared + 1]:
            return a, known_a, b, shared
        return b, known_b, a, shared

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            return node - size, 0
        winner, known, loser, shared = match(*build(2 * node), *build(2 * node + 1))
        losers[node] = loser, shared
        return winner, known

    winner, known = build(1)
    while live[winner]:
        yield winner, place[winner], known
        shared, rests = runs[winner]
        place[winner] += 1
        i = place[winner]
        if i < len(rests):
            known = shared[i]
            text[winner] = text[winner][:known] + rests[i]
        else:
            live[winner] = False
        node = (winner + size) >> 1
        while node:
            other, held = losers[node]
            winner, known, loser, left = match(winner, known, other, held)
            losers[node] = loser, left
            node >>= 1


def _pack(*parts: bytes) -> bytes:
    sizes = np.array([len(p) for p in parts], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=1).compress(sizes + b"".join(parts))


def _unpack(blob: bytes, count: int) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(blob)
    ends = np.cumsum(np.frombuffer(data[: 8 * count], np.int64)) + 8 * count
    return [data[a:b] for a, b in zip([8 * count, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def _run_of(suffixes: list[tuple[bytes, bytes, int, int, int, int]]) -> bytes:
    """One sorted front-coded run with each suffix's text number, place, window range and the bytes before it."""
    suffixes.sort(key=lambda s: s[0])
    shared, rests = front_coded([s[0] for s in suffixes])
    numbers = np.array([(k, len(r), len(s[1]), *s[2:]) for k, r, s in zip(shared, rests, suffixes, strict=True)],
                       np.int64)
    return _pack(numbers.T.tobytes(), b"".join(rests), b"".join(s[1] for s in suffixes))


def _windows(length: int):
    """Start and hash of every window in the pieces of text around frequent anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, firsts = batch.column("piece").to_pylist(), batch.column("first").to_numpy()
            for a, b in chunks(pieces):
                text = RollingHash(np.frombuffer(b"".join(pieces[a:b]), np.uint8))
                sizes = np.array([len(x) for x in pieces[a:b]])
                counts = sizes - length + 1
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = np.repeat(np.cumsum(sizes) - sizes, counts) + place
                i = np.repeat(np.arange(a, b), counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_hash").take(pa.array(i)), batch.column("at").take(pa.array(i)),
                     pa.array((firsts[i] + place).astype(np.int32)),
                     pa.array(text.of(begin, begin + length).astype(np.int64))],
                    ["text_hash", "at", "start", "key"],
                )

    return run


def _repeated_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Spans at frequent anchors whose windows occur twice, found by counting the windows' hashes.

    A hash that stands in very many places is looked up in parts, so that no task
    gets all of them.
    """
    windows = pieces.mapInArrow(_windows(length), "text_hash binary, at int, start int, key long")
    with stored(windows) as windows:
        twice = cut(windows.groupBy("key").count().where("count > 1"))
        parts = (twice.agg(F.max("count")).first()[0] or 0) // BUCKET_SUFFIXES + 1
        windows = windows.withColumn("part", F.pmod(F.xxhash64("text_hash"), F.lit(parts)))
        repeated = windows.select("key", "part").distinct().join(twice, "key").select("key", "part")
        # windows at one anchor overlap, so the first and the last cover what lies between them
        spans = windows.join(repeated, ["key", "part"]).groupBy("text_hash", "at").agg(
            F.min("start").cast("long").alias("begin"), (F.max("start") + F.lit(length)).cast("long").alias("end"))
        return cut(spans.drop("at"))


def _batch(**columns: Sequence) -> pa.RecordBatch:
    """Rows with only some of the columns of runs and pieces."""
    count = len(next(iter(columns.values())))
    arrays = [pa.array(columns.get(f.name, [None] * count), f.type) for f in PIECES_AND_RUNS]
    return pa.RecordBatch.from_arrays(arrays, schema=PIECES_AND_RUNS)


def _sorted_runs(length: int, frequent: set[int]):
    """Each task's suffixes as one front-coded run per bucket; equal first 32 bytes go to one bucket.

    Where a seed is ``frequent`` there is a row with the bytes of all windows at the anchor instead.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets: dict[int, list] = {}
            hashes = batch.column("text_hash").to_pylist()
            rows = zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(),
                       batch.column("buckets").to_pylist(), strict=True)
            pieces = []
            for i, (t, places, count) in enumerate(rows):
                data = t.encode()
                for p in places:
                    at, first, last = p["at"], p["first"], p["last"]
                    if p["seed"] in frequent:
                        pieces.append((hashes[i], at, first, data[first : last + length]))
                        continue
                    suffix = data[at : last + length]
                    key = int.from_bytes(hashlib.blake2b(suffix[:SEED], digest_size=8).digest(), "little") % count
                    buckets.setdefault(key, []).append((suffix, data[first:at], i, at, first, last))
            names = b"".join(hashes)
            keys, blobs, texts = [], [], []
            for key, found in buckets.items():
                keys.append(key)
                blobs.append(_run_of(found))
                used = sorted({s[2] for s in found})
                texts.append(np.array(used, np.int64).tobytes() + b"".join(names[16 * u : 16 * u + 16] for u in used))
            yield _batch(bucket=keys, run=blobs, texts=texts)
            if pieces:
                yield _batch(**dict(zip(("text_hash", "at", "first", "piece"), zip(*pieces, strict=True), strict=True)))

    return run


def repeated_windows(known: np.ndarray, before: bytes, ends: np.ndarray, at: np.ndarray, first: np.ndarray,
                     last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of a repeated window at each anchor, or -1.

    The suffixes come in sorted order; ``known`` is the prefix that each shares
    with the one before. Two windows that begin ``a`` bytes before their anchors
    are equal if the suffixes share ``length - a`` bytes and the ``a`` bytes
    before them are equal; those end at ``ends`` in ``before``.
    """
    text = RollingHash(np.frombuffer(before, np.uint8))
    low, high = np.full((2, len(at)), -1, np.int64)
    least, most = at - last, at - first
    for a in range(int(least.min()), int(most.max()) + 1):
        group = np.cumsum(known < length - a)
        here = np.flatnonzero((least <= a) & (a <= most))
        if len(here) < 2:
            continue
        keys = mixed(text.of(ends[here] - a, ends[here]) + group[here].astype(np.uint64) * np.uint64(BASE))
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        twice = np.concatenate((equal, [False])) | np.concatenate(([False], equal))
        hit = here[order[twice]]
        start = at[hit] - a
        high[hit] = np.maximum(high[hit], start)
        low[hit] = start  # starts fall as ``a`` grows
    return low, high


def _merged(length: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        runs, columns, befores, names = [], [], [], []
        for blob, texts in zip(group["run"], group["texts"], strict=True):
            numbers, rests, before = _unpack(blob, 3)
            table = np.frombuffer(numbers, np.int64).reshape(7, -1)
            ends = np.cumsum(table[1]).tolist()
            runs.append((table[0].tolist(), [rests[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]))
            count = len(texts) // 24
            known = dict(zip(np.frombuffer(texts[: 8 * count], np.int64).tolist(),
                             range(len(names), len(names) + count), strict=True))
            names += [texts[8 * count + 16 * k : 8 * count + 16 * k + 16] for k in range(count)]
            columns.append(np.vstack((table[2:], [[known[k] for k in table[3].tolist()]])))
            befores.append(before)
        order = np.array(list(merge_runs(runs)), np.int64)
        base = np.concatenate(([0], np.cumsum([c.shape[1] for c in columns])))
        row = base[order[:, 0]] + order[:, 1]
        table = np.hstack(columns)
        # the bytes before each suffix stay where they are; only their ends are put in order
        ends = np.cumsum(table[0])
        low, high = repeated_windows(order[:, 2], b"".join(befores), ends[row], *(table[k][row] for k in (2, 3, 4)),
                                     length)
        found = np.flatnonzero(low >= 0)
        return pd.DataFrame({"text_hash": [names[k] for k in table[5][row[found]].tolist()],
                             "begin": low[found], "end": high[found] + length})

    return run


def _joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _at_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the parts of characters at their ends."""
    def inside(i: int) -> bool:
        return i < len(data) and data[i] & 0xC0 == 0x80

    out = []
    for begin, end in spans:
        while inside(begin):
            begin += 1
        while inside(end):
            end -= 1
        if begin < end:
            out.append((begin, end))
    return out


def _without(length: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            rows = zip(batch.column("text").to_pylist(), batch.column("copies").to_pylist(),
                       batch.column("spans").to_pylist(), strict=True)
            for t, copies, spans in rows:
                data = (t or "").encode()
                found = [(0, len(data))] if (copies or 0) > 1 and len(data) >= length else _joined(spans or [])
                if whole_characters:
                    found = _at_characters(data, found)
                sizes.append(len(data))
                removed.append(sum(b - a for a, b in found))
                counts.append(len(found))
                kept.append(b"".join(data[a:b] for a, b in zip([0, *(f[1] for f in found)],
                                                               [*(f[0] for f in found), len(data)], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)),
                 pa.array(kept, pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Where each distinct text holds a string of ``length`` bytes that also starts elsewhere.

    Columns: ``text_hash`` (the text's MD5, 16 bytes), ``copies`` (rows with
    exactly this text) and ``spans`` (byte ranges with an end that is not
    included; they may overlap, and are NULL where nothing but a copy of the
    whole text repeats). Texts without a repeat have no row. Matches never
    cross texts.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("carrier"),
                        F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    texts = texts.withColumn("text_hash", F.unhex(F.md5("text")))
    copies = texts.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1")
    found = texts.mapInArrow(_find_anchors(length), "text_hash binary, carrier long, at int, first int, last int, "
                                                    "after long, before long, covered long, seed int")
    with stored(found) as found:
        keyed = found.withColumn("key", F.explode(F.array("after", "before"))).where("key != 0")
        spot = F.xxhash64("text_hash", "at")
        # stored, so that the join can split the key of a frequent passage over several tasks
        twice = cut(keyed.groupBy("key").agg(F.min(spot).alias("one"), F.max(spot).alias("other"))
                    .where("one != other").select("key"))
        places = cut(keyed.join(twice, "key").groupBy("text_hash", "at", "first", "last", "covered", "seed").agg(
            F.min("carrier").alias("carrier")))
    alike = cut(places.groupBy("covered").agg(F.min(spot).alias("one"), F.max(spot).alias("other"))
                .where("one != other").select("covered", "one"))
    places = places.join(alike, "covered", "left")
    whole = places.where("one IS NOT NULL").select(
        "text_hash", F.col("first").cast("long").alias("begin"), (F.col("last") + F.lit(length)).cast("long").alias("end"))
    places = cut(places.where(F.col("one").isNull() | (F.col("one") == spot)).groupBy("text_hash").agg(
        F.min("carrier").alias("carrier"), F.collect_list(F.struct("at", "first", "last", "seed")).alias("places")))
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    seeds = places.select(F.explode("places.seed").alias("seed")).groupBy("seed").count()
    # at most one in BUCKET_SUFFIXES of the places adds a seed here
    frequent = {r[0] for r in seeds.where(F.col("count") > BUCKET_SUFFIXES).select("seed").collect()}
    rows = (texts.join(places, ["text_hash", "carrier"])
            .select("text_hash", "text", "places", F.lit(total // BUCKET_SUFFIXES + 1).alias("buckets"))
            .mapInArrow(_sorted_runs(length, frequent), "bucket long, run binary, texts binary, text_hash binary, "
                                                        "at int, first int, piece binary"))
    # stored if it is read twice, so that the texts are joined once
    with stored(rows) if frequent else contextlib.nullcontext(rows) as rows:
        runs = rows.where("run IS NOT NULL").select("bucket", "run", "texts")
        spans = runs.groupBy("bucket").applyInPandas(_merged(length), "text_hash binary, begin long, end long")
        if frequent:
            pieces = rows.where("piece IS NOT NULL").select("text_hash", "at", "first", "piece")
            spans = cut(spans.union(_repeated_pieces(pieces, length)))
    spans = spans.union(whole).groupBy("text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return cut(spans.join(copies, "text_hash", "full").select("text_hash", "copies", "spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else in the table.

    Returns one row per input row: ``row`` (its columns as a struct, except the
    text), ``n_bytes`` (UTF-8 length of the text), ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_bytes``. Strings are judged on the input,
    so all places where a string occurs are removed, the same text included.
    With ``whole_characters`` a character is removed only as a whole, so that
    ``kept_bytes`` stays valid UTF-8. NULL texts count as empty; texts shorter
    than ``length`` stay whole.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be at least {2 * SEED}")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    spans = repeated_spans(docs, id_col, text_col, length)
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"),
                       F.unhex(F.md5(F.col(text_col))).alias("text_hash"))
    rows = rows.join(spans, "text_hash", "left").select("row", "text", "copies", "spans")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_without(length, whole_characters),
                           f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
