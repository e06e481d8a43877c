"""Near-duplicate documents by MinHash: banding, signature verification, exact confirmation, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.shared import chunks, cut, mixed, shingle_hashes, word_hashes

#: 36 bands of 7 minima: documents that are 80 % alike share a band with probability 0.9998, 85 % alike with 0.999999.
BANDS, ROWS = 36, 7
#: How far the share of equal minima may lie below the threshold; over four standard errors at 80 %.
SLACK = 0.12
#: Shingles that one task compares at once; a larger group is split into blocks that meet in pairs.
BLOCK_SHINGLES = 4_000_000

_seeds = np.random.default_rng(7919).integers(0, 1 << 32, (2, BANDS * ROWS), np.uint32)
MULTIPLIERS, SHIFTS = _seeds[0] | np.uint32(1), _seeds[1]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set of shingle hashes."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(low, (short[k : k + 1024, None] * MULTIPLIERS + SHIFTS).min(axis=0), out=low)
    return low


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band and document: equal where all minima of the band are."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.astype(np.int64)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The set of shingle hashes of each text, sorted."""
    texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
    for begin, end in chunks(texts):
        hashes, offsets = word_hashes(texts[begin:end])
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.unique(shingle_hashes(hashes[a:b], words))


def _print_of(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    first = mixed(shingles + np.uint64(1)).sum(dtype=np.uint64)
    second = mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)
    return int(first.astype(np.int64)), int(second.astype(np.int64))


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, signatures = [], [], []
            for s in _sets(batch, words):
                sizes.append(len(s))
                prints.append(_print_of(s))
                signatures.append(minima(s))
            if not sizes:
                continue
            keys = band_keys(np.array(signatures)).ravel()
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                 pa.array([p[1] for p in prints], pa.int64()), pa.ListArray.from_arrays(offsets, keys)],
                ["id", "n_shingles", "print_1", "print_2", "bands"],
            )

    return run


def _members(words: int):
    """Full sets and the low bytes of the signatures, for documents whose set is the one the node stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            wanted = zip(batch.column("print_1").to_pylist(), batch.column("print_2").to_pylist(), strict=True)
            keep = []
            for i, (s, want) in enumerate(zip(_sets(batch, words), wanted, strict=True)):
                if _print_of(s) == want:
                    keep.append(i)
                    rows.append((s.tobytes(), minima(s).astype(np.uint8).tobytes()))
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept.column("id"), kept.column("grp"), kept.column("blocks"),
                 pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                ["id", "grp", "blocks", "shingles", "signature"],
            )

    return run


def _spanning_links(percent: int):
    """Links that join all documents of a group which are connected by confirmed links.

    Each document is compared only with those not reached yet, so a group of
    mutual copies costs a few passes and not one comparison per pair.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(ids), -1)
        sizes = np.array([len(s) for s in sets])
        flat, begins = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)))
        least = (percent / 100 - SLACK) * signatures.shape[1]
        waiting, links = np.arange(len(ids)), []
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                u = reached.pop()
                alike = (100 * np.minimum(sizes[waiting], sizes[u]) >= percent * np.maximum(sizes[waiting], sizes[u]))
                alike[alike] = (signatures[waiting[alike]] == signatures[u]).sum(axis=1) >= least
                near = waiting[alike]
                if not len(near):
                    continue
                values = np.concatenate([flat[begins[v] : begins[v + 1]] for v in near])
                at = np.minimum(np.searchsorted(sets[u], values), sizes[u] - 1)
                starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
                shared = np.add.reduceat((sets[u][at] == values).astype(np.int64), starts)
                near = near[100 * shared >= percent * (sizes[near] + sizes[u] - shared)]
                links += [(ids[u], ids[v]) for v in near]
                reached += near.tolist()
                waiting = np.setdiff1d(waiting, near, assume_unique=True)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` per cent alike (Jaccard).

    Returns one row per input row: the id column, ``n_shingles`` (the set's
    size), ``component_id`` (the smallest id reachable over links, the
    document's own included) and ``kept`` (whether that is its own id). Words
    are split at ASCII white space, with A-Z in lower case; a text with fewer
    words than a shingle is one shingle. NULL, empty and blank texts have no
    shingles and link with nothing; so do rows with a NULL id, whose component
    is NULL and which are kept. Rows that repeat an id share its component.
    Other columns are not read.

    Documents with equal sets are merged first. The rest meet in bands of
    hash minima, compare signatures, and are linked only when their full sets
    confirm it. Groups over ``BLOCK_SHINGLES`` are split into blocks.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    summary = cut(source.mapInArrow(
        _summaries(words), "id long, n_shingles long, print_1 long, print_2 long, bands array<long>"))
    prints = ["print_1", "print_2"]
    usable = summary.where("n_shingles > 0 AND id IS NOT NULL")
    # equal sets have equal bands, so any row's bands stand for all of them
    nodes = usable.groupBy(*prints).agg(F.min("id").alias("id"))
    banded = usable.join(nodes, [*prints, "id"]).select("id", "n_shingles", *prints, F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    meetings = banded.join(shared, "band").where("id > first").select("id", "first")
    groups = connected_components(meetings).select(F.col("node").alias("id"), F.col("component").alias("grp"))
    members = usable.join(nodes, [*prints, "id"]).join(groups, "id").select("id", "grp", "n_shingles", *prints)
    blocks = members.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = cut(members.join(blocks, "grp").select("id", "grp", "blocks", *prints).distinct())

    sets = source.join(members, "id").select("id", "text", "grp", "blocks", *prints).mapInArrow(
        _members(words), "id long, grp long, blocks int, shingles binary, signature binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.expr("filter(sequence(0, blocks - 1), x -> blocks = 1 OR x != own)")
    met = (sets.withColumn("own", own).withColumn("other", F.explode(others))
           .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}))
    links = met.groupBy("grp", "x", "y").applyInPandas(_spanning_links(percent), "a long, b long")
    component = connected_components(links)

    reached = nodes.join(component, nodes["id"] == component["node"], "left").select(
        *prints, F.coalesce("component", "id").alias("component_id"))
    # a repeated id can carry several sets: each of its rows belongs to the lowest component of them
    return summary.join(reached, prints, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
        .alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest id.

    Rows that repeat both id and text are one document. Rows with a NULL id all
    stay, as nothing tells which of them to keep.
    """
    groups = near_duplicates(docs, id_col, text_col, words, percent).select(id_col, "kept")
    ids = cut(groups.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min("kept").alias("kept"), F.count("*").alias("rows")))
    kept = docs.join(ids.where("NOT kept").select(id_col), id_col, "left_anti").select(*docs.columns)
    repeated = ids.where("kept AND rows > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))
