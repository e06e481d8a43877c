"""Near-duplicate vectors, found through an index of each vector's nearest reference points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.shared import cut

#: Nearest reference points that describe a vector; two vectors that share one are compared.
NEAREST = 8
#: Reference points are a sample of the vectors: this many times the root of their number, within bounds.
PIVOT_FACTOR, FEWEST_PIVOTS, MOST_PIVOTS = 4, 16, 8192
#: Least distance between two reference points, in times the largest distance of linked vectors.
SPACING = 1.5
#: Vectors of one list that are compared at once; longer lists are split into blocks that meet in pairs.
BLOCK = 1500


def _spaced(points: np.ndarray, threshold: float) -> np.ndarray:
    """The unit vectors without those that lie close to one before them.

    A large group of near copies keeps one or few, so that all its members have
    the same ones nearest.
    """
    most_alike = 1 - SPACING**2 * (1 - threshold)
    kept = np.zeros_like(points)
    count = 0
    for point in points:
        if not count or (kept[:count] @ point).max() < most_alike:
            kept[count] = point
            count += 1
    return kept[:count]


def _nearest_pivots(pivots: np.ndarray):
    """The reference points nearest to each vector, nearest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, count = pivots.shape[1], min(NEAREST, len(pivots))
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                rows = [np.array(v) for v in batch.column("vector").to_pylist()]
                data = np.zeros((len(rows), width))
                for i, v in enumerate(rows):
                    data[i, : len(v)] = v[:width]
                alike = data @ pivots.T
                near = np.argpartition(-alike, count - 1, axis=1)[:, :count]
                near = np.take_along_axis(near, np.argsort(-np.take_along_axis(alike, near, 1), axis=1), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"),
                     pa.array([(v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max()).tobytes() for v in rows],
                              pa.binary()),
                     pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                    ["node", "copies", "unit", "pivots"],
                )

    return run


def _lowest_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` points the lowest one it is connected to."""
    labels = np.arange(count)
    while True:
        before = labels.copy()
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _links(threshold: float):
    """Confirmed links of one pair of blocks of one pivot's list.

    Gives each vector's number of links (``other`` is NULL), and for each
    vector the lowest one it is connected to here. A pair that shares several
    pivots counts only in the list of the lowest of them.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        pivot, x, y = (int(group[c].iloc[0]) for c in ("pivot", "x", "y"))
        nodes, copies, own = (group[c].to_numpy() for c in ("node", "copies", "own"))
        units = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(nodes), -1)
        near = np.array(group["pivots"].tolist())
        used, at = np.unique(near, return_inverse=True)
        marks = np.zeros((len(nodes), len(used)), np.float32)
        np.put_along_axis(marks, at.reshape(near.shape), 1, axis=1)
        lower = marks[:, used < pivot]
        left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
        found = units[left] @ units[right].T >= threshold
        if x == y:
            found = np.triu(found, 1)
        some, others = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
        found[np.ix_(some, others)] &= lower[left[some]] @ lower[right[others]].T == 0
        i, j = np.nonzero(found)
        i, j = left[i], right[j]
        counts = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        linked = np.flatnonzero(counts)
        labels = _lowest_labels(len(nodes), i, j)[linked]
        return pd.DataFrame({"node": nodes[linked], "other": nodes[labels], "links": counts[linked].astype(np.int64)})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group what links connect.

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable, its own
    included) and ``kept`` (whether that is its own id). Vectors that are NULL,
    empty or zero, or hold NULL or non-finite components, link with nothing, nor
    do vectors of different lengths or rows with a NULL id, whose component is
    NULL and which are kept. Other columns are not read.

    Equal vectors are merged first. A vector is listed under its ``NEAREST``
    reference points; those that share one are compared in double precision.
    Links found are right, but a pair that shares none is missed. Reference
    points keep a distance, so that members of a large group share theirs.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.expr("coalesce(id IS NOT NULL AND exists(vector, v -> v != 0) AND "
                    "NOT exists(vector, v -> v IS NULL OR isnan(v) OR abs(v) = double('infinity')), false)")
    merged = cut(source.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                 .withColumn("node", F.monotonically_increasing_id()))
    total = merged.count()
    wanted = int(min(MOST_PIVOTS, max(FEWEST_PIVOTS, PIVOT_FACTOR * total**0.5)))
    sample = [r[0] for r in merged.orderBy(F.xxhash64("vector"), "node").limit(wanted).select("vector").collect()]
    pivots = np.zeros((max(1, len(sample)), max(map(len, sample), default=1)))
    for i, v in enumerate(sample):
        pivots[i, : len(v)] = np.array(v) / np.abs(v).max()
    pivots = _spaced(pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300), threshold)

    described = cut(merged.select("node", "copies", "vector").mapInArrow(
        _nearest_pivots(pivots), "node long, copies long, unit binary, pivots array<int>"))
    listed = described.withColumns({"pivot": F.explode("pivots"), "width": F.octet_length("unit")})
    sizes = listed.groupBy("width", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (listed.join(sizes, ["width", "pivot"]).withColumn("own", own)
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumns({"x": F.least("own", "with"), "y": F.greatest("own", "with")}))
    links = cut(met.groupBy("width", "pivot", "x", "y").applyInPandas(
        _links(threshold), "node long, other long, links long"))

    component = connected_components(links.select("node", "other"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = merged.join(component, "node", "left").join(counts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    nodes = nodes.join(lowest, "component").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return source.withColumn("vector", F.when(usable, F.col("vector"))).join(nodes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
