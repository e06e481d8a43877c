"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut the same bytes, so a token's place is its range of bytes. For
each token the token of the other side that covers its first byte is found by an
as-of join; the two directions together give all overlaps. Where two tokens end
at the same byte, both sides are cut alike: such links bound the smallest groups
of tokens that stand for each other.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.llm.packing import encoder_of
from tripmart.llm.shared import chunks
from tripmart.llm.tokens import LONGEST, slices

#: Pieces of text that a worker remembers for each side.
SEGMENTS = 200_000
PAIRS = "array<struct<a: int, b: int>>"
#: What follows an id in the text form of groups: another id, side b's ids, the next group, or nothing.
MARKS = [",", "|", ";", ""]


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentence piece stands for: U+2581 is a space, <0xHH> a single byte."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


class Segments(dict):
    """Ids of a run of spaces and what follows up to the next space, None if they stand for other text.

    No piece goes on after a space within it, so a text's segments can be encoded apart.
    """

    cut = re.compile(" *[^ ]+| +").findall

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.tokens = [piece_bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.sizes = np.array([len(t) for t in self.tokens])

    def __missing__(self, segment: str) -> bytes | None:
        ids = self.model.encode(f"a{segment}")[1:]  # the model puts a space before a text: here before the letter
        same = b"".join(map(self.tokens.__getitem__, ids)) == segment.encode()
        value = np.array(ids, np.int32).tobytes() if same else None
        if len(segment) <= LONGEST:
            self[segment] = value
        return value

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text with a space before it, none if they stand for other text than that."""
        ids = [*map(self.__getitem__, self.cut(f" {text}"))] if text else []
        return np.frombuffer(b"" if None in ids else b"".join(ids), np.int32)


@functools.lru_cache(maxsize=1)
def _segments(model: bytes) -> Segments:
    return Segments(model)


def token_sizes(ranks: bytes) -> np.ndarray:
    """Bytes of each id's token in a .tiktoken file."""
    sizes = {int(rank): len(base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines())}
    out = np.zeros(max(sizes) + 1, np.int64)
    out[[*sizes]] = [*sizes.values()]
    return out


class Side:
    """One side's tokens of several documents, which lie one after another on one line of bytes."""

    def __init__(self, ids: list[np.ndarray], sizes: np.ndarray):
        self.tokens = np.concatenate([np.zeros(0, np.int32), *ids])
        self.counts = np.array([len(i) for i in ids], np.int64)
        self.document = np.repeat(np.arange(len(ids)), self.counts)
        self.ends = np.cumsum(sizes[self.tokens])
        self.starts = self.ends - sizes[self.tokens]

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"document": self.document, "start": self.starts, name: np.arange(len(self.tokens))})


def overlapping(a: Side, b: Side) -> pd.DataFrame:
    """All pairs of tokens that share a byte, by their places ``a`` and ``b``, in no order."""
    left, right = a.frame("a"), b.frame("b")
    begun_a = pd.merge_asof(left, right, on="start", by="document")
    begun_b = pd.merge_asof(right, left, on="start", by="document")
    # tokens that begin together are found from both sides
    begun_b = begun_b[a.starts[begun_b["a"]] != b.starts[begun_b["b"]]]
    return pd.concat([begun_a[["a", "b"]], begun_b[["a", "b"]]])


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), values)


def _links(a: Side, b: Side, pairs: pd.DataFrame) -> pd.DataFrame:
    """The pairs of tokens that end at the same byte, in order."""
    return pairs[a.ends[pairs["a"]] == b.ends[pairs["b"]]].sort_values("a")


@functools.lru_cache(maxsize=1)
def _numbers(count: int) -> pa.Array:
    """Every id below ``count`` in decimal, followed by each separator."""
    return pa.array([f"{i}{mark}" for i in range(count) for mark in MARKS])


def _listed(a: Side, b: Side, links: pd.DataFrame) -> pa.Array:
    """Each document's groups as text: the tokens of both sides, cut wherever both end one."""
    ends = [links["a"].to_numpy() + 1, links["b"].to_numpy() + 1]
    out = np.zeros(len(a.tokens) + len(b.tokens), np.int64)
    for k, side in enumerate((a, b)):
        group = np.searchsorted(ends[k], np.arange(len(side.tokens)), side="right")
        # side b's tokens follow those of side a in the same group
        before = np.concatenate(([0], ends[1 - k]))[group + k]
        mark = np.zeros(len(side.tokens), np.int64)
        mark[ends[k] - 1] = 1 + k
        out[np.arange(len(side.tokens)) + before] = side.tokens * len(MARKS) + mark
    counts = a.counts + b.counts
    out[np.cumsum(counts)[counts > 0] - 1] += 1  # no mark after the last group
    texts = _numbers(int(max(a.tokens.max(initial=0), b.tokens.max(initial=0)) // 65536 + 1) * 65536).take(pa.array(out))
    return pc.binary_join(_lists(texts, counts), "")


def _overlaps(a: Side, b: Side, pairs: pd.DataFrame) -> pa.ListArray:
    """Each document's overlapping tokens, numbered within the document."""
    pairs = pairs.sort_values(["a", "b"])
    document = a.document[pairs["a"]]
    numbers = [pa.array((pairs[name].to_numpy() - (np.cumsum(side.counts) - side.counts)[document]).astype(np.int32))
               for name, side in (("a", a), ("b", b))]
    return _lists(pa.StructArray.from_arrays(numbers, ["a", "b"]), np.bincount(document, minlength=len(a.counts)))


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 with_overlaps: bool = True) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (side a) and a sentence-piece model (side b).

    ``ranks`` is the content of a .tiktoken file, ``model`` that of a .model file
    whose pieces begin words with a space; both encode the text after one space,
    and special tokens inside a text are ordinary text. Returns one row per input
    row, repeated rows included: the id column, ``n_a`` and ``n_b`` (tokens of each
    side), ``groups`` (the smallest runs of ids on both sides that cover the same
    bytes, in order, as in ``1,2|3;4|5,6``), ``links`` (the last id of each side of
    every group, which end at the same byte, as pairs of little-endian 32-bit
    integers) and, unless left out, ``overlaps`` (numbers, from 0, of all tokens that share a byte). Texts that are
    NULL or empty, or that a model changes so that its tokens no longer stand for
    the text's bytes, have no tokens and empty groups. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segments, sizes = encoder_of(ranks), _segments(model), token_sizes(ranks)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for begin, end in chunks([t.encode() for t in texts], 1 << 19):
                if len(segments) > SEGMENTS:
                    segments.clear()
                    encoder.pieces.clear()
                b_ids = [segments.encode(t) for t in texts[begin:end]]
                # the letter before the space is a token of its own; behind it the encoder can cut at spaces
                a_ids = [np.frombuffer(encoder.encode(f"a {t}")[4:] if len(ids) else b"", np.int32)
                         for t, ids in zip(texts[begin:end], b_ids, strict=True)]
                a, b = Side(a_ids, sizes), Side(b_ids, segments.sizes)
                pairs = overlapping(a, b)
                links = _links(a, b, pairs)
                linked = np.column_stack((a.tokens[links["a"]], b.tokens[links["b"]])).astype("<i4")
                counts = np.bincount(a.document[links["a"]], minlength=end - begin)
                columns = [batch.column(id_col).slice(begin, end - begin), pa.array(a.counts), pa.array(b.counts),
                           _listed(a, b, links), pa.array([p.tobytes() for p in np.split(linked, np.cumsum(counts)[:-1])])]
                if with_overlaps:
                    columns.append(_overlaps(a, b, pairs))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = [id_col, "n_a", "n_b", "groups", "links", "overlaps"]
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, n_a long, n_b long, groups string, links binary"
                                  + f", overlaps {PAIRS}" * with_overlaps)


def _codes(links: pa.Array) -> np.ndarray:
    """Both ids of each link of some texts as one number."""
    return np.frombuffer(b"".join(x or b"" for x in links.to_pylist()), "<i8")


def count_links(aligned: DataFrame, links_col: str = "links") -> DataFrame:
    """How often each pair of ids is linked in the whole table: ``a``, ``b`` and ``n``.

    Of two tokens that end together one is the end of the other. So the
    vocabularies bound the number of pairs, a few for each token, however large
    the table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = np.unique(_codes(batch.column(0)), return_counts=True)
            ids = codes.view("<i4").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(n)], ["a", "b", "n"])

    return aligned.select(links_col).mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame, links_col: str = "links") -> DataFrame:
    """Add to each row how well its links agree with those of the whole table.

    ``counts`` comes from ``count_links``. New columns: ``n_links``, ``n_best``
    (links to the id of side a that their id of side b is most often linked with,
    ties included) and ``count_sum`` (the links' counts together). The links
    themselves are left out.
    """
    table = counts.toPandas()
    codes = np.column_stack((table["a"], table["b"])).astype("<i4").view("<i8").ravel()
    order = np.argsort(codes)
    codes, n = codes[order], table["n"].to_numpy(np.int64)[order]
    best = (table["n"] == table.groupby("b")["n"].transform("max")).to_numpy()[order]
    kept = [f for f in aligned.schema if f.name != links_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            links = batch.column(links_col)
            sizes = pc.fill_null(pc.binary_length(links), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 8
            at, ends = np.searchsorted(codes, _codes(links)), np.cumsum(sizes)
            sums = [np.concatenate(([0], np.cumsum(x[at], dtype=np.int64))) for x in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(sizes), *(pa.array(s[ends] - s[ends - sizes]) for s in sums)],
                [*(f.name for f in kept), "n_links", "n_best", "count_sum"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(run, f"{columns}, n_links long, n_best long, count_sum long")
