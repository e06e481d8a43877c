"""Packing of tokenised documents into training sequences of one length, with little padding."""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tokens import SPLIT, Pieces

#: Share of a sequence that pieces of one class may leave empty before a document is cut further.
TOLERANCE = 0.02


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers, each distinct piece encoded once."""

    def __init__(self, ranks: bytes, special: tuple[tuple[str, int], ...]):
        pairs = map(bytes.split, ranks.splitlines())
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=dict(special),
                                     mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
        self.encoding, self.special = encoding, special
        self.pieces = Pieces(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        if any(mark in piece for mark, _ in self.special):
            ids = self.encoding.encode(piece, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(self.pieces.of(text)) if text else b""


@functools.lru_cache(maxsize=1)
def encoder_of(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> Encoder:
    """The encoder of a .tiktoken file's content, kept for a worker's next batches."""
    return Encoder(ranks, special)


def piece_lengths(total: int, capacity: int) -> list[int]:
    """Cut a document so that each piece nearly fills a whole fraction of a sequence.

    A piece that fits ``k`` times into a sequence belongs to class ``k``. If
    ``k`` such pieces would leave too much empty, the largest piece of class
    ``k + 1`` is cut off and the rest is treated in the same way.
    """
    out = [capacity] * (total // capacity)
    rest = total % capacity
    while rest:
        fits = capacity // rest
        size = rest if capacity - fits * rest <= TOLERANCE * capacity else capacity // (fits + 1)
        out.append(size)
        rest -= size
    return out


class Packer:
    """Fills sequences with as many pieces of one class as fit; pieces are (document, start, length) tuples."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> list[tuple]:
        """One full sequence: each piece with the sequence's id and the piece's offset in it."""
        offset, out = 0, []
        for document, start, length in pieces:
            out.append((document, start, length, self.next_id, offset))
            offset += length
        self.next_id += 1
        return out

    def add(self, document: object, total: int) -> list[tuple]:
        done, start = [], 0
        for length in piece_lengths(total, self.capacity):
            fits = self.capacity // length
            held = self.open.setdefault(fits, [])
            held.append((document, start, length))
            start += length
            if len(held) == fits:
                done += self.close(self.open.pop(fits))
        return done

    def finish(self) -> list[tuple]:
        """The unfinished classes together, cut wherever a sequence is full; only the last one is padded."""
        done, held, room = [], [], self.capacity
        for document, start, length in (p for fits in sorted(self.open) for p in self.open[fits]):
            while length:
                size = min(length, room)
                held.append((document, start, size))
                start, length, room = start + size, length - size, room - size
                if not room:
                    done += self.close(held)
                    held, room = [], self.capacity
        self.open = {}
        return done + (self.close(held) if held else [])


def pack_documents(docs: DataFrame, ranks: bytes, special: dict[str, int] | None = None, capacity: int = 1024,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents, end each with ``end_id``, and pack them into sequences of ``capacity`` tokens.

    ``ranks`` is the content of a .tiktoken file; the strings in ``special``
    get their ids wherever they occur in a text. Returns one row per piece: the
    id column, ``start`` (ids of the document before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (ids
    of the whole document), ``sequence_id`` and ``offset`` (place in the
    sequence). NULL texts count as empty and hold the end id alone. Other
    columns are not read.

    Each task fills its own sequences, so nothing is shuffled, and pads at most
    one sequence besides the few tokens that classes leave empty.
    """
    marks = tuple(sorted((special or {}).items()))
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks, marks)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = [
                pa.array([d[0] for d, *_ in done], kind), pa.array([p[1] for p in done], pa.int64()),
                pa.array([p[2] for p in done], pa.int64()),
                pa.array([d[1][4 * s : 4 * (s + n)] for d, s, n, *_ in done], pa.binary()),
                pa.array([len(d[1]) // 4 for d, *_ in done], pa.int64()), pa.array([p[3] for p in done], pa.int64()),
                pa.array([p[4] for p in done], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names)

        kind = None
        for batch in batches:
            kind = batch.column(id_col).type
            done: list[tuple] = []
            for key, text in zip(batch.column(id_col).to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                done += packer.add((key, ids), len(ids) // 4)
                if len(done) >= 2000:
                    yield rows(done)
                    done = []
            yield rows(done)
        if kind is not None:
            yield rows(packer.finish())

    names = [id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, start long, length long, "
                                  "token_ids binary, doc_tokens long, sequence_id long, offset long")
