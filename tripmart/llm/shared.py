"""Helpers shared by the corpus operators: durable lineage cuts and hashing of words and byte strings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = b" \t\n\x0b\x0c\r"


def shared_folder(df: DataFrame) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which driver and executors share.

    A session on one machine that names none gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoint-"))
    return context._jsc.sc().getCheckpointDir().get()


def cut(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored in the shared folder, so that a lost executor never repeats the work."""
    shared_folder(df)
    return df.checkpoint()


@contextlib.contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, stored as Parquet in the shared folder until the block ends."""
    folder = f"{shared_folder(df)}/{uuid.uuid4().hex}"
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class RollingHash:
    """Hashes of any substring of a byte buffer, from prefix sums modulo 2**64."""

    CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    FOLDED = CODES.copy()
    FOLDED[65:91] = CODES[97:123]
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        n = len(data) + 1
        if len(RollingHash._up) < n:
            RollingHash._up, RollingHash._down = powers(BASE, 2 * n), powers(BASE_INVERSE, 2 * n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((self.FOLDED if fold_case else self.CODES)[data] * self._up[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._down[start])

    def of_all(self, length: int) -> np.ndarray:
        """Hashes of every substring of one length, by start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, ASCII letters in lower case, and where each text's words begin.

    The second array has one more entry than there are texts.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = np.isin(np.arange(256), list(WORD_SPACE))[data]
    begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    offsets = np.searchsorted(begins, np.concatenate(([0], np.cumsum(sizes))))
    return RollingHash(data, fold_case=True).of(begins, ends), offsets


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one run, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = mixed(total * np.uint64(BASE) + words[k : k + n])
    return total


def chunks(texts: list[bytes], limit: int = 1 << 20):
    """Ranges of consecutive texts of about ``limit`` bytes together, so that working arrays stay small."""
    begin = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= limit:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
