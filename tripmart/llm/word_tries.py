"""Byte-pair encoding of many words at once, each shared prefix only once.

The distinct words of a batch go into a trie. Every prefix of a word has one last
token, which follows from those of shorter prefixes: it is the token that fits the
last token of the prefix before it. One depth-first walk therefore gives the last
token at every node, and a word's encoding is read backwards from its end.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import chunks
from tripmart.llm.tokens import LONGEST, NEVER, REMEMBERED, SPLIT, Neighbours

BYTES = [bytes([i]) for i in range(256)]


class Trie:
    """Words by shared prefixes. An edge holds its bytes, the edges below it by first byte, and whether a word ends."""

    def __init__(self, words: Iterable[bytes]):
        self.edges: dict[int, list] = {}
        for word in words:
            self.insert(word)

    def insert(self, word: bytes) -> None:
        edges, rest = self.edges, word
        while rest:
            edge = edges.get(rest[0])
            if edge is None:
                edges[rest[0]] = [rest, None, True]
                return
            label = edge[0]
            if not rest.startswith(label):
                shared = next((i for i, (x, y) in enumerate(zip(label, rest, strict=False)) if x != y), len(rest))
                edge[:] = label[:shared], {label[shared]: [label[shared:], edge[1], edge[2]]}, False
            rest = rest[len(edge[0]) :]
            if rest and edge[1] is None:
                edge[1] = {}
            edges = edge[1]
        edge[2] = True


class Steps(dict):
    """What one more byte leads to, remembered for each state and byte.

    A state is the longest end of the text that begins a token. The value holds
    the next state and the tokens that end there, the longest first.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens
        self.begun = {token[:i] for token in tokens for i in range(1, len(token) + 1)}

    def __missing__(self, text: bytes) -> tuple[bytes, list[bytes]]:
        state = next(text[i:] for i in range(len(text)) if text[i:] in self.begun)
        ending = [state[i:] for i in range(len(state)) if state[i:] in self.tokens]
        self[text] = state, ending
        return self[text]


class TrieBpe:
    """Encodes batches of texts by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.tokens = {rank: token for token, rank in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.steps = Steps(ranks)
        self.fits = Neighbours(lambda a, b: ranks.get(a + b, NEVER), lambda t: [t[i : i + 1] for i in range(len(t))])
        self.split = regex.compile(SPLIT).findall
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else "(?!)")
        self.marks = {text: i.to_bytes(4, "little") for text, i in special.items()}
        self.words = dict(self.marks)

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        found, path, ids, steps, fits = {}, b"", self.ids, self.steps, self.fits
        last, states = [b""], [b""]  # by length of the prefix
        left = [(0, edge) for edge in Trie(words).edges.values()]
        while left:
            depth, (label, below, is_word) = left.pop()
            path = path[:depth] + label
            del last[depth + 1 :], states[depth + 1 :]
            state = states[depth]
            for byte in label:
                state, ending = steps[state + BYTES[byte]]
                states.append(state)
                last.append(next(token for token in ending if fits[last[-len(token)], token]))
            if is_word:
                out, end = [], len(path)
                while end:
                    out.append(ids[last[end]])
                    end -= len(last[end])
                found[path] = b"".join(reversed(out))
            if below:
                left += [(len(path), edge) for edge in below.values()]
        return found

    def cut(self, text: str) -> list[str]:
        """The words of a text and the special tokens in it."""
        if not self.special.search(text):
            return self.split(text)
        return [w for k, part in enumerate(self.special.split(text)) for w in ([part] if k % 2 else self.split(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words = dict(self.marks)
        cut = [self.cut(t) for t in texts]
        new = {word: word.encode() for word in set().union(*cut).difference(self.words)}
        found = self.encode_words(new.values())
        self.words.update((word, found[data]) for word, data in new.items())
        ids = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > LONGEST:
                del self.words[word]
        return ids

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=1)
def _trie_bpe(lines: bytes, special: tuple[tuple[str, int], ...]) -> TrieBpe:
    pairs = map(bytes.split, lines.splitlines())
    return TrieBpe({base64.b64decode(token): int(rank) for token, rank in pairs}, dict(special))


def encode_texts(docs: DataFrame, ranks: bytes, special: dict[str, int] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode whole texts by byte-level byte-pair encoding, and decode the ids again.

    ``ranks`` is the content of a .tiktoken file; ``special`` maps the strings of
    special tokens to their ids, which they also get inside a text. Returns one
    row per input row, repeated rows included: the id column, ``token_ids`` (an
    array) and ``decoded`` (the text that the ids stand for). NULL and empty texts
    have no tokens. Other columns are not read.
    """
    marks = tuple((special or {}).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _trie_bpe(ranks, marks)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for begin, end in chunks([t.encode() for t in texts]):
                ids = bpe.encode(texts[begin:end])
                offsets = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).slice(begin, end - begin),
                     pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(map(bpe.decode, ids), pa.string())],
                    [id_col, "token_ids", "decoded"],
                )

    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, token_ids array<int>, decoded string")
