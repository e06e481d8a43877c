"""Token ids and token counts of whole texts by the vocabularies of public tokenizers.

Texts are cut at single spaces, where no token of these vocabularies can
continue, and each distinct piece is encoded once per worker. A cut is safe only
between two characters that aren't white space.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text before merging bytes: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Characters of the longest piece that a worker remembers; text without spaces can make pieces of any length.
LONGEST = 100
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNSPACED = regex.compile(r"\P{White_Space}+")


class Pieces(dict):
    """What ``encode`` gives for a piece of text that follows a space.

    Unless the vocabulary drops white space and so can be cut ``anywhere``, a
    piece that begins or ends with white space gives None.
    """

    def __init__(self, encode: Callable[[str], object], anywhere: bool = False):
        self.encode, self.anywhere = encode, anywhere

    def __missing__(self, piece: str) -> object:
        unsafe = not self.anywhere and (not piece or piece[0].isspace() or piece[-1].isspace())
        value = None if unsafe else self.encode(" " + piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = value
        return value

    def of(self, text: str) -> list:
        """The values of all pieces of a text, in order."""
        first, *rest = text.split(" ")
        values = list(map(self.__getitem__, rest))
        if not self.anywhere and (None in values or not first or first[-1].isspace()):
            first, *rest = _SAFE_CUT.split(text)
            values = [self.encode(" " + p) for p in rest]
        return [self.encode(first), *values]


NEVER = 1 << 60
END_MARKS = set(".,;:!?")
#: Byte-level vocabularies write a byte as its Latin-1 character, those that don't print as characters from 256 on.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not 33 <= b <= 126 and (b < 161 or b == 173))}


class Neighbours(dict):
    """For a pair of tokens, whether merging the characters of two tokens gives just these two, remembered for each pair.

    While a token forms, its first and its last part grow. Two tokens stay apart
    if at no time their touching parts can merge with each other before one of
    them merges within its own token.
    """

    def __init__(self, rank: Callable[[object, object], int], symbols: Callable[[object], list]):
        self.rank, self.symbols = rank, symbols
        self.ends: dict[object, tuple[list, list] | None] = {}

    def ends_of(self, token: object) -> tuple[list, list] | None:
        """The first parts and the last parts over time, each with the rank of the merge that ends it."""
        if token in self.ends:
            return self.ends[token]
        parts, firsts, lasts = self.symbols(token), [], []
        while len(parts) > 1:
            rank, i = min((self.rank(a, b), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                break
            if i == 0:
                firsts.append((parts[0], rank))
            if i == len(parts) - 2:
                lasts.append((parts[-1], rank))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        whole = parts == [token]
        self.ends[token] = ([*firsts, (token, NEVER)], [*lasts, (token, NEVER)]) if whole else None
        return self.ends[token]

    def __missing__(self, pair: tuple) -> bool:
        fits = self._fit(*pair)
        if len(self) >= 4 * REMEMBERED:
            self.clear()
        self[pair] = fits
        return fits

    def _fit(self, before: object, token: object) -> bool:
        right = self.ends_of(token)
        if not before or right is None:
            return right is not None
        lasts, firsts = self.ends_of(before)[1], right[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lasts[i], firsts[j]
            rank = self.rank(a, b)
            if rank < a_ends and rank <= b_ends and rank < NEVER:  # of equal ranks the leftmost merges first
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1


class ByteBpe:
    """Byte-pair encoding by longest matches and backtracking, the same ids as merging pairs in order of rank.

    A sequence of tokens is what merging gives if every two neighbours fit.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        # the search works on strings, so each byte stands as the Latin-1 character of its value
        self.search = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.search.add_word(token.decode("latin-1"), (len(token), token))
        self.search.make_automaton()
        self.fits = Neighbours(lambda a, b: ranks.get(a + b, NEVER), lambda t: [t[i : i + 1] for i in range(len(t))])
        self.words = regex.compile(SPLIT)
        self.seen: dict[str, bytes] = {}
        self.pieces = Pieces(self.encode_piece)

    def encode_word(self, word: bytes) -> bytes:
        if word in self.ids:
            return self.ids[word]
        matches: list[list[tuple[int, bytes]]] = [[] for _ in word]  # by start, the shortest first
        for end, match in self.search.iter(word.decode("latin-1")):
            matches[end - match[0] + 1].append(match)
        # a place from which no path goes on is not entered again
        path: list[tuple[int, bytes]] = []
        dead = bytearray(len(word) + 1)
        at, left = 0, matches[0]
        while at < len(word):
            before = path[-1][1] if path else b""
            while left:
                size, token = left.pop()
                if not dead[at + size] and self.fits[before, token]:
                    path.append((at, token))
                    at += size
                    left = list(matches[at]) if at < len(word) else []
                    break
            else:
                dead[at] = 1
                at, token = path.pop()
                left = [m for m in matches[at] if m[0] < len(token)]
        return b"".join([self.ids[token] for _, token in path])

    def encode_piece(self, piece: str) -> bytes:
        out = []
        for word in self.words.findall(piece):
            ids = self.seen.get(word)
            if ids is None:
                ids = self.encode_word(word.encode())
                if len(word) <= LONGEST:
                    if len(self.seen) >= REMEMBERED:
                        self.seen.clear()
                    self.seen[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(self.pieces.of(text)) if text else b""

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class PrefixCounts:
    """How many tokens a word's every prefix has, for a vocabulary whose tokens mark the end of a word.

    ``inner[j]`` is the last token and number of tokens of the first ``j``
    characters as the beginning of a longer word, ``ended[j]`` the number if the
    word ended there. Both follow from shorter prefixes: the last token is the
    one that fits its predecessor.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        self.suffix = model["end_of_word_suffix"]
        merges = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        special = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = re.compile("|".join(special) if special else r"(?!)")
        found: dict[str, list[bool]] = {}
        for token in model["vocab"]:
            ended = token.endswith(self.suffix)
            found.setdefault(token.removesuffix(self.suffix), [False, False])[ended] = True
        self.search = ahocorasick.Automaton()
        for text, (inner, ended) in found.items():
            if text and not self.special.fullmatch(text):
                self.search.add_word(text, (len(text), text if inner else None, text + self.suffix if ended else None))
        self.search.make_automaton()
        self.fits = Neighbours(lambda a, b: merges.get((a, b), NEVER), self.symbols)
        self.words: dict[str, int] = {}
        self.pieces = Pieces(self.count_piece, anywhere=True)

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.suffix):
            text = token.removesuffix(self.suffix)
            return [*text[:-1], text[-1] + self.suffix]
        return list(token)

    def ended(self, word: str, since: int = 1) -> list[int]:
        """Tokens of each prefix of at least ``since`` characters of a word in the vocabulary's alphabet."""
        inner: list[tuple[str, int] | None] = [("", 0)] + [None] * len(word)
        ended = [0] * (len(word) + 1)
        fits = self.fits
        for end, (size, plain, final) in self.search.iter(word):
            last, count = inner[end + 1 - size]
            end += 1
            if plain and not inner[end] and fits[last, plain]:
                inner[end] = plain, count + 1
            if final and end >= since and not ended[end] and fits[last, final]:
                ended[end] = count + 1
        return ended

    def count_word(self, word: str) -> int:
        known = self.words.get(word)
        if known is None:
            known = self.ended(word, len(word))[-1]
            if len(word) <= LONGEST:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = known
        return known

    def count_piece(self, piece: str) -> int:
        text = piece[1:] if piece[:1] == " " else piece
        word, mark = (text[:-1], text[-1]) if text[-1:] in END_MARKS else (text, "")
        if word.isalpha() and max(word) < "\u0100":  # normalising does no more than lower the letters
            word = word.lower()
            known = self.count_word(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS))
            return known + self.count_word(mark) if mark else known
        if "<" in text and (found := self.special.findall(text)):
            return len(found) + sum(self.count_piece(p) for p in self.special.split(text) if p)
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return sum(self.count_word(w) for w, _ in words)

    def count(self, text: str) -> int:
        return sum(self.pieces.of(text.replace("\n", " "))) if text else 0

    def counts_by_character(self, piece: str) -> list[int] | None:
        """Tokens of every prefix of a piece; None if normalising does more than replace single characters."""
        normal = self.tokenizer.normalizer.normalize_str
        text, single = normal(piece), [normal(c) for c in piece]
        if text != "".join(single) or any(len(c) != 1 for c in single) or self.special.search(piece):
            return None
        out, before = [0] * (len(text) + 1), 0
        for word, (begin, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            ended = self.ended(word)
            sizes = np.cumsum([len(c.encode()) for c in text[begin:end]]).tolist()
            for i, size in enumerate(sizes):
                out[begin + 1 + i] = before + ended[size]
            before += ended[-1]
            out[end + 1 :] = [before] * (len(text) - end)
        return out

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix with at most ``limit`` tokens; in a piece that normalising changes, none."""
        total = 0
        for found in _UNSPACED.finditer(text):
            count = self.count_piece(found[0])
            if total + count > limit:
                inside = self.counts_by_character(found[0]) or [0]
                return found.start() + max(i for i, c in enumerate(inside) if total + c <= limit)
            total += count
        return len(text)


@functools.lru_cache(maxsize=1)
def _byte_bpe(lines: bytes) -> ByteBpe:
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})


@functools.lru_cache(maxsize=1)
def _prefix_counts(definition: str) -> PrefixCounts:
    return PrefixCounts(definition)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from a folder that defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts by byte-level byte-pair encoding, and decode the ids again.

    ``ranks`` is the content of a .tiktoken file. Returns one row per input row:
    the id column, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``decoded`` (the bytes that the ids stand for). NULL texts
    count as empty. Special tokens inside a text are ordinary text. Other
    columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _byte_bpe(ranks)
        for batch in batches:
            for part in slices(batch):
                ids = [bpe.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([bpe.decode(i) for i in ids], pa.binary())],
                    [id_col, "n_tokens", "token_ids", "decoded"],
                )

    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, token_ids binary, decoded binary")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that their ids fit in memory together."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def count_tokens(docs: DataFrame, definition: bytes, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count tokens, and find where a text must end to stay within a limit, without encoding it again.

    ``definition`` is the content of a tokenizer's .json file whose byte-pair
    model marks the ends of words. Returns one row per input row: the id column,
    ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fitting_chars``
    (characters of the longest prefix with at most ``limit`` tokens). NULL texts
    count as empty. Other columns are not read.
    """
    text = definition.decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _prefix_counts(text)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            totals = [counts.count(t) for t in texts]
            fitting = [len(t) if n <= limit else counts.fitting(t, limit) for t, n in zip(texts, totals, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(totals, pa.int64()), pa.array([n > limit for n in totals], pa.bool_()),
                 pa.array(fitting, pa.int64())],
                [id_col, "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
