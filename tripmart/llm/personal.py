"""Personal data in texts: known forms, and identifiers that stand in the same contexts."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import cut

KINDS = ("email", "ip", "card", "phone")
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can't begin inside a run of digits, as the match before would have taken the run whole.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: An identifier of unknown form: letters, digits and joining marks with at least this many digits.
NUMBER, IDENTIFIER, LEAST_DIGITS = re.compile(r"[0-9]+"), string.ascii_letters + string.digits + "_/-", 4
IDENTIFIER_REST = re.compile(r"[A-Za-z0-9_/-]*+")
#: Longest context looked at, in characters.
REACH = 64
#: Rounds of scoring, distinct trusted values that a pattern needs, and the score from which it counts.
ROUNDS, SUPPORT, TRUST = 3, 5, 0.8


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a domain, found from each @ so that long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(done, at + 1))


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans of e-mail addresses, IP addresses, card and phone numbers, by kind, then by start."""
    out = [("email", a, b) for a, b in _emails(text)]
    if NUMBER.search(text):
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0")
                                                                    for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def context(text: str, start: int) -> str:
    """The two words before a place, in lower case, with digits as 0: the lexical pattern of what stands there."""
    words = text[max(0, start - REACH) : start].lower().split()[-2:]
    return " ".join(NUMBER.sub("0", w) for w in words)


def other_identifiers(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of words with digits that no known form covers."""
    covered = sorted((a, b) for _, a, b in taken)
    done = k = 0
    for m in NUMBER.finditer(text):
        if m.start() < done:
            continue
        start = done + len(text[done : m.start()].rstrip(IDENTIFIER))
        done = end = IDENTIFIER_REST.match(text, m.start()).end()
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        if (k == len(covered) or covered[k][0] >= end) and (
                sum(c.isdigit() for c in text[start:end]) >= LEAST_DIGITS):
            yield start, end


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
MENTION = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()), ("value", pa.string()),
                     ("seed", pa.bool_())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, mentions = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            known = known_forms(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
            places = [(a, b, True) for _, a, b in known] + [(a, b, False) for a, b in other_identifiers(text, known)]
            mentions.append([{"start": a, "end": b, "pattern": context(text, a), "value": text[a:b], "seed": seed}
                             for a, b, seed in places])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(spans, pa.list_(SPAN)), pa.array(mentions, pa.list_(MENTION))],
            ["id", "known", "mentions"])


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Contexts in which nearly all values are personal data: column ``pattern``.

    ``mentions`` has ``pattern``, ``value`` and ``seed`` (whether the value has
    a known form). A value's trust is 1 if it has a known form, else the chance
    that one of its patterns is right; a pattern's trust is the mean of its
    values', with one untrusted value added. Both are computed in turn, over the
    distinct pairs.
    """
    pairs = cut(mentions.where("pattern != ''").groupBy("pattern", F.xxhash64("value").alias("value")).agg(
        F.max("seed").alias("seed")))
    scored = pairs.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = cut(scored.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("right"), F.sum("trust").alias("support"))
            .where(F.col("support") >= SUPPORT))
        doubt = F.sum(F.log(1 - F.least("right", F.lit(0.999))))
        values = pairs.join(patterns, "pattern").groupBy("value").agg((1 - F.exp(doubt)).alias("found"))
        scored = pairs.join(values, "value", "left").withColumn(
            "trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))))
    return patterns.where(F.col("right") >= TRUST).select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Returns one row per input row: the id column, ``known`` (spans of known
    forms by kind, then start) and ``found`` (spans of kind ``identifier``, by
    start), each an array of ``kind``, ``start`` and ``end`` in characters, the
    end not included. Identifiers are numbers of unknown form in contexts that
    known forms share, learnt from all texts. NULL texts count as empty. Other
    columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    read = cut(source.mapInArrow(_read, f"id {kind}, known {span}, mentions array<struct<start:bigint,end:bigint,"
                                        "pattern:string,value:string,seed:boolean>>"))
    read = read.withColumn("row", F.monotonically_increasing_id())
    mentions = read.select("row", F.inline("mentions"))
    found = mentions.where("NOT seed").join(trusted_patterns(mentions), "pattern").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    spans = F.transform("found", lambda f: F.struct(F.lit("identifier").alias("kind"), f["start"].alias("start"),
                                                    f["end"].alias("end")))
    return read.join(found, "row", "left").select(
        F.col("id").alias(id_col), "known", F.coalesce(spans, F.array().cast(span)).alias("found"))
