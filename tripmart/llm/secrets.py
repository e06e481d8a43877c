"""Secrets in every version of a text, scanned once per content and rule version."""

from __future__ import annotations

import dataclasses
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import cut


@dataclasses.dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if group ``value`` has at least ``least`` characters."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _matches(rule: Rule) -> Column:
    """The rule's matches in a text: lengths of the text before each since the last, of the match and of its value."""
    pattern = F.lit(rule.pattern)
    size = lambda found: F.transform(found, F.length)
    lengths = F.arrays_zip(
        size(F.split("text", rule.pattern, -1)).alias("gap"),
        size(F.regexp_extract_all("text", pattern, F.lit(0))).alias("size"),
        size(F.regexp_extract_all("text", pattern, F.lit(rule.value))).alias("value"))
    rows = F.transform(lengths, lambda x, i: F.struct(
        F.lit(rule.name).alias("rule"), i.alias("place"), x["gap"].alias("gap"), x["size"].alias("size"),
        x["value"].alias("value")))
    wanted = F.array_contains("versions", rule.version) & F.col("text").rlike(rule.pattern)
    return F.when(wanted, rows)


def scan_contents(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in distinct texts: columns ``content``, ``rule``, ``start`` and ``end`` in characters.

    ``texts`` has ``content`` (a key of the text), ``text`` and ``versions``, the
    rule versions to apply.
    """
    none = F.array().cast("array<struct<rule:string,place:int,gap:int,size:int,value:int>>")
    found = F.flatten(F.array(*(F.coalesce(_matches(r), none) for r in rules)))
    rows = texts.select("content", F.inline(found)).where("size IS NOT NULL").distinct()
    # a match starts after all gaps and matches before it, those that are too short included
    end = F.expr("sum(gap + size) OVER (PARTITION BY content, rule ORDER BY place)")
    least = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.least)))
    return rows.withColumn("end", end).where(F.col("value") >= least[F.col("rule")]).select(
        "content", "rule", (F.col("end") - F.col("size")).alias("start"), "end")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                 ledger: str | None = None) -> DataFrame:
    """Find secrets in all rows, scanning each distinct text once for each version of a rule.

    ``ledger`` is a folder that remembers between runs which contents were
    scanned for which rule versions, and what was found; only pairs that it
    lacks are scanned. Without it every content is new. Returns one row per
    input row: the id column, ``content`` (SHA-256 of the text) and ``findings``, an
    array of ``rule``, ``start`` and ``end`` (characters, end not included) by
    start, then in the order of ``rules``. NULL texts count as empty. Other
    columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("carrier"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("content", F.sha2("text", 256))
    versions = cut(rows.select(id_col, "carrier", "content"))
    pairs = versions.groupBy("content").agg(F.min("carrier").alias("carrier")).withColumn(
        "version", F.explode(F.array(*(F.lit(r.version) for r in rules))))
    scanned = f"{ledger}/scanned" if ledger else None
    known = _read(spark, scanned, "content string, version string") if ledger else None
    if known is not None:
        pairs = pairs.join(known, ["content", "version"], "left_anti")
    pending = cut(pairs.groupBy("content").agg(F.min("carrier").alias("carrier"), F.collect_set("version").alias(
        "versions")))
    # the carrier is one of the rows with this text: copies of a frequent text stay where they are
    unseen = rows.select("content", "carrier", "text").join(pending, ["content", "carrier"])
    by_name = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.version)))
    found = cut(scan_contents(unseen, rules).withColumn("version", by_name[F.col("rule")]))
    if ledger:
        earlier = _read(spark, f"{ledger}/findings", found.schema)
        found.write.mode("append").parquet(f"{ledger}/findings")
        pending.select("content", F.explode("versions").alias("version")).write.mode("append").parquet(scanned)
        if earlier is not None:
            current = [r.version for r in rules]
            found = spark.read.schema(found.schema).parquet(f"{ledger}/findings").where(
                F.col("version").isin(current)).distinct()
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)))
    found = found.groupBy("content").agg(F.sort_array(F.collect_list(F.struct(
        "start", order[F.col("rule")].alias("order"), "rule", "end"))).alias("findings"))
    findings = F.transform("findings", lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"),
                                                          f["end"].alias("end")))
    none = F.array().cast("array<struct<rule:string,start:bigint,end:bigint>>")
    return versions.join(found, "content", "left").select(id_col, "content", F.coalesce(findings, none).alias("findings"))


def _read(spark, folder: str, schema) -> DataFrame | None:
    """A table of the ledger, or None before its first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(schema).parquet(folder)


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           mark: str = "[SECRET]") -> DataFrame:
    """The documents with every finding of ``find_secrets`` replaced by a mark; overlapping ones by a single mark.

    ``findings`` is matched by content, so repeated or missing ids don't matter.
    """
    found = findings.where(F.size("findings") > 0).groupBy("content").agg(F.first("findings").alias("findings"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.sha2(F.col(text_col), 256).alias("content"), F.col(text_col).alias("text"))
    # text before the finding goes to the result unless an earlier finding reaches beyond it
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("upto"))

    def step(held: Column, f: Column) -> Column:
        gap = F.substring(F.col("text"), (held["upto"] + 1).cast("int"), (f["start"] - held["upto"]).cast("int"))
        apart = (f["start"] >= held["upto"]) & ((f["start"] > held["upto"]) | (held["upto"] == 0))
        return F.struct(F.when(apart, F.concat(held["done"], gap, F.lit(mark))).otherwise(held["done"]).alias("done"),
                        F.greatest(held["upto"], f["end"]).alias("upto"))

    def finish(held: Column) -> Column:
        return F.concat(held["done"], F.substring(F.col("text"), (held["upto"] + 1).cast("int"), F.length("text")))

    clean = F.when(F.col("findings").isNull(), F.col("text")).otherwise(F.aggregate("findings", start, step, finish))
    rows = rows.join(found, "content", "left").select("row", clean.alias("text"))
    return rows.select(*((F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
