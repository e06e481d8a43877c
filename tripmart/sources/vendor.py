"""Vendor trip files in a folder: comma-separated, semicolon-separated and JSON lines."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import storage
from tripmart.schemas import RAW_COLUMNS, RAW_TYPES
from tripmart.sources.text import _kind, _parse_text, parse_json_lines


@dataclass(frozen=True)
class Separated:
    """How separated files are written: their ending, the separator, and whether line 1 is a header."""

    suffix: str
    separator: str
    header: bool


FORMATS = (Separated(".csv", ",", True), Separated(".txt", ";", False))


def read_lines(spark: SparkSession, folder: str, suffix: str, header: bool = False) -> DataFrame:
    """The non-blank lines of a folder's files with one ending, headers left out.

    ``file_name`` is the path below the folder. The CSV reader takes each line as
    one field, as it can skip headers and still split large files.
    """
    lines = (spark.read.schema("line string").option("recursiveFileLookup", True).option("pathGlobFilter", f"*{suffix}")
             .option("header", header).option("sep", "\u0001").option("quote", "").csv(folder))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = urlsplit(folder).path.rstrip("/") + "/"
    name = F.substring(path, F.instr(path, below) + len(below), F.length(path))
    return lines.select(name.alias("file_name"), "line").where(F.trim("line") != "")


def parse_separated(lines: DataFrame, separator: str) -> DataFrame:
    """Fields by position as raw columns, with ``is_bad`` and the line's text.

    A field may stand in double quotes, where a doubled quote is one quote. A
    line is bad if it has another number of fields than the raw table has
    columns, or a value that doesn't parse.
    """
    schema = ", ".join(f"{c} string" for c in [*RAW_COLUMNS, "malformed"])
    fields = F.from_csv("line", schema, {"sep": separator, "escape": '"', "columnNameOfCorruptRecord": "malformed",
                                         "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"})
    split = lines.withColumn("fields", fields).select(
        "file_name", "line", F.col("fields.malformed").isNotNull().alias("malformed"),
        *[F.nullif(F.trim(F.col(f"fields.{c}")), F.lit("")).alias(c) for c in RAW_COLUMNS])
    parsed = {c: _parse_text(F.col(c), _kind(RAW_TYPES[c])) for c in RAW_COLUMNS}
    bad = F.col("malformed")
    for _, wrong in parsed.values():
        bad = bad | wrong
    return split.select("file_name", F.col("line").alias("raw_line"), bad.alias("is_bad"),
                        *[value.alias(c) for c, (value, _) in parsed.items()])


def load_vendor_files(spark: SparkSession, folder: str, layer: str, name: str,
                      formats: tuple[Separated, ...] = FORMATS) -> DataFrame:
    """Load a folder of vendor files: good rows into ``name``, bad lines with their text into ``name``_bad.

    Returns every data line: the good ones as raw columns, the bad ones as text.
    """
    json = read_lines(spark, folder, ".json").withColumn("line_no", F.lit(None).cast("bigint"))
    lines = parse_json_lines(json, trim=True).select("file_name", "raw_line", "is_bad", *RAW_COLUMNS)
    for f in formats:
        lines = lines.unionByName(parse_separated(read_lines(spark, folder, f.suffix, f.header), f.separator))
    bad = F.col("is_bad")
    rows = lines.select("file_name", "is_bad", F.when(bad, F.col("raw_line")).alias("raw_line"),
                        *[F.when(~bad, F.col(c)).alias(c) for c in RAW_COLUMNS])
    parsed = storage.write_parquet(rows, storage.new_work_dir(spark, "vendor_files"))
    storage.save_table(parsed.where(~bad).select(*RAW_COLUMNS), layer, name)
    storage.save_table(parsed.where(bad).select("file_name", "raw_line"), layer, f"{name}_bad")
    return parsed
