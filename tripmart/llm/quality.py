"""Quality rules: fixed limits on a text's statistics, and robust outliers among texts of one language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import cut

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Least spread of each transformed statistic, below which differences say nothing about quality:
#: log of the words, characters a word, shares of symbols, repeated lines and repeated words.
FLOORS = (0.25, 0.4, 0.015, 0.12, 0.08)
#: Weight of a language's estimate in those of its sources, in texts: a source with as many counts half.
PRIOR = 200
#: Share of a group that the estimate rests on, and steps that concentrate it.
CORE, STEPS = 0.75, 4
#: Squared distance beyond which a text is an outlier: five dimensions pass it once in a million times.
LIMIT = 36.0
#: Median of the squared distance under a normal distribution in five dimensions.
MEDIAN = 4.351
#: Groups whose estimates are sent to every task; more are joined by a shuffle.
BROADCAST_GROUPS = 10_000


def _repeated(words: Column) -> Column:
    """Words of a text that lie in a three-word window which occurs twice or more."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def places(found: Column) -> Column:
        ordered = lambda s: F.filter(s, lambda w, i: (w["hash"] == F.get(s, i - 1)["hash"]) | F.coalesce(
            w["hash"] == F.get(s, i + 1)["hash"], F.lit(False)))
        return F.array_sort(F.transform(_let(F.sort_array(found), ordered), lambda w: w["at"]))

    def covered(found: Column) -> Column:
        return F.aggregate(
            places(found), F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last")),
            lambda held, at: F.struct((held["total"] + F.least(F.lit(3), at - held["last"])).alias("total"),
                                      at.alias("last")),
            lambda held: held["total"])

    def counted(found: Column) -> Column:
        hashes = F.transform(found, lambda w: w["hash"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(found), F.lit(0)).otherwise(covered(found))

    return _let(windows, counted)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` for a text; all are 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    parts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated(words).cast("long").alias("n_repeat_words"))
    return _let(F.array_remove(F.split(text, WORD_BREAK), ""), parts)


def failed(s: str = "stats") -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return F.expr(f"{s}.n_words < 50 OR 100 * {s}.n_repeat_words > 50 * {s}.n_words")


def _features(s: str = "stats") -> Column:
    """The transformed statistics, each in units of its floor."""
    words = f"greatest({s}.n_words, 1)"
    values = (f"ln({words})", f"{s}.word_chars / {words}", f"{s}.n_symbols / greatest({s}.word_chars, 1)",
              f"{s}.n_dup_lines / ({s}.n_dup_lines + 5)", f"{s}.n_repeat_words / {words}")
    return F.struct(*((F.expr(v) / floor).alias(f"x{i}") for i, (v, floor) in enumerate(zip(values, FLOORS, strict=True))))


N = len(FLOORS)
PAIRS = [(i, j) for i in range(N) for j in range(i + 1)]


def _moments(rows: DataFrame) -> DataFrame:
    """Number, means and covariances of each group's rows.

    One is added to every variance, the floor in its own units, so that a
    statistic which hardly varies doesn't make outliers of small differences.
    """
    x = [F.col(f"x.x{i}") for i in range(N)]
    return rows.groupBy("grp").agg(
        F.count("*").alias("n"), *(F.avg(x[i]).alias(f"m{i}") for i in range(N)),
        *((F.covar_pop(x[i], x[j]) + F.lit(float(i == j))).alias(f"c{i}{j}") for i, j in PAIRS))


def _own_weight() -> Column:
    """Share of a group's own texts in its estimate; the rest is its language's."""
    return F.col("own.n") / (F.col("own.n") + PRIOR)


def _estimate(moments: DataFrame, groups: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each group's covariance, drawn towards its language's the more, the smaller it is."""
    names = [f"m{i}" for i in range(N)] + [f"c{i}{j}" for i, j in PAIRS]
    both = groups.join(moments.alias("own"), "grp").join(
        moments.withColumnRenamed("grp", "wide").alias("all"), "wide")
    drawn = both.select("grp", *(
        (_own_weight() * F.col(f"own.{c}") + (1 - _own_weight()) * F.col(f"all.{c}")).alias(c) for c in names))
    for i, j in PAIRS:  # in an order in which each entry needs earlier ones only
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        drawn = drawn.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return drawn.select("grp", F.struct(*(f"m{i}" for i in range(N)), *(f"l{i}{j}" for i, j in PAIRS)).alias("fit"))


def _distance(x: str = "x", fit: str = "fit") -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    solved: list[Column] = []
    for i in range(N):
        rest = F.col(f"{x}.x{i}") - F.col(f"{fit}.m{i}")
        for k in range(i):
            rest = rest - F.col(f"{fit}.l{i}{k}") * solved[k]
        solved.append(rest / F.col(f"{fit}.l{i}{i}"))
    return sum((s * s for s in solved), F.lit(0.0))


def _with(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with what ``groups`` holds for theirs; few groups go to every task."""
    few = groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return rows.join(F.broadcast(groups) if few else groups, "grp", "left")


def fit_groups(stats: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each language and source.

    ``stats`` has ``lang``, ``source`` and ``stats``. Texts that fail the fixed
    limits don't count. From the medians on, each step estimates centre and
    covariance from the ``CORE`` of texts nearest to the last estimate, which
    lowers the determinant. Every source has an estimate of its own, whatever its
    size; it is averaged with that of its whole language, which weighs as much as
    ``PRIOR`` texts, so that a verdict changes only gradually as a source grows.
    Returns ``lang``, ``source``, ``fit`` and ``scale``.
    """
    key = lambda *parts: F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    own, wide = key("lang", "source"), key("lang")
    good = stats.where(~failed())
    # each text counts in the group of its source and in that of its whole language
    rows = cut(good.select(F.array(own, wide).alias("groups"), _features().alias("x"))
               .select(F.explode("groups").alias("grp"), "x"))
    names = cut(good.select("lang", "source", own.alias("grp"), wide.alias("wide")).distinct())
    groups = names.select("grp", "wide").union(names.select("wide", "wide")).distinct()

    middle = lambda value: F.percentile_approx(value, 0.5, 1000)
    centre = rows.groupBy("grp").agg(F.struct(*(middle(f"x.x{i}").alias(f"m{i}") for i in range(N))).alias("mid"))
    near = _with(rows, cut(centre)).withColumn("far", sum((F.pow(F.col(f"x.x{i}") - F.col(f"mid.m{i}"), 2)
                                                          for i in range(N)), F.lit(0.0)))
    for _ in range(STEPS):
        reach = cut(near.groupBy("grp").agg(F.percentile_approx("far", CORE, 1000).alias("reach")))
        core = _with(near.select("grp", "x", "far"), reach).where("far <= reach")
        fit = cut(_estimate(cut(_moments(core)), groups))
        near = _with(rows, fit).withColumn("far", _distance())
    spread = cut(near.groupBy("grp").agg(F.count("*").alias("n"), F.ln(F.greatest(middle("far"), F.lit(MEDIAN)) / MEDIAN)
                                         .alias("spread")))
    scale = F.exp(_own_weight() * F.col("own.spread") + (1 - _own_weight()) * F.col("all.spread"))
    return cut(names.join(spread.alias("own"), "grp").join(spread.withColumnRenamed("grp", "wide").alias("all"), "wide")
               .join(fit, "grp").select("lang", "source", "fit", scale.alias("scale")))


def judge(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared, scaled) and ``kept`` to rows with ``lang``, ``source`` and ``stats``."""
    few = fits.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    fits = (F.broadcast(fits) if few else fits).alias("fits")
    rows = rows.withColumn("x", _features()).alias("rows")
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"fits.{c}")) for c in ("lang", "source")]
    far = (_distance() / F.col("scale")).alias("distance")
    judged = rows.join(fits, same, "left").select("rows.*", failed().alias("base_failed"), far).drop("x")
    # one condition that needs the estimates: a filter on it stays above the join, and statistics are computed once
    return judged.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(
        F.coalesce(F.col("distance") <= LIMIT, F.lit(True))))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            source_col: str = "source") -> DataFrame:
    """Judge every text by fixed limits and by its distance from the texts of its language and source.

    Returns one row per input row: the id column, ``STATISTICS`` (words split at
    ASCII white space, their characters, characters of ``SYMBOLS``, non-blank
    lines equal to an earlier one, words in repeated three-word windows),
    ``base_failed``, ``distance`` and ``kept``. NULL, empty and blank texts have
    no words and fail. A NULL language or source is a group like any other.
    Other columns are not read.
    """
    stats = cut(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                            statistics(F.col(text_col)).alias("stats")))
    judged = judge(stats, fit_groups(stats))
    return judged.select(F.col("id").alias(id_col), "stats.*", "base_failed", "distance", "kept")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The documents that ``quality`` keeps, with their columns as they are; their texts are not shuffled."""
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(lang_col).alias("lang"),
                        F.col(source_col).alias("source"), statistics(F.col(text_col)).alias("stats"))
    return judge(keyed, fit_groups(cut(keyed.select("lang", "source", "stats")))).where("kept").select("row.*")
