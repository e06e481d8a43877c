"""Scalar column expressions: time parts, safe arithmetic, labels and keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MILES_TO_KM = 1.60934

# Distance bins, closed on the right, with their labels (miles).
DISTANCE_BINS = [(1, "court"), (5, "moyen"), (10, "long")]
DISTANCE_OVER = "tres_long"
DISTANCE_LABELS = ["court", "moyen", "long", "tres_long"]

# Time-of-day periods by pickup hour ranges, both ends included; other hours are night.
TIME_PERIODS = [(6, 9, "rush_matinal"), (10, 15, "journee"), (16, 19, "rush_soir"), (20, 23, "soiree")]
TIME_PERIOD_OTHER = "nuit"
TIME_PERIOD_LABELS = ["rush_matinal", "journee", "rush_soir", "soiree", "nuit"]

# Day types by ISO weekday (Saturday 6 and Sunday 7 are the weekend).
WEEKEND_DAYS = [6, 7]
DAY_TYPE_LABELS = ["semaine", "weekend"]

# Payment codes and their labels; any other code, NULL included, is "Autre".
PAYMENT_LABELS = [(1, "Carte"), (2, "Cash"), (3, "Gratuit"), (4, "Litige")]
PAYMENT_OTHER = "Autre"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: str, end: str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated (59 s is 0).

    Subtracting two ``timestamp_ntz`` values gives a wall-clock interval that
    no session time zone can shift; dividing it by one minute truncates.
    """
    return F.expr(f"(`{end}` - `{start}`) div interval 1 minute")


def minutes_crossed(start: str, end: str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 08:00:55 to 08:01:05 gives 1."""
    minute = "(`{}` - timestamp_ntz'0001-01-01 00:00:00') div interval 1 minute"
    return F.expr(f"{minute.format(end)} - {minute.format(start)}")


def hour_of(ts: str | Column) -> Column:
    """Hour of the stored time, 0-23."""
    return F.hour(_col(ts))


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def sunday_weekday(ts: str | Column) -> Column:
    """Day of week numbered Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b``, NULL when ``b`` is zero or NULL."""
    return F.try_divide(_col(a), _col(b))


def distance_category(distance: str | Column) -> Column:
    d = _col(distance)
    expr = None
    for upper, label in DISTANCE_BINS:
        expr = F.when(d <= upper, label) if expr is None else expr.when(d <= upper, label)
    return expr.otherwise(DISTANCE_OVER)


def time_period(hour: str | Column) -> Column:
    h = _col(hour)
    expr = None
    for lo, hi, label in TIME_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TIME_PERIOD_OTHER)


def day_type(dow: str | Column) -> Column:
    return F.when(_col(dow).isin(*WEEKEND_DAYS), "weekend").otherwise("semaine")


def payment_label(code: str | Column) -> Column:
    c = _col(code)
    expr = None
    for value, label in PAYMENT_LABELS:
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(PAYMENT_OTHER)


def zone_label(zone_id: str | Column) -> Column:
    """``Zone <id>``; NULL stays NULL."""
    return F.concat(F.lit("Zone "), _col(zone_id).cast("bigint").cast("string"))


def distance_km(miles: str | Column) -> Column:
    return _col(miles) * MILES_TO_KM


def cents_to_dollars(cents: str | Column) -> Column:
    return _col(cents) / 100.0


# Units of the whole numbers that a value is split into to be added exactly, the largest first.
LIMBS = {"millions": "1000000", "thousandths": "0.001", "rest": "0.0000000001"}


def sum_parts(x: str | Column) -> Column:
    """The exact sum of a measure, in parts that can be added up again, and how many values it has.

    Each value is split into whole numbers of three units, down to the tenth
    decimal place, and these are added as integers. So the total doesn't depend on
    row order or partitioning, as a floating-point sum would, and no decimals are
    handled for each row. Values of 10**15 and beyond, NaN and the infinities are
    added as they are and carry through.
    """
    value = _col(x).cast("double")
    usual = F.when(F.abs(value) < 1e15, value)
    millions = F.floor(usual / 1e6)
    below = usual - millions * F.lit(1e6)
    thousandths = F.floor(below * 1000)
    rest = F.rint((below - thousandths / F.lit(1000.0)) * 1e10)
    return F.struct(
        *[F.sum(limb.cast("bigint")).alias(name) for name, limb in zip(LIMBS, (millions, thousandths, rest), strict=True)],
        F.sum(F.when(~(F.abs(value) < 1e15), value)).alias("others"),
        F.count(value).alias("n"),
    )


def add_parts(parts: str | Column) -> Column:
    """Parts of several sums as those of their total."""
    return F.struct(*[F.sum(_col(parts)[name]).alias(name) for name in (*LIMBS, "others", "n")])


def sum_of(parts: Column) -> Column:
    """The sum that ``sum_parts`` or ``add_parts`` gives in parts; NULL if there was no value."""
    exact = sum((F.coalesce(parts[name], F.lit(0)).cast("decimal(19,0)") * F.lit(Decimal(unit)) for name, unit in
                 LIMBS.items()), F.lit(Decimal(0))).cast("double")
    return F.when(parts["n"] > 0, F.coalesce(parts["others"] + exact, exact))


def mean_of(parts: Column) -> Column:
    return F.try_divide(sum_of(parts), parts["n"]).cast("double")


def exact_sum(x: str | Column) -> Column:
    """Sum of a measure that doesn't depend on row order or partitioning."""
    return sum_of(sum_parts(x))


def exact_mean(x: str | Column) -> Column:
    """Mean of a measure over its non-NULL values, from its exact sum."""
    return mean_of(sum_parts(x))


def rounded_share(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part * 100 / whole`` computed in decimal and rounded half away from zero."""
    num = _col(part).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    return F.round(num / _col(whole).cast("decimal(20,0)"), places).cast("double")


def surrogate_key(*cols: str) -> Column:
    """A text hash of several columns.

    Each value is rendered in a fixed text form with a marker for NULL and a
    length prefix, so NULL differs from every value, equal tuples give equal
    keys, and different tuples do not collide by concatenation.
    """
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(
            F.when(text.isNull(), F.lit("\u0000N")).otherwise(
                F.concat(F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.md5(F.concat_ws("|", *parts))
