"""Aggregate marts over categorised trips, and the dashboard datasets over marts.

Each mart is one hash aggregation: a partial aggregate in every scan task,
one shuffle of at most a few hundred groups per task, and a final aggregate.
A hot key (one zone carrying a large share of trips) is absorbed by the
partial aggregate, so no task ever holds a whole group's rows.

Sums are taken in decimals (see ``exact_sum``) so that
totals do not depend on partitioning; means of per-trip ratios are plain
means of those ratios, as the marts define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import (
    add_parts,
    exact_mean,
    exact_sum,
    mean_of,
    payment_label,
    rounded_share,
    sum_of,
    sum_parts,
    sunday_weekday,
    zone_label,
)
from tripmart.operators.cleaning import clean_trips
from tripmart.schemas import KEPT_COLUMNS

TOP_ZONES = 20

# The amounts that make up a trip's total.
CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]


# Measures that the published marts add up or average.
MEASURES = ["total_amount", "trip_distance", "tip_amount", "tip_percentage", "avg_speed_mph", "trip_duration_min"]
# What the marts by date, hour, weekday, period and payment code group by.
TIME_KEYS = ["pickup_datetime", "pickup_hour", "pickup_dow", "day_type", "time_period", "payment_type"]


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("total_trips")


def trip_sums(metrics: DataFrame) -> DataFrame:
    """Partial sums from which the six published marts are rolled up, in one pass over the trips.

    There is one row per date, hour and payment code (``by_zone`` is false), and
    one per pickup zone (``by_zone`` is true), so that the table's size follows
    from the calendar and the zones, not from the number of trips. ``trips`` holds
    the number of trips, and each measure's column its sum in parts. The marts
    take these rows in place of trips.
    """
    days = metrics.withColumn("pickup_datetime", F.date_trunc("day", "pickup_datetime").cast("timestamp_ntz"))
    sums = days.groupingSets([TIME_KEYS, ["pu_location_id"]], *TIME_KEYS, "pu_location_id").agg(
        (F.grouping("pu_location_id") == 0).alias("by_zone"), F.count(F.lit(1)).alias("trips"),
        *[sum_parts(c).alias(c) for c in MEASURES])
    return sums


def _trips(rows: DataFrame) -> F.Column:
    """Number of trips behind a group of trips or of partial sums."""
    return (F.sum("trips") if "trips" in rows.columns else F.count(F.lit(1))).alias("total_trips")


def _parts(rows: DataFrame, measure: str) -> F.Column:
    return add_parts(measure) if isinstance(rows.schema[measure].dataType, T.StructType) else sum_parts(measure)


def _sum(rows: DataFrame, measure: str) -> F.Column:
    return sum_of(_parts(rows, measure))


def _mean(rows: DataFrame, measure: str) -> F.Column:
    return mean_of(_parts(rows, measure))


def daily_summary(metrics: DataFrame) -> DataFrame:
    """Per calendar date of pickup: trips, mean distance, revenue, mean revenue and duration."""
    return metrics.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        _trips(metrics),
        _mean(metrics, "trip_distance").alias("avg_distance"),
        _sum(metrics, "total_amount").alias("total_revenue"),
        _mean(metrics, "total_amount").alias("avg_revenue"),
        _mean(metrics, "trip_duration_min").alias("avg_duration_min"),
    )


def zone_analysis(metrics: DataFrame, zone_col: str = "pu_location_id") -> DataFrame:
    """Per zone (pickup by default): trips, share of all trips, mean and total revenue.

    The share's denominator is the sum over the zone rows, which are at most
    one per zone id, so the unpartitioned window runs over a few hundred rows.
    """
    zones = metrics.groupBy(F.col(zone_col).alias("zone_id")).agg(
        _trips(metrics),
        _mean(metrics, "total_amount").alias("avg_revenue"),
        _sum(metrics, "total_amount").alias("total_revenue"),
    )
    return share_of_total(zones, "total_trips", "popularity_pct").select(
        "zone_id", "total_trips", "popularity_pct", "avg_revenue", "total_revenue"
    )


def dropoff_zone_analysis(metrics: DataFrame) -> DataFrame:
    """The zone mart keyed on the drop-off zone: where trips end rather than start."""
    return zone_analysis(metrics, "do_location_id")


def zone_pair_flows(metrics: DataFrame) -> DataFrame:
    """Per pickup and drop-off zone pair: trips, share of all trips, mean and total revenue.

    Every pair that has a trip is reported. Pairs are bounded by the square of
    the number of zone ids (tens of thousands of rows, whatever the trip
    count), so the share's unpartitioned window stays small; a hot pair is
    absorbed by the partial aggregate before the shuffle.
    """
    pairs = metrics.groupBy(
        F.col("pu_location_id").alias("pickup_zone_id"), F.col("do_location_id").alias("dropoff_zone_id")
    ).agg(
        _count(),
        exact_mean("total_amount").alias("avg_revenue"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    return share_of_total(pairs, "total_trips", "trip_share_pct").select(
        "pickup_zone_id", "dropoff_zone_id", "total_trips", "trip_share_pct", "avg_revenue", "total_revenue"
    )


def zone_pair_flows_named(metrics: DataFrame, lookup: DataFrame) -> DataFrame:
    """The zone pairs with both zones' borough and name as stored; zones without a lookup row have none.

    Names are joined to the pairs, not to the trips.
    """
    pairs = zone_pair_flows(metrics)
    for side, prefix in (("pickup", "pu"), ("dropoff", "do")):
        names = lookup.select(F.col("location_id").alias(f"{side}_zone_id"), F.col("borough").alias(f"{side}_borough"),
                              F.col("zone").alias(f"{side}_zone"))
        pairs = pairs.join(names, f"{side}_zone_id", "left").withColumnRenamed(f"{side}_zone_id", f"{prefix}_location_id")
    return pairs.select("pu_location_id", "do_location_id", "pickup_borough", "pickup_zone", "dropoff_borough",
                        "dropoff_zone", "total_trips", F.col("trip_share_pct").alias("popularity_pct"), "avg_revenue",
                        "total_revenue")


def payment_mix_drift(metrics: DataFrame, limit: float = 5.0) -> DataFrame:
    """Share of each payment code per month, its change in points, and whether that stays within ``limit``.

    Every month with trips has a row for every code seen in any month. The
    change is NULL where the calendar month before has no trips. Everything
    after the first count works on one row per month or month and code.
    """
    month = F.trunc(F.to_date("pickup_datetime"), "month").alias("trip_month")
    counts = metrics.groupBy(month, "payment_type").agg(_count())
    months = counts.groupBy("trip_month").agg(
        F.sum("total_trips").alias("month_trips"), F.collect_list(F.struct("payment_type", "total_trips")).alias("mix"))
    seen = F.collect_list(F.transform("mix", lambda m: F.struct(m["payment_type"].alias("payment_type")))).over(
        Window.partitionBy())
    rows = months.withColumn("codes", F.array_distinct(F.flatten(seen))).withColumn("code", F.explode("codes"))
    own = F.filter("mix", lambda m: m["payment_type"].eqNullSafe(F.col("code.payment_type")))
    rows = rows.select("trip_month", "code.payment_type", "month_trips",
                       F.coalesce(F.get(own, F.lit(0))["total_trips"], F.lit(0)).cast("bigint").alias("total_trips"))
    rows = rows.withColumn("share_pct", rounded_share("total_trips", "month_trips"))
    before = Window.partitionBy("payment_type").orderBy("trip_month")
    follows = F.lag("trip_month").over(before) == F.add_months("trip_month", -1)
    change = F.when(follows, F.round(F.col("share_pct") - F.lag("share_pct").over(before), 2))
    return rows.withColumn("change_points", change).select(
        "trip_month", "payment_type", "total_trips", "share_pct", "change_points",
        (F.abs("change_points") <= limit).alias("is_stable"))


def revenue_breakdown(raw: DataFrame) -> DataFrame:
    """Per month of pickup: revenue of the clean trips, its charges, and what the charges don't explain.

    A missing charge counts as 0. ``mismatched_trips`` are those whose own total
    is over half a cent away from the sum of their charges.
    """
    clean = clean_trips(raw, keep=[c for c in CHARGES if c not in KEPT_COLUMNS])
    charged = sum((F.col(c) for c in CHARGES[1:]), F.col(CHARGES[0]))
    own = sum((F.coalesce(c, F.lit(0.0)) for c in CHARGES[1:]), F.coalesce(CHARGES[0], F.lit(0.0)))
    # rounding far below a cent takes away the noise of floating-point sums
    gap = F.abs(F.round(F.col("total_amount") - own, 6))
    unexplained = F.round(F.round(F.col("total_revenue") - charged, 6), 2)
    months = clean.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("trip_month")).agg(
        _count(),
        exact_sum("total_amount").alias("total_revenue"),
        *[F.coalesce(exact_sum(c), F.lit(0.0)).alias(c) for c in CHARGES],
        F.count_if(gap > 0.005).alias("mismatched_trips"),
    )
    return months.select("trip_month", "total_trips", "total_revenue", *CHARGES,
                         unexplained.alias("unexplained"), "mismatched_trips")


def route_travel_times(metrics: DataFrame) -> DataFrame:
    """Per zone pair and time of day: trips, median and 90th percentile of minutes, and median fare.

    Each is the smallest value of an actual trip that the given share of the
    trips doesn't exceed. Trips are first counted per distinct value, so that a
    busy route's window holds its distinct minutes and fares, not its trips.
    Minutes and fares are counted in separate passes, so that a task holds the
    counts of one of them at a time.
    """
    route = ["pu_location_id", "do_location_id", "time_period"]

    def counted(measure: str) -> DataFrame:
        counts = metrics.groupBy(*route, F.col(measure).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return counts.withColumn("measure", F.lit(measure))

    counts = counted("trip_duration_min").unionByName(counted("fare_amount"))
    values = Window.partitionBy(*route, "measure")
    ranked = counts.withColumns({"upto": F.sum("n").over(values.orderBy("value")), "total": F.sum("n").over(values)})

    def smallest(measure: str, percent: int) -> F.Column:
        reached = (F.col("measure") == measure) & (F.col("upto") * 100 >= F.col("total") * percent)
        return F.min(F.when(reached, F.col("value")))

    return ranked.groupBy(*route).agg(
        F.max("total").alias("total_trips"),
        smallest("trip_duration_min", 50).cast("bigint").alias("median_duration_min"),
        smallest("trip_duration_min", 90).cast("bigint").alias("p90_duration_min"),
        smallest("fare_amount", 50).alias("median_fare"),
    )


def duration_rule_impact(raw: DataFrame) -> DataFrame:
    """Trips, revenue, mean duration and mean speed that remain after cleaning under either duration rule."""
    both = raw.withColumn("duration_rule", F.explode(F.array(F.lit("elapsed"), F.lit("boundary"))))
    clean = clean_trips(both, duration_rule=F.col("duration_rule"), keep=["duration_rule"])
    return clean.groupBy("duration_rule").agg(
        F.count(F.lit(1)).alias("kept_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        F.avg("trip_duration_min").cast("double").alias("avg_duration_min"),
        exact_mean("avg_speed_mph").alias("avg_speed_mph"),
    )


def borough_summary(metrics: DataFrame, names: DataFrame) -> DataFrame:
    """Per pickup borough: trips, share of all trips, mean and total revenue.

    ``names`` maps ``zone_id`` to ``borough`` (one row per zone id, already
    marked for broadcast when small). Trips are first reduced to one row per
    zone with revenue in whole hundredths, so the join sees a few hundred rows
    and the borough totals stay exact. Zones without a lookup row, and lookup
    rows without a borough, fall under a NULL borough.
    """
    zones = metrics.groupBy(F.col("pu_location_id").alias("zone_id")).agg(
        _count(),
        exact_sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("priced_trips"),
    )
    boroughs = zones.join(names, "zone_id", "left").groupBy("borough").agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        F.count(F.lit(1)).cast("bigint").alias("zone_count"),
        exact_sum("revenue").alias("revenue"),
        F.sum("priced_trips").alias("priced_trips"),
    )
    revenue = F.col("revenue")
    return share_of_total(boroughs, "total_trips", "trip_share_pct").select(
        "borough", "zone_count", "total_trips", "trip_share_pct",
        F.try_divide(revenue, F.col("priced_trips")).cast("double").alias("avg_revenue"),
        revenue.cast("double").alias("total_revenue"),
    )


def daily_by_borough(metrics: DataFrame, names: DataFrame) -> DataFrame:
    """Per pickup date and borough: trips, mean and total revenue, for per-borough daily series.

    As in ``borough_summary``, trips are first reduced to one row per date and
    zone, so the broadcast join and the borough sums see days times zones rows, not trips. Boroughs are grouped as stored;
    zones without a lookup row or borough fall under a NULL borough.
    """
    day_zones = metrics.groupBy(
        F.to_date("pickup_datetime").alias("trip_date"), F.col("pu_location_id").alias("zone_id")
    ).agg(
        _count(),
        exact_sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("priced_trips"),
    )
    days = day_zones.join(names, "zone_id", "left").groupBy("trip_date", "borough").agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        exact_sum("revenue").alias("revenue"),
        F.sum("priced_trips").alias("priced_trips"),
    )
    revenue = F.col("revenue")
    return days.select(
        "trip_date", "borough", "total_trips",
        F.try_divide(revenue, F.col("priced_trips")).cast("double").alias("avg_revenue"),
        revenue.cast("double").alias("total_revenue"),
    )


def share_of_total(df: DataFrame, count_col: str, out: str = "share_pct", places: int = 2) -> DataFrame:
    """``count * 100 / grand total``, rounded half away from zero, over an aggregated relation."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, rounded_share(F.col(count_col), total, places))


def hourly_patterns(metrics: DataFrame) -> DataFrame:
    """Per hour of day across all dates: trips, mean revenue and mean per-trip speed."""
    return metrics.groupBy("pickup_hour").agg(
        _trips(metrics),
        _mean(metrics, "total_amount").alias("avg_revenue"),
        _mean(metrics, "avg_speed_mph").alias("avg_speed"),
    )


def hourly_by_day_type(metrics: DataFrame) -> DataFrame:
    """The hourly mart split by weekday or weekend, to compare rush hours across day types."""
    return metrics.groupBy("day_type", "pickup_hour").agg(
        _count(),
        exact_mean("total_amount").alias("avg_revenue"),
        exact_mean("avg_speed_mph").alias("avg_speed"),
    )


def revenue_by_day_of_week(metrics: DataFrame) -> DataFrame:
    """Per ISO weekday with its day type: trips, revenue and mean tip share."""
    return metrics.groupBy("pickup_dow", "day_type").agg(
        _trips(metrics),
        _mean(metrics, "total_amount").alias("avg_revenue"),
        _sum(metrics, "total_amount").alias("total_revenue"),
        _mean(metrics, "tip_percentage").alias("avg_tip_pct"),
    )


def tips_by_payment_type(metrics: DataFrame) -> DataFrame:
    """Per payment code (NULL its own group): label, trips, tips and tip share."""
    agg = metrics.groupBy("payment_type").agg(
        _trips(metrics),
        _mean(metrics, "tip_amount").alias("avg_tip"),
        _mean(metrics, "tip_percentage").alias("avg_tip_pct"),
        _sum(metrics, "tip_amount").alias("total_tips"),
    )
    return agg.select(
        "payment_type", payment_label("payment_type").alias("payment_label"),
        "total_trips", "avg_tip", "avg_tip_pct", "total_tips",
    )


def speed_by_time_period(metrics: DataFrame) -> DataFrame:
    """Per time-of-day period: trips, mean speed, mean distance and mean duration."""
    return metrics.groupBy("time_period").agg(
        _trips(metrics),
        _mean(metrics, "avg_speed_mph").alias("avg_speed"),
        _mean(metrics, "trip_distance").alias("avg_distance"),
        _mean(metrics, "trip_duration_min").alias("avg_duration_min"),
    )


def weekday_vs_weekend(metrics: DataFrame) -> DataFrame:
    """Per day type, over trips (not over weekday means): trips, revenue, tip share."""
    return metrics.groupBy("day_type").agg(
        _count(),
        exact_mean("total_amount").alias("avg_revenue"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("tip_percentage").alias("avg_tip_pct"),
    )


def trips_by_sunday_weekday(facts: DataFrame) -> DataFrame:
    """Trips per weekday numbered Sunday 0 to Saturday 6."""
    return facts.groupBy(sunday_weekday("pickup_datetime").alias("sunday_dow")).agg(_count())


def kpi_summary(daily: DataFrame) -> DataFrame:
    """Headline figures over the daily mart; days are not weighted by their trips."""
    return daily.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        F.round(F.avg("avg_revenue").cast("decimal(38,18)"), 2).cast("double").alias("avg_revenue_per_trip"),
        F.round(F.avg("avg_distance").cast("decimal(38,18)"), 2).cast("double").alias("avg_distance_miles"),
        F.round(F.sum(F.col("total_revenue").cast("decimal(38,2)")), 0).cast("double").alias("total_revenue"),
    )


def daily_series(daily: DataFrame) -> DataFrame:
    return daily.orderBy("trip_date")


def hourly_series(hourly: DataFrame) -> DataFrame:
    return hourly.orderBy("pickup_hour")


def zones_by_volume(zones: DataFrame) -> DataFrame:
    return zones.orderBy(F.desc("total_trips"), F.asc("zone_id"))


def top_zones(zones: DataFrame, n: int = TOP_ZONES) -> DataFrame:
    """The ``n`` busiest zones labelled ``Zone <id>``; shares stay relative to all zones."""
    return zones_by_volume(zones).limit(n).select(
        zone_label("zone_id").alias("zone"), "total_trips", "popularity_pct", "avg_revenue", "total_revenue"
    )


def monthly_volume(daily: DataFrame) -> DataFrame:
    """Trips per calendar month that has a daily row."""
    return daily.groupBy(F.trunc("trip_date", "month").alias("trip_month")).agg(
        F.sum("total_trips").cast("bigint").alias("total_trips")
    )


def monthly_drift(daily: DataFrame) -> DataFrame:
    """Per month: trips, revenue, revenue per trip and their change against the preceding month with data."""
    months = daily.groupBy(F.trunc("trip_date", "month").alias("trip_month")).agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        (F.sum(F.round(F.col("total_revenue") * 100).cast("long")) / 100.0).alias("total_revenue"),
    ).withColumn("avg_revenue", F.col("total_revenue") / F.col("total_trips"))
    w = Window.orderBy("trip_month")
    prev_trips = F.lag("total_trips").over(w)
    prev_rev = F.lag("avg_revenue").over(w)
    return months.select(
        "trip_month", "total_trips", "total_revenue", "avg_revenue",
        F.try_divide((F.col("total_trips") - prev_trips) * 100.0, prev_trips).alias("trips_change_pct"),
        F.try_divide((F.col("avg_revenue") - prev_rev) * 100.0, prev_rev).alias("revenue_change_pct"),
    )


def zone_rank(zones: DataFrame) -> DataFrame:
    """Rank zones by trips, busiest first; ties share a rank and leave gaps."""
    w = Window.orderBy(F.desc("total_trips"))
    return zones.select("zone_id", "total_trips", F.rank().over(w).cast("int").alias("zone_rank"))


def moving_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean trips over each daily row and the up to ``rows - 1`` rows before it."""
    w = Window.orderBy("trip_date").rowsBetween(-(rows - 1), 0)
    return daily.select("trip_date", "total_trips", F.avg("total_trips").over(w).alias("moving_avg_trips"))


def diff_vs_yesterday(daily: DataFrame) -> DataFrame:
    """Trips minus those of the previous daily row; NULL on the first row."""
    w = Window.orderBy("trip_date")
    return daily.select(
        "trip_date", "total_trips", (F.col("total_trips") - F.lag("total_trips").over(w)).alias("diff_trips")
    )
