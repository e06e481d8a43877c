"""Trips released to the public only in groups too large to point to a rider."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import add_parts, mean_of, sum_parts

# What each level groups trips by; trips in groups that are too small pass to the next level.
LEVELS = [
    ["pu_location_id", "do_location_id", "trip_month", "time_period"],
    ["pickup_borough", "dropoff_borough", "trip_month", "time_period"],
    ["trip_month"],
]


def anonymous_groups(facts: DataFrame, lookup: DataFrame, least: int = 10) -> DataFrame:
    """Trips and mean revenue of groups that hold at least ``least`` trips each.

    Places, times and amounts are coarsened level by level until a group is large
    enough; trips that no level can hide are withheld. Repeated rows count once,
    as a copy hides nobody. Each group tells its ``level``, and has NULL in the
    columns that its level doesn't group by. After the first step all work is on
    one row per zone pair, month and time of day, whatever the number of trips.
    """
    month = F.trunc(F.to_date("pickup_datetime"), "month")
    groups = facts.distinct().withColumn("trip_month", month).groupBy(LEVELS[0]).agg(
        F.count("*").alias("trips"), sum_parts("total_amount").alias("revenue"))
    for place, side in (("pu_location_id", "pickup_borough"), ("do_location_id", "dropoff_borough")):
        names = lookup.select(F.col("location_id").alias(place), F.col("borough").alias(side))
        groups = groups.join(names, place, "left")

    level = F.when(F.col("trips") >= least, 1)
    for number, keys in enumerate(LEVELS[1:], 2):
        groups = groups.withColumn("level", level)
        together = F.sum(F.when(F.col("level").isNull(), F.col("trips"))).over(Window.partitionBy(*keys))
        level = F.coalesce("level", F.when(together >= least, number))
    groups = groups.withColumn("level", level).where("level IS NOT NULL")

    columns = list(dict.fromkeys(c for keys in LEVELS for c in keys))
    shown = [F.when(F.col("level").isin([n for n, keys in enumerate(LEVELS, 1) if c in keys]), F.col(c)).alias(c)
             for c in columns]
    published = groups.select("level", *shown, "trips", "revenue").groupBy("level", *columns).agg(
        F.sum("trips").alias("total_trips"), mean_of(add_parts("revenue")).alias("avg_revenue"))
    return published.select("level", "pu_location_id", "do_location_id", "pickup_borough", "dropoff_borough",
                            "trip_month", "time_period", "total_trips", "avg_revenue")
