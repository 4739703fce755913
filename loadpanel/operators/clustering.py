"""Groups of stations with a similar daily load shape.

The grouping is k-means on the stations' profiles.  Profiles are kept as whole
billionths, so their sums are exact and the result is the same for any
partitioning and order of the rows.  Only the k centres pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadpanel.session import save_stage

CLUSTERS = 4
UNIT = 1_000_000_000
SAME = 1e-8  # profiles this close count as equal
SETTLED = 1e-5  # the search ends once no centre moves further


def daily_profiles(loads: DataFrame, value: str = "load_kwh_clean") -> DataFrame:
    """Each station's mean load at hours 0 to 23 as shares of their sum: ``customer_id, profile``.

    Stations that lack an hour of day, or whose loads are all 0, are left out.
    """
    hour = F.hour("timestamp_hour")
    means = loads.groupBy("customer_id").agg(F.array(*(F.avg(F.when(hour == h, F.col(value))) for h in range(24))).alias("means"))
    total = F.aggregate("means", F.lit(0.0), lambda a, x: a + x)  # null if an hour is missing
    return means.withColumn("total", total).where("total > 0").select(
        "customer_id", F.transform("means", lambda x: x / F.col("total")).alias("profile")
    )


def _squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def _nearest(centres: list[list[float]]) -> Column:
    """The nearest centre of ``point`` as a struct ``squared, cluster``; the first one wins a tie."""
    own = F.transform("point", lambda x: x / UNIT)
    # The centres are data, not code, so Spark compiles the search's jobs only once.
    return F.array_min(F.transform(F.lit(centres), lambda c, i: F.struct(_squared_distance(own, c).alias("squared"), i.alias("cluster"))))


def _first_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Up to ``k`` different profiles, each drawn with odds that grow with its squared distance from those before."""
    centres: list[list[float]] = []
    for step in range(k):
        squared = _nearest(centres)["squared"] if centres else F.lit(1.0)
        # The smallest of many exponential waiting times belongs to a point with odds equal to its rate.
        uniform = (F.pmod(F.xxhash64(F.lit(seed), F.lit(step), "point"), F.lit(1 << 53)) + F.lit(0.5)) / float(1 << 53)
        far = points.withColumn("squared", squared).where(F.col("squared") > SAME**2)
        waiting = -F.log(uniform) / (F.col("stations") * F.col("squared"))
        drawn = far.agg(F.min_by("point", F.struct(waiting, "point"))).first()[0]
        if drawn is None:
            break
        centres.append([x / UNIT for x in drawn])
    return centres


def cluster_profiles(profiles: DataFrame, k: int = CLUSTERS, seed: int = 42) -> DataFrame:
    """Add ``cluster`` (from 1) and ``distance`` from the mean profile of the cluster's members.

    Every cluster has members.  With fewer than ``k`` different profiles each is
    a cluster of its own.  Equal profiles always share a cluster.
    """
    spark = profiles.sparkSession
    rows = save_stage(spark, profiles.withColumn("point", F.transform("profile", lambda x: F.round(x * UNIT).cast("long"))), "profiles")
    points = save_stage(spark, rows.groupBy("point").agg(F.count(F.lit(1)).alias("stations")), "different-profiles")
    centres = _first_centres(points, k, seed)
    if not centres:
        return rows.select("customer_id", "profile", F.lit(1).alias("cluster"), F.lit(0.0).alias("distance"))

    sums = [F.sum(F.col("point")[i] * F.col("stations")) for i in range(len(centres[0]))]
    while True:
        placed = points.withColumn("nearest", _nearest(centres))
        found = placed.groupBy("nearest.cluster").agg(F.sum("stations"), *sums).collect()
        means = {cluster: [s / stations / UNIT for s in total] for cluster, stations, *total in found}
        empty = [i for i in range(len(centres)) if i not in means]
        if empty:
            # it starts again at the profile that fits its own cluster worst
            worst = placed.agg(F.max_by("point", F.struct("nearest.squared", "point"))).first()[0]
            centres[empty[0]] = [x / UNIT for x in worst]
            continue
        moved = max(sum((a - b) ** 2 for a, b in zip(means[i], c)) for i, c in enumerate(centres)) ** 0.5
        if moved <= SETTLED:
            break
        centres = [means[i] for i in range(len(centres))]

    placed = rows.withColumn("_cluster", _nearest(centres)["cluster"])
    own_centre = F.get(F.lit([means[i] for i in range(len(centres))]), F.col("_cluster"))
    return placed.select(
        "customer_id", "profile", (F.col("_cluster") + 1).alias("cluster"),
        F.sqrt(_squared_distance(F.col("profile"), own_centre)).alias("distance"),
    )
