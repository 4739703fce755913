"""Profiling operators: load profiles, distributions, histograms, correlations, rankings.

All of these are aggregations that Spark runs as a partial (map-side)
aggregate followed by a final one, so the shuffle carries one row per group
and partition, never the raw rows.  Exact percentiles over the whole table come
from :mod:`loadpanel.operators.positions`, which spreads the distinct values
over tasks; :func:`approx_quantiles` is quicker and keeps a sketch per group.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadpanel.functions.columns import safe_ratio
from loadpanel.operators.positions import quantiles
from loadpanel.session import save_stage

PERCENTILES = [0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def pct_name(p: float) -> str:
    return f"p{int(round(p * 100))}"


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The right side is a global aggregate, so it holds exactly one row; it is
    broadcast and matched on a constant key, which costs no shuffle of ``df``.
    """
    right = one_row.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(right), "_one").drop("_one")


def mean_by(df: DataFrame, keys: list[str], value: str = "load_kwh_clean") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.avg(value).alias("mean_load_kwh"), F.count(F.lit(1)).alias("rows")
    )


def load_profiles(df: DataFrame, value: str = "load_kwh_clean") -> DataFrame:
    """Mean load by hour, weekday, season, year-month, and hour crossed with weekend, season and year.

    All seven groupings come from one scan with ``GROUPING SETS``; the
    ``grouping`` column names the set each row belongs to.
    """
    base = df.select(
        "hour", "day_of_week", "season", "is_weekend", "year",
        F.date_format("timestamp_hour", "yyyy-MM").alias("year_month"), value,
    )
    sets = {
        "hour": ["hour"],
        "day_of_week": ["day_of_week"],
        "season": ["season"],
        "year_month": ["year_month"],
        "hour_weekend": ["hour", "is_weekend"],
        "hour_season": ["hour", "season"],
        "hour_year": ["hour", "year"],
    }
    cols = ["hour", "day_of_week", "season", "year_month", "is_weekend", "year"]
    agg = base.groupingSets(
        [[F.col(c) for c in s] for s in sets.values()], *[F.col(c) for c in cols]
    ).agg(
        F.avg(value).alias("mean_load_kwh"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets bit (n-1-i) for column i that is NOT part of the set.
    def gid(members: list[str]) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in members)

    name = F.lit(None).cast("string")
    for label, members in sets.items():
        name = F.when(F.col("_gid") == gid(members), F.lit(label)).otherwise(name)
    return agg.select(name.alias("grouping"), *cols, "mean_load_kwh", "rows")


def table_profile(df: DataFrame, key: str = "customer_id", ts: str = "timestamp_hour") -> DataFrame:
    """Nulls per column with the table's row count, distinct keys and time range on every row."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("stations"),
        F.min(ts).alias("first_hour"),
        F.max(ts).alias("last_hour"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(cols))
    return one.selectExpr(
        f"stack({len(cols)}, {pairs}) as (column_name, nulls)",
        "rows", "stations", "first_hour", "last_hour",
    ).select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"), "rows", "stations",
        "first_hour", "last_hour",
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column, one row per column."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    long = save_stage(df.sparkSession, df.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, value)").where("value is not null"), "columns")
    x = F.col("value")
    moments = long.groupBy("column_name").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")
    )
    quartiles = quantiles(long, ["column_name"], x, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return names.join(moments, "column_name", "left").join(quartiles, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25", "median", "q75", "max"
    )


def frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Counts and shares of each value (null included) of each column, as text."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def with_shares(counts: DataFrame, by: str = "column_name") -> DataFrame:
    """Share of each count within its group (the grouped input is small: one row per value)."""
    totals = counts.groupBy(by).agg(F.sum("count").alias("_total"))
    return counts.join(totals, by).select(
        *counts.columns, (F.col("count") / F.col("_total")).alias("share")
    )


def distribution(df: DataFrame, value: str, key: str = "customer_id") -> DataFrame:
    """Exact percentiles, zero share, negative count and the 95th percentile of per-key means."""
    rows = save_stage(df.sparkSession, df.select(key, value), "values")
    x = F.col(value)
    one = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(x == 0).alias("_zeros"), F.count_if(x < 0).alias("negative_count"))
    percentiles = quantiles(rows, [], x, {pct_name(p): p for p in PERCENTILES})
    means = quantiles(rows.groupBy(key).agg(F.avg(value).alias("_mean")), [], F.col("_mean"), {"p95_station_mean": 0.95})
    return with_scalars(with_scalars(one, percentiles), means).select(
        "rows",
        *map(pct_name, PERCENTILES),
        safe_ratio(F.col("_zeros"), F.col("rows")).alias("zero_share"),
        F.when(F.col("rows") > 0, F.col("negative_count")).alias("negative_count"),
        "p95_station_mean",
    )


def approx_quantiles(df: DataFrame, value: str, key: str = "customer_id", accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles overall (null key) and per key, with exact row counts.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1/accuracy``), so memory does not grow with the data.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, [float(p) for p in PERCENTILES], accuracy).alias("_q"),
    ]
    per_key = df.groupBy(key).agg(*aggs)
    overall = df.agg(*aggs).select(F.lit(None).cast(df.schema[key].dataType).alias(key), "rows", "_q")
    both = overall.unionByName(per_key)
    return both.select(
        key, "rows", *[F.col("_q")[i].alias(pct_name(p)) for i, p in enumerate(PERCENTILES)]
    )


def histogram(spark: SparkSession, df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width bins between min and max (last bin closed), empty bins included."""
    bounds = df.agg(
        F.min(value).alias("_min"), F.max(value).alias("_max"), F.count(value).alias("_n")
    ).withColumn("_w", (F.col("_max") - F.col("_min")) / F.lit(float(bins)))
    x = F.col(value)

    def lower(b):
        return F.col("_min") + (b - 1) * F.col("_w")

    # First guess by division, then corrected against the bin edges computed
    # exactly as they are reported, so a value on an edge opens the next bin.
    guess = F.floor((x - F.col("_min")) / F.col("_w")).cast("int") + 1
    fixed = F.when(x < lower(guess), guess - 1).when(x >= lower(guess + 1), guess + 1).otherwise(guess)
    binned = with_scalars(df.select(value).filter(x.isNotNull()), bounds).select(
        F.when(F.col("_w") > 0, F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))).otherwise(1).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = with_scalars(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), bounds)
    j = grid.join(counts, "bin", "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return j.select(
        "bin",
        (F.col("_min") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_min") + F.col("bin") * F.col("_w")).alias("upper"),
        count.alias("count"),
        F.when(F.col("_w") > 0, count / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def segment_ratios(df: DataFrame, value: str = "load_kwh_clean") -> DataFrame:
    """Weekend/weekday and holiday/other mean ratios and the 2021-to-2022 change in percent."""
    x = F.col(value)

    def mean_if(cond: Column) -> Column:
        return F.avg(F.when(cond, x))

    one = df.agg(
        mean_if(F.col("is_weekend")).alias("we"),
        mean_if(~F.col("is_weekend")).alias("wd"),
        mean_if(F.col("is_holiday")).alias("hol"),
        mean_if(~F.col("is_holiday")).alias("nhol"),
        mean_if(F.col("year") == 2022).alias("y2"),
        mean_if(F.col("year") == 2021).alias("y1"),
    )
    return one.select(
        safe_ratio(F.col("we"), F.col("wd")).alias("weekend_ratio"),
        safe_ratio(F.col("hol"), F.col("nhol")).alias("holiday_ratio"),
        safe_ratio(F.col("y2") - F.col("y1"), F.col("y1") / 100.0).alias("yoy_change_pct"),
    )


def heatmap(df: DataFrame, group_col: str = "business_type", value: str = "load_kwh_clean") -> DataFrame:
    """Weekday x hour means, overall ('All') and per group, every cell present (empty = 0)."""
    cells = df.select(
        F.explode(
            F.array(
                F.lit("All"),
                F.col(group_col),
            )
        ).alias("grp"),
        "day_of_week",
        "hour",
        value,
    ).filter(F.col("grp").isNotNull())
    # "All" also appears for rows whose group is null; a group literally named
    # "All" would merge with the overall cell, which the data never has.
    agg = cells.groupBy("grp", "day_of_week", "hour").agg(
        F.avg(value).alias("_m"), F.count(F.lit(1)).alias("_n")
    )
    groups = cells.select("grp").distinct()
    grid = groups.select(
        "grp", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week")
    ).select("grp", "day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    j = grid.join(agg, ["grp", "day_of_week", "hour"], "left")
    return j.select(
        F.col("grp").alias(group_col),
        "day_of_week",
        "hour",
        F.coalesce(F.col("_m"), F.lit(0.0)).alias("mean_load_kwh"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rows"),
    )


def station_profile(df: DataFrame, value: str = "load_kwh_clean") -> DataFrame:
    """Per-station mean, median, sample std, max and hour count."""
    x = F.col(value)
    return df.groupBy("customer_id").agg(
        F.avg(x).alias("mean_load_kwh"),
        F.median(x).alias("median_load_kwh"),
        F.stddev_samp(x).alias("std_load_kwh"),
        F.max(x).alias("max_load_kwh"),
        F.count(F.lit(1)).alias("hours"),
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows per partition reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def peak_and_trough(by_hour: DataFrame) -> DataFrame:
    """Hours with the highest and lowest mean; the earliest hour wins ties. No row when empty."""
    one = by_hour.agg(
        F.max_by(F.struct("hour", "mean_load_kwh"), F.struct(F.col("mean_load_kwh"), -F.col("hour"))).alias("pk"),
        F.min_by(F.struct("hour", "mean_load_kwh"), F.struct(F.col("mean_load_kwh"), F.col("hour"))).alias("tr"),
    )
    return one.filter(F.col("pk").isNotNull()).select(
        F.col("pk.hour").alias("peak_hour"),
        F.col("pk.mean_load_kwh").alias("peak_mean"),
        F.col("tr.hour").alias("trough_hour"),
        F.col("tr.mean_load_kwh").alias("trough_mean"),
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null below 2 rows or at zero variance."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b)))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """All pairwise correlations (column_a before column_b) from one scan.

    Each row is matched with the short table of pairs, which are then aggregated
    as groups.  One aggregate over all pairs side by side would have hundreds of
    columns, more than Spark compiles.
    """
    places = list(itertools.combinations(range(len(cols)), 2))
    rows = [F.struct(F.lit(k).alias("_pair"), F.lit(i).alias("_i"), F.lit(j).alias("_j"), F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"))
            for k, (i, j) in enumerate(places)]
    pairs = df.sparkSession.range(1).select(F.inline(F.array(*rows)))
    values = df.select(F.array(*(F.col(c).cast("double") for c in cols)).alias("_x"))
    matched = values.crossJoin(F.broadcast(pairs.select("_pair", "_i", "_j"))).select(
        "_pair", F.get("_x", F.col("_i")).alias("_a"), F.get("_x", F.col("_j")).alias("_b")
    )
    found = matched.groupBy("_pair").agg(
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("pairs"),
        pearson(F.col("_a"), F.col("_b")).alias("corr"),
    )
    return pairs.join(F.broadcast(found), "_pair", "left").select(
        "column_a", "column_b", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "corr"
    )


def event_response(flagged: DataFrame, hourly: DataFrame) -> DataFrame:
    """Load that each station saved in demand-response hours, against comparable days without an event.

    Comparable hours are those of the same station, hour of day, year and
    month on the same side of weekday and weekend.  An event hour shares these
    keys with its baseline, so one aggregate holds both and nothing is joined
    hour by hour.
    """
    day = F.to_date("timestamp_hour")
    event_days = hourly.where("is_dr_event").select("customer_id", day.alias("_day")).distinct().withColumn("_event_day", F.lit(True))
    measured = flagged.where("not load_flag_outlier and load_kwh_hourly is not null").select(
        "customer_id", "timestamp_hour", "is_dr_event", F.col("load_kwh_clean").alias("_load"), day.alias("_day")
    )
    known = measured.join(event_days, ["customer_id", "_day"], "left")
    keys = {"_hour": F.hour("timestamp_hour"), "_month": F.trunc("_day", "month"), "_weekend": F.weekday("_day") >= 5}
    groups = known.groupBy("customer_id", *(c.alias(k) for k, c in keys.items())).agg(
        F.count_if("is_dr_event").alias("_events"),
        F.sum(F.when(F.col("is_dr_event"), F.col("_load"))).alias("_sum"),
        F.avg(F.when(F.col("_event_day").isNull(), F.col("_load"))).alias("_baseline"),
    ).where("_events > 0")
    matched = F.col("_baseline").isNotNull()
    stations = groups.groupBy("customer_id").agg(
        F.sum("_events").alias("event_hours"),
        F.coalesce(F.sum(F.when(matched, F.col("_events"))), F.lit(0)).cast("bigint").alias("matched_hours"),
        F.sum(F.when(matched, F.col("_sum"))).alias("_load"),
        F.sum(F.when(matched, F.col("_baseline") * F.col("_events"))).alias("_expected"),
    )
    saved = F.col("_expected") - F.col("_load")
    return stations.select(
        "customer_id", "event_hours", "matched_hours",
        F.try_divide("_load", "matched_hours").alias("event_mean_kwh"),
        F.try_divide("_expected", "matched_hours").alias("baseline_mean_kwh"),
        saved.alias("reduction_kwh"),
        F.try_divide(100.0 * saved, F.col("_expected")).alias("reduction_pct"),
    )


def fleet_monthly_peak(loads: DataFrame) -> DataFrame:
    """Each month's hour with the largest load of all stations together (ties: the earliest).

    ``load_factor`` is the month's mean over its peak: near 1, capacity is used
    evenly.  ``dr_at_peak`` tells whether any station was in a demand-response
    event.  Hours without a single load are left out.
    """
    hours = loads.groupBy("timestamp_hour").agg(
        F.round(F.sum("load_kwh_clean"), 6).alias("kwh"),
        F.count("load_kwh_clean").alias("stations"),
        F.coalesce(F.bool_or("is_dr_event"), F.lit(False)).alias("dr"),
    ).where("stations > 0")
    peak = F.min_by(F.struct("timestamp_hour", "kwh", "stations", "dr"), F.struct(-F.col("kwh"), "timestamp_hour"))
    months = hours.groupBy(F.date_format("timestamp_hour", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("kwh").alias("mean_kwh"), peak.alias("peak")
    )
    return months.select(
        "month", "hours", "mean_kwh", F.col("peak.timestamp_hour").alias("peak_hour"), F.col("peak.kwh").alias("peak_kwh"),
        F.col("peak.stations").alias("peak_stations"), (F.col("mean_kwh") / F.nullif("peak.kwh", F.lit(0.0))).alias("load_factor"),
        F.col("peak.dr").alias("dr_at_peak"),
    )


def group_summary(stations: DataFrame, dimensions: list[str], value: str) -> DataFrame:
    """Spread of a per-station ``value`` over all stations and within each value of every dimension.

    Each station counts once.  Stations whose category is null form a group of
    their own.  Quantiles are exact and interpolated linearly.
    """
    groups = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    groups += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]
    rows = stations.select(F.col(value).alias("x"), F.explode(F.array(*groups)).alias("group"))
    # as text, a null category equals itself in joins
    rows = rows.withColumn("key", F.to_json("group"))
    spread = rows.groupBy("key").agg(
        F.first("group").alias("group"), F.count(F.lit(1)).alias("stations"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    quartiles = quantiles(rows, ["key"], F.col("x"), {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return spread.join(quartiles, "key").select("group.*", "stations", "mean", "std", "min", "q25", "median", "q75", "max")
