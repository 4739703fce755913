"""Feature engineering for hourly load forecasting.

Lags, rolling statistics and the per-station cap all use windows partitioned
by station and ordered by hour.  They are expressed on the same window
specification in one projection, so Spark sorts each station's rows once and
evaluates every lag and frame in a single pass.  Frames count rows, not clock
hours: after null and demand-response hours are removed, "24 rows back" can
be more than a day back.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadpanel.functions.columns import clip, cyclical, decode_cyclical, flag, safe_ratio
from loadpanel.operators.positions import sum_before
from loadpanel.operators.profiling import with_scalars
from loadpanel.operators.weather import MEASURES

LAGS = [1, 2, 3, 24, 168]
ROLLING = {"6h": 6, "12h": 12, "24h": 24, "7d": 168}
LAG_COLUMNS = [f"load_lag_{n}h" for n in LAGS]
ROLL_COLUMNS = [f"load_roll_{stat}_{name}" for name in ROLLING for stat in ("mean", "std")]
CYCLICAL_COLUMNS = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos"]
CODE_COLUMNS = {"city": "city_code", "public_private": "public_private_code", "business_type": "business_type_code"}
NORM_COLUMNS = {"contract_power_kw": "contract_power_kw_norm", "total_quantity": "total_quantity_norm"}

# The 36 model inputs, in a fixed order.
FEATURES = (
    ["is_weekend", "is_holiday", "is_raining", "is_cold"]
    + list(MEASURES)
    + CYCLICAL_COLUMNS
    + LAG_COLUMNS
    + ROLL_COLUMNS
    + ["load_change_1h", "load_ratio_24h", "hour_x_weekend"]
    + list(CODE_COLUMNS.values())
    + list(NORM_COLUMNS.values())
)
FEATURE_TABLE_COLUMNS = ["customer_id", "timestamp_hour", "target", "year"] + FEATURES


def station_window() -> Window:
    return Window.partitionBy("customer_id").orderBy("timestamp_hour")


def kept_rows(filled: DataFrame) -> DataFrame:
    """Non-event hours with a clean load."""
    return filled.filter(F.col("load_kwh_clean").isNotNull() & ~F.col("is_dr_event"))


def modelling_rows(filled: DataFrame, q: float = 0.995) -> DataFrame:
    """Non-event hours with a clean load; the target is the load capped at the station's ``q`` quantile.

    The cap is the exact linearly interpolated quantile over the station's
    kept rows, computed on a whole-station window so no join is needed.
    """
    kept = kept_rows(filled)
    cap = F.percentile(F.col("load_kwh_clean"), F.lit(q)).over(Window.partitionBy("customer_id"))
    return kept.select("*", cap.alias("cap")).select(
        "*",
        F.least(F.col("load_kwh_clean"), F.col("cap")).alias("target"),
        (F.col("load_kwh_clean") > F.col("cap")).alias("capped"),
    )


def lag_and_rolling(df: DataFrame, value: str = "target", include_current: bool = False) -> DataFrame:
    """Lags by 1, 2, 3, 24 and 168 rows and rolling mean/std over the previous 6, 12, 24, 168 rows.

    Only the shortest frame is added up row by row.  A longer one is joined from
    frames of the size before it that lie one behind the other, so its cost
    doesn't grow with its length.

    ``include_current=True`` ends each frame at the current row instead (a
    leaky variant kept for comparison with earlier experiments).
    """
    w = station_window()
    x = F.col(value)
    sizes = list(ROLLING.items())
    name, size = sizes[0]
    frame = w.rowsBetween(1 - size, 0) if include_current else w.rowsBetween(-size, -1)
    n = F.count(x).over(frame).cast("double")
    first = F.struct(n.alias("n"), F.avg(x).over(frame).alias("mean"), (n * F.var_pop(x).over(frame)).alias("squares"))
    out = df.select("*", *(F.lag(x, k).over(w).alias(f"load_lag_{k}h") for k in LAGS), first.alias(f"_{name}"))
    for (short, step), (name, size) in pairwise(sizes):
        out = _join_frames(out, f"_{short}", [k * step for k in range(size // step)], f"_{name}")
    std = lambda f: F.when(f["n"] > 1, F.sqrt(f["squares"] / (f["n"] - 1)))
    frames = [(name, F.col(f"_{name}")) for name in ROLLING]
    stats = [c for name, f in frames for c in (f["mean"].alias(f"load_roll_mean_{name}"), std(f).alias(f"load_roll_std_{name}"))]
    return out.select(*df.columns, *LAG_COLUMNS, *stats)


def _join_frames(df: DataFrame, short: str, back: list[int], name: str) -> DataFrame:
    """Count, mean and summed squared deviations of the frames ``short`` of the rows ``back`` taken together."""
    lagged = {f"_part_{k}": F.lag(short, k).over(station_window()) if k else F.col(short) for k in back}
    total = lambda term: reduce(Column.__add__, (F.coalesce(term(F.col(part)), F.lit(0.0)) for part in lagged))
    mean = F.col("_mean")

    def squares(part: Column) -> Column:
        gap = part["mean"] - mean
        return part["squares"] + F.when(F.abs(gap) > 1e-14 * F.abs(mean), part["n"] * gap * gap).otherwise(0.0)  # equal values deviate by 0

    out = df.withColumns(lagged).withColumn("_n", total(lambda part: part["n"]))
    out = out.withColumn("_mean", total(lambda part: part["n"] * part["mean"]) / F.nullif("_n", F.lit(0.0)))
    joined = F.struct(F.col("_n").alias("n"), mean.alias("mean"), total(squares).alias("squares"))
    return out.withColumn(name, joined).drop("_n", "_mean", *lagged)


def cyclical_features(df: DataFrame) -> DataFrame:
    """Sine and cosine of hour/24, weekday/7 and month/12, plus the decoded hour and weekday."""
    hs, hc = cyclical(F.col("hour"), 24)
    ds, dc = cyclical(F.col("day_of_week"), 7)
    ms, mc = cyclical(F.col("month"), 12)
    out = df.select(
        "*", hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("dow_sin"), dc.alias("dow_cos"),
        ms.alias("month_sin"), mc.alias("month_cos"),
    )
    return out.select(
        "*",
        decode_cyclical(F.col("hour_sin"), F.col("hour_cos"), 24).alias("hour_decoded"),
        decode_cyclical(F.col("dow_sin"), F.col("dow_cos"), 7).alias("dow_decoded"),
    )


def derived_features(df: DataFrame) -> DataFrame:
    """Momentum, lag-to-mean ratio (clipped to [-10, 10]), hour x weekend, cold flag."""
    ratio = F.coalesce(safe_ratio(F.col("load_lag_1h"), F.col("load_roll_mean_24h")), F.lit(1.0))
    return df.select(
        "*",
        (F.col("load_lag_1h") - F.col("load_lag_2h")).alias("load_change_1h"),
        clip(ratio, -10.0, 10.0).alias("load_ratio_24h"),
        F.when(F.col("is_weekend"), F.col("hour_sin")).otherwise(F.lit(0.0)).alias("hour_x_weekend"),
        flag(F.col("temperature_c") < 5).alias("is_cold"),
    )


def category_codes(stations: DataFrame, columns: dict[str, str] = CODE_COLUMNS) -> DataFrame:
    """0-based codes of each column's distinct non-null values in binary order; null is -1.

    The columns are stacked into ``(customer_id, column, value)`` rows so one
    pass finds every distinct value; values are ranked within their column
    (a window over the small table of distinct values) and pivoted back to
    one row per station.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = stations.selectExpr("customer_id", f"stack({len(columns)}, {pairs}) as (_col, _v)")
    values = long.filter(F.col("_v").isNotNull()).select("_col", "_v").distinct()
    ranked = values.withColumn(
        "_code", (F.row_number().over(Window.partitionBy("_col").orderBy("_v")) - 1).cast("int")
    )
    coded = long.join(ranked, ["_col", "_v"], "left").withColumn(
        "_code", F.coalesce(F.col("_code"), F.lit(-1))
    )
    return coded.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("_col") == c, F.col("_code"))).alias(code) for c, code in columns.items()]
    )


def min_max(stations: DataFrame, columns: dict[str, str] = NORM_COLUMNS) -> DataFrame:
    """Scale columns to [0, 1] by their min and max over the given stations; 0 when constant."""
    bounds = stations.agg(
        *[F.min(c).alias(f"_min_{c}") for c in columns],
        *[F.max(c).alias(f"_max_{c}") for c in columns],
    )
    j = with_scalars(stations, bounds)
    cols = []
    for c, name in columns.items():
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        cols.append(
            F.when(F.col(c).isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((F.col(c) - lo) / (hi - lo))
            .alias(name)
        )
    return j.select("customer_id", *cols)


def time_split(df: DataFrame, cutoff: str = "2022-07-01 00:00:00") -> Column:
    return F.when(F.col("timestamp_hour") < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test")


def split_shares(df: DataFrame) -> DataFrame:
    """Rows, stations and share of each split."""
    per = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("stations")
    )
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return with_scalars(per, total).select(
        "split", "rows", "stations", (F.col("rows") / F.col("_all")).alias("share")
    )


def validation_holdout(train: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Mark rows at position >= floor((1 - fraction) * n) in (station, hour) order as validation.

    Positions come from per-station row numbers plus each station's offset
    (the number of rows of all smaller station ids), so no window spans all
    rows or all stations.
    """
    counts = train.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sum_before(counts, [], "customer_id", "customer_id", F.col("_cnt")).select(
        "customer_id", F.col("before").alias("_offset"), F.col("total").alias("_n")
    )
    pos = train.withColumn("_r", F.row_number().over(station_window()) - 1).join(
        offsets, "customer_id"
    )
    cut = F.floor(F.lit(1.0 - fraction) * F.col("_n"))
    return pos.withColumn(
        "part", F.when(F.col("_offset") + F.col("_r") >= cut, "validation").otherwise("fit")
    ).drop("_r", "_offset", "_n")


def hash_sample(df: DataFrame, fraction: float = 0.5, seed: int = 42, keys=("customer_id", "timestamp_hour")) -> DataFrame:
    """Keep each row when a seeded 64-bit hash of its key falls below ``fraction``.

    The decision depends only on the seed and the key, so it is the same
    whatever the partitioning, and reruns give the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(fraction))
