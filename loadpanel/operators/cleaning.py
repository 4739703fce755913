"""Cleaning operators: quality gate, period trim, partial-hour scaling, gap fill,
negative clamp, outlier flags, calendar fields and category standardisation.

Per-station windows partition by ``customer_id`` and order by hour.  A
station's hourly series is bounded by the study period (at most 24 x 366 x
years rows), not by how many files or deliveries it sent, so even the
hottest station forms a window partition of bounded size; the re-sent
deliveries that make a station hot were already collapsed while reading.
The outlier statistics reuse that same partitioning (whole-partition frames),
so flagging costs no extra shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadpanel.functions.columns import day_of_week, flag, season, title_case

CATEGORY_COLUMNS = [
    "public_private", "business_type", "contract_type", "detailed_type", "province", "city",
]


def station_window():
    return Window.partitionBy("customer_id").orderBy("timestamp_hour")


def quality_gate(summary: DataFrame, threshold: float = 0.70, short_days: int = 180) -> DataFrame:
    """Usable stations by in-period missing ratio; short observation windows are reported.

    ``active_days`` counts whole elapsed days between the first and last
    reading plus one; the ratio is ``(missing_rows / 4) / (active_days * 24)``
    clipped to [0, 1].  A station is usable when the ratio is below
    ``threshold``.
    """
    active = (
        F.timestamp_diff("DAY", F.col("start_timestamp"), F.col("end_timestamp")) + F.lit(1)
    ).cast("bigint")
    raw = (F.col("missing_rows") / F.lit(4.0)) / (F.col("active_days") * F.lit(24.0))
    ratio = F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))
    return (
        summary.select("customer_id", "missing_rows", "start_timestamp", active.alias("active_days"))
        .withColumn("in_period_missing_ratio", F.when(F.col("active_days").isNotNull(), ratio))
        .select(
            "customer_id",
            "active_days",
            "in_period_missing_ratio",
            flag(F.col("in_period_missing_ratio") < threshold).alias("usable"),
            flag(F.col("active_days") < short_days).alias("short_window"),
        )
    )


def trim_active_period(
    hourly: DataFrame,
    gate: DataFrame,
    summary: DataFrame,
    exclude: tuple[int, ...] = (),
    broadcast_bounds: bool = False,
) -> DataFrame:
    """Keep rows of usable, not excluded stations inside each station's active period.

    The hour start itself is compared with the first and last reading time.
    Adds ``in_period`` before filtering so a caller can count what was cut
    (see :func:`period_report`).  ``broadcast_bounds`` is for callers that
    know the per-station bounds table is small (one row per station).
    """
    bounds = (
        gate.filter(F.col("usable"))
        .join(summary.select("customer_id", "start_timestamp", "end_timestamp"), "customer_id")
        .select("customer_id", "start_timestamp", "end_timestamp")
    )
    if exclude:
        bounds = bounds.filter(~F.col("customer_id").isin(*exclude))
    joined = hourly.join(F.broadcast(bounds) if broadcast_bounds else bounds, "customer_id", "inner")
    return joined.withColumn(
        "in_period",
        flag(
            (F.col("timestamp_hour") >= F.col("start_timestamp"))
            & (F.col("timestamp_hour") <= F.col("end_timestamp"))
        ),
    )


def keep_in_period(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("in_period")).drop("in_period", "start_timestamp", "end_timestamp")


def period_report(flagged: DataFrame) -> DataFrame:
    """Rows inside and outside the active period of the usable stations."""
    return flagged.agg(
        F.count_if(F.col("in_period")).alias("rows_in_period"),
        F.count_if(~F.col("in_period")).alias("rows_outside_period"),
    )


def scale_partial(df: DataFrame, slots: int = 4) -> DataFrame:
    """Scale hours with 1..slots-1 observed quarters to a full hour, in a side column."""
    partial = F.col("observed_quarters").between(1, slots - 1)
    return df.select(
        "*",
        F.when(partial, F.col("load_kwh_hourly") * F.lit(float(slots)) / F.col("observed_quarters"))
        .otherwise(F.col("load_kwh_hourly"))
        .alias("load_kwh_hourly_scaled"),
        flag(partial).alias("partial_hour"),
        flag(partial).alias("partial_hour_scaled"),
    )


def fill_and_clamp(df: DataFrame, limit: int = 3) -> DataFrame:
    """Carry the last load into at most ``limit`` following null rows, then clamp negatives to 0.

    Positions count rows of the same station in hour order.  ``imputed_ffill``
    marks filled rows; ``load_flag_negative_corrected`` marks rows whose
    (possibly filled) load was negative.
    """
    w = station_window().rowsBetween(-limit, -1)
    prev = F.last(F.col("load_kwh_hourly"), ignorenulls=True).over(w)
    filled = F.when(F.col("load_kwh_hourly").isNull(), prev).otherwise(F.col("load_kwh_hourly"))
    out = df.select(
        "*",
        filled.alias("_filled"),
        flag(F.col("load_kwh_hourly").isNull() & prev.isNotNull()).alias("imputed_ffill"),
    )
    return out.select(
        *[c for c in out.columns if c != "_filled"],
        F.when(F.col("_filled") < 0, F.lit(0.0)).otherwise(F.col("_filled")).alias("load_kwh_clean"),
        flag(F.col("_filled") < 0).alias("load_flag_negative_corrected"),
    )


def gap_report(filled: DataFrame) -> DataFrame:
    """Runs of missing hours of each station, and how much of them :func:`fill_and_clamp` filled.

    Rows after the same number of measured ones belong to one run, so a first
    aggregate gives one row for each run, and a second the stations.
    """
    missing = F.col("load_kwh_hourly").isNull()
    measured = F.count_if(~missing).over(station_window().rowsBetween(Window.unboundedPreceding, 0))
    runs = filled.withColumn("_measured", measured).groupBy("customer_id", "_measured").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(missing).alias("_length"),
        F.count_if(missing & F.col("imputed_ffill")).alias("_filled"),
        F.min("timestamp_hour").alias("_from"),
        F.max("timestamp_hour").alias("_to"),
    )
    stations = runs.groupBy("customer_id").agg(
        F.sum("_rows").alias("hours"),
        F.sum("_length").alias("missing_hours"),
        F.count_if(F.col("_length") > 0).alias("gap_runs"),
        F.max("_length").alias("longest_run"),
        F.count_if(F.col("_length") > 3).alias("runs_over_3"),
        F.sum("_filled").alias("filled_hours"),
        (F.timestamp_diff("HOUR", F.min("_from"), F.max("_to")) + 1).alias("_clock_hours"),
    )
    return stations.select(
        "customer_id", "hours", "missing_hours", "gap_runs", "longest_run", "runs_over_3", "filled_hours",
        F.when(F.col("missing_hours") > 0, F.col("filled_hours") / F.col("missing_hours")).alias("filled_share"),
        (F.col("_clock_hours") - F.col("hours")).alias("absent_hours"),
    )


def outlier_flags(df: DataFrame, z: float = 4.0, k: float = 1.5) -> DataFrame:
    """Station statistics over the baseline slice and the two outlier rules.

    Statistics use rows with a clean load that are neither demand-response
    nor imputed: mean, sample std and the linearly interpolated quartiles.
    ``zscore`` is two-sided (``|x - mean| > z*std``), ``iqr`` upper only
    (``x > q75 + k*IQR``).  Null loads or statistics give false.
    """
    w = Window.partitionBy("customer_id")
    x = F.col("load_kwh_clean")
    stat_x = F.when(~F.col("is_dr_event") & ~F.col("imputed_ffill"), x)
    with_stats = df.select(
        "*",
        F.avg(stat_x).over(w).alias("station_mean"),
        F.stddev_samp(stat_x).over(w).alias("station_std"),
        F.percentile(stat_x, F.lit(0.25)).over(w).alias("station_q25"),
        F.percentile(stat_x, F.lit(0.75)).over(w).alias("station_q75"),
    )
    zscore = flag(F.abs(x - F.col("station_mean")) > F.lit(z) * F.col("station_std"))
    iqr = flag(
        x > F.col("station_q75") + F.lit(k) * (F.col("station_q75") - F.col("station_q25"))
    )
    return with_stats.select(
        "*",
        zscore.alias("load_flag_outlier_zscore"),
        iqr.alias("load_flag_outlier_iqr"),
        (zscore | iqr).alias("load_flag_outlier"),
    )


def calendar_fields(df: DataFrame, holidays: DataFrame, ts: str = "timestamp_hour") -> DataFrame:
    """Hour, weekday (Monday 0), weekend, month, year, season and holiday flag.

    The holiday calendar is de-duplicated by date and left-joined on the
    row's date; it holds one row per holiday date, a fixed handful per year.
    """
    days = holidays.select(F.col("holiday_date").alias("_day")).distinct().withColumn(
        "_hol", F.lit(True)
    )
    t = F.col(ts)
    base = df.select(
        "*",
        F.hour(t).alias("hour"),
        day_of_week(t).alias("day_of_week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        F.to_date(t).alias("_day"),
    )
    return (
        base.join(F.broadcast(days), "_day", "left")
        .withColumn("is_weekend", F.col("day_of_week") >= 5)
        .withColumn("season", season(F.col("month")))
        .withColumn("is_holiday", F.coalesce(F.col("_hol"), F.lit(False)))
        .drop("_day", "_hol")
    )


def standardise_categories(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Title-case the station category columns word-part by word-part."""
    return df.withColumns({c: title_case(F.col(c)) for c in columns})
