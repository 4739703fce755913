"""Profiling queries over the hourly and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.operators import profiling as prof
from loadpanel.operators.cleaning import calendar_fields
from loadpanel.operators.clustering import CLUSTERS, cluster_profiles, daily_profiles
from loadpanel.plans.stages import LoadStages

DESCRIBED = [
    "load_kwh_hourly", "observed_quarters", "missing_quarters", "dr_performance_kwh_hourly",
    "contract_power_kw", "total_quantity",
]
CORRELATED = [
    "load_kwh_hourly", "temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh",
    "cloud_cover_pct", "hour", "day_of_week", "month", "is_weekend", "is_holiday", "is_raining",
    "contract_power_kw",
]


def mean_clean_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean load per hour of day over the profile slice."""
    sl = LoadStages(spark, data_dir).profile_slice
    return prof.mean_by(sl.withColumn("hour", F.hour("timestamp_hour")), ["hour"])


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean load by hour, weekday, season, year-month and hour crossings."""
    return prof.load_profiles(LoadStages(spark, data_dir).profile_calendar)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls per column, stations and time range of the hourly table."""
    return prof.table_profile(LoadStages(spark, data_dir).hourly)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the hourly table's numeric columns."""
    return prof.describe(LoadStages(spark, data_dir).hourly, DESCRIBED)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of station categories, geocode status and observed quarters."""
    st = LoadStages(spark, data_dir)
    stations = (
        st.categories.join(st.metadata.select("customer_id", "participate_program"), "customer_id", "left")
        .join(st.coordinates.select("customer_id", "geocode_status"), "customer_id", "left")
    )
    station_cols = [
        "public_private", "business_type", "contract_type", "detailed_type", "province", "city",
        "participate_program", "geocode_status",
    ]
    counts = prof.frequencies(stations, station_cols).unionByName(
        prof.frequencies(st.hourly, ["observed_quarters"])
    )
    return prof.with_shares(counts)


def load_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles, zero share, negative count and p95 of station means of observed load."""
    return prof.distribution(LoadStages(spark, data_dir).observed_slice, "load_kwh_hourly")


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of observed load, overall and per station."""
    return prof.approx_quantiles(LoadStages(spark, data_dir).observed_slice, "load_kwh_hourly")


def load_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of observed hourly load."""
    return prof.histogram(spark, LoadStages(spark, data_dir).observed_slice, "load_kwh_hourly", bins)


def weekend_holiday_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend/weekday and holiday/other mean ratios and the year-over-year change."""
    return prof.segment_ratios(LoadStages(spark, data_dir).profile_calendar)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday x hour mean clean load, overall and per business type."""
    st = LoadStages(spark, data_dir)
    rows = st.profile_calendar.join(
        st.categories.select("customer_id", "business_type"), "customer_id", "left"
    )
    return prof.heatmap(rows, "business_type")


def _station_profiles(st: LoadStages) -> DataFrame:
    per = prof.station_profile(st.profile_slice)
    return (
        per.join(st.categories.select("customer_id", "business_type"), "customer_id", "left")
        .join(st.metadata.select("customer_id", "contract_power_kw"), "customer_id", "left")
        .withColumn("low_mean", F.col("mean_load_kwh") < 1)
    )


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station load statistics with attributes and a low-demand flag."""
    return _station_profiles(LoadStages(spark, data_dir)).select(
        "customer_id", "mean_load_kwh", "median_load_kwh", "std_load_kwh", "max_load_kwh", "hours",
        "business_type", "contract_power_kw", "low_mean",
    )


def station_load_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS, seed: int = 42) -> DataFrame:
    """Natural groups of stations by the shape of their daily load, whatever its size."""
    return cluster_profiles(daily_profiles(LoadStages(spark, data_dir).profile_slice), k, seed)


def station_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How mean station load spreads within each business type and each city."""
    st = LoadStages(spark, data_dir)
    categories = st.categories.select("customer_id", "business_type", "city")
    stations = prof.station_profile(st.profile_slice).select("customer_id", "mean_load_kwh").join(categories, "customer_id", "left")
    return prof.group_summary(stations, ["business_type", "city"], "mean_load_kwh")


def fleet_monthly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's peak hour of the whole fleet, to plan grid capacity and demand-response hours."""
    return prof.fleet_monthly_peak(LoadStages(spark, data_dir).filled)


def busiest_quietest_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stations with the highest and the k with the lowest mean clean load."""
    per = prof.station_profile(LoadStages(spark, data_dir).profile_slice)
    cols = ["rank", "customer_id", "mean_load_kwh", "hours"]
    busy = prof.top_k(per, [F.col("mean_load_kwh").desc(), F.col("customer_id")], k).select(
        F.lit("busiest").alias("side"), *cols
    )
    quiet = prof.top_k(per, [F.col("mean_load_kwh").asc(), F.col("customer_id")], k).select(
        F.lit("quietest").alias("side"), *cols
    )
    return busy.unionByName(quiet)


def peak_trough_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of highest and lowest mean clean load."""
    return prof.peak_and_trough(mean_clean_load_by_hour(spark, data_dir))


def largest_outliers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k largest flagged outlier hours with their station statistics."""
    out = LoadStages(spark, data_dir).flagged.filter(F.col("load_flag_outlier"))
    order = [F.col("load_kwh_clean").desc(), F.col("customer_id"), F.col("timestamp_hour")]
    return prof.top_k(out, order, k).select(
        "rank", "customer_id", "timestamp_hour", "load_kwh_clean", "station_mean", "station_std",
        "load_flag_outlier_zscore", "load_flag_outlier_iqr",
    )


def load_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of load, weather, calendar and capacity columns."""
    st = LoadStages(spark, data_dir)
    observed = st.observed_slice.select("customer_id", "timestamp_hour", "load_kwh_hourly", "contract_power_kw")
    rows = calendar_fields(st.with_weather(observed), st.tables.holidays)
    return prof.correlations(rows, CORRELATED)


def capacity_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across stations of contracted power and mean clean load."""
    per = _station_profiles(LoadStages(spark, data_dir)).filter(F.col("contract_power_kw").isNotNull())
    return per.agg(
        F.count(F.lit(1)).alias("stations"),
        prof.pearson(F.col("contract_power_kw"), F.col("mean_load_kwh")).alias("corr"),
    )


def _dr_stations(st: LoadStages) -> DataFrame:
    return st.hourly.filter(F.col("is_dr_event")).select("customer_id").distinct()


def dr_participation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Demand-response hours, share and stations, and the business types with most DR stations."""
    st = LoadStages(spark, data_dir)
    totals = st.hourly.agg(
        F.count_if(F.col("is_dr_event")).alias("dr_hours"),
        (F.count_if(F.col("is_dr_event")) / F.count(F.lit(1))).alias("dr_share"),
        F.countDistinct(F.when(F.col("is_dr_event"), F.col("customer_id"))).alias("dr_stations"),
    )
    types = (
        _dr_stations(st)
        .join(st.categories.select("customer_id", "business_type"), "customer_id", "left")
        .groupBy("business_type")
        .agg(F.count(F.lit(1)).alias("type_dr_stations"))
    )
    ranked = prof.top_k(
        types, [F.col("type_dr_stations").desc(), F.col("business_type").asc_nulls_last()], k
    )
    return prof.with_scalars(ranked, totals).select(
        "rank", "business_type", "type_dr_stations", "dr_hours", "dr_share", "dr_stations"
    )


def dr_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-response hours with a measured load, by hour of day and by year-month."""
    dr = LoadStages(spark, data_dir).hourly.filter(
        F.col("is_dr_event") & F.col("load_kwh_hourly").isNotNull()
    )
    by_hour = dr.groupBy(F.hour("timestamp_hour").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("hour").alias("dimension"), "value", "rows")
    by_month = dr.groupBy(F.date_format("timestamp_hour", "yyyy-MM").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("year_month").alias("dimension"), "value", "rows")
    return by_hour.unionByName(by_month)


def dr_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean load in demand-response hours against normal hours of the same stations."""
    st = LoadStages(spark, data_dir)
    dr = st.hourly.filter(F.col("is_dr_event") & F.col("load_kwh_hourly").isNotNull())
    dr_side = dr.groupBy(F.hour("timestamp_hour").alias("hour")).agg(
        F.avg("load_kwh_hourly").alias("dr_mean"), F.count(F.lit(1)).alias("dr_rows")
    )
    normal = st.profile_slice.join(_dr_stations(st), "customer_id", "left_semi")
    normal_side = normal.groupBy(F.hour("timestamp_hour").alias("hour")).agg(
        F.avg("load_kwh_clean").alias("normal_mean"), F.count(F.lit(1)).alias("normal_rows")
    )
    j = dr_side.join(normal_side, "hour", "full")
    return j.select(
        "hour",
        "dr_mean",
        "normal_mean",
        F.coalesce(F.col("dr_rows"), F.lit(0)).cast("bigint").alias("dr_rows"),
        F.coalesce(F.col("normal_rows"), F.lit(0)).cast("bigint").alias("normal_rows"),
    )


def dr_response_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reduction of each station in its demand-response hours."""
    st = LoadStages(spark, data_dir)
    return prof.event_response(st.flagged, st.hourly)
