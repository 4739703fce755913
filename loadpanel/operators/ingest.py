"""Ingest operators: station dimension, demand-response annotations, hourly rollup.

The hourly fact is built "aggregate first, join later": quarter-hour readings
are rolled up to station-hours (a partial + final hash aggregate, so hot
stations are combined map-side), and only the much smaller hourly rows are
joined to demand-response hours and station attributes.  The station
dimension is joined without a hint; adaptive execution broadcasts it when its
measured size is under the broadcast threshold and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadpanel.functions.columns import event_timestamp, floor_hour, to_number, ymd_date

PARTICIPANT_TEXT = ["public_private", "business_type", "contract_type", "detailed_type"]
PARTICIPANT_COUNTS = [
    "total_quantity", "charger_7kw", "charger_8kw", "other_slow_charger",
    "charger_50kw", "other_fast_charger",
]
LOCATION_COLUMNS = ["participate_program", "province", "city", "address"]
ATTRIBUTE_COLUMNS = (
    PARTICIPANT_TEXT + ["contract_power_kw"] + PARTICIPANT_COUNTS + LOCATION_COLUMNS
)
HOURLY_COLUMNS = [
    "customer_id", "timestamp_hour", "load_kwh_hourly", "observed_quarters",
    "missing_quarters", "is_dr_event", "dr_performance_kwh_hourly",
] + ATTRIBUTE_COLUMNS


def conflicting_ids(df: DataFrame, table_name: str) -> DataFrame:
    """Ids with two or more different rows (exact repeats count once)."""
    return (
        df.distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
        .select("customer_id", F.lit(table_name).alias("table_name"), "versions")
    )


def station_quarantine(participants: DataFrame, locations: DataFrame) -> DataFrame:
    """Stations whose participant or location export holds conflicting rows."""
    return conflicting_ids(participants, "participants").unionByName(
        conflicting_ids(locations, "locations")
    )


def station_metadata(participants: DataFrame, locations: DataFrame) -> DataFrame:
    """One typed attribute row per station, leaving out stations whose exports conflict.

    Repeated identical rows count once.  Every other participant is
    left-joined to its location row; ``contract_power_kw`` is parsed from text.
    """
    bad = station_quarantine(participants, locations).select("customer_id").distinct()
    parts = participants.distinct().join(bad, "customer_id", "left_anti")
    locs = locations.distinct().join(bad, "customer_id", "left_anti")
    joined = parts.join(locs, "customer_id", "left")
    return joined.select(
        "customer_id",
        *PARTICIPANT_TEXT,
        to_number(F.col("contract_power_kw")).alias("contract_power_kw"),
        *[F.col(c).cast("int").alias(c) for c in PARTICIPANT_COUNTS],
        *LOCATION_COLUMNS,
    )


def dr_event_hours(dr_records: DataFrame) -> DataFrame:
    """One annotation per station and event hour, summed over all sheets.

    Records without station, date or hour, or with an impossible date, are
    dropped.  Performance sums the non-null values (0.0 when all are null);
    the record count includes nulls and repeated records.
    """
    placed = dr_records.filter(
        F.col("customer_id").isNotNull()
        & F.col("event_date").isNotNull()
        & F.col("event_time").isNotNull()
        & ymd_date(F.col("event_date")).isNotNull()
    ).select(
        "customer_id",
        event_timestamp(F.col("event_date"), F.col("event_time")).alias("event_hour"),
        "performance_kwh",
    )
    return placed.groupBy("customer_id", "event_hour").agg(
        F.coalesce(F.sum("performance_kwh"), F.lit(0.0)).alias("dr_performance_kwh_hourly"),
        F.count(F.lit(1)).alias("dr_record_count"),
        F.lit(True).alias("is_dr_event"),
    )


def exact_sum(x):
    """Sum of metered decimals, computed exactly and returned as a double.

    Quarter-hour cells are short decimals; adding them as doubles makes the
    last bits depend on the order Spark happens to combine partial sums, which
    can move an hourly load across a class edge such as 0.1 or 5 kWh.  Summing
    as decimals is exact and order-independent.  Values that ten decimals can't
    hold, such as 1e30 or 1e-12, are added as doubles.
    """
    exact = x.try_cast("decimal(28,10)")
    fits = F.coalesce(exact.cast("double") == x, F.lit(False))
    total = F.coalesce(F.sum(F.when(fits, exact)).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(F.when(~fits, x)), F.lit(0.0))
    return F.when(F.count(x) > 0, total)


def reading_hours(readings: DataFrame) -> DataFrame:
    """Readings rolled up per station and hour (the hour is null for readings without a time).

    Carries everything the hourly table and the station summary need, so the
    quarter-hour rows are aggregated once.
    """
    return readings.groupBy(
        "customer_id", floor_hour(F.col("ts")).alias("timestamp_hour")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("load_kwh").alias("observed"),
        exact_sum(F.col("load_kwh")).alias("load_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def annotate_events(hours: DataFrame, events: DataFrame) -> DataFrame:
    """Left-join demand-response hours onto station-hours (no match: not an event)."""
    ev = events.select(
        "customer_id",
        F.col("event_hour").alias("timestamp_hour"),
        F.col("dr_performance_kwh_hourly"),
        F.col("is_dr_event").alias("_ev"),
    )
    return hours.join(ev, ["customer_id", "timestamp_hour"], "left").withColumn(
        "is_dr_event", F.coalesce(F.col("_ev"), F.lit(False))
    ).drop("_ev")


def hourly_load(hours: DataFrame, events: DataFrame, metadata: DataFrame) -> DataFrame:
    """The 22-column hourly table: load, quarters, demand response and attributes."""
    timed = hours.filter(F.col("timestamp_hour").isNotNull()).select(
        "customer_id",
        "timestamp_hour",
        F.col("load_sum").alias("load_kwh_hourly"),
        F.col("observed").cast("int").alias("observed_quarters"),
        F.greatest(F.lit(4) - F.col("observed").cast("int"), F.lit(0)).alias("missing_quarters"),
    )
    annotated = annotate_events(timed, events)
    return annotated.join(metadata, "customer_id", "inner").select(*HOURLY_COLUMNS)


def station_summary(hours: DataFrame, events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per-station reading counts, missing ratio, DR coverage and first/last reading time."""
    ev = events.select(
        "customer_id", F.col("event_hour").alias("timestamp_hour"), F.lit(True).alias("_dr")
    )
    known = hours.join(metadata.select("customer_id"), "customer_id", "left_semi")
    flagged = known.join(ev, ["customer_id", "timestamp_hour"], "left")
    is_dr = F.coalesce(F.col("_dr"), F.lit(False))
    summary = flagged.groupBy("customer_id").agg(
        F.sum("readings").alias("rows_total"),
        F.sum("observed").alias("non_null_rows"),
        F.sum(F.when(is_dr, F.col("readings")).otherwise(0)).alias("dr_event_quarter_rows"),
        F.count_if(is_dr).alias("dr_event_hour_count"),
        F.min("first_ts").alias("start_timestamp"),
        F.max("last_ts").alias("end_timestamp"),
    )
    return summary.select(
        "customer_id",
        F.col("rows_total").cast("bigint").alias("rows_total"),
        F.col("non_null_rows").cast("bigint").alias("non_null_rows"),
        (F.col("rows_total") - F.col("non_null_rows")).cast("bigint").alias("missing_rows"),
        ((F.col("rows_total") - F.col("non_null_rows")) / F.col("rows_total")).alias("missing_ratio"),
        F.col("dr_event_quarter_rows").cast("bigint").alias("dr_event_quarter_rows"),
        F.col("dr_event_hour_count").cast("bigint").alias("dr_event_hour_count"),
        "start_timestamp",
        "end_timestamp",
    )
