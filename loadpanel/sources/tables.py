"""Scans of the raw input tables and sinks for stage tables and reports.

Raw inputs are Parquet tables, one folder or file per table, named as below.
Readers select columns by name so Catalyst prunes the scan to what a job uses
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw tables of the load-analytics job and the columns each must provide.
RAW_TABLES = {
    "meter_lines": ["path", "delivered_at", "line_no", "text"],
    "participants": [
        "customer_id", "public_private", "business_type", "contract_type", "detailed_type",
        "contract_power_kw", "total_quantity", "charger_7kw", "charger_8kw",
        "other_slow_charger", "charger_50kw", "other_fast_charger",
    ],
    "locations": ["customer_id", "participate_program", "province", "city", "address"],
    "dr_records": ["source_sheet", "customer_id", "event_date", "event_time", "performance_kwh"],
    "weather_responses": [
        "city", "latitude", "longitude", "fetched_at", "start_epoch", "end_epoch", "step_seconds",
        "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "cloud_cover",
    ],
    "gazetteer": ["query", "lat", "lon"],
    "holidays": ["holiday_date", "name"],
    "forecasts": [
        "forecast_id", "customer_id", "model", "issued_at", "target_hour",
        "predicted_kwh", "predicted_level", "level_probs",
    ],
}


def table_path(data_dir: str, name: str) -> str:
    single = os.path.join(data_dir, f"{name}.parquet")
    return single if "://" in data_dir or os.path.exists(single) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table, keeping its documented columns in order."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = RAW_TABLES.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
