"""Queries over the raw exports: readings, station dimension, events, hourly table, weather, geocoding.

Every query takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.operators import geo, weather
from loadpanel.plans.stages import LoadStages
from loadpanel.sources import meter_files
from loadpanel.sources.tables import Tables


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station, day line and slot of the latest delivery of each station-day."""
    return LoadStages(spark, data_dir).readings


def station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station attributes, one row per station whose exports agree."""
    return LoadStages(spark, data_dir).metadata


def station_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations left out of the dimension because an export holds conflicting rows."""
    return LoadStages(spark, data_dir).quarantine


def dr_event_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-response annotation per station and event hour."""
    return LoadStages(spark, data_dir).events


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-column station-hour table."""
    return LoadStages(spark, data_dir).hourly


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station reading counts, missing ratio, DR coverage and reading span."""
    return LoadStages(spark, data_dir).summary


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather per city from the latest fetch of each stored response."""
    return LoadStages(spark, data_dir).weather


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather of each station-hour (Seogwipo-Si its own, all others the default city)."""
    return LoadStages(spark, data_dir).weather_joined.select(
        "customer_id", "timestamp_hour", "city", "weather_city", *weather.MEASURES, "is_raining"
    )


def weather_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hour with one column per measure and city."""
    return weather.weather_pivot(LoadStages(spark, data_dir).weather)


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature, wind, humidity and cloud cover per city."""
    return weather.weather_daily(LoadStages(spark, data_dir).weather)


def weather_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly precipitation total per city."""
    return weather.weather_monthly_precipitation(LoadStages(spark, data_dir).weather)


def city_temperature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature of Seogwipo-Si minus Jeju-Si."""
    daily = weather.weather_daily(LoadStages(spark, data_dir).weather)
    return weather.city_temperature_gap(daily)


def city_temperature_at_hour(
    spark: SparkSession, data_dir: str, at: dt.datetime = dt.datetime(2022, 7, 1, 14)
) -> DataFrame:
    """Each city's temperature at one local hour."""
    return weather.city_temperature_at(LoadStages(spark, data_dir).weather, at)


def geocode_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates and geocode status of every station."""
    return LoadStages(spark, data_dir).coordinates


def stations_outside_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded stations outside the island's bounding box."""
    return geo.outside_bbox(LoadStages(spark, data_dir).coordinates)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows: region, Web Mercator coordinates, business type and mean load per located station."""
    st = LoadStages(spark, data_dir)
    means = st.hourly.groupBy("customer_id").agg(F.avg("load_kwh_hourly").alias("mean_load_kwh"))
    return geo.station_map(st.coordinates, st.categories, means)


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What re-sent meter files filled, changed or withdrew in each station-month."""
    return meter_files.delivery_revisions(Tables(spark, data_dir).meter_lines)
