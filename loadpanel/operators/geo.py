"""Geocoding by lookup table, bounding-box audit and the station map table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadpanel.functions.columns import region, web_mercator

# Inclusive bounding box of the island (degrees).
ISLAND_LAT = (33.1, 33.7)
ISLAND_LON = (126.1, 126.95)
COUNTRY_SUFFIX = "South Korea"


def _norm(c):
    return F.lower(F.trim(c))


def gazetteer_index(gazetteer: DataFrame) -> DataFrame:
    """One entry per normalised query text; the smallest query (binary order) wins."""
    return gazetteer.groupBy(_norm(F.col("query")).alias("key")).agg(
        F.min_by(F.struct("lat", "lon"), F.col("query")).alias("pt")
    ).select("key", F.col("pt.lat").alias("lat"), F.col("pt.lon").alias("lon"))


def geocode(stations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates by address (``ok``), else by ``city, province, South Korea`` (``fallback_city``), else ``failed``.

    Texts match when equal after trimming and lower-casing.  Two left joins
    on the de-duplicated gazetteer keep exactly one row per station.
    """
    index = gazetteer_index(gazetteer)
    by_addr = index.select(
        F.col("key").alias("_addr_key"), F.col("lat").alias("_a_lat"), F.col("lon").alias("_a_lon")
    )
    by_city = index.select(
        F.col("key").alias("_city_key"), F.col("lat").alias("_c_lat"), F.col("lon").alias("_c_lon")
    )
    fallback_text = F.when(
        F.col("city").isNotNull() & F.col("province").isNotNull(),
        F.concat_ws(", ", F.col("city"), F.col("province"), F.lit(COUNTRY_SUFFIX)),
    )
    s = stations.select("customer_id", "address", "city", "province").select(
        "*",
        _norm(F.col("address")).alias("_addr_key"),
        _norm(fallback_text).alias("_city_key"),
    )
    j = s.join(by_addr, "_addr_key", "left").join(by_city, "_city_key", "left")
    ok = F.col("_a_lat").isNotNull()
    fb = F.col("_c_lat").isNotNull()
    return j.select(
        "customer_id",
        "address",
        "city",
        "province",
        F.when(ok, F.col("_a_lat")).when(fb, F.col("_c_lat")).alias("lat"),
        F.when(ok, F.col("_a_lon")).when(fb, F.col("_c_lon")).alias("lon"),
        F.when(ok, "ok").when(fb, "fallback_city").otherwise("failed").alias("geocode_status"),
    )


def outside_bbox(coords: DataFrame, lat=ISLAND_LAT, lon=ISLAND_LON) -> DataFrame:
    """Located stations whose point lies outside the inclusive box."""
    located = coords.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    inside = F.col("lat").between(lat[0], lat[1]) & F.col("lon").between(lon[0], lon[1])
    return located.filter(~inside).select("customer_id", "lat", "lon", "geocode_status", "address")


def station_map(coords: DataFrame, categories: DataFrame, station_means: DataFrame) -> DataFrame:
    """One map row per located station: region, Web Mercator x/y, business type and mean load."""
    located = coords.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    x, y = web_mercator(F.col("lat"), F.col("lon"))
    return (
        located.join(categories.select("customer_id", "business_type"), "customer_id", "left")
        .join(station_means, "customer_id", "left")
        .select(
            "customer_id",
            "lat",
            "lon",
            region(F.col("lat"), F.col("lon")).alias("region"),
            x.alias("x_m"),
            y.alias("y_m"),
            "business_type",
            "mean_load_kwh",
        )
    )
