"""Weather operators: expand stored responses, join to station-hours, resample.

Weather is a dimension keyed by ``(city, hour)``: its size is fixed by the
number of cities and the study period, not by the number of stations, so it
is the natural build side of a broadcast join.  The join to the station-hour
fact goes through one derived key (``weather_city``) instead of one join per
city followed by a union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadpanel.functions.columns import epoch_to_local, flag

MEASURES = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind_speed_10m",
    "cloud_cover_pct": "cloud_cover",
}
WEATHER_COLUMNS = ["timestamp_hour", "city"] + list(MEASURES) + ["is_raining"]
DEFAULT_CITY = "Jeju-Si"
OWN_WEATHER_CITY = "Seogwipo-Si"


def weather_hourly(responses: DataFrame, utc_offset_hours: int = 9) -> DataFrame:
    """One row per city and local hour from stored hourly API responses.

    Per city and ``start_epoch`` the latest fetch is kept; element ``k`` of
    each measure array belongs to ``start_epoch + k*step_seconds`` while that
    is before ``end_epoch``.  When two kept responses cover one hour the later
    fetch wins.  ``is_raining`` is precipitation above zero.
    """
    latest = (
        responses.groupBy("city", "start_epoch")
        .agg(F.max_by(F.struct(*responses.columns), F.col("fetched_at")).alias("r"))
        .select("r.*")
    )
    count = F.when(
        F.col("step_seconds") > 0,
        F.ceil((F.col("end_epoch") - F.col("start_epoch")) / F.col("step_seconds")).cast("int"),
    ).otherwise(0)
    positions = latest.select(
        "city",
        "fetched_at",
        "start_epoch",
        "step_seconds",
        *MEASURES.values(),
        F.explode(
            F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("k"),
    )
    rows = positions.select(
        "city",
        "fetched_at",
        epoch_to_local(
            F.col("start_epoch") + F.col("k").cast("long") * F.col("step_seconds"), utc_offset_hours
        ).alias("timestamp_hour"),
        *[F.try_element_at(F.col(src), F.col("k") + 1).alias(name) for name, src in MEASURES.items()],
    )
    newest = (
        rows.groupBy("city", "timestamp_hour")
        .agg(F.max_by(F.struct(*MEASURES), F.col("fetched_at")).alias("m"))
        .select("city", "timestamp_hour", "m.*")
    )
    return newest.withColumn("is_raining", flag(F.col("precipitation_mm") > 0)).select(
        *WEATHER_COLUMNS
    )


def weather_city(city: str = "city"):
    """Seogwipo-Si stations use their own weather; every other station (null too) the default."""
    return F.when(F.col(city) == OWN_WEATHER_CITY, F.lit(OWN_WEATHER_CITY)).otherwise(
        F.lit(DEFAULT_CITY)
    )


def join_weather(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach each station-hour's weather; one output row per input row.

    ``fact`` carries ``customer_id``, ``timestamp_hour`` and the station's
    standardised ``city``.  Missing weather gives null measures and
    ``is_raining`` false.
    """
    # Only the two weather cities can match, which bounds the broadcast side to
    # two cities times the hours of the study period whatever the fleet size.
    w = weather.filter(F.col("city").isin(DEFAULT_CITY, OWN_WEATHER_CITY)).select(
        F.col("city").alias("weather_city"),
        "timestamp_hour",
        *MEASURES,
        F.col("is_raining").alias("_rain"),
    )
    keyed = fact.withColumn("weather_city", weather_city("city"))
    return (
        keyed.join(F.broadcast(w), ["weather_city", "timestamp_hour"], "left")
        .withColumn("is_raining", F.coalesce(F.col("_rain"), F.lit(False)))
        .drop("_rain")
    )


def latest_weather(weather: DataFrame, hours: DataFrame) -> DataFrame:
    """Weather at the ``timestamp_hour`` of each distinct ``city, timestamp_hour`` of ``hours``, or the latest before it.

    Each measure is looked up on its own, so a missing one doesn't hide the
    others.  Both tables are small: two cities by the hours of the period.
    """
    asked = hours.select("city", "timestamp_hour", F.lit(True).alias("_asked")).distinct()
    known = weather.select("city", "timestamp_hour", *MEASURES, F.lit(False).alias("_asked"))
    so_far = Window.partitionBy("city").orderBy("timestamp_hour", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    filled = known.unionByName(asked, allowMissingColumns=True).withColumns({m: F.last(m, ignorenulls=True).over(so_far) for m in MEASURES})
    found = filled.where("_asked").drop("_asked")
    return found.withColumn("is_raining", flag(F.col("precipitation_mm") > 0)).select(*WEATHER_COLUMNS)


def city_key(city: str) -> str:
    """Column-name suffix of a city: lower case with non-alphanumerics as underscores."""
    return "".join(ch if ch.isalnum() else "_" for ch in city.lower())


def weather_pivot(weather: DataFrame, cities: tuple[str, ...] = (DEFAULT_CITY, OWN_WEATHER_CITY)) -> DataFrame:
    """One row per hour with one column per measure and city."""
    pivoted = (
        weather.filter(F.col("city").isin(*cities))
        .groupBy("timestamp_hour")
        .pivot("city", list(cities))
        .agg(*[F.first(m, ignorenulls=True).alias(m) for m in MEASURES])
    )
    hours = weather.select("timestamp_hour").distinct()
    out = hours.join(pivoted, "timestamp_hour", "left")
    cols = [F.col("timestamp_hour")]
    for m in MEASURES:
        for c in cities:
            cols.append(F.col(f"`{c}_{m}`").alias(f"{m}_{city_key(c)}"))
    return out.select(*cols)


def weather_daily(weather: DataFrame) -> DataFrame:
    """Daily means per city of temperature, wind, humidity and cloud cover."""
    return weather.groupBy("city", F.to_date("timestamp_hour").alias("day")).agg(
        F.avg("temperature_c").alias("mean_temperature_c"),
        F.avg("wind_speed_kmh").alias("mean_wind_speed_kmh"),
        F.avg("humidity_pct").alias("mean_humidity_pct"),
        F.avg("cloud_cover_pct").alias("mean_cloud_cover_pct"),
        F.count(F.lit(1)).alias("hours"),
    )


def weather_monthly_precipitation(weather: DataFrame) -> DataFrame:
    """Monthly precipitation total per city, labelled by the month's last day."""
    return weather.groupBy(
        "city", F.last_day(F.to_date("timestamp_hour")).alias("month_end")
    ).agg(F.coalesce(F.sum("precipitation_mm"), F.lit(0.0)).alias("precipitation_mm"))


def city_temperature_gap(daily: DataFrame, a: str = DEFAULT_CITY, b: str = OWN_WEATHER_CITY) -> DataFrame:
    """Daily mean temperature of city ``b`` minus city ``a`` on days both have one."""
    t = daily.filter(F.col("mean_temperature_c").isNotNull())
    left = t.filter(F.col("city") == a).select("day", F.col("mean_temperature_c").alias("a"))
    right = t.filter(F.col("city") == b).select("day", F.col("mean_temperature_c").alias("b"))
    return left.join(right, "day", "inner").select(
        "day",
        F.col("a").alias(f"{city_key(a)}_c"),
        F.col("b").alias(f"{city_key(b)}_c"),
        (F.col("b") - F.col("a")).alias("difference_c"),
    )


def city_temperature_at(weather: DataFrame, at: dt.datetime) -> DataFrame:
    """Each city's temperature at one local hour (null when missing)."""
    at_lit = F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return weather.groupBy("city").agg(
        F.max(F.when(F.col("timestamp_hour") == at_lit, F.col("temperature_c"))).alias("temperature_c")
    )
