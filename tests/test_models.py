import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from loadpanel.operators.features import FEATURES
from loadpanel.operators.weather import latest_weather
from loadpanel.plans.stages import LoadStages

FEATS = ["a", "b", "c"]


def planted(spark, n=600, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * np.array([1.0, 5.0, 0.2])
    y = 2.0 + 1.5 * x[:, 0] - 0.4 * x[:, 1] + 8.0 * x[:, 2] + rng.normal(scale=0.5, size=n)
    t0 = dt.datetime(2022, 1, 1)
    rows = [(int(i % 5), t0 + dt.timedelta(hours=int(i)), float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id bigint, timestamp_hour timestamp_ntz, target double, "
                                     "a double, b double, c double")
    return df, x, y


def stations_of(df):
    return df.select("customer_id").distinct().withColumn("city_code", F.lit(1))


def test_next_rows_equal_the_feature_table_on_a_past_hour(spark, sf0001):
    """Forecast inputs at some hour, built from the rows before it, are those that the feature table has there."""
    full, past = LoadStages(spark, sf0001), LoadStages(spark, sf0001)
    hour = "timestamp_ntz '2022-03-10 17:00'"
    past.__dict__.update(modelling=full.modelling.where(f"timestamp_hour < {hour}"), trimmed=full.trimmed.where(f"timestamp_hour < {hour}"))
    stations = full.codes.join(full.norms, "customer_id")
    found = {r.customer_id: r.asDict() for r in past.next_rows(stations).collect()}
    expected = {r.customer_id: r.asDict() for r in full.feature_table.where(f"timestamp_hour = {hour}").select("customer_id", *FEATURES).collect()}
    both = set(found) & set(expected)
    assert both
    for i in both:
        for name in FEATURES:
            assert found[i][name] == pytest.approx(expected[i][name], rel=1e-9, abs=1e-9), name


def test_latest_weather_looks_back_for_each_measure(spark):
    at = lambda h: dt.datetime(2022, 1, 1, h)
    kinds = "timestamp_hour timestamp_ntz, city string, temperature_c double, humidity_pct double, precipitation_mm double, wind_speed_kmh double, cloud_cover_pct double, is_raining boolean"
    weather = spark.createDataFrame([(at(1), "A", 1.0, 2.0, 3.0, 4.0, 5.0, True), (at(2), "A", 9.0, None, 0.0, 4.0, 5.0, False), (at(2), "B", 7.0, 7.0, 7.0, 7.0, 7.0, True)], kinds)
    hours = spark.createDataFrame([("A", at(1)), ("A", at(5)), ("A", at(5)), ("B", at(1))], "city string, timestamp_hour timestamp_ntz")
    found = {(r.city, r.timestamp_hour.hour): tuple(r)[2:] for r in latest_weather(weather, hours).collect()}
    assert found == {("A", 1): (1.0, 2.0, 3.0, 4.0, 5.0, True), ("A", 5): (9.0, 2.0, 0.0, 4.0, 5.0, False), ("B", 1): (None,) * 5 + (False,)}
