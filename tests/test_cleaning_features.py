import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from loadpanel.operators import cleaning, features

H0 = dt.datetime(2022, 1, 1, 0, 0)


def hourly(spark, loads, station=1, dr=None):
    rows = []
    for i, x in enumerate(loads):
        rows.append((station, H0 + dt.timedelta(hours=i), x, False if dr is None else dr[i]))
    return spark.createDataFrame(rows, "customer_id bigint, timestamp_hour timestamp_ntz, "
                                       "load_kwh_hourly double, is_dr_event boolean")


def test_fill_forward_first_three_rows_of_a_gap(spark):
    df = hourly(spark, [None, 1.0, None, None, None, None, None, 2.0])
    got = cleaning.fill_and_clamp(df).orderBy("timestamp_hour").collect()
    assert [r["load_kwh_clean"] for r in got] == [None, 1.0, 1.0, 1.0, 1.0, None, None, 2.0]
    assert [r["imputed_ffill"] for r in got] == [False, False, True, True, True, False, False, False]


def test_fill_then_clamp_negative(spark):
    got = cleaning.fill_and_clamp(hourly(spark, [-2.0, None])).orderBy("timestamp_hour").collect()
    assert [r["load_kwh_clean"] for r in got] == [0.0, 0.0]
    assert [r["load_flag_negative_corrected"] for r in got] == [True, True]
    assert [r["imputed_ffill"] for r in got] == [False, True]


def test_fill_never_crosses_stations(spark):
    a = hourly(spark, [5.0], station=1)
    b = hourly(spark, [None, None], station=2)
    got = cleaning.fill_and_clamp(a.unionByName(b)).filter("customer_id = 2").collect()
    assert all(r["load_kwh_clean"] is None for r in got)


def test_outlier_rules(spark):
    df = hourly(spark, [1.0, 2.0, 3.0, 4.0, 100.0]).withColumn("load_kwh_clean", F.col("load_kwh_hourly")) \
        .withColumn("imputed_ffill", F.lit(False))
    got = cleaning.outlier_flags(df).orderBy("timestamp_hour").collect()
    assert got[0]["station_q25"] == 2.0 and got[0]["station_q75"] == 4.0
    assert got[0]["station_std"] == pytest.approx(43.6177, abs=1e-4)
    assert [r["load_flag_outlier_iqr"] for r in got] == [False] * 4 + [True]
    assert not any(r["load_flag_outlier_zscore"] for r in got)


def test_quality_gate_threshold_is_exclusive(spark):
    start = dt.datetime(2021, 1, 1)
    end = start + dt.timedelta(days=9, hours=12)
    # 10 active days: ratio = (missing/4) / 240; missing 672 gives exactly 0.70.
    s = spark.createDataFrame([(1, 672, start, end), (2, 671, start, end), (3, 0, None, None)],
                              "customer_id bigint, missing_rows bigint, start_timestamp timestamp_ntz, "
                              "end_timestamp timestamp_ntz")
    got = {r["customer_id"]: r for r in cleaning.quality_gate(s).collect()}
    assert got[1]["active_days"] == 10 and got[1]["usable"] is False
    assert got[2]["usable"] is True and got[2]["short_window"] is True
    assert got[3]["active_days"] is None and got[3]["usable"] is False and got[3]["short_window"] is False


def test_calendar_known_date(spark):
    df = hourly(spark, [1.0]).select("customer_id", "timestamp_hour")
    hol = spark.createDataFrame([(dt.date(2022, 1, 1), "New Year"), (dt.date(2022, 1, 1), "Other name")],
                                "holiday_date date, name string")
    r = cleaning.calendar_fields(df, hol).collect()
    assert len(r) == 1
    assert (r[0]["day_of_week"], r[0]["is_weekend"], r[0]["is_holiday"], r[0]["season"]) == (5, True, True, "winter")


def test_lags_count_rows(spark):
    def n_rows(n):
        df = hourly(spark, [float(i) for i in range(n)]).withColumn("target", F.col("load_kwh_hourly"))
        return features.lag_and_rolling(df).filter(F.col("load_lag_168h").isNotNull()).count()

    assert n_rows(168) == 0 and n_rows(169) == 1


def test_rolling_excludes_current_row(spark):
    df = hourly(spark, [1.0, 2.0, 3.0, 4.0]).withColumn("target", F.col("load_kwh_hourly"))
    got = features.lag_and_rolling(df).orderBy("timestamp_hour").collect()
    assert [r["load_roll_std_6h"] for r in got][:2] == [None, None]
    assert [round(r["load_roll_std_6h"], 6) for r in got[2:]] == [0.707107, 1.0]
    assert [r["load_roll_mean_6h"] for r in got] == [None, 1.0, 1.5, 2.0]


@pytest.mark.parametrize("include_current", [False, True])
def test_long_frames_are_joined_from_short_ones(spark, include_current):
    """Every frame against its own rows, with missing values and a long run of equal ones."""
    values = [None if i % 11 == 3 else 1e6 + (i * 37 % 101) / 7 if i < 230 else 0.1 for i in range(420)]
    df = hourly(spark, values).withColumn("target", F.col("load_kwh_hourly"))
    rolled = features.lag_and_rolling(df, include_current=include_current)
    assert "-168, -1)" not in rolled._jdf.queryExecution().optimizedPlan().toString()
    for i, r in enumerate(rolled.orderBy("timestamp_hour").collect()):
        for name, size in features.ROLLING.items():
            end = i + include_current
            frame = [v for v in values[max(end - size, 0) : end] if v is not None]
            assert r[f"load_roll_mean_{name}"] == (pytest.approx(statistics.fmean(frame), rel=1e-12) if frame else None)
            assert r[f"load_roll_std_{name}"] == (pytest.approx(statistics.stdev(frame), rel=1e-9, abs=0) if len(frame) > 1 else None)


def test_lags_do_not_see_the_future(spark):
    base = [float(i % 7) for i in range(40)]
    changed = base[:30] + [99.0] * 10
    a = features.lag_and_rolling(hourly(spark, base).withColumn("target", F.col("load_kwh_hourly")))
    b = features.lag_and_rolling(hourly(spark, changed).withColumn("target", F.col("load_kwh_hourly")))
    cols = features.LAG_COLUMNS + features.ROLL_COLUMNS
    ra = a.orderBy("timestamp_hour").select(*cols).collect()[:31]
    rb = b.orderBy("timestamp_hour").select(*cols).collect()[:31]
    assert ra == rb


def test_cap_at_station_quantile(spark):
    df = hourly(spark, [1.0, 2.0, 3.0, 4.0, 100.0]).withColumn("load_kwh_clean", F.col("load_kwh_hourly"))
    got = features.modelling_rows(df).orderBy("timestamp_hour").collect()
    assert got[0]["cap"] == pytest.approx(98.08)
    assert [r["capped"] for r in got] == [False] * 4 + [True]
    assert got[4]["target"] == pytest.approx(98.08)


def test_derived_ratio(spark):
    df = spark.createDataFrame([(5.0, 0.0, 1.0), (None, 2.0, 1.0), (50.0, 1.0, 1.0)],
                               "load_lag_1h double, load_roll_mean_24h double, load_lag_2h double")
    df = df.withColumn("is_weekend", F.lit(True)).withColumn("hour_sin", F.lit(0.5)).withColumn(
        "temperature_c", F.lit(None).cast("double"))
    got = features.derived_features(df).collect()
    assert [r["load_ratio_24h"] for r in got] == [1.0, 1.0, 10.0]
    assert [r["hour_x_weekend"] for r in got] == [0.5] * 3 and not any(r["is_cold"] for r in got)


def test_category_codes_and_min_max(spark):
    st = spark.createDataFrame([(1, "b", "x", None, 10.0, 1), (2, None, "x", "k", 20.0, 1), (3, "a", "y", "k", None, 1)],
                               "customer_id bigint, city string, public_private string, business_type string, "
                               "contract_power_kw double, total_quantity int")
    codes = {r["customer_id"]: r for r in features.category_codes(st).collect()}
    assert [codes[i]["city_code"] for i in (1, 2, 3)] == [1, -1, 0]
    assert [codes[i]["business_type_code"] for i in (1, 2, 3)] == [-1, 0, 0]
    norms = {r["customer_id"]: r for r in features.min_max(st).collect()}
    assert [norms[i]["contract_power_kw_norm"] for i in (1, 2, 3)] == [0.0, 1.0, None]
    assert [norms[i]["total_quantity_norm"] for i in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_validation_holdout_positions(spark):
    rows = [(s, H0 + dt.timedelta(hours=h)) for s in (3, 1, 2) for h in range(4)]
    df = spark.createDataFrame(rows, "customer_id bigint, timestamp_hour timestamp_ntz")
    got = features.validation_holdout(df).filter("part = 'validation'").orderBy("timestamp_hour").collect()
    # n = 12, cut at position floor(10.8) = 10: the last two rows of station 3.
    assert [(r["customer_id"], r["timestamp_hour"].hour) for r in got] == [(3, 2), (3, 3)]


def test_hash_sample_is_stable(spark):
    df = spark.range(20000).select(F.col("id").alias("customer_id"),
                                   F.lit(H0).cast("timestamp_ntz").alias("timestamp_hour"))
    a = features.hash_sample(df, 0.5, 42).select("customer_id")
    b = features.hash_sample(df.repartition(7), 0.5, 42).select("customer_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    assert abs(n - 10000) <= 4 * (20000 * 0.25) ** 0.5
