import datetime as dt
import math

from pyspark.sql import functions as F

from loadpanel.functions import columns as C
from loadpanel.operators.evaluation import calibration_bin
from loadpanel.operators.ingest import exact_sum


def one_col(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_time_label(spark):
    got = one_col(spark, ["0:15", "`0:30", " 2:45 ", "0:15:00", "24:00", "date", "7:5"], "x string",
                  C.time_label(F.col("x")))
    assert got == ["00:15", "00:30", "02:45", "00:15", "24:00", "date", "07:05"]


def test_label_minutes_rejects_24(spark):
    got = one_col(spark, ["00:15", "23:45", "24:00", "bad"], "x string", C.label_minutes(F.col("x")))
    assert got == [15, 23 * 60 + 45, None, None]


def test_to_number_rejects_junk(spark):
    cells = ["1.25", " 0 ", "", "bad", "-", "#VALUE!", "n/a", "NaN", "?", " ", "-3.5", "1e2", "inf", None]
    got = one_col(spark, cells, "x string", C.to_number(F.col("x")))
    assert got == [1.25, 0.0, None, None, None, None, None, None, None, None, -3.5, 100.0, None, None]


def test_ymd_date_strict(spark):
    got = one_col(spark, ["20210101", "20210631", "20210232", "2021011", " 20220101 "], "x string",
                  C.ymd_date(F.col("x")))
    assert got == [dt.date(2021, 1, 1), None, None, None, dt.date(2022, 1, 1)]


def test_event_hour_24_rolls_over(spark):
    df = spark.createDataFrame([(20210101, 24), (20210101, 0)], "d bigint, h int")
    got = [r[0] for r in df.select(C.event_timestamp("d", "h")).collect()]
    assert got == [dt.datetime(2021, 1, 2, 0, 0), dt.datetime(2021, 1, 1, 0, 0)]


def test_title_case(spark):
    got = one_col(spark, [" jeju-si ", "RENT-A-CAR", "7kw", "seogwipo-si", "o'neil (a)b", None], "x string",
                  C.title_case(F.col("x")))
    assert got == ["Jeju-Si", "Rent-A-Car", "7Kw", "Seogwipo-Si", "O'Neil (A)B", None]


def test_title_case_matches_python(spark):
    words = ["municipal charger", "PRIVATE operator", "general service (type b) ii", "x1y2z", "a-b-c"]
    got = one_col(spark, words, "x string", C.title_case(F.col("x")))
    assert got == [w.strip().title() for w in words]


def test_demand_level_edges(spark):
    got = one_col(spark, [-1.0, 0.0, 0.0999, 0.1, 5.0, 19.99, 20.0, None], "x double", C.demand_level(F.col("x")))
    assert got == [-1, 0, 0, 1, 2, 2, 3, None]


def test_load_bins_right_closed(spark):
    got = one_col(spark, [0.0, 0.5, 1.0, 50.0, 51.0, -2.0], "x double", C.load_bin(F.col("x")))
    assert got == [None, "0-1", "0-1", "30-50", "50+", None]


def test_calibration_bin_edges(spark):
    got = one_col(spark, [0.25, 0.2501, 0.3, 0.30001, 0.35, 1.0, 1.01, 0.95], "x double",
                  calibration_bin(F.col("x")))
    assert got == [None, 1, 1, 2, 2, 15, None, 14]


def test_cyclical_round_trip(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    s, c = C.cyclical(F.col("h"), 24)
    got = df.select("h", C.decode_cyclical(s, c, 24).alias("d")).collect()
    assert all(r["h"] == r["d"] for r in got)


def test_region_and_mercator(spark):
    df = spark.createDataFrame([(33.8, 126.5), (33.5, 127.0), (33.5, 126.5)], "lat double, lon double")
    x, y = C.web_mercator(F.col("lat"), F.col("lon"))
    rows = df.select(C.region("lat", "lon").alias("r"), x.alias("x"), y.alias("y")).collect()
    assert [r["r"] for r in rows] == ["Chuja Island", "Udo Island", "Jeju (main)"]
    assert abs(rows[2]["x"] - 6378137.0 * math.radians(126.5)) < 1e-6
    assert abs(rows[2]["y"] - 6378137.0 * math.log(math.tan(math.pi / 4 + math.radians(33.5) / 2))) < 1e-6


def test_any_outer_white_space_is_trimmed(spark):
    row = spark.createDataFrame([("\t1.5\r\n", "\tSEOGWIPO-si \n")], "n string, c string").select(C.to_number("n"), C.title_case("c")).first()
    assert tuple(row) == (1.5, "Seogwipo-Si")


def test_sums_hold_values_beyond_ten_decimals(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 1.0), ("c", 1e-12), ("d", None)]
    sums = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_sum(F.col("x"))).collect()
    assert dict(map(tuple, sums)) == {"a": 0.3, "b": 1e30, "c": 1e-12, "d": None}
