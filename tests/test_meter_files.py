import datetime as dt

from pyspark.sql import functions as F

from loadpanel.operators import ingest
from loadpanel.sources.meter_files import meter_hours, meter_readings

T1 = dt.datetime(2021, 2, 3, 8, 0)
T2 = dt.datetime(2021, 2, 10, 8, 0)

# Made-up meter files for the test: an id line, a header with messy labels,
# day lines with junk cells, a truncated line, a repeated day and a blank line.
FILE_A = [
    "1001",
    "date,0:00,0:15,`0:30,0:45 ,1:00:00,1:15,1:30,1:45",
    "20210101,1.0,2.0,,bad,,,,",
    "20210102,1,1,1,1,NaN,#VALUE!",
    "20210631,5,5,5,5,5,5,5,5",
    "20210102,2,2,2,2,2,2,2,2",
    "   ",
]
# A later delivery of the same station re-sends 2021-01-01 with a filled cell.
FILE_B = [
    "1001",
    "Day,0:15,0:30,0:45,1:00,1:15,1:30,1:45,24:00",
    "20210101,1.0,2.0,3.0,4.0,,,,9",
]


def lines_df(spark):
    rows = []
    for i, t in enumerate(FILE_A, start=1):
        rows.append(("inbox/2021-02-03/b1/1001.csv", T1, i, t))
    for i, t in enumerate(FILE_B, start=1):
        rows.append(("inbox/2021-02-10/b2/1001.csv", T2, i, t))
    return spark.createDataFrame(rows, "path string, delivered_at timestamp_ntz, line_no int, text string")


def test_latest_delivery_and_own_header(spark):
    r = meter_readings(lines_df(spark))
    by = {(x["reading_date"], x["slot"]): x for x in r.collect()}
    # 2021-01-01 comes from the later file, labelled by slot end.
    assert by[("20210101", 1)]["path"].endswith("b2/1001.csv")
    assert by[("20210101", 1)]["ts"] == dt.datetime(2021, 1, 1, 0, 15)
    assert by[("20210101", 8)]["time_label"] == "24:00" and by[("20210101", 8)]["ts"] is None
    # 2021-01-02 appears twice in file A: the last line wins.
    assert by[("20210102", 1)]["load_kwh"] == 2.0
    # Invalid date keeps its rows with a null time.
    assert by[("20210631", 1)]["ts"] is None and by[("20210631", 1)]["load_kwh"] == 5.0
    # One row per header label even for short lines; labels are normalised.
    assert sum(1 for k in by if k[0] == "20210102") == 8
    assert by[("20210102", 3)]["time_label"] == "00:30"
    assert by[("20210102", 5)]["time_label"] == "01:00"


def test_hourly_rollup(spark):
    readings = meter_readings(lines_df(spark))
    hours = ingest.reading_hours(readings)
    events = spark.createDataFrame([], "customer_id bigint, event_hour timestamp_ntz, "
                                       "dr_performance_kwh_hourly double, dr_record_count bigint, is_dr_event boolean")
    meta = spark.createDataFrame([(1001,)], "customer_id bigint")
    for c in ingest.ATTRIBUTE_COLUMNS:
        meta = meta.withColumn(c, F.lit(None).cast("string"))
    hourly = {(r["timestamp_hour"]): r for r in ingest.hourly_load(hours, events, meta).collect()}
    h0 = hourly[dt.datetime(2021, 1, 1, 0, 0)]
    assert h0["load_kwh_hourly"] == 6.0 and h0["observed_quarters"] == 3 and h0["missing_quarters"] == 1
    h1 = hourly[dt.datetime(2021, 1, 1, 1, 0)]
    assert h1["load_kwh_hourly"] == 4.0 and h1["observed_quarters"] == 1


def test_dr_event_hours(spark):
    rec = spark.createDataFrame(
        [("s1", 1, 20210101, 24, None), ("s2", 1, 20210101, 24, None), ("s1", 1, 20210132, 3, 1.0),
         ("s1", None, None, None, None), ("s1", 2, 20210105, 3, 1.5), ("s3", 2, 20210105, 3, -0.5)],
        "source_sheet string, customer_id bigint, event_date bigint, event_time int, performance_kwh double",
    )
    got = {(r["customer_id"], r["event_hour"]): r for r in ingest.dr_event_hours(rec).collect()}
    assert len(got) == 2
    a = got[(1, dt.datetime(2021, 1, 2, 0, 0))]
    assert a["dr_performance_kwh_hourly"] == 0.0 and a["dr_record_count"] == 2 and a["is_dr_event"]
    assert got[(2, dt.datetime(2021, 1, 5, 3, 0))]["dr_performance_kwh_hourly"] == 1.0


def test_station_metadata_quarantine(spark):
    parts = spark.createDataFrame(
        [(1, "Public", " 45 "), (1, "Public", " 45 "), (2, "Private", "-"), (3, "A", "1"), (3, "B", "1")],
        "customer_id bigint, public_private string, contract_power_kw string",
    )
    for c in ["business_type", "contract_type", "detailed_type"]:
        parts = parts.withColumn(c, F.lit(None).cast("string"))
    for c in ingest.PARTICIPANT_COUNTS:
        parts = parts.withColumn(c, F.lit(1))
    locs = spark.createDataFrame([(1, None, "P", "Jeju-si", "addr")],
                                 "customer_id bigint, participate_program string, province string, city string, address string")
    meta = {r["customer_id"]: r for r in ingest.station_metadata(parts, locs).collect()}
    assert set(meta) == {1, 2}
    assert meta[1]["contract_power_kw"] == 45.0 and meta[1]["city"] == "Jeju-si"
    assert meta[2]["contract_power_kw"] is None and meta[2]["address"] is None
    q = ingest.station_quarantine(parts, locs).collect()
    assert [(r["customer_id"], r["table_name"]) for r in q] == [(3, "participants")]


def test_read_meter_csv_round_trip(spark, tmp_path):
    # Made-up meter files written as CSV, as they arrive from the meters' exporter.
    (tmp_path / "d1").mkdir()
    (tmp_path / "d1" / "1001.csv").write_text("\n".join(FILE_A) + "\n")
    (tmp_path / "d1" / "1002.csv").write_text("\r\n".join(FILE_B) + "\r\n")
    from loadpanel.sources.meter_files import read_meter_csv

    lines = read_meter_csv(spark, str(tmp_path))
    got = {(r["path"].rsplit("/", 1)[-1], r["line_no"]): r["text"] for r in lines.collect()}
    assert got[("1001.csv", 2)] == FILE_A[1] and got[("1002.csv", 3)] == FILE_B[2]
    readings = meter_readings(lines)
    ids = {r["customer_id"] for r in readings.select("customer_id").distinct().collect()}
    assert ids == {1001, 1002}
    day = [r for r in readings.collect() if r["customer_id"] == 1002 and r["slot"] == 4][0]
    assert day["ts"] == dt.datetime(2021, 1, 1, 1, 0) and day["load_kwh"] == 4.0


def test_hours_added_up_by_line_equal_grouped_readings(spark):
    # Made-up cells: signs, blanks, exponents, more decimals and larger numbers than the fast sum takes.
    odd = [
        "1002", "d,0:00,0:15,0:30,0:45,1:00,1:15,x,24:00",
        "20210101, 0.1 ,+0.2,-0.3,.7,1e30,1,2,3", "20210102,0.12345678901234,1e-12,5.,,1d,inf,nan,0x1", "20210103,900000.1,900000.2,1e2",
    ]
    rows = [("in/1002.csv", T1, i, t) for i, t in enumerate(odd, start=1)]
    lines = lines_df(spark).unionByName(spark.createDataFrame(rows, lines_df(spark).schema))
    timed = lambda df: sorted(map(tuple, df.where("timestamp_hour is not null").select(grouped.columns).collect()))
    grouped = ingest.reading_hours(meter_readings(lines))
    hours = meter_hours(lines)
    assert hours.select(grouped.columns).dtypes == grouped.dtypes
    plain = lambda rows: [tuple(str(v) for v in r) for r in rows]
    assert plain(timed(hours)) == plain(timed(grouped))
    untimed = lambda df: {r[0]: r[1:] for r in df.where("timestamp_hour is null").groupBy("customer_id").agg(F.sum("readings"), F.sum("observed")).collect()}
    assert untimed(hours) == untimed(grouped)


def test_station_hours_need_no_shuffle_of_quarter_hours(spark):
    plan = meter_hours(lines_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
