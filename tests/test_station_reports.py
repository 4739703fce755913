"""Reports on deliveries, gaps and demand response, on small made-up stations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadpanel.operators import cleaning, profiling
from loadpanel.sources.meter_files import delivery_revisions

LINES = "path string, delivered_at timestamp_ntz, line_no int, text string"
START = dt.datetime(2022, 3, 7)  # a Monday


def files(spark, sent):
    rows = [(path, at, i, text) for path, at, texts in sent for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, LINES)


def test_delivery_revisions(spark):
    day = lambda n: dt.datetime(2022, 2, n)
    lines = files(spark, [
        ("in/a/7.csv", day(1), ["7", "date,0:00,0:15,0:30,0:45", "20220101,1,,3,4", "20220102,1,1,1,1", "20220131,1,1,1,1"]),
        ("in/b/7.csv", day(2), ["7", "date,0:00,0:15,0:30,0:45", "20220101,9,9,9,9"]),  # neither first nor final
        ("in/c/7.csv", day(3), ["7", "date,0:00,0:15,0:30", "20220101,0,0,0", "20220101,1.0,2,5", "20220201,bad,1,1", "20220231,1,1,1"]),
        ("in/a/8.csv", day(1), ["8", "date,0:00", "20220101,bad"]),
        ("in/b/8.csv", day(1), ["8", "date,0:00,0:15", "20220101,2,3"]),  # delivered together: the larger path is final
        ("in/a/readme.txt", day(1), ["x", "date,0:00", "20220101,5"]),
    ])
    found = {(r.customer_id, r.month): tuple(r)[2:] for r in delivery_revisions(lines).collect()}
    assert found == {
        (7, "2022-01"): (3, 1, 1, 1, 1, day(1), day(3)),
        (7, "2022-02"): (1, 0, 0, 0, 0, day(3), day(3)),
        (8, "2022-01"): (1, 1, 2, 0, 0, day(1), day(1)),
    }


@pytest.mark.parametrize(("loads", "expected"), [
    ([None, 1, None, None, None, None, None, 2], (8, 6, 2, 5, 1, 3, 0.5, 0)),
    ([1, None, None, None], (4, 3, 1, 3, 0, 3, 1.0, 0)),
    ([None, None, None, None, 1], (5, 4, 1, 4, 1, 0, 0.0, 0)),
    ([1, 2, 3], (3, 0, 0, 0, 0, 0, None, 0)),
    ([None, "absent", None, 1, None], (4, 3, 2, 2, 0, 1, 1 / 3, 1)),
])
def test_gap_report(spark, loads, expected):
    rows = [(1, START + dt.timedelta(hours=i), None if x is None else float(x)) for i, x in enumerate(loads) if x != "absent"]
    filled = cleaning.fill_and_clamp(spark.createDataFrame(rows, "customer_id bigint, timestamp_hour timestamp_ntz, load_kwh_hourly double"))
    assert tuple(cleaning.gap_report(filled).first())[1:] == expected


def test_event_response_of_a_known_reduction(spark):
    """Station 1 saves 4 of 10 kWh on two event days; station 2 has no comparable day."""
    rows = []
    for d in range(14):
        for hour in (9, 10):
            event = d in (1, 2, 6) and hour == 10
            load = 6.0 if event else 10.0 + (100.0 if d == 3 and hour == 10 else 0.0)
            rows.append((1, START + dt.timedelta(days=d, hours=hour), load, event, d == 3))
    rows += [(2, START + dt.timedelta(days=d, hours=10), 5.0, True, False) for d in (0, 1)]
    rows += [(3, START + dt.timedelta(hours=10), 5.0, False, False), (1, START + dt.timedelta(days=4, hours=10, minutes=0), 10.0, False, False)]
    rows = list(dict.fromkeys(rows))
    table = spark.createDataFrame(rows, "customer_id bigint, timestamp_hour timestamp_ntz, load_kwh_clean double, is_dr_event boolean, load_flag_outlier boolean")
    table = table.withColumn("load_kwh_hourly", F.col("load_kwh_clean"))
    found = {r.customer_id: tuple(r)[1:] for r in profiling.event_response(table, table).collect()}
    # d = 6 is a Sunday, which is compared with the other weekend days
    assert found == {1: (3, 3, 6.0, 10.0, 12.0, 40.0), 2: (2, 0, None, None, None, None)}


def test_correlations_of_many_columns_skip_missing_values(spark):
    """Thirteen columns with gaps, against each pair worked out by hand; a constant column has none."""
    rng = np.random.default_rng(3)
    values = rng.normal(size=(60, 13))
    values[:, 12] = 4.0
    values[::7, 2] = np.nan
    values[1:, 5] = np.nan
    names = [f"c{i}" for i in range(13)]
    rows = [tuple(None if np.isnan(x) else float(x) for x in row) for row in values]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    found = {(r.column_a, r.column_b): (r.pairs, r["corr"]) for r in profiling.correlations(df, names).collect()}
    assert len(found) == 78
    for (a, b), (pairs, corr) in found.items():
        both = values[:, [names.index(a), names.index(b)]]
        both = both[~np.isnan(both).any(axis=1)]
        assert pairs == len(both)
        if len(both) < 2 or "c12" in (a, b):
            assert corr is None
        else:
            assert corr == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-12)
    assert profiling.correlations(df.limit(0), names).where("pairs = 0 and corr is null").count() == 78
