import datetime as dt

import numpy as np
import pytest

from loadpanel.operators.profiling import fleet_monthly_peak, group_summary

LOADS = "customer_id bigint, timestamp_hour timestamp_ntz, load_kwh_clean double, is_dr_event boolean"


def at(month, hour):
    return dt.datetime(2022, month, 1, hour)


def test_fleet_peak_is_the_earliest_largest_hour(spark):
    rows = [
        (1, at(1, 0), 2.0, False), (2, at(1, 0), 1.0, False),
        (1, at(1, 1), 4.0, False), (2, at(1, 1), None, True),
        (1, at(1, 2), 1.5, False), (2, at(1, 2), 2.5, False),
        (1, at(1, 3), None, True),
        (1, at(2, 0), 0.0, False),
        (1, at(3, 0), None, False),
    ]
    found = {r["month"]: tuple(r)[1:] for r in fleet_monthly_peak(spark.createDataFrame(rows, LOADS)).collect()}
    assert found == {
        "2022-01": (3, pytest.approx(11 / 3), at(1, 1), 4.0, 1, pytest.approx(11 / 12), True),
        "2022-02": (1, 0.0, at(2, 0), 0.0, 1, None, False),
    }


def test_group_summary_counts_each_station_once(spark):
    rows = [(1, "Hotel", "A", 1.0), (2, "Hotel", None, 2.0), (3, None, "A", 4.0), (4, "Hotel", "A", 10.0), (5, "", "B", 4.0)]
    table = spark.createDataFrame(rows, "customer_id bigint, business_type string, city string, x double")
    found = {(r["dimension"], r["value"]): r for r in group_summary(table, ["business_type", "city"], "x").collect()}
    groups = {("all", None): rows}
    for dimension, place in (("business_type", 1), ("city", 2)):
        for row in rows:
            groups.setdefault((dimension, row[place]), []).append(row)
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        x = np.array([r[3] for r in own])
        want = [len(x), x.mean(), x.std(ddof=1) if len(x) > 1 else None, *np.quantile(x, [0, 0.25, 0.5, 0.75, 1])]
        assert list(found[key])[2:] == [None if v is None else pytest.approx(v) for v in want]
