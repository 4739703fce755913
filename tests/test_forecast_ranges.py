import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadpanel.operators import evaluation as ev

START = dt.datetime(2022, 9, 1)
KINDS = "model string, customer_id bigint, target_hour timestamp_ntz, actual double, predicted double"


def forecasts(seed=3, n=400):
    rng = np.random.default_rng(seed)
    return [("ab"[i % 2], i % 7, START + dt.timedelta(hours=i), float(rng.integers(0, 60)) / 4, float(rng.integers(-1, 120)) / 4) for i in range(n)]


def level(x):
    return (x > 0) + (x >= 5) + (x >= 20)


def test_error_ranges_learn_from_earlier_rows_only(spark):
    rows, cutoff = forecasts(), START + dt.timedelta(hours=300)
    ranges = lambda some: {(r.model, r.target_hour): (r.lower, r.upper, r.covered) for r in ev.error_ranges(
        spark.createDataFrame(some, KINDS), ["model"], F.col("target_hour") < F.lit(cutoff)).collect()}
    found = ranges(rows)
    for model, _, hour, actual, predicted in rows[300:]:
        errors = [a - p for m, _, h, a, p in rows if m == model and h < cutoff and level(p) == level(predicted)]
        low, high = np.quantile(errors, [0.1, 0.9])
        lower, upper, covered = found[model, hour]
        assert (lower, upper) == pytest.approx((max(0, predicted + low), max(0, predicted + high)))
        assert covered == (lower - 1e-9 <= actual <= upper + 1e-9)
    assert len(found) == 100
    changed = ranges([(m, c, h, a + 50 * (h >= cutoff), p) for m, c, h, a, p in rows])
    assert {k: v[:2] for k, v in changed.items()} == {k: v[:2] for k, v in found.items()}
    assert set(ranges(rows[300:]).values()) == {(None, None, None)}


def test_samples_have_their_size_for_any_partitions(spark):
    rows = spark.createDataFrame(forecasts(), KINDS)
    draw = lambda df, n, seed=42: sorted(map(tuple, ev.sample_per_group(df, ["model"], ["customer_id", "target_hour"], n, seed).collect()))
    drawn = draw(rows, 50)
    assert [sum(r[0] == m for r in drawn) for m in "ab"] == [50, 50] and len(set(drawn)) == 100
    assert drawn == draw(rows.repartition(7, "actual"), 50) != draw(rows, 50, seed=1)
    assert draw(rows, 200) == draw(rows, 10_000) == sorted(map(tuple, rows.collect()))


def test_calibration_by_station_adds_up(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(300):
        probs = rng.dirichlet([1, 1, 1, 1]).round(2).tolist()
        rows.append(("m", i % 4, int(np.argmax(probs)), int(rng.integers(0, 4)), probs if i % 50 else None))
    table = spark.createDataFrame(rows, "model string, customer_id bigint, predicted_level int, actual_level int, level_probs array<double>")
    found = ev.calibration_by_member(table, ["model"], "customer_id").toPandas()
    whole = {r.bin: r["count"] for r in ev.calibration(table, ["model"], 0).collect()}
    assert found.groupby("bin")["count"].sum().to_dict() == whole
    for station, own in found.groupby("customer_id"):
        used = [(max(p), a == b) for _, c, b, a, p in rows if c == station and p and 0.25 < max(p) <= 1]
        assert set(own.station_rows) == {len(used)} == {own["count"].sum()}
        assert own.station_overconfidence.iloc[0] == pytest.approx(np.mean([p for p, _ in used]) - np.mean([r for _, r in used]))
    assert np.allclose(found.mean_confidence - found.accuracy, found.overconfidence)
