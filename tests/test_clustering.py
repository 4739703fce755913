import datetime as dt

import numpy as np
import pytest

from loadpanel.operators.clustering import cluster_profiles, daily_profiles


def profiles(spark, shapes):
    return spark.createDataFrame([(i, [float(x / sum(s)) for x in s]) for i, s in enumerate(shapes)], "customer_id bigint, profile array<double>")


def shape(peak, noise=0.0, rng=None):
    values = np.ones(24)
    values[peak] = 30.0
    return values + (rng.uniform(0, noise, 24) if rng else 0.0)


def grouped(found):
    groups = {}
    for r in found:
        groups.setdefault(r["cluster"], set()).add(r["customer_id"])
    return sorted(map(sorted, groups.values()))


def test_planted_shapes_are_found_for_any_partitioning(spark):
    rng = np.random.default_rng(3)
    table = profiles(spark, [shape((i % 4) * 6, 0.5, rng) for i in range(80)])
    found = cluster_profiles(table).collect()
    assert grouped(found) == [list(range(i, 80, 4)) for i in range(4)]
    again = cluster_profiles(table.orderBy("profile").repartition(7)).collect()
    assert sorted(found) == sorted(again)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_no_station_is_nearer_to_another_centre(spark, seed):
    rng = np.random.default_rng(seed)
    found = cluster_profiles(profiles(spark, rng.uniform(0, 1, (150, 24))), seed=seed).toPandas()
    values = np.stack(found["profile"])
    centres = np.stack([values[found["cluster"] == c].mean(axis=0) for c in (1, 2, 3, 4)])
    distances = np.linalg.norm(values[:, None] - centres, axis=2)
    own = distances[np.arange(len(values)), found["cluster"] - 1]
    assert np.allclose(own, found["distance"], atol=1e-7)
    assert (own <= distances.min(axis=1) + 0.001).all()


def test_few_different_profiles(spark):
    """Loads of another size, and thus rounding, have the same profile."""
    table = profiles(spark, [shape(3), shape(3) * 7.3, shape(9), shape(9) / 3, shape(3)])
    found = cluster_profiles(table).collect()
    assert grouped(found) == [[0, 1, 4], [2, 3]]
    assert all(r["distance"] == pytest.approx(0, abs=1e-8) for r in found)
    assert cluster_profiles(table.limit(0)).count() == 0


def test_profiles_need_every_hour_and_some_load(spark):
    def day(station, loads):
        return [(station, dt.datetime(2022, 1, 1, h), x) for h, x in enumerate(loads)]

    loads = day(1, [1.0] * 12 + [3.0] * 12) + day(1, [3.0] * 12 + [5.0] * 12) + day(2, [1.0] * 23) + day(3, [0.0] * 24)
    found = daily_profiles(spark.createDataFrame(loads, "customer_id bigint, timestamp_hour timestamp_ntz, load_kwh_clean double")).collect()
    assert [r["customer_id"] for r in found] == [1]
    assert found[0]["profile"] == pytest.approx([2 / 72] * 12 + [4 / 72] * 12)
