import statistics
from collections import defaultdict

from loadpanel.plans import forecasts


def test_station_errors_and_traces_follow_their_forecasts(spark, sf0001):
    loads, errors = defaultdict(list), defaultdict(list)
    for r in forecasts._kwh_rows(spark, sf0001).select("model", "customer_id", "actual", "predicted_kwh").collect():
        loads[r.model, r.customer_id].append(r.actual)
        errors[r.model, r.customer_id].append(abs(r.actual - r.predicted_kwh))
    models = {model for model, _ in errors}
    assert models

    ranked = forecasts.error_by_station(spark, sf0001).collect()
    assert len(ranked) == len(errors)
    for model in models:
        rows = sorted((r for r in ranked if r.model == model), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (-r.station_mae, r.customer_id))
        middle = statistics.median(statistics.fmean(e) for (m, _), e in errors.items() if m == model)
        assert all(abs(r.median_station_mae - middle) < 1e-9 and r.stations_count == len(rows) for r in rows)

    picked = defaultdict(dict)
    for r in forecasts.representative_station_traces(spark, sf0001).select("model", "pick", "customer_id").distinct().collect():
        picked[r.model][r.pick] = statistics.fmean(loads[r.model, r.customer_id])
    for model in models:
        means = sorted(statistics.fmean(v) for (m, _), v in loads.items() if m == model)
        n = len(means)
        wanted = {n * 3 // 4: "q3", n // 2: "median", n // 4: "q1"}
        assert {pick: round(means[at], 6) for at, pick in wanted.items()} == {p: round(v, 6) for p, v in picked[model].items()}
