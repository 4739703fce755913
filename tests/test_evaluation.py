import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadpanel.operators import evaluation as ev

T = dt.datetime(2022, 7, 4, 10, 0)


def scored(spark, actual, predicted):
    rows = [("m", T + dt.timedelta(hours=i), float(a), float(p)) for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "model string, target_hour timestamp_ntz, actual double, predicted double")


def levels(spark, actual, predicted):
    rows = [("m", T + dt.timedelta(hours=i), a, p) for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "model string, target_hour timestamp_ntz, actual_level int, predicted_level int")


def test_regression_metrics_example(spark):
    r = ev.regression_metrics(scored(spark, [0, 2, 4, 6], [1, 2, 3, 8]), ["model"]).first()
    assert (r["mae"], round(r["rmse"], 6), round(r["mape_pct"], 6), round(r["r2"], 6)) == (1.0, 1.224745, 19.444444, 0.7)


def test_r2_null_without_variance(spark):
    r = ev.regression_metrics(scored(spark, [2, 2], [1, 3]), ["model"]).first()
    assert r["r2"] is None and r["mape_pct"] == 50.0


def test_adjusted_skewness(spark):
    r = ev.residual_summary(scored(spark, [1, 2, 3, 10], [0, 0, 0, 0]), ["model"]).first()
    assert round(r["skewness"], 6) == 1.763633 and r["median_residual"] == 2.5
    short = ev.residual_summary(scored(spark, [1, 2], [0, 0]), ["model"]).first()
    assert short["skewness"] is None


def test_classification_example(spark):
    s = levels(spark, [0, 0, 0, 1, 1, 2, 3, 3], [0, 0, 1, 1, 1, 2, 1, 3])
    r = ev.classification_metrics(s, ["model"]).first()
    assert (r["accuracy"], round(r["macro_f1"], 6), round(r["weighted_f1"], 6)) == (0.75, 0.783333, 0.758333)


def test_macro_f1_skips_absent_classes(spark):
    r = ev.classification_metrics(levels(spark, [1, 1, 2], [1, 1, 1]), ["model"]).first()
    assert r["f1_idle"] is None and r["f1_high"] is None and r["f1_medium"] == 0.0
    assert r["macro_f1"] == pytest.approx((0.8 + 0.0) / 2)


def test_class_report_and_confusion(spark):
    s = levels(spark, [0, 0, 0, 1, 1, 2, 3, 3], [0, 0, 1, 1, 1, 2, 1, 3])
    rep = {r["label"]: r for r in ev.class_report(s, ["model"]).collect()}
    assert rep["Low"]["precision"] == 0.5 and rep["Low"]["recall"] == 1.0 and rep["Low"]["support"] == 2
    assert rep["weighted avg"]["support"] == 8
    conf = ev.confusion(s, ["model"]).collect()
    assert len(conf) == 16 and sum(r["count"] for r in conf) == 8
    for a in range(4):
        assert sum(r["rate"] for r in conf if r["actual_level"] == a) == pytest.approx(1.0)


def test_misclassification(spark):
    s = levels(spark, [0, 0, 0, 3, 3], [1, 2, 2, 3, 0])
    got = {r["actual_level"]: r for r in ev.misclassification(s, ["model"]).collect()}
    assert (got[0]["wrong"], got[0]["adjacent_wrong"], got[0]["distant_wrong"], got[0]["top_destination"]) == (3, 1, 2, 2)
    assert got[3]["top_destination"] == 0


def test_top_k_per_group_exact(spark):
    rows = [("m", i % 37, float((i * 7919) % 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "model string, customer_id bigint, abs_error double")
    order = [F.col("abs_error").desc(), F.col("customer_id")]
    got = ev.top_k_per_group(df, ["model"], order, 20, salt_col="customer_id", buckets=8)
    expect = sorted(rows, key=lambda r: (-r[2], r[1]))[:20]
    assert [(r["customer_id"], r["abs_error"]) for r in got.orderBy("rank").collect()] == [(e[1], e[2]) for e in expect]
