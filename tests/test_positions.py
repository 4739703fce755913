import pytest

from loadpanel.operators.evaluation import regression_metrics

SCHEMA = "model string, station bigint, mae double"


def test_scores_of_one_model_without_rows(spark):
    none = spark.createDataFrame([], "actual double, predicted double")
    assert [tuple(r) for r in regression_metrics(none, []).collect()] == [(0, None, None, None, None)]
