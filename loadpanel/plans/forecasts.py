"""Evaluation of forecasts submitted by outside providers against metered hourly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadpanel.functions.columns import demand_level
from loadpanel.operators import evaluation as ev
from loadpanel.operators.positions import sum_before
from loadpanel.plans.stages import LoadStages, save_stage
from loadpanel.sources.sinks import write_report

FORECAST_COLUMNS = [
    "customer_id", "model", "target_hour", "forecast_id", "issued_at", "actual",
    "predicted_kwh", "predicted_level", "level_probs",
]
LEVEL_MODEL = "provider_c_level"


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per station, model and target hour, the last forecast issued by the target hour.

    Ties on ``issued_at`` go to the largest ``forecast_id``.  A grouped
    ``max_by`` is combined map-side, so revisions and duplicate submissions
    collapse before the shuffle.
    """
    valid = forecasts.filter(F.col("issued_at") <= F.col("target_hour"))
    best = F.max_by(
        F.struct("forecast_id", "issued_at", "predicted_kwh", "predicted_level", "level_probs"),
        F.struct("issued_at", "forecast_id"),
    )
    return valid.groupBy("customer_id", "model", "target_hour").agg(best.alias("f")).select(
        "customer_id", "model", "target_hour", "f.*"
    )


def pair_with_actuals(latest: DataFrame, hourly: DataFrame) -> DataFrame:
    actual = hourly.filter(F.col("load_kwh_hourly").isNotNull()).select(
        "customer_id",
        F.col("timestamp_hour").alias("target_hour"),
        F.col("load_kwh_hourly").alias("actual"),
    )
    return latest.join(actual, ["customer_id", "target_hour"], "inner").select(*FORECAST_COLUMNS)


def effective(st: LoadStages) -> DataFrame:
    return pair_with_actuals(latest_forecasts(st.tables.forecasts), st.hourly)


def effective_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's effective forecast per station-hour, paired with the metered load."""
    return effective(LoadStages(spark, data_dir))


def _kwh_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    eff = effective(LoadStages(spark, data_dir))
    return eff.filter(F.col("predicted_kwh").isNotNull()).withColumn("predicted", F.col("predicted_kwh"))


def _level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    eff = effective(LoadStages(spark, data_dir))
    rows = eff.filter(F.col("predicted_level").isNotNull() & (F.col("actual") >= 0))
    return ev.with_levels(rows)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, MAPE and R² of each provider's kWh forecasts."""
    return ev.regression_metrics(_kwh_rows(spark, data_dir), ["model"])


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, std and adjusted skewness of each provider's residuals."""
    return ev.residual_summary(_kwh_rows(spark, data_dir), ["model"])


def error_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, mean residual and rows by hour of day and by weekday."""
    return ev.error_by(
        _kwh_rows(spark, data_dir), ["model"],
        {"hour": F.hour("target_hour"), "weekday": F.weekday("target_hour")},
    )


def error_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and count by size of the actual load, empty bins kept."""
    return ev.error_by_magnitude(_kwh_rows(spark, data_dir), ["model"])


def error_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station MAE with its rank and the spread of station MAEs per provider."""
    rows = _kwh_rows(spark, data_dir)
    per = rows.groupBy("model", "customer_id").agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("station_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
    per = sum_before(per.withColumn("_order", -F.col("station_mae")), ["model"], "_order", "customer_id")
    middle = F.col("before").isin(F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2))
    spread = per.groupBy("model").agg(
        F.count(F.lit(1)).alias("stations_count"),
        F.avg(F.when(middle, F.col("station_mae"))).alias("median_station_mae"),
        F.min("station_mae").alias("min_station_mae"),
        F.max("station_mae").alias("max_station_mae"),
    )
    return per.withColumn("rank", (F.col("before") + 1).cast("int")).join(spread, "model").select(
        "model", "customer_id", "station_mae", "rows", "rank", "stations_count",
        "median_station_mae", "min_station_mae", "max_station_mae",
    )


def worst_predictions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k forecasts with the largest absolute error per provider."""
    rows = _kwh_rows(spark, data_dir).withColumn(
        "abs_error", F.abs(F.col("actual") - F.col("predicted_kwh"))
    )
    order = [F.col("abs_error").desc(), F.col("customer_id"), F.col("target_hour")]
    top = ev.top_k_per_group(rows, ["model"], order, k, salt_col="customer_id")
    return top.select(
        "model", "rank", "customer_id", "target_hour", F.hour("target_hour").alias("hour"),
        (F.weekday("target_hour") >= 5).alias("is_weekend"), "actual", "predicted_kwh", "abs_error",
    )


def representative_station_traces(spark: SparkSession, data_dir: str, n_last: int = 336) -> DataFrame:
    """Stations at the quartile positions of mean actual load and their last hours."""
    rows = _kwh_rows(spark, data_dir)
    means = rows.groupBy("model", "customer_id").agg(F.avg("actual").alias("_mean"))
    ranked = sum_before(means, ["model"], "_mean", "customer_id").withColumnsRenamed({"before": "_pos", "total": "_n"})
    q1, med, q3 = F.floor(F.col("_n") / 4), F.floor(F.col("_n") / 2), F.floor(F.col("_n") * 3 / 4)
    pick = F.when(F.col("_pos") == q1, "q1").when(F.col("_pos") == med, "median").when(F.col("_pos") == q3, "q3")
    picks = ranked.withColumn("pick", pick).filter(F.col("pick").isNotNull()).select("model", "customer_id", "pick")
    chosen = rows.join(picks, ["model", "customer_id"], "inner")
    last = Window.partitionBy("model", "customer_id").orderBy(F.col("target_hour").desc())
    return (
        chosen.withColumn("_r", F.row_number().over(last))
        .filter(F.col("_r") <= n_last)
        .select("model", "pick", "customer_id", "target_hour", "actual", "predicted_kwh")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro/weighted F1 and per-level F1 of demand-level forecasts."""
    return ev.classification_metrics(_level_rows(spark, data_dir), ["model"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per demand level and provider."""
    return ev.class_report(_level_rows(spark, data_dir), ["model"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual vs predicted demand level counts and rates."""
    return ev.confusion(_level_rows(spark, data_dir), ["model"])


def misclassification_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong, adjacent and distant errors and the top destination per actual level."""
    return ev.misclassification(_level_rows(spark, data_dir), ["model"])


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean confidence of right and wrong level forecasts."""
    return ev.confidence_summary(_level_rows(spark, data_dir), ["model"])


def calibration_bins(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Accuracy by confidence bin."""
    return ev.calibration(_level_rows(spark, data_dir), ["model"], min_count)


def accuracy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level accuracy by hour and weekday, and recall of each level by hour."""
    return ev.accuracy_by_time(_level_rows(spark, data_dir), ["model"])


def regression_vs_classifier(spark: SparkSession, data_dir: str, level_model: str = LEVEL_MODEL) -> DataFrame:
    """kWh forecasts binned into levels against the level provider on the same station-hours."""
    eff = effective(LoadStages(spark, data_dir)).filter(F.col("actual") >= 0)
    keys = ["customer_id", "target_hour"]
    reg = eff.filter(F.col("predicted_kwh").isNotNull() & (F.col("model") != level_model)).select(
        *keys, F.col("model").alias("regression_model"), "actual",
        demand_level(F.col("predicted_kwh")).alias("predicted_level"),
    )
    clf = eff.filter((F.col("model") == level_model) & F.col("predicted_level").isNotNull()).select(
        *keys, F.col("predicted_level").alias("clf_level")
    )
    both = ev.with_levels(reg.join(clf, keys, "inner"))
    reg_m = ev.metrics_long(ev.classification_metrics(both, ["regression_model"]), ["regression_model"])
    clf_rows = both.withColumn("predicted_level", F.col("clf_level"))
    clf_m = ev.metrics_long(ev.classification_metrics(clf_rows, ["regression_model"]), ["regression_model"])
    n = both.groupBy("regression_model").agg(F.count(F.lit(1)).alias("rows"))
    j = (
        reg_m.withColumnRenamed("value", "regression_value")
        .join(clf_m.withColumnRenamed("value", "classifier_value"), ["regression_model", "metric"])
        .join(n, "regression_model")
    )
    return j.select(
        "regression_model", "metric", "rows", "regression_value", "classifier_value",
        (F.col("classifier_value") - F.col("regression_value")).alias("improvement"),
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-10-01 00:00:00", report_dir: str | None = None
) -> DataFrame:
    """An 80 % range for each forecast from ``cutoff`` on, learned from the provider's errors before it.

    The share of actual loads inside their range is reported per provider in ``report_dir``.
    """
    past = F.col("target_hour") < F.lit(cutoff).cast("timestamp_ntz")
    ranged = ev.error_ranges(_kwh_rows(spark, data_dir), ["model"], past).select(
        "model", "customer_id", "target_hour", "predicted_kwh", "actual", "lower", "upper", "covered"
    )
    if report_dir:
        ranged = save_stage(spark, ranged, "forecast-intervals")
        write_report(ranged.groupBy("model").agg(F.avg(F.col("covered").cast("double")).alias("covered_share")), report_dir)
    return ranged


def actual_vs_predicted_sample(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """``n`` forecast hours of each provider for a scatter plot."""
    drawn = ev.sample_per_group(_kwh_rows(spark, data_dir), ["model"], ["customer_id", "target_hour"], n, seed)
    return drawn.select("model", "customer_id", "target_hour", "actual", "predicted_kwh", (F.col("actual") - F.col("predicted_kwh")).alias("residual"))


def demand_level_calibration_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence against accuracy of level forecasts for each station and confidence bin."""
    return ev.calibration_by_member(_level_rows(spark, data_dir), ["model"], "customer_id")
