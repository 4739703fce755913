"""Forecast evaluation: regression and demand-level metrics, error breakdowns.

Each operator takes a *scored* DataFrame (one row per forecast with an actual
and a prediction) plus the grouping columns (usually ``model``), so the same
code scores outside providers, baselines and fitted MLlib models.  Every
metric is a grouped aggregate; classification metrics are derived from
per-class counts (true positives, predicted and actual totals) that are
themselves one partial + final aggregate over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadpanel.functions.columns import LEVEL_NAMES, LOAD_BINS, demand_level, level_name, load_bin
from loadpanel.operators.positions import medians, quantiles

CLASS_COLUMNS = [f"f1_{n.lower()}" for n in LEVEL_NAMES]
CLASS_METRICS = ["accuracy", "macro_f1", "weighted_f1"] + CLASS_COLUMNS


def regression_metrics(scored: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MAE, RMSE, MAPE (percent, over actual > 0) and R² (1 - MSE / population variance)."""
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    mse = F.avg(err * err)
    var = F.var_pop(a)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (F.avg(F.when(a > 0, F.abs(err) / a)) * 100.0).alias("mape_pct"),
        F.when(var != 0, F.lit(1.0) - mse / var).alias("r2"),
    )


def residual_summary(scored: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Mean, median, sample std and bias-adjusted skewness of ``actual - predicted``."""
    r = F.col(actual) - F.col(predicted)
    n = F.count(F.lit(1))
    g1 = F.skewness(r)
    adjust = F.sqrt(n * (n - 1)) / (n - 2)
    moments = scored.groupBy(*by).agg(
        n.alias("n"),
        F.avg(r).alias("mean_residual"),
        F.stddev_samp(r).alias("std_residual"),
        F.when((n >= 3) & (F.stddev_pop(r) > 0), g1 * adjust).alias("skewness"),
    )
    return moments.join(medians(scored, by, r), by, "left").select(
        *by, "n", "mean_residual", F.col("median").alias("median_residual"), "std_residual", "skewness"
    )


def error_by(scored: DataFrame, by: list[str], dims: dict[str, Column]) -> DataFrame:
    """MAE, mean residual and rows per group and per named dimension value, in one output."""
    r = F.col("actual") - F.col("predicted")
    out = None
    for name, value in dims.items():
        part = scored.groupBy(*by, value.alias("value")).agg(
            F.avg(F.abs(r)).alias("mae"),
            F.avg(r).alias("mean_residual"),
            F.count(F.lit(1)).alias("rows"),
        ).select(*by, F.lit(name).alias("dimension"), "value", "mae", "mean_residual", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def error_by_magnitude(scored: DataFrame, by: list[str]) -> DataFrame:
    """MAE and count per right-closed bin of the actual load, all bins for every group."""
    binned = scored.select(*by, load_bin(F.col("actual")).alias("load_bin"), "actual", "predicted")
    agg = binned.filter(F.col("load_bin").isNotNull()).groupBy(*by, "load_bin").agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.count(F.lit(1)).alias("rows"),
    )
    labels = F.array(*[F.lit(label) for label, _lo, _hi in LOAD_BINS])
    grid = scored.select(*by).distinct().select(*by, F.explode(labels).alias("load_bin"))
    j = grid.join(agg, [*by, "load_bin"], "left")
    return j.select(
        *by, "load_bin", "mae", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def top_k_per_group(
    df: DataFrame, by: list[str], order: list[Column], k: int, salt_col: str | None = None, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based ``rank``.

    Two rounds keep one large group from landing in a single task: rows are
    first ranked within ``(group, bucket)`` where the bucket is a hash of
    ``salt_col``, keeping ``k`` per bucket; the final ranking then sees at most
    ``k * buckets`` rows per group.  The global top ``k`` of a group is always
    among the per-bucket top ``k``, so the result is exact.
    """
    if salt_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
        w1 = Window.partitionBy(*by, "_bucket").orderBy(*order)
        df = (
            df.withColumn("_bucket", bucket)
            .withColumn("_r1", F.row_number().over(w1))
            .filter(F.col("_r1") <= k)
            .drop("_bucket", "_r1")
        )
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


# ---- demand levels ---------------------------------------------------------


def with_levels(df: DataFrame, actual: str = "actual") -> DataFrame:
    return df.withColumn("actual_level", demand_level(F.col(actual)))


def class_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class 0-3: true positives, predicted count and actual count.

    Each row contributes to its actual class and to its predicted class; a
    prediction outside 0-3 counts as wrong and belongs to no class.
    """
    a, p = F.col("actual_level"), F.col("predicted_level")
    contrib = F.array(
        F.struct(a.alias("cls"), F.lit(1).alias("act"), F.lit(0).alias("pred"), (a == p).cast("int").alias("tp")),
        F.struct(p.alias("cls"), F.lit(0).alias("act"), F.lit(1).alias("pred"), F.lit(0).alias("tp")),
    )
    per = scored.select(*by, F.explode(contrib).alias("c")).filter(F.col("c.cls").between(0, 3))
    return per.groupBy(*by, F.col("c.cls").alias("cls")).agg(
        F.sum("c.tp").cast("bigint").alias("tp"),
        F.sum("c.pred").cast("bigint").alias("pred_n"),
        F.sum("c.act").cast("bigint").alias("act_n"),
    )


def classification_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    """n, accuracy, macro and weighted F1 and one F1 per level.

    F1 of a class is ``2TP / (predicted + actual)``, null when the class is in
    neither; macro averages the non-null F1s, weighted weights them by actual
    support.
    """
    totals = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("actual_level") == F.col("predicted_level")).cast("double")).alias("accuracy"),
    )
    cc = class_counts(scored, by).withColumn(
        "f1", F.when(F.col("pred_n") + F.col("act_n") > 0, 2.0 * F.col("tp") / (F.col("pred_n") + F.col("act_n")))
    )
    per = cc.groupBy(*by).agg(
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("act_n")) / F.sum(F.when(F.col("f1").isNotNull(), F.col("act_n")))).alias("weighted_f1"),
        *[F.max(F.when(F.col("cls") == i, F.col("f1"))).alias(name) for i, name in enumerate(CLASS_COLUMNS)],
    )
    return totals.join(per, by, "left").select(*by, "n", *CLASS_METRICS)


def class_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per level present, plus macro and weighted averages."""
    cc = class_counts(scored, by).filter((F.col("pred_n") + F.col("act_n")) > 0)
    prec = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0)
    rec = F.when(F.col("act_n") > 0, F.col("tp") / F.col("act_n")).otherwise(0.0)
    rows = cc.select(*by, "cls", prec.alias("precision"), rec.alias("recall"), F.col("act_n").alias("support"))
    rows = rows.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
    )
    levels = rows.select(*by, level_name(F.col("cls")).alias("label"), "precision", "recall", "f1", "support")
    totals = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("_all"))
    avgs = rows.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    ).join(totals, by)
    macro = avgs.select(*by, F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("_all").alias("support"))
    weighted = avgs.select(*by, F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("_all").alias("support"))
    return levels.unionByName(macro).unionByName(weighted)


def confusion(scored: DataFrame, by: list[str]) -> DataFrame:
    """Counts and row-normalised rates of actual vs predicted level, all sixteen cells per group."""
    counts = scored.groupBy(*by, "actual_level", "predicted_level").agg(F.count(F.lit(1)).alias("_c"))
    levels = F.sequence(F.lit(0), F.lit(3))
    grid = (
        scored.select(*by).distinct()
        .select(*by, F.explode(levels).alias("actual_level"))
        .select(*by, "actual_level", F.explode(levels).alias("predicted_level"))
    )
    support = scored.groupBy(*by, "actual_level").agg(F.count(F.lit(1)).alias("_s"))
    j = grid.join(counts, [*by, "actual_level", "predicted_level"], "left").join(
        support, [*by, "actual_level"], "left"
    )
    count = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    return j.select(
        *by, "actual_level", "predicted_level", count.alias("count"),
        F.when(F.col("_s") > 0, count / F.col("_s")).alias("rate"),
    )


def misclassification(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per actual level: support, wrong count and share, adjacent vs distant errors, top destination."""
    a, p = F.col("actual_level"), F.col("predicted_level")
    counts = scored.groupBy(*by, "actual_level", "predicted_level").agg(F.count(F.lit(1)).alias("c"))
    wrong = p != a
    dist = F.abs(p - a)
    return counts.groupBy(*by, "actual_level").agg(
        F.sum("c").cast("bigint").alias("support"),
        F.sum(F.when(wrong, F.col("c")).otherwise(0)).cast("bigint").alias("wrong"),
        F.sum(F.when(dist == 1, F.col("c")).otherwise(0)).cast("bigint").alias("adjacent_wrong"),
        F.sum(F.when(dist >= 2, F.col("c")).otherwise(0)).cast("bigint").alias("distant_wrong"),
        F.max_by(F.when(wrong, p), F.when(wrong, F.struct(F.col("c"), -p))).alias("top_destination"),
    ).select(
        *by, "actual_level", "support", "wrong", (F.col("wrong") / F.col("support")).alias("wrong_share"),
        "adjacent_wrong", "distant_wrong", "top_destination",
    )


def confidence(probs: str = "level_probs") -> Column:
    """Largest non-null class probability."""
    return F.array_max(F.col(probs))


def confidence_summary(scored: DataFrame, by: list[str]) -> DataFrame:
    rows = scored.filter(F.col("level_probs").isNotNull()).withColumn("_conf", confidence())
    right = F.col("actual_level") == F.col("predicted_level")
    return rows.groupBy(*by).agg(
        F.count_if(right).alias("right_rows"),
        F.count_if(~right).alias("wrong_rows"),
        F.avg(F.when(right, F.col("_conf"))).alias("mean_conf_right"),
        F.avg(F.when(~right, F.col("_conf"))).alias("mean_conf_wrong"),
    ).withColumn("gap", F.col("mean_conf_right") - F.col("mean_conf_wrong"))


def calibration_bin(conf: Column, lo: float = 0.25, width: float = 0.05, bins: int = 15) -> Column:
    """Right-closed bin 1..bins of ``(lo + width*(b-1), lo + width*b]``; null outside ``(lo, lo + width*bins]``.

    The first guess from division is corrected against the edges computed
    the same way, so a value on an edge lands in the lower bin exactly.
    """
    guess = F.ceil((conf - F.lit(lo)) / F.lit(width)).cast("int")

    def edge(b: Column) -> Column:
        return F.lit(lo) + F.lit(width) * b

    fixed = (
        F.when(conf <= edge(guess - 1), guess - 1)
        .when(conf > edge(guess), guess + 1)
        .otherwise(guess)
    )
    return F.when((conf > F.lit(lo)) & (conf <= edge(F.lit(bins))), fixed)


def calibration(scored: DataFrame, by: list[str], min_count: int = 100) -> DataFrame:
    rows = scored.filter(F.col("level_probs").isNotNull()).withColumn("bin", calibration_bin(confidence()))
    right = (F.col("actual_level") == F.col("predicted_level")).cast("double")
    return (
        rows.filter(F.col("bin").isNotNull())
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(right).alias("accuracy"))
        .filter(F.col("count") > min_count)
        .select(*by, "bin", (F.lit(0.225) + F.lit(0.05) * F.col("bin")).alias("midpoint"), "count", "accuracy")
    )


def calibration_by_member(scored: DataFrame, by: list[str], member: str) -> DataFrame:
    """Confidence against accuracy for each ``member`` of a group and confidence bin, with the member's totals beside them."""
    rows = scored.filter(F.col("level_probs").isNotNull()).withColumn("_conf", confidence()).withColumn("bin", calibration_bin(F.col("_conf")))
    right = (F.col("actual_level") == F.col("predicted_level")).cast("double")
    bins = rows.where("bin is not null").groupBy(*by, member, "bin").agg(
        F.count(F.lit(1)).alias("count"), F.sum("_conf").alias("_sure"), F.sum(right).alias("_right")
    )
    whole = Window.partitionBy(*by, member)
    total = F.sum("count").over(whole)
    return bins.select(
        *by, member, "bin", "count",
        (F.col("_sure") / F.col("count")).alias("mean_confidence"),
        (F.col("_right") / F.col("count")).alias("accuracy"),
        ((F.col("_sure") - F.col("_right")) / F.col("count")).alias("overconfidence"),
        total.alias("station_rows"),
        ((F.sum("_sure").over(whole) - F.sum("_right").over(whole)) / total).alias("station_overconfidence"),
    )


def accuracy_by_time(scored: DataFrame, by: list[str], ts: str = "target_hour") -> DataFrame:
    right = (F.col("actual_level") == F.col("predicted_level")).cast("double")
    hour = F.hour(ts)
    parts = [
        scored.groupBy(*by, hour.alias("value")).agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))
        .select(*by, F.lit("hour").alias("dimension"), "value", F.lit(-1).alias("level"), "rows", "accuracy"),
        scored.groupBy(*by, F.weekday(ts).alias("value")).agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))
        .select(*by, F.lit("weekday").alias("dimension"), "value", F.lit(-1).alias("level"), "rows", "accuracy"),
        scored.groupBy(*by, hour.alias("value"), F.col("actual_level").alias("level"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))
        .select(*by, F.lit("hour_recall").alias("dimension"), "value", "level", "rows", "accuracy"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def metrics_long(metrics: DataFrame, by: list[str]) -> DataFrame:
    """Classification metric columns as (metric, value) rows."""
    pairs = ", ".join(f"'{m}', {m}" for m in CLASS_METRICS)
    return metrics.selectExpr(*by, f"stack({len(CLASS_METRICS)}, {pairs}) as (metric, value)")


def error_ranges(scored: DataFrame, by: list[str], past: Column, share: float = 0.8) -> DataFrame:
    """Range around each later forecast that held ``share`` of the group's past actual values.

    Groups are those of ``by`` and of the forecast's demand level.  Only rows
    that are ``past`` teach a range, and only the others get one.
    """
    rows = scored.withColumns({"_level": demand_level(F.greatest("predicted", F.lit(0.0))), "_past": past})
    tails = {"_low": (1 - share) / 2, "_high": (1 + share) / 2}
    errors = quantiles(rows.where("_past"), [*by, "_level"], F.col("actual") - F.col("predicted"), tails)
    bound = lambda error: F.when(F.col(error).isNotNull(), F.greatest(F.col("predicted") + F.col(error), F.lit(0.0)))
    ranged = rows.where("not _past").join(errors, [*by, "_level"], "left").withColumns({"lower": bound("_low"), "upper": bound("_high")})
    within = (F.col("actual") >= F.col("lower") - 1e-9) & (F.col("actual") <= F.col("upper") + 1e-9)
    return ranged.withColumn("covered", within).drop("_level", "_past", "_low", "_high")


def sample_per_group(df: DataFrame, by: list[str], keys: list[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows of each group, or all if it has no more: those with the smallest seeded hash of their keys.

    The choice depends on neither the order nor the partitions of the rows.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), *by, *keys))
    return top_k_per_group(hashed, by, [F.col("_hash"), *map(F.col, keys)], n, salt_col="_hash").drop("_hash", "rank")
