"""Failure model: boosted-tree training (MLlib), validation, tuning, scoring and risk reporting.

Fitting and scoring are distributed MLlib jobs over DataFrames. Only model
metadata (28 importances, a handful of fold counts) reaches the driver.
"""

from __future__ import annotations

import random
import time as _time
from dataclasses import asdict, dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import MICROS_PER_HOUR, micros, utc_hour
from fleetpulse.operators.features import CRITICAL_CODES, FEATURES, apply_scaler


#: Folds that are fitted at the same time; each keeps its training rows in Spark's cache.
FOLDS_AT_ONCE = 4


@dataclass(frozen=True)
class Params:
    """Boosted-tree settings, defaulting to the standard training run.

    ``reg_alpha`` and ``reg_lambda`` are recorded with a trial but MLlib's
    gradient-boosted trees have no leaf-weight penalties to pass them to.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample: float = 0.8
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0


def gbt_pipeline(params: Params = Params(), seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        labelCol="label",
        featuresCol="features",
        weightCol="weight",
        maxIter=int(params.n_estimators),
        maxDepth=int(params.max_depth),
        stepSize=float(params.learning_rate),
        subsamplingRate=float(params.subsample),
        featureSubsetStrategy=str(round(float(params.colsample), 4)),
        seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


def class_counts(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def fit(train: DataFrame, params: Params = Params(), seed: int = 42) -> PipelineModel:
    """Fit the classifier; fails when the training rows hold one class only.

    Failures are rare, so each weighs as much as ``negatives / positives`` other rows.
    """
    pos, neg = class_counts(train)
    if pos == 0 or neg == 0:
        raise ValueError(f"training rows hold one class only ({pos} positives, {neg} negatives)")
    weight = F.when(F.col("label") == 1, neg / pos).otherwise(1.0)
    return gbt_pipeline(params, seed).fit(train.withColumn("label", F.col("label").cast("double")).withColumn("weight", weight))


def probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``score`` = predicted failure probability."""
    out = model.transform(df)
    return out.withColumn("score", vector_to_array(F.col("probability"))[1]).drop("features", "rawPrediction", "probability", "prediction")


def roc_auc(scored: DataFrame) -> float:
    """Area under ROC of ``score`` against ``label``; 0.5 when one class is absent."""
    pos, neg = class_counts(scored)
    if pos == 0 or neg == 0:
        return 0.5
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored.withColumn("label", F.col("label").cast("double"))))


def importances(model: PipelineModel) -> DataFrame:
    """Per feature: importance (sums to 1 unless the model has no split) and rank."""
    spark = SparkSession.getActiveSession()
    values = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(values)
    values = [v / total if total > 0 else 0.0 for v in values]
    df = spark.createDataFrame(list(zip(FEATURES, [float(v) for v in values])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def cross_validate(indexed: DataFrame, k: int = 5, params: Params = Params()) -> DataFrame:
    """Expanding-window folds over ``row_index``: fold i trains on [0, i*f), validates on [i*f, (i+1)*f)."""
    spark = indexed.sparkSession
    n = indexed.count()
    f = n // k

    def validate(i: int) -> tuple | None:
        lo, hi = i * f, min((i + 1) * f, n)
        train = indexed.filter(F.col("row_index") < lo)
        valid = indexed.filter((F.col("row_index") >= lo) & (F.col("row_index") < hi))
        if lo < 10 or hi - lo < 5 or 0 in class_counts(train):
            return None
        return i, lo, hi - lo, roc_auc(probabilities(fit(train, params), valid))

    # A fit is a long row of short jobs, so folds side by side fill the cores that one leaves idle.
    with ThreadPool(max(min(k, FOLDS_AT_ONCE), 1)) as pool:
        rows = [row for row in pool.map(inheritable_thread_target(spark)(validate), range(1, k + 1), chunksize=1) if row]
    schema = "fold int, train_rows bigint, valid_rows bigint, auc double"
    if not rows:
        df = spark.createDataFrame([(0, 0, 0, None)], schema)
        return df.withColumn("mean_auc", F.lit(0.0)).withColumn("std_auc", F.lit(0.0))
    df = spark.createDataFrame(rows, schema)
    stats = df.agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    return df.crossJoin(stats)


def random_params(rng: random.Random) -> Params:
    return Params(
        n_estimators=rng.randint(50, 300),
        max_depth=rng.randint(3, 10),
        learning_rate=rng.uniform(0.01, 0.3),
        subsample=rng.uniform(0.6, 1.0),
        colsample=rng.uniform(0.6, 1.0),
        reg_alpha=rng.uniform(0.0, 10.0),
        reg_lambda=rng.uniform(0.0, 10.0),
    )


def tune(indexed: DataFrame, trials: int = 100, timeout_seconds: float = 3600, folds: int = 5, seed: int = 42) -> DataFrame:
    """Seeded random search scored by mean fold AUC; stops at ``trials`` or the time budget.

    The budget is checked between trials, so the first one always counts.
    """
    spark = indexed.sparkSession
    rng = random.Random(seed)
    start = _time.monotonic()
    rows = []
    for trial in range(1, trials + 1):
        params = random_params(rng)
        if rows and _time.monotonic() - start > timeout_seconds:
            break
        cv = cross_validate(indexed, folds, params).first()
        p = asdict(params)
        rows.append((trial, p["n_estimators"], p["max_depth"], p["learning_rate"], p["subsample"], p["colsample"],
                     p["reg_alpha"], p["reg_lambda"], float(cv["mean_auc"])))
    schema = ("trial int, n_estimators int, max_depth int, learning_rate double, subsample double, colsample double, "
              "reg_alpha double, reg_lambda double, mean_auc double")
    df = spark.createDataFrame(rows, schema)
    best = Window.orderBy(F.col("mean_auc").desc(), F.col("trial"))
    return df.withColumn("best", F.row_number().over(best) == 1)


def best_params(trials: DataFrame) -> Params:
    row = trials.filter("best").first()
    if row is None:
        return Params()
    return Params(row["n_estimators"], row["max_depth"], row["learning_rate"], row["subsample"], row["colsample"],
                  row["reg_alpha"], row["reg_lambda"])


def ranking_curve(scored: DataFrame) -> DataFrame:
    """Per distinct score: counts at or above it, precision, recall and false-positive rate.

    Rows are first reduced to one per distinct score; the cumulative sums run
    over that reduced table.
    """
    by_score = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    down = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = by_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    c = by_score.withColumn("tp", F.sum("pos").over(down)).withColumn("fp", F.sum("neg").over(down)).crossJoin(totals)
    return c.select(
        F.col("score").alias("threshold"),
        "pos",
        "neg",
        "tp",
        "fp",
        "P",
        "N",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp"), F.col("P")).alias("recall"),
        F.try_divide(F.col("fp"), F.col("N")).alias("false_positive_rate"),
    )


def ranking_metrics(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ROC AUC (ties count one half) and trapezoid PR area; and the curve points."""
    curve = ranking_curve(scored)
    up = Window.orderBy(F.col("threshold").desc())
    c = curve.withColumn("prev_recall", F.coalesce(F.lag("recall").over(up), F.lit(0.0))).withColumn(
        "prev_precision", F.coalesce(F.lag("precision").over(up), F.lit(1.0))
    ).withColumn("fp_before", F.col("fp") - F.col("neg"))
    # A positive at score s outranks the negatives below s and ties half of those at s.
    agg = c.agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("fp_before") - F.col("neg") + F.col("neg") * F.lit(0.5))).alias("_u"),
        F.sum((F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / F.lit(2.0)).alias("_pr"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    out = scored.agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives")
    ).crossJoin(agg).select(
        "positives",
        "negatives",
        F.when(both, F.col("_u") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.abs(F.col("_pr"))).alias("pr_auc"),
    )
    return out, curve.select("threshold", "precision", "recall", "false_positive_rate")


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per class 0 and 1: support, tp, fp, fn, precision, recall, F1; accuracy on both rows."""
    pred = (F.col("score") > threshold).cast("int")
    d = scored.select(F.col("label").cast("int").alias("y"), pred.alias("p"))
    c = d.agg(
        F.count_if((F.col("y") == 1) & (F.col("p") == 1)).alias("tp1"),
        F.count_if((F.col("y") == 0) & (F.col("p") == 1)).alias("fp1"),
        F.count_if((F.col("y") == 1) & (F.col("p") == 0)).alias("fn1"),
        F.count_if((F.col("y") == 0) & (F.col("p") == 0)).alias("tn1"),
    )

    def row(cls: int, tp: Column, fp: Column, fn: Column, support: Column) -> Column:
        prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
        rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
        f1 = F.when(prec + rec > 0, F.lit(2.0) * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        return F.struct(
            F.lit(cls).alias("class"), support.alias("support"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
            prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
        )

    tp1, fp1, fn1, tn1 = (F.col(x) for x in ("tp1", "fp1", "fn1", "tn1"))
    total = tp1 + fp1 + fn1 + tn1
    acc = F.when(total > 0, (tp1 + tn1) / total).otherwise(F.lit(0.0))
    rows = F.array(row(0, tn1, fn1, fp1, tn1 + fp1), row(1, tp1, fp1, fn1, tp1 + fn1))
    return c.select(F.inline(rows), acc.alias("accuracy")).select(
        F.col("class").cast("int"), F.col("support").cast("long"), F.col("tp").cast("long"), F.col("fp").cast("long"),
        F.col("fn").cast("long"), "precision", "recall", "f1", "accuracy",
    )


def risk_level(p: Column) -> Column:
    return F.when(p >= 0.8, "critical").when(p >= 0.6, "high").when(p >= 0.4, "medium").otherwise("low")


def confidence(p: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * F.abs(p - F.lit(0.5))))


def risk_bands(pred_log: DataFrame) -> DataFrame:
    """Confidence and risk level per logged prediction; unavailable ones are 0.5 and unknown."""
    ok = F.col("prediction_available") & F.col("failure_probability").isNotNull()
    p = F.when(ok, F.col("failure_probability")).otherwise(F.lit(0.5))
    return pred_log.select(
        "prediction_id",
        "atm_id",
        p.alias("failure_probability"),
        F.when(ok, confidence(F.col("failure_probability"))).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(ok, risk_level(F.col("failure_probability"))).otherwise(F.lit("unknown")).alias("risk_level"),
    )


def risk_factors(features: DataFrame, importance: DataFrame, k: int = 5, min_importance: float = 0.01) -> DataFrame:
    """Each machine's top ``k`` features by importance times absolute unscaled value.

    ``importance`` has ``feature, importance``; it has one row per model
    feature (28), so it is broadcast.
    """
    pos = F.create_map(*[x for i, f in enumerate(FEATURES) for x in (F.lit(f), F.lit(i + 1))])
    long = features.select(
        "atm_id", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES]))
    )
    imp = F.broadcast(importance.filter(F.col("importance") > min_importance).select("feature", "importance"))
    d = long.join(imp, "feature").withColumn("contribution", F.col("importance") * F.abs(F.col("value")))
    d = d.withColumn("_pos", pos[F.col("feature")])
    w = Window.partitionBy("atm_id").orderBy(F.col("contribution").desc(), F.col("_pos"))
    d = d.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return d.select("atm_id", "rank", "feature", "importance", "value", "contribution")


def latest_predictions(pred_log: DataFrame, as_of_col: Column) -> DataFrame:
    """Each machine's newest logged prediction at ``as_of`` (then the greatest id)."""
    d = pred_log.filter(F.col("scored_at") <= as_of_col)
    return d.groupBy("atm_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in pred_log.columns]), F.struct("scored_at", "prediction_id")).alias("r")
    ).select("r.*")


def high_risk_devices(latest: DataFrame, dev: DataFrame, threshold: float = 0.7, limit: int = 20) -> DataFrame:
    """Active machines with an available latest prediction at or above ``threshold``, top ``limit``."""
    checked = latest.filter("prediction_available").join(
        dev.filter(F.col("status") == "active").select("atm_id", "name", "location_address"), "atm_id"
    )
    n = checked.agg(F.count(F.lit(1)).alias("checked_count"))
    hits = checked.filter(F.col("failure_probability") >= threshold)
    top = hits.orderBy(F.col("failure_probability").desc(), "atm_id").limit(limit)
    w = Window.orderBy(F.col("failure_probability").desc(), "atm_id")
    return top.withColumn("position", F.row_number().over(w).cast("int")).crossJoin(n).select(
        "position", "atm_id", "name", "location_address", "failure_probability", "scored_at", "checked_count"
    )


def _top_ids(df: DataFrame, n: int) -> Column:
    ordered = F.sort_array(F.collect_list(F.struct(-F.col("failure_probability"), F.col("atm_id"))))
    return F.transform(F.slice(ordered, 1, n), lambda x: x["atm_id"])


def prediction_summary(latest: DataFrame) -> DataFrame:
    """Totals over latest predictions and the ten highest available machines."""
    avail = F.col("prediction_available")
    p = F.col("failure_probability")
    counts = latest.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(avail).alias("available"),
        F.count_if(~avail).alias("failed"),
        F.count_if(avail & (p > 0.7)).alias("high_risk"),
        F.count_if(avail & (p > 0.8)).alias("critical_risk"),
    )
    top = latest.filter(avail & p.isNotNull()).orderBy(p.desc(), "atm_id").limit(10)
    return counts.crossJoin(top.agg(F.coalesce(_top_ids(top, 10), F.array().cast("array<string>")).alias("top_atms")))


def risk_alerts(latest: DataFrame) -> DataFrame:
    """Fleet alerts: critical when any p > 0.8; high when at least five have 0.7 < p <= 0.8."""
    d = latest.filter(F.col("prediction_available") & F.col("failure_probability").isNotNull())
    p = F.col("failure_probability")
    band = F.when(p > 0.8, "critical").when(p > 0.7, "high")
    d = d.withColumn("severity", band).filter(F.col("severity").isNotNull())
    w = Window.partitionBy("severity").orderBy(p.desc(), "atm_id")
    ranked = d.withColumn("_r", F.row_number().over(w))
    g = ranked.groupBy("severity").agg(
        F.count(F.lit(1)).alias("count"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("_r") <= 5, F.struct("_r", "atm_id")))), lambda x: x["atm_id"]).alias("atms"),
    )
    return g.filter((F.col("severity") == "critical") | (F.col("count") >= 5)).select("severity", "count", "atms")


def score_features(model: PipelineModel | None, features: DataFrame, scaler: DataFrame | None) -> DataFrame:
    """``atm_id, failure_probability`` for feature rows (none when there is no model)."""
    if model is None or scaler is None:
        return features.select("atm_id", F.lit(None).cast("double").alias("failure_probability")).limit(0)
    scaled = apply_scaler(features, scaler)
    return probabilities(model, scaled).select("atm_id", F.col("score").alias("failure_probability"))


def prediction_accuracy(log: DataFrame, tel: DataFrame, hours: int = 4, least: float = 0.8) -> DataFrame:
    """How logged predictions came true within ``hours``, per model version and hour of scoring.

    A failure is a maintenance visit or a critical error. Failures are reduced to the first and
    last one of each machine and stretch of ``hours``: what follows a score within that time lies
    in its own stretch, after it, or in the next one. ``retrain`` marks an accuracy below ``least``.
    """
    span = hours * MICROS_PER_HOUR
    failed = (F.col("status") == "maintenance") | ((F.col("status") == "error") & F.col("error_code").isin(CRITICAL_CODES))
    stretch = F.floor(micros("time") / F.lit(span))
    failures = tel.where(failed).groupBy("atm_id", stretch.alias("stretch")).agg(F.min(micros("time")).alias("first"), F.max(micros("time")).alias("last"))
    newest = tel.agg(F.max(micros("time")).alias("newest"))

    scored = micros("scored_at")
    known = log.where("prediction_available AND failure_probability IS NOT NULL AND NOT isnan(failure_probability)")
    known = known.join(F.broadcast(newest), scored + span <= F.col("newest")).withColumn("stretch", F.floor(scored / F.lit(span)))
    same = failures.select("atm_id", "stretch", F.col("last").alias("same_last"))
    following = failures.select("atm_id", (F.col("stretch") - 1).alias("stretch"), F.col("first").alias("next_first"))
    known = known.join(same, ["atm_id", "stretch"], "left").join(following, ["atm_id", "stretch"], "left")
    fails = F.coalesce(F.col("same_last") > scored, F.lit(False)) | F.coalesce(F.col("next_first") <= scored + span, F.lit(False))
    said = F.col("failure_probability") > 0.5
    counts = known.select("model_version", utc_hour("scored_at").alias("hour"), fails.alias("fails"), said.alias("said")).groupBy("model_version", "hour").agg(
        F.count("*").alias("predictions"), F.count_if(F.expr("said AND fails")).alias("tp"), F.count_if(F.expr("said AND NOT fails")).alias("fp"),
        F.count_if(F.expr("NOT said AND fails")).alias("fn"), F.count_if(F.expr("NOT said AND NOT fails")).alias("tn"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    accuracy = (F.col("tp") + F.col("tn")) / F.col("predictions")
    return counts.select(
        "*", accuracy.alias("accuracy"), share(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        share(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"), (accuracy < least).alias("retrain"),
    )
