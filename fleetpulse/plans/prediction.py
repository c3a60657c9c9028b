"""Failure-prediction jobs: labels and samples, training with validation, scoring, risk reports.

Models live in a model store folder (default ``<work root>/models``): each
training run writes ``v<N>/`` with the fitted pipeline, its scaler and its
test metrics, and then names it in ``latest/``. Scoring jobs load that version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ts_lit, to_datetime
from fleetpulse.operators import features as fx
from fleetpulse.operators import model as mdl
from fleetpulse.operators.features import FEATURES
from fleetpulse.plans.defaults import REPORT_AS_OF
from fleetpulse.session import run_folder, work_root
from fleetpulse.sources.store import write_snapshot
from fleetpulse.sources.tables import read_table, readings, registry

REFRESH_AS_OF = "2026-03-30 18:02:00"
EXTRA_SCORE_IDS = [" atm-kvo-0000 ", "ATM-ABC-9999"]
FACTOR_TYPE = "array<struct<feature:string,importance:double,value:double,contribution:double>>"


def models_folder(spark: SparkSession, models_dir: str | None = None) -> str:
    return models_dir or f"{work_root(spark)}/models"


def _names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in ``folder``, by name; nothing if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def save_model(model: PipelineModel, scaler: DataFrame, metrics: DataFrame, folder: str) -> int:
    """Write the model with its scaler and metrics as a new version, which nobody loads yet."""
    version = 1 + max((int(name[1:]) for name in _names(scaler.sparkSession, folder) if name[1:].isdigit()), default=0)
    target = f"{folder}/v{version}"
    model.write().save(f"{target}/model")
    scaler.write.parquet(f"{target}/scaler")
    metrics.withColumn("version", F.lit(version)).write.parquet(f"{target}/metrics")
    return version


def promote(spark: SparkSession, folder: str, version: int) -> None:
    """Make ``version`` the latest one.

    An empty file with the next number names it. Files appear at once or not at all, so a
    reader gets the model and the scaler of one version, the old or the new.
    """
    number = len(_names(spark, f"{folder}/latest"))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/latest/{number:08d}-v{version}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()


def load_latest(spark: SparkSession, folder: str):
    """(model, scaler, version) of the latest model, or (None, None, None)."""
    promoted = _names(spark, f"{folder}/latest")
    if not promoted:
        return None, None, None
    name = promoted[-1].split("-")[1]
    return PipelineModel.load(f"{folder}/{name}/model"), spark.read.parquet(f"{folder}/{name}/scaler"), int(name[1:])


def failure_labels(spark: SparkSession, root: str, hours=4, direction="after") -> DataFrame:
    return fx.failure_labels(readings(spark, root), hours, direction)


def training_samples(spark: SparkSession, root: str) -> DataFrame:
    return fx.training_samples(readings(spark, root))


def _samples(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Training samples written once and read back: every later step reuses them."""
    return write_snapshot(fx.training_samples(readings(spark, root)), f"{out}/samples")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return fx.class_balance(fx.training_samples(readings(spark, root)))


def time_split(spark: SparkSession, root: str, fraction=0.8) -> DataFrame:
    return fx.time_split(fx.training_samples(readings(spark, root)), fraction).select("atm_id", "time", "row_index", "split")


def _split(spark: SparkSession, root: str, out: str, fraction=0.8) -> DataFrame:
    return write_snapshot(fx.time_split(_samples(spark, root, out), fraction), f"{out}/split")


def standardize_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "standardize_features")
    return fx.standardize(fx.training_head(_samples(spark, root, out)))


def train_failure_model(spark: SparkSession, root: str, params: mdl.Params = mdl.Params(), out: str | None = None,
                        models_dir: str | None = None) -> DataFrame:
    """Fit on the scaled training split, save model and scaler, return ranked importances."""
    out = out or run_folder(spark, "train_failure_model")
    split = _split(spark, root, out)
    imp, _ = _train_and_save(split, params, models_folder(spark, models_dir))
    return imp.withColumn("top10", F.col("rank") <= 10)


def _train_and_save(split: DataFrame, params: mdl.Params, folder: str):
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    scaler = fx.standardize(train)
    scaler = write_snapshot(scaler, f"{folder}-work/scaler")
    model = mdl.fit(fx.apply_scaler(train, scaler), params)
    scored = write_snapshot(
        mdl.probabilities(model, fx.apply_scaler(test, scaler)).select("atm_id", "time", "label", "score"),
        f"{folder}-work/test_scores",
    )
    summary, curve = mdl.ranking_metrics(scored)
    report = mdl.classification_report(scored)
    metrics = summary.crossJoin(report.agg(F.collect_list(F.struct(*report.columns)).alias("classification_report")))
    version = save_model(model, scaler, metrics, folder)
    curve.write.mode("overwrite").parquet(f"{folder}/v{version}/test_curve")
    promote(split.sparkSession, folder, version)
    return mdl.importances(model), version


def failure_model_training(spark: SparkSession, root: str, tune: bool = False, out: str | None = None,
                           models_dir: str | None = None) -> DataFrame:
    """Label, sample, split, scale, validate, (tune,) fit, evaluate and save a versioned model."""
    out = out or run_folder(spark, "failure_model_training")
    folder = models_folder(spark, models_dir)
    split = _split(spark, root, out)
    balance = fx.class_balance(split)
    if not balance.first()["trainable"]:
        raise ValueError("training samples hold one class only")
    params = mdl.Params()
    if tune:
        trials = mdl.tune(split.select("row_index", "label", *FEATURES), trials=20, timeout_seconds=600, folds=3)
        trials.write.mode("overwrite").parquet(f"{out}/tuning")
        params = mdl.best_params(trials)
    cv = mdl.cross_validate(split.select("row_index", "label", *FEATURES), 5, params)
    cv.write.mode("overwrite").parquet(f"{out}/cross_validation")
    imp, _ = _train_and_save(split, params, folder)
    return imp


def cross_validate_model(spark: SparkSession, root: str, k=5, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "cross_validate_model")
    return mdl.cross_validate(_split(spark, root, out).select("row_index", "label", *FEATURES), k)


def tune_failure_model(spark: SparkSession, root: str, trials=20, timeout=600, folds=3, out: str | None = None) -> DataFrame:
    """Random search in quick mode by default (20 trials, 3 folds, 600 s)."""
    out = out or run_folder(spark, "tune_failure_model")
    return mdl.tune(_split(spark, root, out).select("row_index", "label", *FEATURES), trials, timeout, folds)


def _stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """Labels (direction after) with the reading's CPU share as a fixed stand-in score."""
    tel = readings(spark, root)
    labels = fx.failure_labels(tel, 4, "after")
    cpu = tel.select("atm_id", "time", "cpu_usage_percent").dropDuplicates(["atm_id", "time"])
    return labels.join(cpu, ["atm_id", "time"]).select(
        "atm_id", "time", "label", F.coalesce(F.col("cpu_usage_percent") / 100.0, F.lit(0.0)).alias("score")
    )


def ranking_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "ranking_metrics")
    summary, curve = mdl.ranking_metrics(_stand_in_scores(spark, root))
    write_snapshot(curve, f"{out}/curve")
    return summary


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return mdl.classification_report(_stand_in_scores(spark, root))


def feature_window(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours=24, cap=1000) -> DataFrame:
    return fx.feature_window(readings(spark, root), registry(spark, root), as_of, hours, cap)


def device_features(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours=24, cap=1000) -> DataFrame:
    return fx.device_features(fx.feature_window(readings(spark, root), registry(spark, root), as_of, hours, cap))


def _model(spark: SparkSession, root: str, models_dir: str | None, train_if_missing: bool):
    folder = models_folder(spark, models_dir)
    model, scaler, version = load_latest(spark, folder)
    if model is None and train_if_missing:
        failure_model_training(spark, root, models_dir=folder)
        model, scaler, version = load_latest(spark, folder)
    return model, scaler, version


def _requested_ids(spark: SparkSession, dev: DataFrame, extra: list[str]) -> DataFrame:
    """Registry ids then ``extra``, trimmed and upper-cased, first position kept."""
    reg_ids = dev.select(F.col("atm_id").alias("raw"), F.lit(0).alias("_src"), F.col("atm_id").alias("_k"))
    more = spark.createDataFrame([(x, 1, f"{i:08d}") for i, x in enumerate(extra)], "raw string, _src int, _k string")
    ids = reg_ids.unionByName(more).withColumn("atm_id", F.upper(F.trim(F.col("raw"))))
    first = ids.groupBy("atm_id").agg(F.min(F.struct("_src", "_k")).alias("_o"))
    # One row per requested id: the ordered window runs over the id list only.
    w = F.row_number().over(Window.orderBy("_o"))
    return first.withColumn("position", w.cast("int")).select("atm_id", "position")


def score_ids(spark: SparkSession, root: str, ids: DataFrame, as_of, model, scaler) -> DataFrame:
    """Probability per requested id; fallback 0.5 rows without readings or without a model."""
    tel = readings(spark, root)
    feats = fx.device_features(fx.feature_window(tel, ids, as_of))
    scored = mdl.score_features(model, feats, scaler)
    d = ids.join(scored, "atm_id", "left")
    have = F.col("failure_probability").isNotNull()
    reason = F.when(F.lit(model is None), F.lit("no trained model available")).otherwise(F.lit("no readings in the feature window"))
    p = F.when(have, F.col("failure_probability")).otherwise(F.lit(0.5))
    return d.select(
        "atm_id",
        *([c for c in ["position"] if c in ids.columns]),
        p.alias("failure_probability"),
        F.when(have, mdl.confidence(F.col("failure_probability"))).otherwise(F.lit(0.0)).alias("confidence"),
        have.alias("prediction_available"),
        F.when(have, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
    ), feats


def score_devices(spark: SparkSession, root: str, as_of=REPORT_AS_OF, models_dir: str | None = None,
                  train_if_missing: bool = False) -> DataFrame:
    model, scaler, _ = _model(spark, root, models_dir, train_if_missing)
    ids = _requested_ids(spark, registry(spark, root), EXTRA_SCORE_IDS)
    scored, _ = score_ids(spark, root, ids, as_of, model, scaler)
    return scored


def failure_scoring(spark: SparkSession, root: str, as_of=REPORT_AS_OF, models_dir: str | None = None,
                    train_if_missing: bool = False, out: str | None = None) -> DataFrame:
    """Score every registered machine, write the predictions table and append to the log."""
    out = out or run_folder(spark, "failure_scoring")
    model, scaler, version = _model(spark, root, models_dir, train_if_missing)
    ids = registry(spark, root).select("atm_id").distinct()
    scored, feats = score_ids(spark, root, ids, as_of, model, scaler)
    if model is not None:
        factors = mdl.risk_factors(feats, mdl.importances(model))
        lists = factors.groupBy("atm_id").agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct("rank", "feature", "importance", "value", "contribution"))),
                lambda x: F.struct(x["feature"].alias("feature"), x["importance"].alias("importance"),
                                   x["value"].alias("value"), x["contribution"].alias("contribution")),
            ).alias("top_risk_factors")
        )
        scored = scored.join(lists, "atm_id", "left")
    else:
        scored = scored.withColumn("top_risk_factors", F.lit(None))
    empty = F.array().cast(FACTOR_TYPE)
    preds = scored.select(
        "atm_id",
        "failure_probability",
        "confidence",
        F.when(F.col("prediction_available"), mdl.risk_level(F.col("failure_probability"))).otherwise(F.lit("unknown")).alias("risk_level"),
        "prediction_available",
        ts_lit(as_of).alias("timestamp"),
        "reason",
        F.when(F.col("prediction_available"), F.coalesce(F.col("top_risk_factors").cast(FACTOR_TYPE), empty))
        .otherwise(empty)
        .alias("top_risk_factors"),
    )
    preds = write_snapshot(preds, f"{out}/predictions")
    _append_log(preds.select("atm_id", "failure_probability", "prediction_available", "reason", F.col("timestamp").alias("scored_at")),
                f"{out}/prediction_log", version)
    return preds


def _append_log(rows: DataFrame, log: str, version) -> None:
    rows.select(
        F.xxhash64("atm_id", "scored_at").alias("prediction_id"),
        "atm_id",
        "scored_at",
        F.lit(None if version is None else f"v{version}").cast("string").alias("model_version"),
        F.when(F.col("prediction_available"), F.col("failure_probability")).alias("failure_probability"),
        "prediction_available",
        "reason",
    ).write.mode("append").parquet(log)


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    return mdl.risk_bands(read_table(spark, root, "prediction_log"))


def risk_factors(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Top five factors per machine with stand-in importances: position i of 28 weighs i / 406."""
    feats = device_features(spark, root, as_of)
    imp = spark.createDataFrame([(f, (i + 1) / 406.0) for i, f in enumerate(FEATURES)], "feature string, importance double")
    return mdl.risk_factors(feats, imp)


def _latest(spark: SparkSession, root: str, as_of) -> DataFrame:
    return mdl.latest_predictions(read_table(spark, root, "prediction_log"), ts_lit(as_of))


def high_risk_devices(spark: SparkSession, root: str, threshold=0.7, limit=20, as_of=REPORT_AS_OF) -> DataFrame:
    return mdl.high_risk_devices(_latest(spark, root, as_of), registry(spark, root), threshold, limit)


def prediction_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return mdl.prediction_summary(_latest(spark, root, as_of))


def risk_alerts(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    return mdl.risk_alerts(_latest(spark, root, as_of))


def prediction_refresh(spark: SparkSession, root: str, as_of=REFRESH_AS_OF, ttl_seconds=300,
                       models_dir: str | None = None, train_if_missing: bool = False, out: str | None = None) -> DataFrame:
    """Reuse predictions younger than ``ttl_seconds`` and rescore the other machines."""
    out = out or run_folder(spark, "prediction_refresh")
    dev = registry(spark, root)
    ids = dev.select("atm_id").distinct()
    latest = _latest(spark, root, as_of)
    horizon = to_datetime(as_of) - dt.timedelta(seconds=ttl_seconds)
    fresh = latest.filter(F.col("prediction_available") & (F.col("scored_at") > ts_lit(horizon)))
    cached = ids.join(fresh, "atm_id").select(
        "atm_id", F.lit("cached").alias("source"), "failure_probability", "scored_at"
    )
    stale = ids.join(fresh.select("atm_id"), "atm_id", "left_anti")
    model, scaler, version = _model(spark, root, models_dir, train_if_missing)
    scored, _ = score_ids(spark, root, stale, as_of, model, scaler)
    scored = write_snapshot(scored.withColumn("scored_at", ts_lit(as_of)), f"{out}/scored")
    _append_log(scored, f"{out}/prediction_log", version)
    fresh_rows = scored.select("atm_id", F.lit("scored").alias("source"), "failure_probability", "scored_at")
    return cached.unionByName(fresh_rows)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return mdl.prediction_accuracy(read_table(spark, root, "prediction_log"), readings(spark, root))


#: Each model learns from the samples up to its time; both are tested on those after ``RETRAIN_TEST_FROM``.
RETRAIN_UNTIL = {"current": "2026-03-19 20:00:00", "new": "2026-03-26 20:00:00"}
RETRAIN_TEST_FROM = "2026-03-27 00:00:00"


def model_retraining(spark: SparkSession, root: str, params: mdl.Params = mdl.Params(), until: dict[str, str] = RETRAIN_UNTIL,
                     test_from=RETRAIN_TEST_FROM, out: str | None = None, models_dir: str | None = None) -> DataFrame:
    """Train a model on newer readings, compare it with the current one and promote the better.

    Returns a row for each model. One whose training samples hold a single class is neither
    fitted nor saved, and has no ``roc_auc``.
    """
    out = out or run_folder(spark, "model_retraining")
    folder = models_folder(spark, models_dir)
    samples = _samples(spark, root, out)
    test = samples.where(F.col("time") > ts_lit(test_from))
    test_positives, test_negatives = mdl.class_counts(test)
    rows, versions = [], {}
    for name, last in until.items():
        train = samples.where(F.col("time") <= ts_lit(last))
        positives, negatives = mdl.class_counts(train)
        auc = None
        if positives and negatives:
            scaler = write_snapshot(fx.standardize(train), f"{out}/scaler")
            model = mdl.fit(fx.apply_scaler(train, scaler), params)
            scored = write_snapshot(mdl.probabilities(model, fx.apply_scaler(test, scaler)).select("label", "score"), f"{out}/scores")
            metrics, _ = mdl.ranking_metrics(scored)
            auc = metrics.first()["roc_auc"]
            versions[name] = save_model(model, scaler, metrics, folder)
        weight = negatives / positives if positives else 1.0
        rows.append((name, positives + negatives, positives, weight, test_positives + test_negatives, auc))
    best = max(rows, key=lambda row: -1.0 if row[-1] is None else row[-1])[0]
    if best in versions:
        promote(spark, folder, versions[best])
    schema = "model string, train_rows bigint, positives bigint, pos_weight double, test_rows bigint, roc_auc double"
    return spark.createDataFrame(rows, schema).withColumn("promoted", F.col("model") == best)
