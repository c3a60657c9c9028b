"""The failure model learns a planted signal, and a reloaded model scores the same."""

import datetime as dt
import random
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetpulse.operators import features as fx
from fleetpulse.operators import model as mdl
from fleetpulse.operators.features import FEATURES
from fleetpulse.plans import prediction


def _samples(spark, n=1500, seed=3):
    # Made-up feature rows: failures follow high CPU and a critical code.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        vals = [rnd.random() * 100 for _ in FEATURES]
        score = vals[FEATURES.index("cpu_usage_mean")] / 100 + (0.5 if rnd.random() < 0.1 else 0.0)
        label = 1 if score + rnd.gauss(0, 0.1) > 0.9 else 0
        rows.append((f"M{i % 40}", i, label, *vals))
    schema = "atm_id string, row_index long, label int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_planted_signal_and_reload(spark, tmp_path):
    data = _samples(spark)
    train = data.filter(F.col("row_index") < 1200)
    test = data.filter(F.col("row_index") >= 1200)
    scaler = fx.standardize(train)
    model = mdl.fit(fx.apply_scaler(train, scaler), mdl.Params(n_estimators=20, max_depth=4))
    scored = mdl.probabilities(model, fx.apply_scaler(test, scaler))
    assert mdl.roc_auc(scored) > 0.8
    imp = mdl.importances(model).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert min(imp, key=lambda r: r.rank).feature == "cpu_usage_mean"
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = mdl.probabilities(PipelineModel.load(path), fx.apply_scaler(test, scaler))
    a = {r.row_index: r.score for r in scored.select("row_index", "score").collect()}
    b = {r.row_index: r.score for r in again.select("row_index", "score").collect()}
    assert a == b


def test_one_class_training_fails(spark):
    data = _samples(spark, 50).withColumn("label", F.lit(0))
    try:
        mdl.fit(data)
    except ValueError:
        return
    raise AssertionError("training on one class must fail")


def test_retraining_promotes_the_better_model(spark, tmp_path):
    # Made-up readings: machines run hot before they fail. Early on, no machine fails.
    rnd = random.Random(5)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for machine in range(6):
        for hour in range(24 * 12):
            hot = hour > 72 and (hour + 11 * machine) % 30 in range(4)
            status = "error" if hot else "online"
            code = "E002" if hot else None
            heat = 80.0 + rnd.random() if (hour + 1 + 11 * machine) % 30 in range(5) else 30.0
            rows.append((f"ATM-T-{machine:04d}", start + dt.timedelta(hours=hour), status, 1, 50.0, 20.0, heat, 40.0, 40.0, "connected", 5, code, None))
    schema = (
        "atm_id string, time timestamp, status string, uptime_seconds int, cash_level_percent double, temperature_celsius double, "
        "cpu_usage_percent double, memory_usage_percent double, disk_usage_percent double, network_status string, "
        "network_latency_ms int, error_code string, error_message string"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/telemetry_readings.parquet")
    until = {"current": start + dt.timedelta(hours=70), "new": start + dt.timedelta(hours=200)}
    models = str(tmp_path / "models")
    retrain = lambda until: prediction.model_retraining(
        spark, str(tmp_path), mdl.Params(n_estimators=3, max_depth=3), until, start + dt.timedelta(hours=204), models_dir=models
    )
    current, new = retrain(until).collect()
    assert (current.positives, current.pos_weight, current.roc_auc, current.promoted) == (0, 1.0, None, False)
    assert new.promoted and new.roc_auc > 0.7 and new.pos_weight == (new.train_rows - new.positives) / new.positives
    assert prediction.load_latest(spark, models)[2] == 1

    # The same samples give the same model, and then the current one stays.
    current, new = retrain({"current": until["new"], "new": until["new"]}).collect()
    assert current.roc_auc == new.roc_auc and current.promoted and not new.promoted
    model, scaler, version = prediction.load_latest(spark, models)
    assert version == 2 and scaler.count() == len(FEATURES) and mdl.importances(model).count() == len(FEATURES)


def test_folds_are_fitted_side_by_side(spark, monkeypatch):
    # Two fits wait for each other, which fails if one must end before the next begins.
    together = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(mdl, "fit", lambda train, params: together.wait())
    monkeypatch.setattr(mdl, "probabilities", lambda model, valid: valid)
    monkeypatch.setattr(mdl, "roc_auc", lambda scored: 0.75)
    rows = mdl.cross_validate(_samples(spark, 1500), 5).collect()
    assert [(r.fold, r.train_rows, r.valid_rows, r.auc) for r in rows] == [(k, 300 * k, 300, 0.75) for k in range(1, 5)]


def test_training_head_is_the_train_split(spark):
    samples = _samples(spark, 203).withColumn("time", F.timestamp_seconds(F.floor(F.col("row_index") / 7) * 40000)).drop("row_index")
    keys = lambda d: {(r.atm_id, r.time) for r in d.select("atm_id", "time").collect()}
    for fraction in (0.0, 0.5, 0.8, 1.0):
        wanted = keys(fx.time_split(samples, fraction).where("split = 'train'"))
        head = fx.training_head(samples, fraction)
        assert head.count() == len(wanted) and keys(head) == wanted
