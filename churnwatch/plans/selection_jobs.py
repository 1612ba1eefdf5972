"""Jobs that choose between models, and that judge all features of a batch together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.local import literal_frame
from churnwatch.operators import runlog
from churnwatch.operators.joint_drift import separability
from churnwatch.operators.model import fit_churn_model
from churnwatch.operators.selection import PublishedModel, best_candidate, compared, cross_validated
from churnwatch.plans.drift_jobs import export_batch
from churnwatch.plans.model_jobs import TRAINING_EXPERIMENT
from churnwatch.plans.table_jobs import promote_backlog_to_training
from churnwatch.session import new_workspace
from churnwatch.sources.tables import read_table

#: Pairs of iterations and penalty that are tried.
CANDIDATES = [(iterations, penalty) for iterations in (2, 20) for penalty in (0.0, 0.01, 0.1)]


def tune_churn_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Choose iterations and penalty of the churn model by cross-validation.

    The chosen candidate is fitted again on all training rows and stored with its
    preprocessing, as the published model below ``root``.
    """
    root = root or new_workspace(spark, "tune")
    training = read_table(spark, data_dir, "training_records")
    accuracy = cross_validated(training, CANDIDATES)
    chosen = best_candidate(accuracy) if accuracy else None
    if chosen:
        path = f"{root}/models/{runlog.new_run_id()}"
        fit_churn_model(training, max_iter=chosen[0], penalty=chosen[1]).save(path)
        PublishedModel(spark, root).publish(path)
    rows = [(*c, accuracy.get(c), c == chosen) for c in CANDIDATES]
    return literal_frame(spark, rows, T.StructType.fromDDL("max_iterations int, penalty double, mean_accuracy double, chosen boolean"))


def challenger_model_gate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Retrain with the backlog's batches and publish the new model only if it is better.

    The current model is fitted on the training table, the challenger on that table
    with the backlog promoted. Both are stored with their preprocessing and judged on
    the labelled export rows of all months after both tables. The challenger replaces
    the current one below ``root`` if its accuracy is strictly higher. The metrics of
    each go to the run log, as a run of its own.
    """
    root = root or new_workspace(spark, "gate")
    training, backlog = (read_table(spark, data_dir, name) for name in ("training_records", "backlog_records"))
    newest = training.select("batch_id").union(backlog.select("batch_id")).agg(F.max("batch_id")).first()[0]
    later = read_table(spark, data_dir, "subscriber_exports").where(F.col("batch_id") > F.coalesce(F.lit(newest), F.lit("")))
    tables = {"current": training, "challenger": promote_backlog_to_training(spark, data_dir)}
    models, runs = {}, {name: runlog.new_run_id() for name in tables}
    for name, rows in tables.items():
        models[name] = fit_churn_model(rows)
        models[name].save(f"{root}/models/{runs[name]}")
    judged = {r["model"]: r for r in compared(models, later).collect()}
    better = bool(judged) and judged["challenger"]["accuracy"] > judged["current"]["accuracy"]
    winner = "challenger" if better else "current"
    logged = [(runs[name], metric, r[metric]) for name, r in judged.items() for metric in ("accuracy", "f1_score")]
    runlog.append(runlog.metric_frame(literal_frame(spark, logged, T.StructType.fromDDL("run string, metric string, value double")),
                                      TRAINING_EXPERIMENT, F.col("run")), f"{root}/metrics")
    PublishedModel(spark, root).publish(f"{root}/models/{runs[winner]}")
    rows = [(name, table.count(), judged[name]["n_evaluated"] if judged else 0, *(judged[name][m] if judged else None for m in ("accuracy", "f1_score")),
             name == winner) for name, table in tables.items()]
    return literal_frame(spark, rows, T.StructType.fromDDL(
        "model string, n_training_rows long, n_evaluated long, accuracy double, f1_score double, published boolean"))


def joint_drift_newest_batch(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How well a model can tell the newest export batch from the training table.

    This also finds drift that no single feature shows, such as a changed
    correlation. ``control`` compares two random halves of the training table with
    each other, which shows what the number is without any drift.
    """
    training = read_table(spark, data_dir, "training_records")
    halves = training.withColumn("_half", F.rand(seed) < 0.5)
    sides = {"batch": (training, export_batch(spark, data_dir)[0]), "control": (halves.where("_half"), halves.where("not _half"))}
    return literal_frame(spark, [(name, *separability(*pair, seed=seed)) for name, pair in sides.items()],
                         T.StructType.fromDDL("comparison string, n_first long, n_second long, auc double"))
