"""The drift-gated retraining cycle and its replays.

``drift_detection_run`` is the monthly drift job with run logging;
``monthly_drift_gated_retrain`` runs one full cycle on versioned tables (drift
verdict, combine, and on drift promote and retrain); the replays run the
cycle over every later batch in order and report table sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.local import literal_frame
from churnwatch.operators import drift, runlog, tables
from churnwatch.operators.drift import DriftModel, numeric_long
from churnwatch.plans.drift_jobs import DEFAULT_THRESHOLD, latest_batch
from churnwatch.plans.model_jobs import train_and_log
from churnwatch.plans.table_jobs import import_table
from churnwatch.session import new_workspace, shared_folder
from churnwatch.sources.tables import read_table
from churnwatch.sources.versioned import VersionedTable, exists
from churnwatch.spec import CHURN

DRIFT_EXPERIMENT = "subscriber_drift"


def _struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


class UndecidedDriftError(RuntimeError):
    """A drift score is undefined and no score exceeds the threshold, so the
    verdict is NULL and the cycle must not continue."""


def drift_metrics(training: DataFrame, production: DataFrame,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(metric, value)`` rows of one drift run: ``psi_<feature>`` and
    ``drift_detected``."""
    scores = DriftModel.fit(training).scores(numeric_long(production))
    return drift.metric_rows(scores.withColumn("run", F.lit(1)), ["run"], threshold).drop("run")


def run_drift_check(spark: SparkSession, training: DataFrame, production: DataFrame, batch_id: str,
                    log_path: str, baseline_tag: str, threshold: float = DEFAULT_THRESHOLD) -> tuple[str, list]:
    """Score a batch, append its metrics to the run log under a run id keyed
    by batch and baseline (a retry rewrites the same run), and return the run
    id and the metric rows."""
    run_id = runlog.keyed_run_id(DRIFT_EXPERIMENT, batch_id, baseline_tag)
    metrics = drift_metrics(training, production, threshold)
    runlog.append(runlog.metric_frame(metrics, DRIFT_EXPERIMENT, run_id, batch_id), log_path)
    logged = runlog.read(spark, log_path).filter(F.col("run_id") == run_id).select("metric", "value").collect()
    return run_id, logged


def verdict_of(metric_rows: list) -> int | None:
    value = {r["metric"]: r["value"] for r in metric_rows}.get("drift_detected")
    return None if value is None else int(value)


def drift_detection_run(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Monthly drift job: PSI of the numeric features of one batch against the
    training table and the 0/1 verdict, appended to the run log. Fails when
    the verdict is undefined, after logging the scores."""
    training = read_table(spark, data_dir, "training_records")
    exports = read_table(spark, data_dir, "subscriber_exports")
    batch_id = batch_id or latest_batch(exports)
    production = exports.filter(F.col("batch_id") == F.lit(batch_id))
    log_path = f"{new_workspace(spark, 'drift-run')}/metrics"
    run_id, rows = run_drift_check(spark, training, production, batch_id, log_path, data_dir, threshold)
    if verdict_of(rows) is None:
        raise UndecidedDriftError(f"drift verdict of batch {batch_id} (run {run_id}) is undefined")
    return runlog.read(spark, log_path).filter(F.col("run_id") == run_id).select("metric", "value")


def metrics_table(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                  log_path: str | None = None) -> DataFrame:
    """Log the drift check of every export batch (one run per batch) into an
    append-only metrics table and return the appended rows. Run ids are
    derived from batch and baseline, and each run's rows replace that run's
    partition, so appending a batch again after a retry adds nothing."""
    training = read_table(spark, data_dir, "training_records")
    exports = read_table(spark, data_dir, "subscriber_exports")
    log_path = log_path or f"{new_workspace(spark, 'metrics')}/metrics"
    model = DriftModel.fit(training)
    scores = model.scores(numeric_long(exports, keys=["batch_id"]), keys=["batch_id"])
    long = drift.metric_rows(scores, ["batch_id"], threshold)
    run_id = F.md5(F.concat_ws("\x1f", F.lit(DRIFT_EXPERIMENT), F.col("batch_id"), F.lit(data_dir)))
    rows = runlog.metric_frame(long, DRIFT_EXPERIMENT, run_id, F.col("batch_id"))
    runlog.append(rows, log_path)
    return runlog.read(spark, log_path).select(
        "experiment_name", "run_id", "batch_id", "metric", "value", "logged_at")


# -- one cycle on versioned tables -------------------------------------------------

@dataclass
class CycleState:
    """Where a deployment keeps its tables, models and logs."""

    spark: SparkSession
    root: str

    @property
    def training(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/training", CHURN.canonical_schema())

    @property
    def backlog(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/backlog", CHURN.canonical_schema())

    @property
    def log_path(self) -> str:
        return f"{self.root}/metrics"

    @property
    def verdicts_path(self) -> str:
        return f"{self.root}/verdicts"

    def recorded_verdict(self, batch_id: str) -> tuple[bool, int | None]:
        """``(found, verdict)`` recorded for a batch by an earlier attempt."""
        if not exists(self.spark, self.verdicts_path):
            return False, None
        rows = (self.spark.read.schema("drift_detected int, batch_id string").parquet(self.verdicts_path)
                .filter(F.col("batch_id") == batch_id).collect())
        return (True, rows[0]["drift_detected"]) if rows else (False, None)

    def record_verdict(self, batch_id: str, verdict: int | None) -> None:
        """Keyed by batch: a retry overwrites its own record only."""
        df = self.spark.createDataFrame([(verdict, batch_id)], "drift_detected int, batch_id string")
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.verdicts_path))


def run_cycle(state: CycleState, exports: DataFrame, batch_id: str,
              threshold: float = DEFAULT_THRESHOLD) -> dict:
    """One monthly cycle: verdict (recorded before anything changes and
    reused on retry), combine the batch into the backlog, and on drift promote
    the backlog and retrain. A NULL verdict fails the cycle and changes
    nothing."""
    training, backlog = state.training, state.backlog
    found, verdict = state.recorded_verdict(batch_id)
    if not found:
        production = exports.filter(F.col("batch_id") == F.lit(batch_id))
        _, rows = run_drift_check(state.spark, training.read(), production, batch_id, state.log_path,
                                  f"{training.root}@{training.current()}", threshold)
        verdict = verdict_of(rows)
        state.record_verdict(batch_id, verdict)
    if verdict is None:
        raise UndecidedDriftError(f"drift verdict of batch {batch_id} is undefined; cycle stopped")
    tables.combine_into(backlog, exports, batch_id)
    if verdict == 1:
        tables.promote_into(training, backlog)
        train_and_log(state.spark, training.read(), state.root)
    t = training.read()
    pending = tables.batches_not_in(backlog.read(), t)
    return {
        "batch_id": batch_id,
        "drift_detected": verdict,
        "training_rows": t.count(),
        "backlog_rows": pending.count(),
        "retrained": verdict == 1,
    }


CYCLE_SCHEMA = "batch_id string, drift_detected int, training_rows long, backlog_rows long, retrained boolean"


def monthly_drift_gated_retrain(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The monthly cycle for one batch on a deployment seeded from the given
    training table and backlog; reports the verdict and table sizes."""
    exports = read_table(spark, data_dir, "subscriber_exports")
    batch_id = batch_id or latest_batch(exports)
    state = CycleState(spark, new_workspace(spark, "cycle"))
    import_table(spark, f"{state.root}/training", data_dir, "training_records")
    import_table(spark, f"{state.root}/backlog", data_dir, "backlog_records")
    row = run_cycle(state, exports, batch_id, threshold)
    return literal_frame(spark, [tuple(row.values())], _struct(CYCLE_SCHEMA))


# -- replays over compressed value counts --------------------------------------------

REPLAY_SCHEMA = "batch_id string, step int, drift_detected int, training_rows long, backlog_rows long"


def value_counts(training: DataFrame, backlog: DataFrame, exports: DataFrame) -> DataFrame:
    """``(source, batch_id, feature, x) -> w``: how often each numeric value
    occurs in each batch of each table. Replays rescan this compact table,
    whose size is bounded by distinct values per batch, not by rows; it is
    checkpointed to the shared folder so the loop survives executor loss."""
    parts = []
    for source, df in (("T", training), ("B", backlog), ("E", exports)):
        parts.append(numeric_long(df.withColumn("source", F.lit(source)), keys=["source", "batch_id"]))
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return long.groupBy("source", "batch_id", "feature", "x").agg(F.sum("w").alias("w"))


def _advance(train: dict, back: dict, batch: str, verdict: int, repromote: bool) -> tuple[dict, dict]:
    """Table contents after one cycle, as multiplicities of (source, batch)."""
    back = {k: m for k, m in back.items() if k[1] != batch}
    back[("E", batch)] = 1
    if verdict == 1:
        train = dict(train)
        for k, m in back.items():
            train[k] = train.get(k, 0) + m
        if not repromote:
            back = {}
    return train, back


def _bucket(x: float | None, lo: float | None, hi: float | None, width: float | None, bins: int) -> int | None:
    """The bucket rule of ``drift.bucket_of`` on plain floats."""
    if x is None or lo is None:
        return None
    if x < lo:
        return -1
    if x > hi:
        return bins
    if hi == lo:
        return 0
    return min(math.floor((x - lo) / width), bins - 1)


class _Parts:
    """Aggregates of the table parts ``(source, batch)`` a replay combines.

    ``stats`` holds, per part and feature, rows, values, value total, minimum
    and maximum (one aggregation). ``counts`` holds per-part bucket counts for
    each set of baseline edges needed so far, all sets of one request in one
    aggregation. Counts are additive over parts for fixed edges, so every
    cycle's baseline and production histograms are sums of these few rows.
    """

    def __init__(self, spark: SparkSession, vc: DataFrame, features: list[str], bins: int = drift.BINS):
        self.spark, self.vc, self.features, self.bins = spark, vc, features, bins
        has_x = F.col("x").isNotNull()
        rows = vc.groupBy("source", "batch_id", "feature").agg(
            F.sum("w").alias("n_rows"),
            F.sum(F.when(has_x, F.col("w")).otherwise(0)).alias("n_values"),
            F.sum(F.col("x") * F.col("w")).alias("sx"),
            F.min("x").alias("vmin"), F.max("x").alias("vmax"),
        ).collect()
        self.stats = {(r["source"], r["batch_id"], r["feature"]): r for r in rows}
        self.counts: dict[tuple, dict] = {}

    def edges(self, mult: dict) -> tuple:
        """Per-feature ``(lo, hi, width, mean, n_rows, n_values)`` of the
        mean-filled union of the parts, as ``DriftModel`` fits them."""
        out = []
        for f in self.features:
            parts = [(self.stats.get((s_, b, f)), m) for (s_, b), m in mult.items()]
            parts = [(st, m) for st, m in parts if st is not None and m > 0]
            nr = sum(st["n_rows"] * m for st, m in parts)
            nv = sum(st["n_values"] * m for st, m in parts)
            sx = sum(st["sx"] * m for st, m in parts if st["sx"] is not None)
            mean = sx / nv if nv else None
            mins = [st["vmin"] for st, _ in parts if st["vmin"] is not None]
            maxs = [st["vmax"] for st, _ in parts if st["vmax"] is not None]
            fill = [mean] if nr > nv and mean is not None else []
            lo = min(mins + fill) if mins or fill else None
            hi = max(maxs + fill) if maxs or fill else None
            width = (hi - lo) / float(self.bins) if lo is not None else None
            out.append((f, lo, hi, width, mean, nr, nv))
        return tuple(out)

    def count(self, edge_sets: list[tuple]) -> None:
        """Per-part bucket counts for edge sets not counted yet (one job)."""
        todo = [e for e in dict.fromkeys(edge_sets) if e not in self.counts]
        if not todo:
            return
        rows = [(i, f, lo, hi, width) for i, e in enumerate(todo) for (f, lo, hi, width, *_rest) in e]
        edges = literal_frame(self.spark, rows, T.StructType([
            T.StructField("set_id", T.IntegerType()), T.StructField("feature", T.StringType()),
            T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
            T.StructField("width", T.DoubleType())]))
        bucket = drift.bucket_of(F.col("x"), F.col("lo"), F.col("hi"), F.col("width"), self.bins)
        got = (self.vc.join(F.broadcast(edges), "feature")
               .withColumn("bucket", bucket).filter(F.col("bucket").isNotNull())
               .groupBy("set_id", "source", "batch_id", "feature", "bucket").agg(F.sum("w").alias("n"))
               .collect())
        for e in todo:
            self.counts[e] = {}
        for r in got:
            self.counts[todo[r["set_id"]]][(r["source"], r["batch_id"], r["feature"], r["bucket"])] = r["n"]

    def histogram(self, edges: tuple, feature: str, mult: dict, fill_mean: float | None) -> list[int]:
        """Counts in buckets ``-1..bins`` of the mean-filled union of parts."""
        spec = next(e for e in edges if e[0] == feature)
        _, lo, hi, width, *_ = spec
        counts = self.counts[edges]
        hist = [0] * (self.bins + 2)
        missing = 0
        for (s_, b), m in mult.items():
            st = self.stats.get((s_, b, feature))
            if st is None or m == 0:
                continue
            missing += (st["n_rows"] - st["n_values"]) * m
            for k in range(-1, self.bins + 1):
                hist[k + 1] += counts.get((s_, b, feature, k), 0) * m
        placed = _bucket(fill_mean, lo, hi, width, self.bins)
        if placed is not None:
            hist[placed + 1] += missing
        return hist

    def verdict(self, base: dict, batch: str, threshold: float) -> int | None:
        """Drift verdict of export batch ``batch`` against the union ``base``."""
        edges = self.edges(base)
        self.count([edges])
        prod = {("E", batch): 1}
        above = undefined = False
        for f, lo, hi, width, mean, nr, nv in edges:
            st = self.stats.get(("E", batch, f))
            p_nv = st["n_values"] if st else 0
            p_mean = st["sx"] / p_nv if p_nv else None
            base_hist = self.histogram(edges, f, base, mean)[1:-1]
            prod_hist = self.histogram(edges, f, prod, p_mean)[1:-1]
            b_total, p_total = sum(base_hist), sum(prod_hist)
            if not nv or not p_nv or hi == lo or p_total == 0 or b_total == 0:
                undefined = True
                continue
            psi = 0.0
            for n_e, n_a in zip(base_hist, prod_hist):
                e, a = n_e / b_total, n_a / p_total
                psi += (a - e) * math.log((a + drift.EPSILON) / (e + drift.EPSILON))
            above = above or psi > threshold
        return 1 if above else (None if undefined else 0)


def replay(spark: SparkSession, data_dir: str, repromote: bool = False,
           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Replay the drift-gated cycle over every export batch after the training
    table's last batch, in order.

    Tables are multisets of ``(source, batch)`` parts, tracked on the driver
    as multiplicities (one number per part). Spark reduces the tables to
    per-part statistics and per-part bucket counts for each set of baseline
    edges the replay needs; histograms are additive over parts for fixed
    edges, and a baseline's edges change only when its range widens, so a
    whole replay costs a few aggregating passes instead of one per cycle.
    The edge sets of the all-drift path are counted up front in one job; a
    cycle that does not drift may need one more.
    """
    shared_folder(spark)
    training = read_table(spark, data_dir, "training_records")
    backlog = read_table(spark, data_dir, "backlog_records")
    exports = read_table(spark, data_dir, "subscriber_exports")
    vc = value_counts(training, backlog, exports).checkpoint(eager=True)
    parts = _Parts(spark, vc, list(CHURN.numeric))
    sizes = {(s_, b): st["n_rows"] for (s_, b, f), st in parts.stats.items() if f == CHURN.numeric[0]}
    t_batches = sorted(b for s_, b in sizes if s_ == "T")
    last = t_batches[-1] if t_batches else ""
    later = sorted(b for s_, b in sizes if s_ == "E" and b > last)
    train = {("T", b): 1 for b in t_batches}
    back = {("B", b): 1 for s_, b in sizes if s_ == "B" and (repromote or b not in t_batches)}

    planned, t, bk = [], train, back
    for b in later:
        planned.append(parts.edges(t))
        t, bk = _advance(t, bk, b, 1, repromote)
    parts.count(planned)

    out = []
    for step, b in enumerate(later, start=1):
        v = parts.verdict(train, b, threshold)
        if v is None:
            break
        train, back = _advance(train, back, b, v, repromote)
        t_rows = sum(sizes.get(k, 0) * m for k, m in train.items())
        b_rows = sum(sizes.get(k, 0) * m for k, m in back.items())
        out.append((b, step, int(v), int(t_rows), int(b_rows)))
    return literal_frame(spark, out, _struct(REPLAY_SCHEMA))


def retrain_cycle_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table sizes after each replayed monthly cycle (backlog emptied on
    every retrain)."""
    return replay(spark, data_dir, repromote=False)


def backlog_growth_repromote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same replay with a backlog that is never emptied and re-added in
    full at every drifted cycle, showing the quadratic training growth."""
    return replay(spark, data_dir, repromote=True)


def approx_psi_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                       seed: int = 7) -> DataFrame:
    """PSI per batch from Bernoulli samples of the training table and of the
    exports, for cheap drift screening of very large tables; reports the
    sampled row counts next to each score."""
    training = read_table(spark, data_dir, "training_records").sample(fraction=fraction, seed=seed)
    exports = read_table(spark, data_dir, "subscriber_exports").sample(fraction=fraction, seed=seed + 1)
    scores = DriftModel.fit(training).scores(numeric_long(exports, keys=["batch_id"]), keys=["batch_id"])
    return scores.select("batch_id", "feature", "psi", "n_baseline", "n_production", "status",
                         F.lit(fraction).alias("fraction"))
