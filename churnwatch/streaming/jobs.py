"""Structured Streaming jobs over landed export files and the run log.

Exactly-once results come from idempotent, keyed writes:

* jobs that keep rows write each micro-batch into its own ``epoch=<id>``
  partition with dynamic partition overwrite, so a micro-batch replayed after
  a failure rewrites exactly its own rows;
* running aggregates use Spark's stateful streaming aggregation (state kept
  in the checkpoint) in update mode and upsert the changed keys, each key
  being its own partition;
* scoring uses the exactly-once parquet file sink.

The first landing of a file is decided by ``landed_at`` values, never by the
order in which files arrive, so results do not depend on how the stream is
split into micro-batches or where it is stopped and restarted.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from math import inf, isfinite

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnwatch.functions.columns import month_start
from churnwatch.operators import drift, quality, runlog
from churnwatch.operators.cleaning import MissingColumnsError
from churnwatch.operators.drift import DriftModel, numeric_long
from churnwatch.operators.level_test import level_changes
from churnwatch.operators.model import ChurnModel
from churnwatch.operators.tables import batches_not_in, canonical_rows
from churnwatch.operators.tracking import DRIFT_EXPERIMENT, DRIFT_METRICS, decision
from churnwatch.session import partitioned_writer
from churnwatch.sources.tables import TRACKING_METRICS_SCHEMA
from churnwatch.sources.versioned import exists
from churnwatch.spec import CHURN

DRIFT_FILE_EXPERIMENT = "subscriber_drift_file"


def check_landed_files(spark: SparkSession, landing_dir: str, root: str) -> None:
    """Fail if a landed file lacks a declared column, naming file and columns.

    A stream reads every file under the declared schema and would take a column that
    is not there for NULL. Only the footers of files not checked before are read;
    the list of checked files lies below ``root``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_dir).select("path")
    known = f"{root}/checked"
    if exists(spark, known):
        files = files.join(spark.read.schema("path string").parquet(known), "path", "left_anti")
    new = [r["path"] for r in files.collect()]
    with ThreadPoolExecutor(16) as pool:
        for path, columns in zip(new, pool.map(lambda path: spark.read.parquet(path).columns, new), strict=True):
            missing = [c for c in CHURN.export_schema().names if c not in columns]
            if missing:
                raise MissingColumnsError(missing, path)
    if new:
        spark.createDataFrame([(path,) for path in new], "path string").coalesce(1).write.mode("append").parquet(known)


def export_stream(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed export files as a stream, read with the declared schema once their own columns are checked."""
    check_landed_files(spark, landing_dir, root)
    reader = spark.readStream.schema(CHURN.export_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def metric_log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run-log files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(TRACKING_METRICS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(log_dir)


def _write_epoch(df: DataFrame, epoch: int, path: str) -> None:
    _upsert(df.withColumn("epoch", F.lit(epoch).cast("long")), ["epoch"], path)


def _upsert(df: DataFrame, keys: list[str], path: str) -> None:
    partitioned_writer(df, *keys).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", sink_path: str | None = None) -> None:
    """Process everything available now, then stop. Progress is kept in the
    checkpoint, so the next run starts where this one ended."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if process is not None:
        writer = writer.foreachBatch(process)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- landing: first landing of each file -----------------------------------------------

class LandingStore:
    """Rows of landed files kept per micro-batch, with a small ledger of
    ``(source_file, landed_at)`` landings seen."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root}/rows"
        self.ledger_path = f"{root}/ledger"

    def ledger(self) -> DataFrame | None:
        if not exists(self.spark, self.ledger_path):
            return None
        return self.spark.read.schema("source_file string, landed_at timestamp, batch_id string") \
            .parquet(self.ledger_path)

    def first_landed(self) -> DataFrame:
        """Earliest landing time per file, over all micro-batches so far."""
        return self.ledger().groupBy("source_file").agg(F.min("landed_at").alias("first_at"))

    def keep_first(self, batch: DataFrame) -> DataFrame:
        """Rows of the micro-batch that belong to each file's earliest landing
        known so far (a later landing of a file already seen is skipped)."""
        in_batch = batch.groupBy("source_file").agg(F.min("landed_at").alias("batch_first"))
        known = self.ledger()
        if known is not None:
            in_batch = in_batch.join(self.first_landed(), "source_file", "left").select(
                "source_file",
                F.least(F.col("batch_first"), F.coalesce(F.col("first_at"), F.col("batch_first"))).alias("keep_at"),
            )
        else:
            in_batch = in_batch.select("source_file", F.col("batch_first").alias("keep_at"))
        # One row per file: sent to all tasks, so that the landed rows stay where they are.
        return batch.join(F.broadcast(in_batch), "source_file").filter(F.col("landed_at") == F.col("keep_at")).drop("keep_at")

    def write(self, kept: DataFrame, epoch: int) -> DataFrame:
        """Store the kept rows, record their landings and return the stored rows.
        The ledger entry is read back from the rows just written, so no plan
        overwrites a path it reads."""
        _write_epoch(kept, epoch, self.rows_path)
        part = f"{self.rows_path}/epoch={epoch}"
        if not exists(self.spark, part):
            return self.spark.createDataFrame([], CHURN.export_schema())
        stored = self.spark.read.schema(CHURN.export_schema()).parquet(part)
        _write_epoch(stored.select("source_file", "landed_at", "batch_id").distinct(), epoch, self.ledger_path)
        return stored

    def _of_first_landings(self, rows: DataFrame) -> DataFrame:
        firsts = self.first_landed().withColumnRenamed("first_at", "landed_at")
        return rows.join(F.broadcast(firsts), ["source_file", "landed_at"], "left_semi")

    def first_landings(self) -> DataFrame:
        """Rows of each file's earliest landing (repeated lines kept)."""
        if self.ledger() is None:
            return self.spark.createDataFrame([], CHURN.export_schema())
        rows = self.spark.read.schema(CHURN.export_schema()).parquet(self.rows_path)
        return self._of_first_landings(rows).select(*[f.name for f in CHURN.export_schema().fields])

    def batches(self) -> DataFrame:
        """``batch_id`` of the first landings, taken from the ledger."""
        if self.ledger() is None:
            return self.spark.createDataFrame([], "batch_id string")
        return self._of_first_landings(self.ledger()).select("batch_id")


def dedup_landing(spark: SparkSession, landing_dir: str, root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean landing: the distinct rows of each file's first landing, second
    landings and exactly repeated lines dropped."""
    store = LandingStore(spark, f"{root}/first_landings")

    def process(batch: DataFrame, epoch: int) -> None:
        store.write(store.keep_first(batch), epoch)

    run_to_end(export_stream(spark, landing_dir, root, max_files_per_trigger), f"{root}/checkpoints/dedup", process)
    # Few lines are repeated. Bringing copies together first keeps tasks from searching their own part for them in vain.
    return store.first_landings().repartition("source_file", "line_no").dropDuplicates()


def monitor_backlog(spark: SparkSession, landing_dir: str, root: str, training: DataFrame,
                    initial_backlog: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental pick-up of landed files: each file's first landing is
    checked for drift against the training table (metrics logged per file
    under a run id keyed by the file) and accumulated into the backlog.
    Returns the backlog: first-landing rows of every file in the canonical
    layout, plus the initial backlog's batches that never arrived."""
    store = LandingStore(spark, f"{root}/first_landings")
    model = DriftModel.fit(training)
    log_path = f"{root}/metrics"

    def process(batch: DataFrame, epoch: int) -> None:
        kept = store.write(store.keep_first(batch), epoch)
        keys = ["source_file", "landed_at", "batch_id"]
        scores = model.scores(numeric_long(kept, keys=keys), keys=keys)
        long = drift.metric_rows(scores, keys)
        # One run per file: if an earlier landing of a file arrives after a
        # later one, its metrics replace the later landing's run.
        run_id = F.md5(F.col("source_file"))
        runlog.append(runlog.metric_frame(long, DRIFT_FILE_EXPERIMENT, run_id, F.col("batch_id")), log_path)

    run_to_end(export_stream(spark, landing_dir, root, max_files_per_trigger), f"{root}/checkpoints/monitor", process)
    arrived = canonical_rows(store.first_landings())
    old = batches_not_in(canonical_rows(initial_backlog), store.batches())
    return arrived.unionByName(old)


# -- running drift report ---------------------------------------------------------------

def _baseline_folder(model: DriftModel, root: str) -> str:
    fitted = sorted(map(str, model.params.collect()))
    return f"{root}/baseline-{hashlib.md5(repr(fitted).encode()).hexdigest()}"


def drift_monitor(spark: SparkSession, landing_dir: str, root: str, training: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Drift report per batch over every landed row (late and repeated
    landings counted), kept current as files land.

    Rows are bucketed on the fitted baseline edges as they arrive and kept as
    running bucket sums per ``(batch, feature)`` in Spark's streaming state
    (all sums, so they merge exactly). Each micro-batch emits the updated
    groups; their PSI is computed from those sums alone and the report of
    every touched batch is upserted. Nothing already processed is re-read.

    Saved sums only fit the baseline they were counted on, so each baseline has
    its own report and progress: after the training table has changed, the next
    call starts a new report from all landed files."""
    model = DriftModel.fit(training)
    root = _baseline_folder(model, root)
    report_path = f"{root}/report"
    sums = drift.bucket_sums(numeric_long(export_stream(spark, landing_dir, root, max_files_per_trigger),
                                          keys=["batch_id"]),
                             model.edges, ["batch_id"], model.bins)

    def process(updated: DataFrame, epoch: int) -> None:
        summary = drift.finish_summary(updated, ["batch_id"], model.bins)
        report = drift.with_verdict(model.score_summary(summary, ["batch_id"]), ["batch_id"])
        _upsert(report.select("feature", "psi", "n_production", "n_out_of_range", "status",
                              "drift_detected", "batch_id"), ["batch_id"], report_path)

    run_to_end(sums, f"{root}/checkpoints/drift", process, output_mode="update")
    schema = ("feature string, psi double, n_production long, n_out_of_range long, status string, "
              "drift_detected int, batch_id string")
    return spark.read.schema(schema).parquet(report_path).select(
        "batch_id", "feature", "psi", "n_production", "n_out_of_range", "status", "drift_detected")


def rolling_drift(spark: SparkSession, landing_dir: str, root: str, training: DataFrame,
                  max_files_per_trigger: int | None = None, months: int = 3, late_after_days: int = 30) -> DataFrame:
    """Drift of each batch together with the ``months - 1`` calendar months before it,
    kept current as files land.

    A row is late if it lands more than ``late_after_days`` days after its month has
    ended. Late rows are counted in ``n_late`` and never change a score, so a
    score is final once that time has passed. Rows without a ``batch_id`` are left out.

    The streaming state holds bucket sums per batch, lateness and feature. Windows
    are added up from these, so a row is read once though it counts in several. As
    in ``drift_monitor``, each baseline has its own state."""
    model = DriftModel.fit(training)
    root = _baseline_folder(model, root)
    month_end = F.add_months(month_start("batch_id"), 1).cast("timestamp")
    late = F.col("landed_at") > month_end + F.make_dt_interval(F.lit(late_after_days))
    landed = export_stream(spark, landing_dir, root, max_files_per_trigger).where("batch_id is not null") \
        .withColumn("late", F.coalesce(late, F.lit(False)))
    keys, path = ["batch_id", "late"], f"{root}/sums"
    sums = drift.bucket_sums(numeric_long(landed, keys=keys), model.edges, keys, model.bins)
    run_to_end(sums, f"{root}/checkpoints/rolling", lambda b, e: _upsert(b, keys, path), output_mode="update")

    stored = spark.read.schema(sums.schema).parquet(path)
    batches = stored.select("batch_id").distinct()
    following = F.transform(F.sequence(F.lit(0), F.lit(months - 1)),
                            lambda i: F.date_format(F.add_months(month_start("batch_id"), i), "yyyy-MM"))
    windows = drift.add_sums(stored.withColumn("batch_id", F.explode(following)), keys)
    counted = drift.finish_summary(windows.where("not late"), ["batch_id"], model.bins)
    frame = drift.expand_features(batches, ["batch_id"], model.features).join(counted, ["batch_id", "feature"], "left")
    n_late = windows.where("late").select("batch_id", "feature", F.col("n_rows").alias("n_late"))
    return model.score_summary(frame, ["batch_id"]).join(n_late, ["batch_id", "feature"], "left").select(
        "batch_id", "feature", "psi", "n_production", F.coalesce("n_late", F.lit(0)).alias("n_late"), "status")


# -- intake, statistics, scoring, decisions ----------------------------------------------

def intake_quarantine(spark: SparkSession, landing_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate rows as they land. Each micro-batch is read once and stored below
    ``rows``, one folder per reason (``reason=ok`` holds the clean rows). Its
    counts per batch and reason are taken from what was stored, so a micro-batch
    that is replayed replaces both; the totals are returned."""
    stream = export_stream(spark, landing_dir, root, max_files_per_trigger).withColumn("reason", quality.intake_reason())
    rows_path, counts_path = f"{root}/rows", f"{root}/counts"

    def route(batch: DataFrame, epoch: int) -> None:
        _upsert(batch.withColumn("epoch", F.lit(epoch).cast("long")), ["reason", "epoch"], rows_path)
        stored = spark.read.schema("batch_id string, reason string, epoch long").parquet(rows_path)
        counts = stored.filter(F.col("epoch") == epoch).groupBy("batch_id", "reason").agg(F.count("*").alias("n"))
        _write_epoch(counts, epoch, counts_path)

    run_to_end(stream, f"{root}/checkpoints/intake", route)
    return spark.read.schema("batch_id string, reason string, n long").parquet(counts_path) \
        .groupBy("batch_id", "reason").agg(F.sum("n").alias("n"))


def feature_stats(spark: SparkSession, landing_dir: str, root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count, mean, minimum and maximum of each numeric feature per
    batch (missing values ignored), kept by a stateful aggregation."""
    long = numeric_long(export_stream(spark, landing_dir, root, max_files_per_trigger), keys=["batch_id"])
    stats = long.groupBy("batch_id", "feature").agg(
        F.count("x").alias("n_values"), F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"),
    )
    path = f"{root}/stats"
    run_to_end(stats, f"{root}/checkpoints/stats", lambda b, e: _upsert(b, ["batch_id"], path),
               output_mode="update")
    return spark.read.schema("feature string, n_values long, mean double, min double, max double, batch_id string") \
        .parquet(path).select("batch_id", "feature", "n_values", "mean", "min", "max")


def score_stream(spark: SparkSession, landing_dir: str, root: str, model_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Score rows as they land with a stored model (loaded once, never refit);
    results go to an exactly-once parquet sink."""
    model = ChurnModel.load(model_path)
    scored = model.score(export_stream(spark, landing_dir, root, max_files_per_trigger))
    out = scored.select("source_file", "line_no", "landed_at", F.col("churn_probability").alias("probability"),
                        F.col("churn_prediction").alias("prediction"))
    sink = f"{root}/scores"
    run_to_end(out, f"{root}/checkpoints/scores", sink_path=sink)
    return spark.read.parquet(sink).select("source_file", "line_no", "landed_at", "probability", "prediction")


def retrain_trigger(spark: SparkSession, log_dir: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the run log and keep each drift run's current retrain decision
    (its latest ``drift_detected``; a run without one is ``missing_metric``)."""
    runs = metric_log_stream(spark, log_dir, max_files_per_trigger).filter(
        F.col("experiment_name") == DRIFT_EXPERIMENT)
    latest = runs.groupBy("run_id").agg(
        F.max(F.when(F.col("metric") == "drift_detected", F.struct("logged_at", "value"))).alias("s")
    ).select("run_id", F.col("s.value").alias("drift_detected"))
    path = f"{root}/decisions"
    run_to_end(latest, f"{root}/checkpoints/decisions", lambda b, e: _upsert(b, ["run_id"], path),
               output_mode="update")
    out = spark.read.schema(T.StructType([T.StructField("drift_detected", T.DoubleType()),
                                          T.StructField("run_id", T.StringType())])).parquet(path)
    return out.select("run_id", "drift_detected", decision(F.col("drift_detected")).alias("decision"))


def drift_change_points(spark: SparkSession, log_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the run log and report from which drift run on a feature drifts more than before.

    Each drift score has a series of its own: the current value of every run, in the
    order in which runs started (see ``level_changes``). Returns ``metric``, the
    ``run_id`` and ``started_at`` of the run that showed the change,
    ``level_before`` and ``changed_since``. Missing, NaN and infinite scores are left
    out, and so are log rows without a run or time.

    A score may be logged again, and a run's first row may come last. The state
    therefore holds one short entry per run, and each micro-batch tests the series
    anew and replaces its changes, so that neither the cut into micro-batches nor a
    restart alters the result."""
    scores = [m for m in DRIFT_METRICS if m.startswith("psi_")]
    rows = metric_log_stream(spark, log_dir, max_files_per_trigger).where(
        (F.col("experiment_name") == DRIFT_EXPERIMENT) & F.col("run_id").isNotNull() & F.col("logged_at").isNotNull())
    series = rows.select(F.explode(F.array(*map(F.lit, scores))).alias("series"), "run_id",
                         F.unix_micros("logged_at").alias("at"), "metric", "value")

    def test(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs = json.loads(state.get[0]) if state.exists else {}
        for part in parts:
            for run, at, metric, value in part[["run_id", "at", "metric", "value"]].itertuples(index=False):
                started, *current = runs.get(run, (at, None, None))
                if metric == key[0]:  # the latest value counts, then the larger one, and NaN is the largest
                    new = [int(at), None if pd.isna(value) else float(value)]
                    current = max(current, new, key=lambda c: (c[0] or 0, inf if c[1] is None else c[1]))
                runs[run] = [min(started, int(at)), *current]
        state.update((json.dumps(runs),))
        places = sorted((started, run, value) for run, (started, _, value) in runs.items() if value is not None and isfinite(value))
        found = [(key[0], c.at[1], c.at[0], c.level_before, c.since[0]) for c in level_changes(((s, r), v) for s, r, v in places)]
        # a row without a run replaces changes that no longer hold
        yield pd.DataFrame([*found, (key[0], None, None, None, None)], columns=["metric", "run_id", "started", "level_before", "since"]
                           ).astype({"started": "Int64", "since": "Int64", "level_before": "float64"})

    schema = "metric string, run_id string, started long, level_before double, since long"
    changes = series.groupBy("series").applyInPandasWithState(test, schema, "runs string", "update", GroupStateTimeout.NoTimeout)
    path = f"{root}/changes"
    run_to_end(changes, f"{root}/checkpoints/changes", lambda b, e: _upsert(b, ["metric"], path), output_mode="update")
    return spark.read.schema(schema).parquet(path).where("run_id is not null").select(
        "metric", "run_id", F.timestamp_micros("started").alias("started_at"), "level_before",
        F.timestamp_micros("since").alias("changed_since"))
