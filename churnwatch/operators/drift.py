"""Population Stability Index (PSI) of numeric features, Spark-native.

Method, per numeric feature:

1. Each side (baseline, production group) is converted to doubles and its
   missing values are filled with **its own** mean.
2. ``lo`` and ``hi`` are the baseline's minimum and maximum after filling;
   ``width = (hi - lo) / bins``.
3. A value ``x`` in ``[lo, hi]`` goes to bucket ``least(floor((x - lo) / w), bins - 1)``;
   values outside are out of range and ignored by the score.
4. ``e`` and ``a`` are the baseline and production bucket counts over each
   side's in-range total.
5. ``psi = sum((a - e) * ln((a + 1e-6) / (e + 1e-6)))``.

Plan shape. Rows are unpivoted to ``(keys..., feature, x, w)``; ``w`` is a row
weight so the same code runs on raw rows (``w = 1``) and on pre-aggregated
value counts. The baseline costs two aggregating passes (statistics, then
counts). A production side costs **one** pass however many groups (batches,
months) it holds: values are bucketed on the baseline edges, and rows without
a value are counted apart and placed afterwards into the bucket of their
group's mean, which is exactly where mean-filling would have put them. Only
``groups x features x buckets`` rows leave each task, and the per-feature
edges (one row per feature) are the only broadcast side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions.columns import to_numeric
from churnwatch.functions.local import literal_frame
from churnwatch.spec import CHURN, RecordSpec

BINS = 10
EPSILON = 1e-6

STATUS_OK = "ok"
STATUS_NO_DATA = "no_data"
STATUS_CONSTANT = "constant_baseline"
STATUS_NO_PRODUCTION = "no_production_in_range"


def numeric_long(df: DataFrame, features: Sequence[str] | None = None,
                 keys: Sequence[str] = (), spec: RecordSpec = CHURN,
                 weight: str | None = None) -> DataFrame:
    """Unpivot numeric features to ``(keys..., feature, x, w)``.

    ``x`` is the feature converted to a finite double (unparsable text, NaN and
    infinities become NULL); ``w`` is 1 per row unless a weight column is named.
    """
    features = list(features or spec.numeric)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    wide = df.select(
        *[F.col(k) for k in keys],
        w.alias("w"),
        *[to_numeric(f, spec.type_of(f)).alias(f) for f in features],
    )
    return wide.unpivot(
        ids=[*keys, "w"], values=features, variableColumnName="feature", valueColumnName="x"
    ).select(*keys, "feature", "x", "w")


def feature_stats(long: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group and feature: rows, values, mean, minimum and maximum."""
    has_x = F.col("x").isNotNull()
    return (
        long.groupBy(*keys, "feature")
        .agg(
            F.sum("w").alias("n_rows"),
            F.sum(F.when(has_x, F.col("w")).otherwise(F.lit(0))).alias("n_values"),
            F.sum(F.col("x") * F.col("w")).alias("total"),
            F.min("x").alias("vmin"),
            F.max("x").alias("vmax"),
        )
        .withColumn("mean", F.try_divide(F.col("total"), F.col("n_values").cast("double")))
        .drop("total")
    )


def edges_from_stats(stats: DataFrame, bins: int = BINS, scope: Sequence[str] = ()) -> DataFrame:
    """Baseline range per feature: ``lo``/``hi`` of the mean-filled values.

    Filled rows take the mean, which lies inside ``[vmin, vmax]`` up to
    rounding; taking it into ``least``/``greatest`` keeps ``lo``/``hi`` exactly
    the minimum and maximum of the filled column.
    """
    fill = F.when(F.col("n_rows") > F.col("n_values"), F.col("mean"))
    lo = F.least(F.col("vmin"), fill)
    hi = F.greatest(F.col("vmax"), fill)
    return (
        stats.select(
            *scope,
            "feature",
            F.col("n_rows").alias("base_rows"),
            F.col("n_values").alias("base_values"),
            lo.alias("lo"),
            hi.alias("hi"),
        )
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    )


def bucket_of(x: Column, lo: Column, hi: Column, width: Column, bins: int = BINS) -> Column:
    """Bucket of ``x``: ``-1`` below the range, ``bins`` above it, else
    ``least(floor((x - lo) / w), bins - 1)``; NULL without a value or range."""
    return (
        F.when(x.isNull() | lo.isNull(), F.lit(None).cast("int"))
        .when(x < lo, F.lit(-1))
        .when(x > hi, F.lit(bins))
        .when(hi == lo, F.lit(0))
        .otherwise(F.least(F.floor((x - lo) / width), F.lit(bins - 1)).cast("int"))
    )


def _small(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Broadcast a per-feature table; one scoped by other keys (one baseline
    per key) is left to the planner's size check."""
    return df if scope else F.broadcast(df)


def bucket_sums(long: DataFrame, edges: DataFrame, keys: Sequence[str] = (),
                bins: int = BINS, scope: Sequence[str] = ()) -> DataFrame:
    """The mergeable part of a bucket summary: per ``(keys, feature)`` sums of
    rows, values, missing values, value totals and one conditional sum per
    bucket (``-1`` and ``bins`` for values below and above the range). Every
    aggregate is a sum, so partial results of the same group can be added:
    map-side, across micro-batches or in a streaming state store."""
    e = edges.select(*scope, "feature", "lo", "hi", "width")
    j = long.join(_small(e, scope), [*scope, "feature"], "left")
    x, w = F.col("x"), F.col("w")
    b = bucket_of(x, F.col("lo"), F.col("hi"), F.col("width"), bins)
    zero = F.lit(0).cast("long")
    counts = [F.sum(F.when(b == k, w).otherwise(zero)).alias(f"b{k + 1}") for k in range(-1, bins + 1)]
    return j.groupBy(*keys, "feature").agg(
        F.sum(w).alias("n_rows"),
        F.sum(F.when(x.isNotNull(), w).otherwise(zero)).alias("n_values"),
        F.sum(F.when(x.isNull(), w).otherwise(zero)).alias("n_null"),
        F.sum(x * w).alias("sx"),
        F.max("lo").alias("lo"), F.max("hi").alias("hi"), F.max("width").alias("width"),
        *counts,
    )


def add_sums(sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add up ``bucket_sums`` of several groups per ``(keys, feature)``."""
    fixed = {"lo", "hi", "width"}
    return sums.groupBy(*keys, "feature").agg(*(
        (F.max(c) if c in fixed else F.sum(c)).alias(c) for c, kind in sums.dtypes if kind in ("bigint", "double")))


def finish_summary(sums: DataFrame, keys: Sequence[str] = (), bins: int = BINS) -> DataFrame:
    """Turn bucket sums into a summary: rows without a value go to the bucket
    (or out-of-range side) of their group's mean, which is where filling them
    with the mean would put them."""
    zero = F.lit(0).cast("long")
    mean = F.try_divide(F.col("sx"), F.col("n_values").cast("double"))
    g = sums.withColumn("mean", mean).withColumn(
        "mb", bucket_of(F.col("mean"), F.col("lo"), F.col("hi"), F.col("width"), bins))

    def placed(k: int) -> Column:
        return F.col(f"b{k + 1}") + F.when(F.col("mb") == k, F.col("n_null")).otherwise(zero)

    hist = [placed(k) for k in range(bins)]
    below, above = placed(-1), placed(bins)
    total = hist[0]
    for h in hist[1:]:
        total = total + h
    return g.select(
        *keys, "feature",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_values").cast("long").alias("n_values"),
        "mean",
        below.cast("long").alias("n_below"),
        above.cast("long").alias("n_above"),
        (below + above).cast("long").alias("n_out_of_range"),
        total.cast("long").alias("total"),
        F.array(*[h.cast("long") for h in hist]).alias("hist"),
    )


def bucket_summary(long: DataFrame, edges: DataFrame, keys: Sequence[str] = (),
                   bins: int = BINS, scope: Sequence[str] = ()) -> DataFrame:
    """One aggregation per group and feature over the baseline's buckets.

    Output per ``(keys, feature)``: ``n_rows``, ``n_values``, ``mean``,
    ``n_below``, ``n_above``, ``n_out_of_range``, in-range ``total`` and
    ``hist``, the array of the ``bins`` in-range counts of mean-filled values.
    Every bucket is a conditional sum in the same hash aggregation, so rows
    are shuffled once, already combined map-side. ``scope`` names key columns
    the edges are given per (one baseline per key); they must be among
    ``keys``.
    """
    return finish_summary(bucket_sums(long, edges, keys, bins, scope), keys, bins)


def hist_rows(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode a summary to ``(keys, feature, bucket, n, n_out_of_range,
    total, share)``; ``share`` is NULL when nothing is in range."""
    rows = summary.select(*keys, "feature", "n_out_of_range", "total",
                          F.posexplode("hist").alias("bucket", "n"))
    return rows.select(
        *keys, "feature", F.col("bucket").cast("int").alias("bucket"), "n", "n_out_of_range", "total",
        F.when(F.col("total") > 0, F.col("n").cast("double") / F.col("total").cast("double")).alias("share"),
    )


def bucket_grid(edges: DataFrame, bins: int = BINS, scope: Sequence[str] = ()) -> DataFrame:
    """``(feature, bucket)`` for buckets ``0..bins-1`` of every scorable feature
    (a baseline with values and ``hi > lo``)."""
    return (
        edges.filter(F.col("hi") > F.col("lo"))
        .select(
            *scope, "feature", "lo", "hi", "width",
            F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bucket"),
        )
    )


def edge_table(edges: DataFrame, bins: int = BINS) -> DataFrame:
    """Eleven edges per feature as ``(feature, bucket, lo_edge, hi_edge)``."""
    b = F.col("bucket")
    return bucket_grid(edges, bins).select(
        "feature",
        b.alias("bucket"),
        (F.col("lo") + b * F.col("width")).alias("lo_edge"),
        F.when(b == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + (b + 1) * F.col("width")).alias("hi_edge"),
    )


def psi_term(a: Column, e: Column, epsilon: float = EPSILON) -> Column:
    """``(a - e) * ln((a + eps) / (e + eps))``; never negative."""
    return (a - e) * F.log((a + F.lit(epsilon)) / (e + F.lit(epsilon)))


def _local(df: DataFrame) -> DataFrame:
    """Materialize a fitted parameter table (a few rows per feature) so later
    plans carry it as a local relation instead of re-deriving it from the
    baseline scan."""
    return literal_frame(df.sparkSession, [tuple(r) for r in df.collect()], df.schema)


def expand_features(groups: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per group and listed feature."""
    return groups.select(*keys, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))


class DriftModel:
    """Baseline distribution fitted once, scored against many production groups.

    Fitting costs two passes over the baseline: statistics (range, mean), then
    one bucket aggregation. ``edges`` (one row per feature) and ``params``
    (range and the array of baseline shares ``e`` per feature) are then
    materialized as local tables, bounded by the feature count, and broadcast
    to the production-side plans. With ``scope`` keys the baseline is given per
    key (for instance one baseline per replayed cycle); production groups then
    carry the same keys and are scored against their own baseline, and the
    parameter tables stay lazy.
    """

    def __init__(self, baseline_long: DataFrame, features: Sequence[str], bins: int = BINS,
                 scope: Sequence[str] = ()):
        self.bins = bins
        self.features = list(features)
        self.scope = list(scope)
        edges = edges_from_stats(feature_stats(baseline_long, self.scope), bins, self.scope)
        if not self.scope:
            edges = _local(edges)
        self.edges = edges
        summary = bucket_summary(baseline_long, edges, self.scope, bins, self.scope)
        params = edges.select(*self.scope, "feature", "base_rows", "base_values", "lo", "hi").join(
            summary.select(
                *self.scope, "feature", "total", "hist",
                F.when(F.col("total") > 0,
                       F.transform("hist", lambda c: c.cast("double") / F.col("total").cast("double")))
                .alias("e"),
            ),
            [*self.scope, "feature"], "left",
        )
        self.params = params if self.scope else _local(params)
        scorable = self.params.filter(F.col("hi") > F.col("lo"))
        self.base_hist = hist_rows(scorable.withColumn("n_out_of_range", F.lit(0).cast("long")), self.scope) \
            .select(*self.scope, "feature", "bucket", "n", "total", "share")

    @classmethod
    def fit(cls, baseline: DataFrame, features: Sequence[str] | None = None,
            spec: RecordSpec = CHURN, bins: int = BINS) -> DriftModel:
        features = list(features or spec.numeric)
        return cls(numeric_long(baseline, features, (), spec), features, bins)

    def _keys(self, keys: Sequence[str]) -> list[str]:
        keys = list(keys)
        missing = [k for k in self.scope if k not in keys]
        if missing:
            raise ValueError(f"production groups must carry the baseline keys {missing}")
        return keys

    def summary(self, production_long: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Per production group and feature: counts on the baseline buckets."""
        return bucket_summary(production_long, self.edges, self._keys(keys), self.bins, self.scope)

    def production_hist(self, production_long: DataFrame,
                        keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
        """Production histogram (scorable features only) and the summary. Without
        group keys every scorable feature has all its buckets, whether or not
        production has any row."""
        keys = self._keys(keys)
        summary = self.summary(production_long, keys)
        scorable = _small(self.edges.filter(F.col("hi") > F.col("lo")).select(*self.scope, "feature"),
                          self.scope)
        if keys:
            return hist_rows(summary.join(scorable, [*self.scope, "feature"], "left_semi"), keys), summary
        none = F.lit(0).cast("long")
        counted = scorable.join(summary, "feature", "left").select(
            "feature", F.coalesce("hist", F.array_repeat(none, self.bins)).alias("hist"),
            *(F.coalesce(c, none).alias(c) for c in ("total", "n_out_of_range")))
        return hist_rows(counted), summary

    def aligned(self, production_long: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """``(keys, feature, bucket, e, a, term)``: baseline and production
        shares bucket by bucket; ``a`` is 0 for an empty production bucket and
        NULL on every bucket when production has nothing in range."""
        hist, _ = self.production_hist(production_long, keys)
        base = _small(self.base_hist.select(*self.scope, "feature", "bucket", F.col("share").alias("e")),
                      self.scope)
        return (
            hist.join(base, [*self.scope, "feature", "bucket"], "inner")
            .select(*keys, "feature", "bucket", "e", F.col("share").alias("a"))
            .withColumn("term", psi_term(F.col("a"), F.col("e")))
        )

    def scores(self, production_long: DataFrame, keys: Sequence[str] = (),
               groups: DataFrame | None = None) -> DataFrame:
        """Per group and feature: ``psi, n_baseline, n_production,
        n_out_of_range, status``.

        After the one aggregating pass each group is a single row holding its
        bucket counts; the PSI is an expression over that array and the
        broadcast baseline shares, so no rows are exploded or joined per
        bucket. ``groups`` (a frame of key values) adds groups without any
        production row, with status ``no_data``; by default the groups seen
        in the production rows are scored. Every fitted feature is reported.
        """
        keys = self._keys(keys)
        summary = self.summary(production_long, keys)
        if groups is not None:
            frame = expand_features(groups, keys, self.features).join(summary, [*keys, "feature"], "left")
        elif keys:
            frame = summary
        else:
            frame = expand_features(production_long.sparkSession.range(1), (), self.features) \
                .join(summary, "feature", "left")
        return self.score_summary(frame, keys)

    def score_summary(self, summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Scores from per-group summaries (as ``bucket_summary`` returns)."""
        keys = self._keys(keys)
        frame = summary.withColumnRenamed("total", "p_total").withColumnRenamed("hist", "p_hist")
        out = frame.join(_small(self.params.drop("total", "hist"), self.scope), [*self.scope, "feature"], "left")
        p_total = F.col("p_total").cast("double")

        def term(acc, i):
            return acc + psi_term(F.col("p_hist")[i].cast("double") / p_total, F.col("e")[i])

        psi_sum = F.aggregate(F.sequence(F.lit(0), F.lit(self.bins - 1)), F.lit(0.0), term)
        base_values = F.coalesce(F.col("base_values"), F.lit(0))
        prod_values = F.coalesce(F.col("n_values"), F.lit(0))
        status = (
            F.when((base_values == 0) | (prod_values == 0), F.lit(STATUS_NO_DATA))
            .when(F.col("hi") == F.col("lo"), F.lit(STATUS_CONSTANT))
            .when(F.coalesce(F.col("p_total"), F.lit(0)) == 0, F.lit(STATUS_NO_PRODUCTION))
            .otherwise(F.lit(STATUS_OK))
        )
        return out.select(
            *keys,
            "feature",
            F.when(status == STATUS_OK, psi_sum).alias("psi"),
            F.coalesce(F.col("base_rows"), F.lit(0)).cast("long").alias("n_baseline"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_production"),
            F.coalesce(F.col("n_out_of_range"), F.lit(0)).cast("long").alias("n_out_of_range"),
            status.alias("status"),
        )


def _verdict_expr(above: Column, undefined: Column) -> Column:
    return (F.when(above == 1, F.lit(1))
            .when(undefined == 1, F.lit(None).cast("int"))
            .otherwise(F.lit(0)))


def verdict(scores: DataFrame, keys: Sequence[str] = (), threshold: float = 0.0) -> DataFrame:
    """0/1 drift verdict per group: 1 if any score is strictly above the
    threshold, else NULL if any score is undefined, else 0."""
    above = F.max(F.when(F.col("psi") > F.lit(threshold), 1).otherwise(0))
    undefined = F.max(F.when(F.col("psi").isNull(), 1).otherwise(0))
    return scores.groupBy(*keys).agg(_verdict_expr(above, undefined).alias("drift_detected"))


def with_verdict(scores: DataFrame, keys: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Scores with their group's verdict on every row (a window over the few
    score rows of each group, so the scores are computed once)."""
    g = Window.partitionBy(*keys)
    above = F.max(F.when(F.col("psi") > F.lit(threshold), 1).otherwise(0)).over(g)
    undefined = F.max(F.when(F.col("psi").isNull(), 1).otherwise(0)).over(g)
    return scores.withColumn("drift_detected", _verdict_expr(above, undefined))


def metric_rows(scores: DataFrame, keys: list[str], threshold: float = 0.0) -> DataFrame:
    """Long ``(keys..., metric, value)`` run metrics from drift scores:
    ``psi_<feature>`` per feature and one ``drift_detected`` per group. The
    verdict comes from a window over the group's few score rows and both kinds
    of row are emitted from the same pass, so the scores are computed once."""
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("feature")) == 1
    scored = with_verdict(scores, keys, threshold).withColumn("first", first)
    rows = F.array(
        F.struct(F.concat(F.lit("psi_"), F.col("feature")).alias("metric"), F.col("psi").alias("value")),
        F.when(F.col("first"), F.struct(F.lit("drift_detected").alias("metric"),
                                        F.col("drift_detected").cast("double").alias("value"))),
    )
    return (scored.select(*keys, F.explode(rows).alias("m")).filter(F.col("m").isNotNull())
            .select(*keys, "m.metric", "m.value"))
