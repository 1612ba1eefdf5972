"""Data-quality reports over landed exports and the model tables.

All reports are aggregations: rows are reduced map-side (partial
aggregation) before any shuffle, and windows only ever run over aggregated
counts. Distinct counts are planned by Spark as two-level aggregations, so a
hot key (a placeholder identifier, a huge file) is split by the distinct
column before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions.columns import (
    binary_label,
    is_plain_decimal,
    month_index,
    month_start,
    strip_ws,
    text_form,
)
from churnwatch.operators.drift import psi_term
from churnwatch.spec import CHURN, RecordSpec

LANDING_KEY = ("source_file", "line_no", "landed_at")


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> F.Column:
    """64-bit hash of whole rows; NULLs and NaNs hash equal to themselves. The
    hash function skips NULLs, so where they stand is hashed too."""
    own = [F.col(c) for c in (columns or df.columns)]
    return F.xxhash64(*own, *[c.isNull() for c in own])


def hot_identifiers(exports: DataFrame, k: int = 20, id_column: str = "customerID") -> DataFrame:
    """The ``k`` identifiers with most rows (ties by identifier), their share
    of all rows and the number of batches they appear in."""
    total = exports.count()
    per_id = exports.groupBy(id_column).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("batch_id").alias("n_batches"),
    )
    top = per_id.orderBy(F.col("n_rows").desc(), F.col(id_column).asc()).limit(k)
    rank = Window.orderBy(F.col("n_rows").desc(), F.col(id_column).asc())
    return top.select(
        F.row_number().over(rank).alias("rank"),
        id_column,
        "n_rows",
        (F.col("n_rows") / F.lit(float(total) if total else None)).alias("share"),
        "n_batches",
    )


def exact_duplicates(exports: DataFrame) -> DataFrame:
    """Groups of rows equal in every column with more than one member.

    Copies share their landing key (file, line, landing time); the key plus a
    whole-row hash is the grouping key, so only five narrow columns are
    shuffled instead of whole rows.
    """
    keyed = exports.withColumn("__row", row_hash(exports))
    return (
        keyed.groupBy(*LANDING_KEY, "__row")
        .agg(F.count(F.lit(1)).alias("n"), F.first("customerID").alias("customerID"),
             F.first("batch_id").alias("batch_id"))
        .filter(F.col("n") > 1)
        .select(*LANDING_KEY, "customerID", "batch_id", "n")
    )


def landing_summary(exports: DataFrame) -> DataFrame:
    """Per file landing: rows and distinct lines (copies share a line number)."""
    return exports.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("line_no").alias("n_lines"),
    )


def duplicate_deliveries(exports: DataFrame) -> DataFrame:
    """Files landed more than once or with repeated lines, and the rows to
    discard to keep one copy of each line of the earliest landing."""
    per_file = landing_summary(exports).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.sum("n").alias("n_rows"),
        F.min_by("n", "landed_at").alias("first_n"),
        F.min_by("n_lines", "landed_at").alias("first_lines"),
    )
    return (
        per_file.select(
            "source_file",
            F.col("n_landings").cast("long").alias("n_landings"),
            F.col("n_rows").cast("long").alias("n_rows"),
            (F.col("first_n") - F.col("first_lines")).cast("long").alias("n_repeated_lines"),
            (F.col("n_rows") - F.col("first_lines")).cast("long").alias("n_discard"),
        )
        .filter((F.col("n_landings") > 1) | (F.col("n_repeated_lines") > 0))
    )


def late_batches(exports: DataFrame) -> DataFrame:
    """Per batch: rows landed from the first day of the second month after the
    batch month on, and the largest delay past the end of the batch month."""
    start = month_start("batch_id")
    due = F.to_timestamp(F.add_months(start, 1))
    late_from = F.to_timestamp(F.add_months(start, 2))
    agg = exports.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("landed_at") >= late_from, 1).otherwise(0)).cast("long").alias("n_late"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    delay_us = F.unix_micros("last_landed_at") - F.unix_micros(due)
    return agg.withColumn(
        "max_delay_days", F.floor(delay_us / F.lit(86_400_000_000)).cast("int")
    )


def delivery_reconciliation(deliveries: DataFrame, exports: DataFrame) -> DataFrame:
    """Each delivered file against what landed: declared rows of its latest
    delivery, distinct lines of its earliest landing, number of landings."""
    latest = F.struct("delivered_at", "delivery_id")
    d = deliveries.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max_by(F.struct("declared_rows", "batch_id"), latest).alias("last"),
    )
    landed = landing_summary(exports).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min_by("n_lines", "landed_at").alias("landed_lines"),
    )
    j = d.join(landed, "source_file", "left")
    lines = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("long")
    declared = F.col("last.declared_rows")
    status = (
        F.when(F.col("n_landings").isNull(), F.lit("missing"))
        .when(declared.isNull(), F.lit("undeclared"))
        .when(lines != declared, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "source_file",
        F.col("last.batch_id").alias("batch_id"),
        F.col("n_deliveries").cast("long").alias("n_deliveries"),
        declared.alias("declared_rows"),
        lines.alias("landed_lines"),
        F.coalesce(F.col("n_landings"), F.lit(0)).cast("long").alias("n_landings"),
        status.alias("status"),
    )


def tenure_inconsistencies(exports: DataFrame, placeholder: str = "0000-UNLNK") -> DataFrame:
    """Customers whose tenure does not advance one month per batch month.

    ``tenure - m`` (``m`` = months since the customer's first batch) must be
    constant; since the first batch is constant per customer, that is the same
    as ``tenure - month_index(batch)`` being constant, which needs no window.
    """
    keep = exports.filter(
        F.col("tenure").isNotNull() & (F.upper(strip_ws("customerID")) != F.lit(placeholder))
    )
    per = keep.groupBy("customerID").agg(
        F.countDistinct("batch_id").alias("n_batches"),
        F.countDistinct(F.col("tenure") - month_index("batch_id")).alias("n_offsets"),
    )
    return per.filter(F.col("n_offsets") > 1).select(
        "customerID", F.col("n_batches").cast("long").alias("n_batches"),
        F.col("n_offsets").cast("long").alias("n_offsets")
    )


def spelling_variants(exports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raw values whose trimmed, lower-cased form is shared with another raw
    value of the same column."""
    long = exports.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns
        ])).alias("v")
    ).select("v.*").filter(F.col("raw_value").isNotNull())
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("form", text_form("raw_value"))
    w = Window.partitionBy("column_name", "form")
    return (
        counts.withColumn("variants", F.count(F.lit(1)).over(w))
        .filter(F.col("variants") > 1)
        .select("column_name", "raw_value", "form", F.col("n").cast("long").alias("n"))
    )


def unusable(column: str, spec: RecordSpec = CHURN) -> F.Column:
    """True where a present value cannot be used."""
    c = F.col(column)
    if column == "MonthlyCharges":
        return F.isnan(c)
    if column == "TotalCharges":
        return c.isNotNull() & ~is_plain_decimal(c)
    if column == "tenure":
        return c < 0
    return F.lit(False)


def null_profile(exports: DataFrame, spec: RecordSpec = CHURN) -> DataFrame:
    """Per batch and record column: rows, NULLs and unusable values.

    One aggregation over the batch key computes every column's counts; the
    small result is then unpivoted.
    """
    cols = list(spec.raw_columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}"))
        aggs.append(F.sum(F.coalesce(unusable(c, spec), F.lit(False)).cast("long")).alias(f"u{i}"))
    wide = exports.groupBy("batch_id").agg(*aggs)
    long = wide.select(
        "batch_id", "n_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"),
                     F.col(f"u{i}").alias("n_unusable"))
            for i, c in enumerate(cols)
        ])).alias("v"),
    )
    return long.select("batch_id", "v.column_name", F.col("n_rows").cast("long").alias("n_rows"),
                       F.col("v.n_null").cast("long").alias("n_null"),
                       F.col("v.n_unusable").cast("long").alias("n_unusable"))


def label_balance(exports: DataFrame, label: str = "Churn") -> DataFrame:
    """Per batch: rows, churned, stayed, unlabelled and the churn rate."""
    y = binary_label(label)
    agg = exports.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((y == 1).cast("long")).alias("n_yes"),
        F.sum((y == 0).cast("long")).alias("n_no"),
    ).fillna(0, ["n_yes", "n_no"])
    return agg.select(
        "batch_id", "n_rows", "n_yes", "n_no",
        (F.col("n_rows") - F.col("n_yes") - F.col("n_no")).alias("n_unlabelled"),
        F.try_divide(F.col("n_yes").cast("double"), (F.col("n_yes") + F.col("n_no")).cast("double"))
        .alias("churn_rate"),
    )


def churn_by_segment(training: DataFrame, label: str = "Churn") -> DataFrame:
    """Churn rate per contract type and internet service, with the totals of
    each and overall (a cube); ``ALL`` marks a rolled-up dimension."""
    y = binary_label(label)
    df = training.select(
        text_form("Contract").alias("contract"),
        text_form("InternetService").alias("internet_service"),
        y.alias("y"),
    ).filter(F.col("y").isNotNull())
    cube = df.cube("contract", "internet_service").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("y").alias("churn_rate"),
        F.grouping("contract").alias("gc"),
        F.grouping("internet_service").alias("gi"),
    )
    return cube.select(
        F.when(F.col("gc") == 1, F.lit("ALL")).otherwise(F.col("contract")).alias("contract"),
        F.when(F.col("gi") == 1, F.lit("ALL")).otherwise(F.col("internet_service")).alias("internet_service"),
        F.col("n_rows").cast("long").alias("n_rows"),
        "churn_rate",
    )


def pending_batches(backlog: DataFrame, training: DataFrame) -> DataFrame:
    """Backlog batches with their sizes and whether training already holds them."""
    b = backlog.groupBy("batch_id").agg(F.count(F.lit(1)).alias("backlog_rows"))
    t = training.groupBy("batch_id").agg(F.count(F.lit(1)).alias("training_rows"))
    j = b.join(t, "batch_id", "left")
    return j.select(
        "batch_id",
        F.col("backlog_rows").cast("long").alias("backlog_rows"),
        F.col("training_rows").isNotNull().alias("in_training"),
        F.coalesce(F.col("training_rows"), F.lit(0)).cast("long").alias("training_rows"),
    )


def distinct_row_counts(df: DataFrame, key: str = "batch_id") -> DataFrame:
    """Per key: rows, distinct rows (NULL = NULL, NaN = NaN) and the largest
    number of copies of one row."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy(key).agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
        F.max("copies").cast("long").alias("copies"),
    )


_TWO_64 = "18446744073709551616"
_TWO_63 = "9223372036854775808"


def _u64_hex(c: F.Column) -> F.Column:
    """16 hex digits of an unsigned 64-bit value held in a decimal."""
    m = F.pmod(c, F.lit(_TWO_64).cast("decimal(38,0)"))
    signed = F.when(m >= F.lit(_TWO_63).cast("decimal(38,0)"), m - F.lit(_TWO_64).cast("decimal(38,0)")).otherwise(m)
    return F.lpad(F.lower(F.hex(signed.cast("long"))), 16, "0")


def fingerprint(df: DataFrame, key: str = "batch_id", all_label: str = "ALL",
                distinct: bool = True) -> DataFrame:
    """Per key and overall: rows, distinct rows and an order-independent
    128-bit digest (the sum, modulo 2**64, of two 64-bit halves of each row's
    MD5). Reordering or repartitioning rows cannot change it; adding or
    changing a row changes it with near certainty.

    The digest and row count are plain sums, combined map-side. Counting
    distinct rows needs one shuffle of whole rows; with ``distinct=False``
    (enough to identify the data a model saw) that shuffle is skipped and
    ``n_distinct_rows`` is NULL.
    """
    row_md5 = F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    if distinct:
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    else:
        rows = df.withColumn("copies", F.lit(1).cast("long"))
    hashed = rows.select(
        key, "copies",
        (F.conv(F.substring(row_md5, 1, 16), 16, 10).cast("decimal(20,0)") * F.col("copies")).alias("h1"),
        (F.conv(F.substring(row_md5, 17, 16), 16, 10).cast("decimal(20,0)") * F.col("copies")).alias("h2"),
    )
    n_distinct = F.count(F.lit(1)).cast("long") if distinct else F.lit(None).cast("long")
    both = hashed.rollup(key).agg(
        F.sum("copies").cast("long").alias("n_rows"),
        n_distinct.alias("n_distinct_rows"),
        F.sum("h1").alias("h1"),
        F.sum("h2").alias("h2"),
        F.grouping(key).alias("g"),
    )
    return both.select(
        F.when(F.col("g") == 1, F.lit(all_label)).otherwise(F.col(key)).alias(key),
        "n_rows", "n_distinct_rows",
        F.concat(_u64_hex(F.col("h1")), _u64_hex(F.col("h2"))).alias("digest"),
    )


REASONS = ("bad_tenure", "bad_monthly_charges", "bad_total_charges", "missing_label", "ok")


def intake_reason(spec: RecordSpec = CHURN) -> F.Column:
    """First failing check of a landed row, or ``ok``."""
    tenure = F.col("tenure")
    mc = F.col("MonthlyCharges")
    tc = F.col("TotalCharges")
    trimmed = strip_ws(tc)
    bad_tc = (
        tc.isNull()
        | ((trimmed == "") & (tenure > 0))
        | ((trimmed != "") & ~is_plain_decimal(tc))
    )
    return (
        F.when(tenure.isNull() | (tenure < 0), F.lit("bad_tenure"))
        .when(mc.isNull() | F.isnan(mc) | (mc <= 0), F.lit("bad_monthly_charges"))
        .when(bad_tc, F.lit("bad_total_charges"))
        .when(F.col(spec.label).isNull(), F.lit("missing_label"))
        .otherwise(F.lit("ok"))
    )


def categorical_psi(baseline: DataFrame, exports: DataFrame, columns: Sequence[str],
                    epsilon: float = 1e-6) -> DataFrame:
    """PSI of categorical columns per batch, categories as buckets.

    Categories are the exact values seen in the baseline (NULL is one more
    category); other production values are out of range. Both sides are reduced
    to counts per value and joined on it, so a column may have any number of
    values. Categories that a batch lacks give the same sum for every batch; it
    is computed once, and each value that does occur corrects it.
    """
    def long(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.select(
            *keys,
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ])).alias("v"),
        ).select(*keys, "v.column_name", "v.value")

    counted = long(baseline, []).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("column_name").agg(F.sum("n").alias("total"))
    shares = counted.join(totals, "column_name").select(
        "column_name", "value", (F.col("n").cast("double") / F.col("total")).alias("e"))
    absent = shares.groupBy("column_name").agg(F.sum(psi_term(F.lit(0.0), F.col("e"), epsilon)).alias("absent"))

    seen = long(exports, ["batch_id"]).groupBy("batch_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = shares.withColumnsRenamed({"column_name": "known_column", "value": "known_value"})
    matched = seen.join(known, (F.col("column_name") == F.col("known_column"))
                        & F.col("value").eqNullSafe(F.col("known_value")), "left")
    in_range = F.sum(F.when(F.col("e").isNotNull(), F.col("n"))).over(Window.partitionBy("batch_id", "column_name"))
    share = F.col("n").cast("double") / F.col("in_range")
    correction = psi_term(share, F.col("e"), epsilon) - psi_term(F.lit(0.0), F.col("e"), epsilon)
    per_batch = matched.withColumn("in_range", in_range).groupBy("batch_id", "column_name").agg(
        F.sum(correction).alias("correction"),
        F.sum(F.when(F.col("e").isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_out_of_range"),
    )
    return per_batch.join(absent, "column_name", "left").select(
        "batch_id", "column_name", (F.col("absent") + F.col("correction")).alias("psi"), "n_out_of_range")
