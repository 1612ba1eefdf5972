"""Check SQL (DuckDB dialect) for the drift jobs.

These statements compute the drift outputs the literal way, filling each
side with a window mean and bucketing every row, so that tests can compare
them with the single-pass Spark plans. Tables are referenced by name:
``training_records``, ``subscriber_exports``.
"""

# Text of a plain decimal number, after trimming white space, parsed to a
# finite double; anything else is NULL.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _finite(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN NULL ELSE {expr} END)"


def parse_text_sql(col: str) -> str:
    t = f"trim({col}, {WS})"
    parsed = (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
              f"THEN TRY_CAST({t} AS DOUBLE) END)")
    return _finite(parsed)


NUMERIC_SELECT = (
    "CAST(tenure AS DOUBLE) AS tenure, "
    f"{_finite('MonthlyCharges')} AS MonthlyCharges, "
    f"{parse_text_sql('TotalCharges')} AS TotalCharges"
)

LATEST_BATCH = "(SELECT max(batch_id) FROM subscriber_exports)"


def _long(src: str, key: bool) -> str:
    g = "g, " if key else ""
    return (f"SELECT {g}'tenure' AS feature, tenure AS x FROM {src} "
            f"UNION ALL SELECT {g}'MonthlyCharges', MonthlyCharges FROM {src} "
            f"UNION ALL SELECT {g}'TotalCharges', TotalCharges FROM {src}")


def _bucket(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR e.lo IS NULL THEN NULL WHEN {x} < e.lo THEN -1 "
            f"WHEN {x} > e.hi THEN 10 WHEN e.hi = e.lo THEN 0 "
            f"ELSE least(CAST(floor(({x} - e.lo) / e.w) AS INTEGER), 9) END")


def drift_ctes(prod_key: str, prod_filter: str = "TRUE", base_table: str = "training_records",
               prod_table: str = "subscriber_exports") -> str:
    """CTEs ending in ``report(g, feature, psi, n_baseline, n_production,
    n_out_of_range, status)`` and ``shares(g, feature, bucket, e, a)``."""
    return f"""
base_wide AS (SELECT {NUMERIC_SELECT} FROM {base_table}),
prod_wide AS (SELECT {prod_key} AS g, {NUMERIC_SELECT} FROM {prod_table} WHERE {prod_filter}),
base_long AS ({_long('base_wide', False)}),
prod_long AS ({_long('prod_wide', True)}),
base_f AS (SELECT feature, coalesce(x, avg(x) OVER (PARTITION BY feature)) AS x FROM base_long),
prod_f AS (SELECT g, feature, coalesce(x, avg(x) OVER (PARTITION BY g, feature)) AS x FROM prod_long),
edges AS (
  SELECT feature, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / CAST(10 AS DOUBLE) AS w,
         count(x) AS nv, count(*) AS nr
  FROM base_f GROUP BY feature),
base_b AS (SELECT f.feature, {_bucket('f.x')} AS bucket FROM base_f f JOIN edges e USING (feature)),
prod_b AS (SELECT f.g, f.feature, f.x, {_bucket('f.x')} AS bucket FROM prod_f f JOIN edges e USING (feature)),
grid AS (SELECT e.feature, CAST(r.range AS INTEGER) AS bucket FROM edges e, range(10) r WHERE e.hi > e.lo),
groups AS (SELECT DISTINCT g FROM prod_wide),
base_h AS (
  SELECT grid.feature, grid.bucket, count(b.bucket) AS n
  FROM grid LEFT JOIN base_b b ON b.feature = grid.feature AND b.bucket = grid.bucket
  GROUP BY grid.feature, grid.bucket),
base_t AS (SELECT feature, sum(n) AS total FROM base_h GROUP BY feature),
prod_h AS (
  SELECT groups.g, grid.feature, grid.bucket, count(p.bucket) AS n
  FROM groups CROSS JOIN grid
  LEFT JOIN prod_b p ON p.g = groups.g AND p.feature = grid.feature AND p.bucket = grid.bucket
  GROUP BY groups.g, grid.feature, grid.bucket),
prod_t AS (SELECT g, feature, sum(n) AS total FROM prod_h GROUP BY g, feature),
prod_s AS (
  SELECT g, feature, count(*) AS n_rows, count(x) AS nv,
         count(*) FILTER (WHERE bucket IN (-1, 10)) AS n_out,
         count(*) FILTER (WHERE bucket BETWEEN 0 AND 9) AS n_in
  FROM prod_b GROUP BY g, feature),
shares AS (
  SELECT ph.g, bh.feature, bh.bucket,
         CAST(bh.n AS DOUBLE) / bt.total AS e,
         CASE WHEN pt.total > 0 THEN CAST(ph.n AS DOUBLE) / pt.total END AS a
  FROM base_h bh JOIN base_t bt USING (feature)
  JOIN prod_h ph ON ph.feature = bh.feature AND ph.bucket = bh.bucket
  JOIN prod_t pt ON pt.g = ph.g AND pt.feature = ph.feature),
psi AS (SELECT g, feature, sum((a - e) * ln((a + 1e-6) / (e + 1e-6))) AS psi FROM shares GROUP BY g, feature),
feats AS (SELECT * FROM (VALUES ('tenure'), ('MonthlyCharges'), ('TotalCharges')) t(feature)),
report0 AS (
  SELECT groups.g, feats.feature, e.nr, e.nv AS base_nv, e.lo, e.hi, s.n_rows, s.nv, s.n_out, s.n_in, psi.psi
  FROM groups CROSS JOIN feats
  LEFT JOIN edges e ON e.feature = feats.feature
  LEFT JOIN prod_s s ON s.g = groups.g AND s.feature = feats.feature
  LEFT JOIN psi ON psi.g = groups.g AND psi.feature = feats.feature),
report AS (
  SELECT g, feature,
         CASE WHEN status = 'ok' THEN psi END AS psi,
         CAST(coalesce(nr, 0) AS BIGINT) AS n_baseline,
         CAST(coalesce(n_rows, 0) AS BIGINT) AS n_production,
         CAST(coalesce(n_out, 0) AS BIGINT) AS n_out_of_range,
         status
  FROM (SELECT *,
          CASE WHEN coalesce(base_nv, 0) = 0 OR coalesce(nv, 0) = 0 THEN 'no_data'
               WHEN hi = lo THEN 'constant_baseline'
               WHEN coalesce(n_in, 0) = 0 THEN 'no_production_in_range'
               ELSE 'ok' END AS status
        FROM report0) r),
verdicts AS (
  SELECT g, CASE WHEN bool_or(psi > 0) THEN 1 WHEN bool_or(psi IS NULL) THEN NULL ELSE 0 END AS drift_detected
  FROM report GROUP BY g)
"""


_ONE_BATCH = drift_ctes(prod_key="batch_id", prod_filter=f"batch_id = {LATEST_BATCH}")
_ALL_BATCHES = drift_ctes(prod_key="batch_id")

DRIFT_REPORT_SQL = f"""WITH {_ONE_BATCH}
SELECT feature, psi, n_baseline, n_production, n_out_of_range, status, psi > 0 AS drifted
FROM report"""

DRIFT_VERDICT_SQL = f"""WITH {_ONE_BATCH}
SELECT g AS batch_id, drift_detected FROM verdicts"""

PSI_SINGLE_FEATURE_SQL = f"""WITH {_ONE_BATCH}
SELECT feature, psi FROM report WHERE feature = 'MonthlyCharges'"""

DRIFT_DETECTION_RUN_SQL = f"""WITH {_ONE_BATCH}
SELECT 'psi_' || feature AS metric, psi AS value FROM report
UNION ALL
SELECT 'drift_detected', CAST(drift_detected AS DOUBLE) FROM verdicts"""

EQUAL_WIDTH_EDGES_SQL = f"""WITH {_ONE_BATCH}
SELECT e.feature, CAST(r.range AS INTEGER) AS bucket,
       e.lo + r.range * e.w AS lo_edge,
       CASE WHEN r.range = 9 THEN e.hi ELSE e.lo + (r.range + 1) * e.w END AS hi_edge
FROM edges e, range(10) r WHERE e.hi > e.lo"""

BASELINE_HISTOGRAM_SQL = f"""WITH {_ONE_BATCH}
SELECT feature, bucket, CAST(n AS BIGINT) AS n FROM base_h"""

ALIGNED_HISTOGRAM_SQL = f"""WITH {_ONE_BATCH}
SELECT ph.feature, ph.bucket, CAST(ph.n AS BIGINT) AS n, CAST(coalesce(s.n_out, 0) AS BIGINT) AS n_out_of_range
FROM prod_h ph LEFT JOIN prod_s s ON s.g = ph.g AND s.feature = ph.feature"""

BUCKET_SHARES_SQL = f"""WITH {_ONE_BATCH}
SELECT DISTINCT 'baseline' AS side, feature, bucket, e AS share FROM shares
UNION ALL
SELECT 'production', feature, bucket, a FROM shares"""

ALIGN_DISTRIBUTIONS_SQL = f"""WITH {_ONE_BATCH}
SELECT feature, bucket, e, a FROM shares"""

PSI_TERMS_SQL = f"""WITH {_ONE_BATCH}
SELECT feature, bucket, (a - e) * ln((a + 1e-6) / (e + 1e-6)) AS term FROM shares"""

DRIFT_BY_BATCH_SQL = f"""WITH {_ALL_BATCHES}
SELECT r.g AS batch_id, r.feature, r.psi, r.n_production, r.n_out_of_range, r.status, v.drift_detected
FROM report r JOIN verdicts v USING (g)"""

PSI_BY_PERIOD_SQL = "WITH " + drift_ctes(
    prod_key="CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE)") + """
SELECT g AS period, feature, psi, n_production, n_out_of_range, status FROM report"""

DRIFT_THRESHOLD_SWEEP_SQL = f"""WITH {_ALL_BATCHES},
thresholds AS (SELECT * FROM (VALUES (0.0), (0.01), (0.05), (0.1), (0.25), (0.5), (1.0)) t(threshold)),
v AS (
  SELECT t.threshold, r.g,
         CASE WHEN bool_or(r.psi > t.threshold) THEN 1 WHEN bool_or(r.psi IS NULL) THEN NULL ELSE 0 END AS d
  FROM thresholds t CROSS JOIN report r GROUP BY t.threshold, r.g)
SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(count(*) AS BIGINT) AS n_batches,
       CAST(count(*) FILTER (WHERE d = 1) AS BIGINT) AS n_drifted,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS n_undecided
FROM v GROUP BY threshold"""

OUT_OF_RANGE_REPORT_SQL = f"""WITH {_ALL_BATCHES}
SELECT p.g AS batch_id, p.feature,
       CAST(count(*) FILTER (WHERE p.x < e.lo) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE p.x > e.hi) AS BIGINT) AS n_above,
       CAST(count(*) FILTER (WHERE p.x < e.lo OR p.x > e.hi) AS DOUBLE) / count(*) AS share_out
FROM prod_f p JOIN edges e USING (feature)
GROUP BY p.g, p.feature"""

COLUMN_MEANS_SQL = f"""WITH
t AS (SELECT {NUMERIC_SELECT} FROM training_records),
x AS (SELECT {NUMERIC_SELECT} FROM subscriber_exports),
l AS (
  SELECT 'training' AS source, * FROM ({_long('t', False)})
  UNION ALL SELECT 'exports', * FROM ({_long('x', False)}))
SELECT source, feature, avg(x) AS mean, CAST(count(x) AS BIGINT) AS n_values FROM l GROUP BY source, feature"""

COERCE_NUMERIC_SQL = f"""SELECT source_file, line_no, landed_at, {NUMERIC_SELECT} FROM subscriber_exports"""

IMPUTE_MEAN_SQL = f"""WITH p AS (
  SELECT source_file, line_no, landed_at, {NUMERIC_SELECT}
  FROM subscriber_exports WHERE batch_id = {LATEST_BATCH})
SELECT source_file, line_no, landed_at,
       coalesce(tenure, avg(tenure) OVER ()) AS tenure,
       coalesce(MonthlyCharges, avg(MonthlyCharges) OVER ()) AS MonthlyCharges,
       coalesce(TotalCharges, avg(TotalCharges) OVER ()) AS TotalCharges
FROM p"""

ASSEMBLE_NUMERIC_SQL = f"""WITH p AS (SELECT source_file, line_no, landed_at, {NUMERIC_SELECT} FROM subscriber_exports)
SELECT source_file, line_no, landed_at,
       [coalesce(tenure, 'NaN'::DOUBLE), coalesce(MonthlyCharges, 'NaN'::DOUBLE),
        coalesce(TotalCharges, 'NaN'::DOUBLE)] AS numeric_features
FROM p"""

DISTRIBUTION_DISTANCE_BY_BATCH_SQL = f"""
WITH t AS (SELECT {NUMERIC_SELECT} FROM training_records),
p AS (SELECT batch_id AS g, {NUMERIC_SELECT} FROM subscriber_exports),
base AS ({_long('t', False)}), prod AS ({_long('p', True)}),
sides AS (SELECT g, feature, count(x) AS n_values FROM prod GROUP BY ALL),
points AS (SELECT g, feature, x, 0 AS b, count(*) AS p FROM prod WHERE x IS NOT NULL GROUP BY ALL
    UNION ALL SELECT g, feature, x, count(*), 0 FROM sides JOIN base USING (feature) WHERE x IS NOT NULL GROUP BY ALL),
steps AS (SELECT g, feature, x, sum(b) AS b, sum(p) AS p FROM points GROUP BY ALL),
gaps AS (SELECT g, feature, lead(x) OVER w - x AS width,
    abs(sum(b) OVER w / sum(b) OVER (PARTITION BY g, feature) - sum(p) OVER w / sum(p) OVER (PARTITION BY g, feature)) AS gap
    FROM steps WINDOW w AS (PARTITION BY g, feature ORDER BY x)),
found AS (SELECT g, feature, max(gap) AS ks, coalesce(sum(gap * width), 0) AS wasserstein FROM gaps GROUP BY ALL)
SELECT s.g AS batch_id, s.feature, n_values, CASE WHEN n_values > 0 THEN ks END AS ks, CASE WHEN n_values > 0 THEN wasserstein END AS wasserstein
FROM sides s LEFT JOIN found f ON f.g = s.g AND f.feature = s.feature"""
