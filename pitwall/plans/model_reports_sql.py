"""Reference SQL for the model reports, written for DuckDB over the raw predictions table.

AUC is stated by its definition, as an average over all positive-negative
pairs, independently of the running-sum method the Spark jobs use.
"""

_SCORED = """
latest AS (
  SELECT upload_id, row_no, model, podium_finish, predicted, probability, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, row_no, model ORDER BY scored_at DESC) AS rn FROM predictions
  ) WHERE rn = 1
),
scored AS (SELECT * FROM latest WHERE podium_finish IS NOT NULL)"""


def _counts(group: str) -> str:
    return f"""
counts AS (
  SELECT {group},
    count(*) FILTER (WHERE podium_finish = 1 AND predicted = 1) AS tp,
    count(*) FILTER (WHERE podium_finish = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE podium_finish = 1 AND predicted = 0) AS fn,
    count(*) FILTER (WHERE podium_finish = 0 AND predicted = 0) AS tn
  FROM scored GROUP BY {group}
),
metrics AS (
  SELECT {group}, tp + fp + fn + tn AS n,
    (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
    CASE WHEN (tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
         ELSE (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
  FROM counts
)"""


def _auc(group: str, score: str = "probability") -> str:
    on = " AND ".join(f"p.{g.strip()} = q.{g.strip()}" for g in group.split(","))
    sel = ", ".join(f"p.{g.strip()}" for g in group.split(","))
    return f"""
pairs_auc AS (
  SELECT {sel}, avg(CASE WHEN p.{score} > q.{score} THEN 1.0 WHEN p.{score} = q.{score} THEN 0.5 ELSE 0.0 END) AS auc
  FROM scored p JOIN scored q ON {on}
  WHERE p.podium_finish = 1 AND q.podium_finish = 0 AND p.{score} IS NOT NULL AND q.{score} IS NOT NULL
  GROUP BY {sel}
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


# Latest run per (upload, line, model).
LATEST_PREDICTIONS_SQL = _with(_SCORED) + "\nSELECT * FROM latest"

# Actual-by-predicted counts per model.
CONFUSION_MATRIX_SQL = _with(_SCORED, _counts("model")) + """
SELECT model, 0 AS actual, 0 AS predicted, tn AS n FROM counts
UNION ALL SELECT model, 0, 1, fp FROM counts
UNION ALL SELECT model, 1, 0, fn FROM counts
UNION ALL SELECT model, 1, 1, tp FROM counts"""

ACCURACY_BY_MODEL_SQL = _with(_SCORED, _counts("model")) + "\nSELECT model, accuracy AS value FROM metrics"
PRECISION_BY_MODEL_SQL = _with(_SCORED, _counts("model")) + "\nSELECT model, precision AS value FROM metrics"
RECALL_BY_MODEL_SQL = _with(_SCORED, _counts("model")) + "\nSELECT model, recall AS value FROM metrics"
F1_BY_MODEL_SQL = _with(_SCORED, _counts("model")) + "\nSELECT model, f1 AS value FROM metrics"
MCC_BY_MODEL_SQL = _with(_SCORED, _counts("model")) + "\nSELECT model, mcc AS value FROM metrics"

# Exact AUC per model by pair counting.
ROC_AUC_BY_MODEL_SQL = _with(_SCORED, _auc("model")) + """
SELECT m.model, a.auc FROM (SELECT DISTINCT model FROM scored) m LEFT JOIN pairs_auc a USING (model)"""

# Six metrics side by side per model.
MODEL_COMPARISON_SQL = _with(_SCORED, _counts("model"), _auc("model")) + """
SELECT m.model, accuracy, a.auc, precision, recall, f1, mcc FROM metrics m LEFT JOIN pairs_auc a USING (model)"""

# Six (metric, value) rows per model.
METRIC_REPORT_SQL = _with(_SCORED, _counts("model"), _auc("model")) + """
, wide AS (SELECT m.model, accuracy, a.auc, precision, recall, f1, mcc FROM metrics m LEFT JOIN pairs_auc a USING (model))
SELECT model, 'accuracy' AS metric, accuracy AS value FROM wide
UNION ALL SELECT model, 'auc', auc FROM wide
UNION ALL SELECT model, 'precision', precision FROM wide
UNION ALL SELECT model, 'recall', recall FROM wide
UNION ALL SELECT model, 'f1', f1 FROM wide
UNION ALL SELECT model, 'mcc', mcc FROM wide"""

# Scored lines and six metrics per upload and model.
METRIC_REPORT_BY_UPLOAD_SQL = _with(_SCORED, _counts("upload_id, model"), _auc("upload_id, model")) + """
SELECT m.upload_id, m.model, n, accuracy, a.auc, precision, recall, f1, mcc
FROM metrics m LEFT JOIN pairs_auc a USING (upload_id, model)"""

# ROC curve per model: distinct thresholds descending, interior points on a straight step dropped.
ROC_CURVE_BY_MODEL_SQL = _with(_SCORED) + """,
d AS (
  SELECT model, probability AS t, count(*) FILTER (WHERE podium_finish = 1) AS pos,
         count(*) FILTER (WHERE podium_finish = 0) AS neg
  FROM scored WHERE probability IS NOT NULL GROUP BY model, probability
),
tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM d GROUP BY model HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (
  SELECT d.model, t, pos, neg, P, N,
    sum(pos) OVER (PARTITION BY d.model ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS cp,
    sum(neg) OVER (PARTITION BY d.model ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS cn,
    lead(pos) OVER (PARTITION BY d.model ORDER BY t DESC) AS npos,
    lead(neg) OVER (PARTITION BY d.model ORDER BY t DESC) AS nneg,
    row_number() OVER (PARTITION BY d.model ORDER BY t DESC) AS rn,
    count(*) OVER (PARTITION BY d.model) AS m
  FROM d JOIN tot USING (model)
),
k AS (SELECT * FROM c WHERE rn = 1 OR rn = m OR npos <> pos OR nneg <> neg)
SELECT model, 0 AS point, 'inf'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM tot
UNION ALL
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY t DESC) AS INTEGER), t, cn::DOUBLE / N, cp::DOUBLE / P FROM k"""

# AUC per model with probabilities in 1,000 equal-width bins, a bin counted as tied.
ROC_AUC_BINNED_SQL = (
    _with(_SCORED.replace("scored AS (SELECT * FROM latest", "scored AS (SELECT *, CASE WHEN probability IS NOT NULL THEN least(floor(greatest(least(probability, 1.0::DOUBLE), 0.0::DOUBLE) * 1000), 999) END AS bin FROM latest"), _auc("model", "bin"))
    + """
SELECT m.model, a.auc FROM (SELECT DISTINCT model FROM scored) m LEFT JOIN pairs_auc a USING (model)"""
)

# Best F1 threshold per model, trying every distinct probability on all scored rows.
DECISION_THRESHOLDS_SQL = _with(_SCORED) + """,
s AS (SELECT model, podium_finish AS y, probability AS p FROM scored WHERE probability IS NOT NULL),
cuts AS (
  SELECT t.model, t.p AS threshold, count(*) FILTER (WHERE s.p >= t.p AND y = 1) AS tp,
         count(*) FILTER (WHERE s.p >= t.p) AS hit, count(*) FILTER (WHERE y = 1) AS pos,
         count(*) FILTER (WHERE s.p > 0.5 AND y = 1) AS half_tp, count(*) FILTER (WHERE s.p > 0.5) AS half_hit
  FROM (SELECT DISTINCT model, p FROM s) t JOIN s ON s.model = t.model GROUP BY t.model, t.p
),
f AS (SELECT *, 2.0::DOUBLE * tp / (hit + pos) AS f1 FROM cuts)
SELECT model, threshold, tp::DOUBLE / hit, CASE WHEN pos = 0 THEN 0.0 ELSE tp::DOUBLE / pos END, f1,
       CASE WHEN half_hit + pos = 0 THEN 0.0 ELSE 2.0::DOUBLE * half_tp / (half_hit + pos) END
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) AS rn FROM f) WHERE rn = 1"""

# Mean probability and podium share per model and tenth of the probability range.
PROBABILITY_CALIBRATION_SQL = _with(_SCORED) + """
SELECT model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS band, count(*) AS n,
       avg(probability) AS mean_probability, avg(podium_finish) AS positive_share
FROM scored WHERE probability IS NOT NULL GROUP BY ALL"""

# McNemar's comparison of every two models on the lines both scored.
MODEL_PAIR_COMPARISON_SQL = _with(_SCORED) + """,
v AS (SELECT upload_id, row_no, model, predicted = podium_finish AS good FROM scored),
c AS (
  SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
         count(*) FILTER (WHERE a.good AND NOT b.good) AS only_a, count(*) FILTER (WHERE b.good AND NOT a.good) AS only_b
  FROM v a JOIN v b ON a.upload_id = b.upload_id AND a.row_no = b.row_no AND a.model < b.model GROUP BY ALL
)
SELECT *, CASE WHEN only_a + only_b = 0 THEN 0.0 ELSE (only_a - only_b)::DOUBLE ** 2 / (only_a + only_b) END FROM c"""
