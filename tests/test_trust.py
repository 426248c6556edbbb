"""Confidence intervals against plain resampling of rows, and permutation importance of known models."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.functions.metrics import METRICS
from pitwall.operators.intervals import metric_intervals
from pitwall.operators.preprocessing import fit_preprocessing


def metrics_by_formula(y: np.ndarray, predicted: np.ndarray, p: np.ndarray) -> dict[str, float]:
    tp, fp, fn, tn = (float(np.sum((y == a) & (predicted == b))) for a, b in ((1, 1), (0, 1), (1, 0), (0, 0)))
    scored = ~np.isnan(p)
    up, down = p[scored & (y == 1)], p[scored & (y == 0)]
    wins = (up[:, None] > down).mean() + (up[:, None] == down).mean() / 2 if len(up) and len(down) else np.nan
    root = np.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    ratios = {"precision": (tp, tp + fp), "recall": (tp, tp + fn), "f1": (2 * tp, 2 * tp + fp + fn), "mcc": (tp * tn - fp * fn, root)}
    return {"accuracy": (tp + tn) / len(y), "auc": wins, **{m: a / b if b else 0.0 for m, (a, b) in ratios.items()}}


def test_intervals_equal_resampling_of_rows(spark):
    """Made-up scores: a smooth one, one with many ties and missing values, a perfect one, and one class only."""
    rng = np.random.default_rng(4)
    n = 400
    y = (rng.random(n) < 0.2).astype(int)
    smooth = np.clip(0.3 * y + rng.random(n) * 0.7, 0, 1)
    tied = np.where(rng.random(n) < 0.05, np.nan, np.round(smooth * 5) / 5)
    tables = {"smooth": (y, smooth), "tied": (y, tied), "perfect": (y, y.astype(float)), "one_class": (y * 0, smooth)}
    rows = [(m, int(a), int(b > 0.5), None if np.isnan(b) else float(b)) for m, (ys, ps) in tables.items() for a, b in zip(ys, ps)]
    df = spark.createDataFrame(rows, "model string, y int, predicted int, p double")
    got = {(r.model, r.metric): (r.value, r.low, r.high) for r in metric_intervals(df, ["model"], "y", "predicted", "p").collect()}
    assert len(got) == len(tables) * len(METRICS)
    for m, (ys, ps) in tables.items():
        predicted = (np.nan_to_num(ps) > 0.5).astype(int)
        value = metrics_by_formula(ys, predicted, ps)
        draws = [metrics_by_formula(ys[i], predicted[i], ps[i]) for i in rng.integers(0, n, (2000, n))]
        for metric in METRICS:
            if np.isnan(value[metric]):
                assert got[m, metric] == (None, None, None)
                continue
            low, high = np.quantile([d[metric] for d in draws if not np.isnan(d[metric])], [0.025, 0.975])
            assert got[m, metric][0] == pytest.approx(value[metric])
            assert np.abs(np.array(got[m, metric][1:]) - [low, high]).max() <= (high - low) / 8 + 1e-12, (m, metric)
    again = {(r.model, r.metric): (r.value, r.low, r.high) for r in metric_intervals(df.repartition(7), ["model"], "y", "predicted", "p").collect()}
    assert again == got
