"""Classification metrics as column expressions over confusion counts.

Counts are cast to double before multiplying, since the MCC denominator
overflows a long on large tables. A metric whose denominator is zero is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("accuracy", "auc", "precision", "recall", "f1", "mcc")


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def accuracy(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    n = _d(tp) + _d(fp) + _d(fn) + _d(tn)
    return F.when(n != 0, (_d(tp) + _d(tn)) / n)


def precision(tp="tp", fp="fp") -> Column:
    return _ratio(_d(tp), _d(tp) + _d(fp))


def recall(tp="tp", fn="fn") -> Column:
    return _ratio(_d(tp), _d(tp) + _d(fn))


def f1(tp="tp", fp="fp", fn="fn") -> Column:
    return _ratio(2.0 * _d(tp), 2.0 * _d(tp) + _d(fp) + _d(fn))


def mcc(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    num = _d(tp) * _d(tn) - _d(fp) * _d(fn)
    den = (_d(tp) + _d(fp)) * (_d(tp) + _d(fn)) * (_d(tn) + _d(fp)) * (_d(tn) + _d(fn))
    return F.when(den != 0, num / F.sqrt(den)).otherwise(F.lit(0.0))


def confusion_counts(label: str, predicted: str) -> list[Column]:
    """tp, fp, fn, tn aggregates (class 1 is positive)."""
    y, p = F.col(label), F.col(predicted)
    return [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ]


def count_metrics() -> list[Column]:
    """The five count-based metrics, named."""
    return [
        accuracy().alias("accuracy"),
        precision().alias("precision"),
        recall().alias("recall"),
        f1().alias("f1"),
        mcc().alias("mcc"),
    ]
