"""Classification metrics from confusion counts, as null-safe column expressions.

All arithmetic runs in doubles so products of large counts cannot overflow, and
every division is a ``try_divide`` so an empty denominator yields NULL instead of
an ANSI error; each metric then applies its documented fallback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def accuracy(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    return F.try_divide(_d(tp) + _d(tn), _d(tp) + _d(fp) + _d(fn) + _d(tn))


def precision(tp="tp", fp="fp") -> Column:
    """tp / (tp + fp); 1 when nothing was predicted positive."""
    return F.coalesce(F.try_divide(_d(tp), _d(tp) + _d(fp)), F.lit(1.0))


def recall(tp="tp", fn="fn", undefined: float | None = 0.0) -> Column:
    """tp / (tp + fn); ``undefined`` (default 0) when there are no positives."""
    r = F.try_divide(_d(tp), _d(tp) + _d(fn))
    return r if undefined is None else F.coalesce(r, F.lit(undefined))


def f1(tp="tp", fp="fp", fn="fn") -> Column:
    """Positive-class F1, 2tp / (2tp + fp + fn); 0 when undefined."""
    return F.coalesce(F.try_divide(2.0 * _d(tp), 2.0 * _d(tp) + _d(fp) + _d(fn)), F.lit(0.0))


def mcc(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    """Matthews correlation coefficient in doubles; 0 when undefined."""
    num = _d(tp) * _d(tn) - _d(fp) * _d(fn)
    den = F.sqrt((_d(tp) + _d(fp)) * (_d(tp) + _d(fn)) * (_d(tn) + _d(fp)) * (_d(tn) + _d(fn)))
    return F.coalesce(F.try_divide(num, F.when(den > 0, den)), F.lit(0.0))


def false_positive_rate(fp="fp", tn="tn") -> Column:
    """fp / (fp + tn); NULL when there are no actual negatives."""
    return F.try_divide(_d(fp), F.when(_d(fp) + _d(tn) > 0, _d(fp) + _d(tn)))


def false_discovery_rate(fp="fp", tp="tp") -> Column:
    """fp / (fp + tp); NULL when nothing was predicted positive."""
    return F.try_divide(_d(fp), F.when(_d(fp) + _d(tp) > 0, _d(fp) + _d(tp)))


def confusion_counts(label: Column, pred: Column) -> list[Column]:
    """Aggregates tp, fp, fn, tn (bigint) for a 0/1 label and prediction."""
    return [
        F.count_if((label == 1) & (pred == 1)).cast("bigint").alias("tp"),
        F.count_if((label == 0) & (pred == 1)).cast("bigint").alias("fp"),
        F.count_if((label == 1) & (pred == 0)).cast("bigint").alias("fn"),
        F.count_if((label == 0) & (pred == 0)).cast("bigint").alias("tn"),
    ]


def metric_columns(with_rates: bool = True) -> list[Column]:
    """The standard metric set over columns tp, fp, fn, tn."""
    cols = [
        accuracy().alias("accuracy"),
        precision().alias("precision"),
        recall().alias("recall"),
        f1().alias("f1"),
        mcc().alias("mcc"),
    ]
    if with_rates:
        cols += [
            false_positive_rate().alias("false_positive_rate"),
            false_discovery_rate().alias("false_discovery_rate"),
        ]
    return cols
