"""Scoring rules as Spark column expressions.

A KPI's performance is actual over target (target over actual when lower is
better), its attainment is performance times weight, an adherence gate can zero
an attainment, attainments add up to a total, and the total picks a band.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adherence below this fraction zeroes the gated KPIs.
ADHERENCE_GATE = 0.85

# Performance bands by total attainment.
BAND_NO_SCORE = "Sem cálculo"
BAND_IRREGULAR = "Irregular"
BAND_REGULAR = "Regular"
BAND_IN_LINE = "Em linha"
BAND_HIGH = "Alta"


def performance(target: Column, actual: Column, lower_is_better: bool | Column = False) -> Column:
    """actual / target (target / actual when lower is better); null on null or zero divisor."""
    if isinstance(lower_is_better, bool):
        return F.try_divide(target, actual) if lower_is_better else F.try_divide(actual, target)
    return F.when(lower_is_better, F.try_divide(target, actual)).otherwise(F.try_divide(actual, target))


def snap(x: Column) -> Column:
    """Round a sum to 1e-9 so that float noise cannot flip a band or tier threshold."""
    return F.rint(x * F.lit(1e9)) / F.lit(1e9)


def null_skipping_sum(values: list[Column]) -> Column:
    """Sum of the non-null values in the given order; 0.0 when all are null."""
    total = reduce(lambda acc, v: acc + F.coalesce(v, F.lit(0.0)), values, F.lit(0.0))
    return snap(total)


def band(total: Column) -> Column:
    """Performance band of a total attainment."""
    return (
        F.when(total.isNull(), F.lit(BAND_NO_SCORE))
        .when(total < 0.71, F.lit(BAND_IRREGULAR))
        .when(total < 0.81, F.lit(BAND_REGULAR))
        .when(total > 1, F.lit(BAND_HIGH))
        .otherwise(F.lit(BAND_IN_LINE))
    )


def joined_notes(notes: list[tuple[Column, str]], sep: str, empty: str = "OK") -> Column:
    """Join the labels whose condition holds, in order; ``empty`` when none holds."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for cond, label in notes]
    joined = F.concat_ws(sep, *parts)
    return F.when(joined == "", F.lit(empty)).otherwise(joined)
