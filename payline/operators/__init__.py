"""Relational operators: first-row rules, lookups, presence joins, verdicts and metric rows."""

from payline.operators.relational import (
    distribution_rows,
    first_values,
    keep_first,
    key_overlap,
    metric_rows,
    numeric_verdict,
    presence_join,
    tagged_union,
    with_tier,
)

__all__ = [
    "distribution_rows",
    "first_values",
    "keep_first",
    "key_overlap",
    "metric_rows",
    "numeric_verdict",
    "presence_join",
    "tagged_union",
    "with_tier",
]
