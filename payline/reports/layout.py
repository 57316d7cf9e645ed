"""The promoter scorecard in the legacy workbook's layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "ChaveCentroRota"

ANSWER_KEY_LAYOUT_COLUMNS = (
    "ChaveCentroRota", "UF", "Gerencia", "Supervisor", "Rota", "Centro", "StatusPerformance", "AtingimentoTotal",
    "EscalaAtingida", "AderenciaRED",
) + tuple(f"{k}_{f}" for k in ("RED", "RPT") for f in ("Meta", "Realizado", "Performance", "Peso", "Atingimento"))


def _missing_as_null(c):
    return F.when(c != "-", c)


def answer_key_layout(scored: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per scored route, values grouped by KPI prefix, UF/Gerencia/Supervisor from the roster.

    A roster attribute of '-' counts as missing. Attributes are matched by route
    key, never by row position.
    """
    attrs = roster.select(
        KEY, *[_missing_as_null(F.col(c)).alias(c) for c in ("UF", "Gerencia", "Supervisor")]
    )
    j = scored.join(attrs, KEY, "left")
    kpi_cols = []
    for k in ("RED", "RPT"):
        for f in ("Meta", "Realizado", "Performance", "Peso", "Atingimento"):
            kpi_cols.append(F.col(f"{f}{k}").alias(f"{k}_{f}"))
    return j.select(
        KEY, "UF", "Gerencia", "Supervisor", "Rota", "Centro", "StatusPerformance", "AtingimentoTotal",
        "EscalaAtingida", "AderenciaRED", *kpi_cols,
    )
