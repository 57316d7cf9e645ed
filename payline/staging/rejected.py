"""Accounting for raw rows that staging leaves out: every input row is kept or rejected for one reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions.text import clean_route_once, clean_text
from payline.staging.tables import stage_adherence, stage_route_roster, stage_supervisor_roster

HEADER, INCOMPLETE, REPEATED = "cabecalho repetido", "chave incompleta", "chave repetida"


def _left_out(table: str, raw: DataFrame, kept: DataFrame, header: Column, incomplete: Column) -> DataFrame:
    """Rows of ``raw`` that aren't in ``kept``. They are matched by row, so a key with very many rows is no burden."""
    reason = F.when(F.coalesce(header, F.lit(False)), HEADER).when(incomplete, INCOMPLETE).otherwise(REPEATED)
    reasons = raw.select(F.lit(table).alias("Tabela"), "row_no", reason.alias("Motivo"))
    return reasons.join(kept.select("row_no"), "row_no", "left_anti").select("Tabela", "row_no", "Motivo")


def rejected_rows(actuals: DataFrame, roster: DataFrame, adherence: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Rows of the four raw extracts that their staging doesn't keep, with the reason (Tabela, row_no, Motivo).

    Repeated header lines come first, then rows without a part of their key, then rows
    whose key another row has. Actuals are never rejected as repeated.
    """
    absent = lambda *columns: reduce(Column.__or__, [clean_text(c).isNull() for c in columns])
    route = clean_route_once(clean_text("rota"), clean_text("centro"))
    parts = [
        actuals.where(absent("centro", "rota", "kpi")).select(F.lit("kpi_actuals").alias("Tabela"), "row_no", F.lit(INCOMPLETE).alias("Motivo")),
        _left_out(
            "route_roster", roster, stage_route_roster(roster),
            (clean_text("rota") == "ROTA") | clean_text("unidade").isin("UNIDADE", "CENTRO"), absent("unidade", "rota"),
        ),
        _left_out("route_adherence", adherence, stage_adherence(adherence), clean_text("centro") == "CENTRO", absent("centro") | route.isNull()),
        _left_out(
            "supervisor_roster", supervisors, stage_supervisor_roster(supervisors), F.lit(False), F.col("centro").isNull() | F.col("supervisao").isNull()
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
