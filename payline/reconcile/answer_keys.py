"""Staging of the legacy workbook's results (the answer keys) for comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions.text import answer_value_status, clean_columns
from payline.operators.relational import keep_first
from payline.staging.tables import SUPERVISOR_KPIS

# Legacy promoter measure columns and the staged names they become.
PROMOTER_MEASURES = (
    ("total", "AtingimentoTotalGabarito"),
    ("escala", "EscalaAtingidaGabarito"),
    ("aderencia", "AderenciaREDGabarito"),
    ("meta_red", "MetaREDGabarito"),
    ("real_red", "RealizadoREDGabarito"),
    ("perf_red", "PerformanceREDGabarito"),
    ("peso_red", "PesoREDGabarito"),
    ("ating_red", "AtingimentoREDGabarito"),
    ("meta_rpt", "MetaRPTGabarito"),
    ("real_rpt", "RealizadoRPTGabarito"),
    ("perf_rpt", "PerformanceRPTGabarito"),
    ("peso_rpt", "PesoRPTGabarito"),
    ("ating_rpt", "AtingimentoRPTGabarito"),
)

PROMOTER_ANSWER_KEY_COLUMNS = (
    "row_no", "UF", "Gerencia", "Supervisor", "Rota", "Centro", "ChaveCentroRota", "StatusPerformanceGabarito",
    "AtingimentoTotalGabarito", "EscalaAtingidaGabarito", "AderenciaREDGabarito", "StatusValorGabarito",
    "MetaREDGabarito", "RealizadoREDGabarito", "PerformanceREDGabarito", "PesoREDGabarito",
    "AtingimentoREDGabarito", "MetaRPTGabarito", "RealizadoRPTGabarito", "PerformanceRPTGabarito",
    "PesoRPTGabarito", "AtingimentoRPTGabarito",
)

SUPERVISOR_ANSWER_KEY_COLUMNS = (
    "ChaveSupervisorGabarito", "row_no", "Centro", "Supervisao", "RotaSup", "StatusPerformanceGabarito",
    "AtingimentoTotalGabarito", "EscalaAtingidaGabarito", "CentroErro",
) + tuple(f"{f}{k}Gabarito" for k in SUPERVISOR_KPIS for f in ("Performance", "Peso", "Atingimento"))


def promoter_answer_key(raw: DataFrame, by: Sequence[str] = (), site_header: str = "CENTRO") -> DataFrame:
    """Legacy promoter results: one row per route key (lowest ``row_no``), measures parsed.

    With ``by``, one per route key and values of these columns. ``site_header`` is what
    a repeated header line has in the site column.
    """
    src = raw.select("*", answer_value_status("total").alias("StatusValorGabarito"))
    c = clean_columns(
        src, keep=["row_no", "StatusValorGabarito", *by],
        text={"UF": "uf", "Gerencia": "gerencia", "Supervisor": "supervisor", "Rota": "rota", "Centro": "centro",
              "StatusPerformanceGabarito": "status"},
        numbers={dst: src_col for src_col, dst in PROMOTER_MEASURES},
    )
    centro, rota = F.col("Centro"), F.col("Rota")
    valid = centro.isNotNull() & rota.isNotNull() & (rota != "ROTA") & (centro != site_header)
    rows = c.where(valid).withColumn("ChaveCentroRota", F.concat(centro, rota))
    return keep_first(rows, [*by, "ChaveCentroRota"]).select(*by, *PROMOTER_ANSWER_KEY_COLUMNS)


def supervisor_match_key(centro: Column, supervisao: Column, centro_error: Column) -> Column:
    """Site + supervision, or 'ERRO_CENTRO::<supervision>' where the site is an error; null without supervision."""
    return F.when(centro_error, F.concat(F.lit("ERRO_CENTRO::"), supervisao)).otherwise(F.concat(centro, supervisao))


def supervisor_answer_key(raw: DataFrame) -> DataFrame:
    """Legacy supervisor results keyed by site + supervision.

    A site that is null or a spreadsheet error makes the key
    'ERRO_CENTRO::<supervision>', marking the row as not comparable. Error texts
    in measure cells read as null.
    """
    numbers = {"AtingimentoTotalGabarito": "total", "EscalaAtingidaGabarito": "escala"}
    for k in SUPERVISOR_KPIS:
        for src_col, dst in (("perf", "Performance"), ("peso", "Peso"), ("ating", "Atingimento")):
            numbers[f"{dst}{k}Gabarito"] = f"{src_col}_{k.lower()}"
    c = clean_columns(
        raw, keep=["row_no"],
        text={"Supervisao": "supervisao", "StatusPerformanceGabarito": "status", "Centro": "centro",
              "RotaSup": "rota_sup"},
        numbers=numbers,
        errors={"_centro_erro": "centro"},
    )
    sup = F.col("Supervisao")
    centro_error = F.col("Centro").isNull() | F.col("_centro_erro")
    key = supervisor_match_key(F.col("Centro"), sup, centro_error)
    rows = c.where(sup.isNotNull() & F.col("StatusPerformanceGabarito").isNotNull() & (sup != "SUPERVISAO")).select(
        key.alias("ChaveSupervisorGabarito"), "*", centro_error.alias("CentroErro")
    ).drop("_centro_erro")
    return keep_first(rows, ["ChaveSupervisorGabarito"]).select(*SUPERVISOR_ANSWER_KEY_COLUMNS)
