"""Reconciliation of promoter scores with the legacy answer key.

One full outer join of the scored routes with the answer key gives a verdict
per route; the component comparison, difference types and every slice and
summary derive from these keyed tables. Both sides hold one row per route key
and are hash-partitioned on it, so the outer join adds no extra shuffle of the
scored side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.operators.relational import presence_join, with_positions

KEY = "ChaveCentroRota"
TOLERANCE = 0.0001
ROUNDING_TOLERANCE = 0.001

# Verdicts of the route comparison.
ONLY_OURS = "Só no Python"
ONLY_LEGACY = "Só no gabarito"
NEITHER_SCORED = "OK - sem cálculo nos dois"
OURS_UNSCORED = "Python sem atingimento"
LEGACY_UNSCORED = "Python calculou e gabarito não"
LEGACY_NO_TOTAL = "Gabarito sem atingimento"
AGREE = "OK"
DIFFERENT = "Diferente"
LEGACY_NOT_COMPUTED = "Sem cálculo no gabarito"

# Difference types, base and refined by target presence.
TYPE_NO_RPT_SOURCE = "Diferença por ausência de fonte RealizadoRPT"
TYPE_PAYOUT_ONLY = "Diferença só na escala"
TYPE_TOTAL = "Diferença no atingimento"
TYPE_UNCLASSIFIED = "Diferença sem classificação"
TYPE_NO_TARGET = "Diferença por meta não localizada na fonte oficial"
TYPE_NO_RPT_TARGET = "Diferença por MetaRPT ausente na fonte oficial"
TYPE_FINE_RED = "Diferença fina de cálculo RED"

PROMOTER_RECONCILE_COLUMNS = (
    "ChaveCentroRota", "_merge", "AtingimentoTotal", "AtingimentoTotalGabarito", "EscalaAtingida",
    "EscalaAtingidaGabarito", "DiferencaAtingimento", "DiferencaEscala", "StatusValorGabarito",
    "StatusComparacao",
)

# Components compared per route, in report order.
COMPONENTS = (
    "MetaRED", "RealizadoRED", "AderenciaRED", "PesoRED", "MetaRPT", "RealizadoRPT", "PesoRPT",
    "PerformanceRED", "AtingimentoRED", "PerformanceRPT", "AtingimentoRPT", "AtingimentoTotal", "EscalaAtingida",
)
# Inputs checked, in priority order, to name the root cause of a difference.
ROOT_CAUSE_INPUTS = ("MetaRED", "RealizadoRED", "AderenciaRED", "PesoRED", "MetaRPT", "RealizadoRPT", "PesoRPT")
# Components the legacy workbook sometimes states on a 0-100 scale.
PERCENT_SCALE_COMPONENTS = ("MetaRED", "RealizadoRED", "MetaRPT", "RealizadoRPT")

COMPONENT_RECONCILE_COLUMNS = (KEY,) + tuple(
    name for comp in COMPONENTS for name in (comp, f"{comp}Gabarito", f"Dif{comp}")
) + ("CausaRaiz",)


def promoter_reconcile(scored: DataFrame, answer_key: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Verdict per route from the full outer join of our scores with the answer key.

    Keeps the scored route's diagnostics and RPT status for later slices. With ``by``,
    routes are compared only within equal values of these columns.
    """
    ours = scored.select(*by, KEY, "AtingimentoTotal", "EscalaAtingida", "Diagnostico", "StatusRPT")
    theirs = answer_key.select(*by, KEY, "AtingimentoTotalGabarito", "EscalaAtingidaGabarito", "StatusValorGabarito")
    j = presence_join(ours, theirs, [*by, KEY])
    c = F.col
    d_total = c("AtingimentoTotal") - c("AtingimentoTotalGabarito")
    d_pay = c("EscalaAtingida") - c("EscalaAtingidaGabarito")
    legacy_nc = F.coalesce(c("StatusValorGabarito") == LEGACY_NOT_COMPUTED, F.lit(False))
    ours_null = c("AtingimentoTotal").isNull()
    payout_ok = (F.abs(d_pay) <= TOLERANCE) | (c("EscalaAtingida").isNull() & c("EscalaAtingidaGabarito").isNull())
    status = (
        F.when(c("_merge") == "left_only", F.lit(ONLY_OURS))
        .when(c("_merge") == "right_only", F.lit(ONLY_LEGACY))
        .when(ours_null & legacy_nc, F.lit(NEITHER_SCORED))
        .when(ours_null, F.lit(OURS_UNSCORED))
        .when(legacy_nc, F.lit(LEGACY_UNSCORED))
        .when(c("AtingimentoTotalGabarito").isNull(), F.lit(LEGACY_NO_TOTAL))
        .when((F.abs(d_total) <= TOLERANCE) & F.coalesce(payout_ok, F.lit(False)), F.lit(AGREE))
        .otherwise(F.lit(DIFFERENT))
    )
    return j.select(
        *by, KEY, "_merge", "AtingimentoTotal", "AtingimentoTotalGabarito", "EscalaAtingida", "EscalaAtingidaGabarito",
        d_total.alias("DiferencaAtingimento"), d_pay.alias("DiferencaEscala"), "StatusValorGabarito",
        status.alias("StatusComparacao"), "Diagnostico", "StatusRPT",
    )


def _differs(ours, theirs):
    one_null = ours.isNull() != theirs.isNull()
    return one_null | F.coalesce(F.abs(ours - theirs) > TOLERANCE, F.lit(False))


def component_reconcile(scored: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Ours, legacy and difference for 13 components of every scored route, with a root cause.

    Legacy targets and actuals are multiplied by 100 when ours is above 2 in
    absolute value and theirs is not, so that both are on the same scale.
    """
    c = F.col
    j = scored.join(answer_key.drop("Centro", "Rota", "row_no"), KEY, "left")
    cols = [c(KEY)]
    for comp in COMPONENTS:
        ours, theirs = c(comp), c(f"{comp}Gabarito")
        if comp in PERCENT_SCALE_COMPONENTS:
            theirs = F.when((F.abs(ours) > 2) & (F.abs(theirs) <= 2), theirs * 100).otherwise(theirs)
        cols += [ours.alias(comp), theirs.alias(f"{comp}Gabarito"), (ours - theirs).alias(f"Dif{comp}")]
    cols.append(c("FonteRealizadoRPT"))
    wide = j.select(*cols)

    cause = None
    for comp in ROOT_CAUSE_INPUTS:
        label = F.lit(f"Diferença em {comp}")
        if comp == "RealizadoRPT":
            label = F.when(
                F.coalesce(c("FonteRealizadoRPT") == "fonte_rpt_nao_encontrada", F.lit(False)),
                F.lit("Diferença em RealizadoRPT / fonte ausente"),
            ).otherwise(label)
        cond = _differs(c(comp), c(f"{comp}Gabarito"))
        cause = F.when(cond, label) if cause is None else cause.when(cond, label)
    scale_only = ~_differs(c("AtingimentoTotal"), c("AtingimentoTotalGabarito")) & _differs(
        c("EscalaAtingida"), c("EscalaAtingidaGabarito")
    )
    largest = F.greatest(*[F.abs(c(f"Dif{comp}")) for comp in COMPONENTS])
    cause = (
        cause.when(scale_only, F.lit("Diferença apenas em escala"))
        .when(F.coalesce(largest <= ROUNDING_TOLERANCE, F.lit(True)), F.lit("Diferença de arredondamento"))
        .otherwise(F.lit("Sem diferença de componentes identificada"))
    )
    return wide.withColumn("CausaRaiz", cause).select(*COMPONENT_RECONCILE_COLUMNS)


def difference_type(compared: DataFrame, targets: DataFrame) -> DataFrame:
    """Kind of difference of each 'Diferente' route, refined by which targets the key has.

    The refinement applies only when the targets table has any row; it tests
    row presence per key, not values.
    """
    c = F.col
    diff = compared.where(c("StatusComparacao") == DIFFERENT).select(
        KEY,
        F.abs(F.coalesce(c("DiferencaAtingimento"), F.lit(0.0))).alias("DifAbsAtingimento"),
        F.abs(F.coalesce(c("DiferencaEscala"), F.lit(0.0))).alias("DifAbsEscala"),
        "DiferencaAtingimento", "DiferencaEscala", "Diagnostico", "StatusRPT",
    )
    total_differs = c("DifAbsAtingimento") > TOLERANCE
    base = (
        F.when(total_differs & F.coalesce(c("StatusRPT") == "Sem fonte de realizado RPT", F.lit(False)),
               F.lit(TYPE_NO_RPT_SOURCE))
        .when(~total_differs & (c("DifAbsEscala") > TOLERANCE), F.lit(TYPE_PAYOUT_ONLY))
        .when(total_differs, F.lit(TYPE_TOTAL))
        .otherwise(F.lit(TYPE_UNCLASSIFIED))
    )
    diff = diff.withColumn("TipoDiferencaBase", base)
    no_targets = targets.agg((F.count(F.lit(1)) == 0).alias("none")).scalar()
    presence = targets.where(c(KEY).isNotNull()).groupBy(KEY).agg(
        F.lit(True).alias("_tem_meta"), F.max(c("KPI") == "RPT").alias("_tem_rpt")
    )
    j = diff.join(presence, KEY, "left")
    refined = (
        F.when(no_targets | (c("TipoDiferencaBase") == TYPE_NO_RPT_SOURCE), c("TipoDiferencaBase"))
        .when(c("_tem_meta").isNull(), F.lit(TYPE_NO_TARGET))
        .when(~F.coalesce(c("_tem_rpt"), F.lit(False)), F.lit(TYPE_NO_RPT_TARGET))
        .otherwise(F.lit(TYPE_FINE_RED))
    )
    return j.withColumn("TipoDiferenca", refined).drop("_tem_meta", "_tem_rpt")


def difference_detail(types: DataFrame, compared: DataFrame, scored: DataFrame) -> DataFrame:
    """Every differing route with both results and its components, numbered in report order (``Posicao``).

    The report is sorted by difference type, then by signed difference of total and of
    payout, largest first, nulls last, then by route.
    """
    totals = compared.select(
        KEY, "AtingimentoTotal", "AtingimentoTotalGabarito", F.col("DiferencaAtingimento").alias("DifAtingimento"), "EscalaAtingida", "EscalaAtingidaGabarito",
        F.col("DiferencaEscala").alias("DifEscala"),
    )
    parts = scored.select(
        KEY, "StatusPerformance", "Diagnostico", "AderenciaRED", "MetaRED", "RealizadoRED", "AtingimentoRED", "MetaRPT", "RealizadoRPT", "AtingimentoRPT", "StatusRPT"
    )
    detail = types.select(KEY, "TipoDiferenca").join(totals, KEY).join(parts, KEY)
    order = [F.asc("TipoDiferenca"), F.desc_nulls_last("DifAtingimento"), F.desc_nulls_last("DifEscala"), F.asc(KEY)]
    return with_positions(detail, order, "Posicao")
