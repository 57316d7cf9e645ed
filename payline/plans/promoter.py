"""Promoter plan: route-level RED and RPT scoring.

Grain is site + route. Each roster route gets its first official RED and RPT
target and actual, its adherence, and the weights of its route type. RED is
gated by adherence; RPT (out-of-stock, lower is better) only applies to PA
routes. The total attainment picks a payout tier and a band.

Plan shape: the roster, targets, actuals and adherence are each reduced to one
row per route key by a partial aggregation and joined on that key, so they share
one hash partitioning; the weights are broadcast after a size check, and the
payout ladder becomes a generated CASE expression. The scoring rules are
projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions.scoring import ADHERENCE_GATE, band, joined_notes, null_skipping_sum, performance
from payline.operators.relational import first_values, with_tier

KEY = "ChaveCentroRota"

# Status texts of the RPT component.
RPT_NOT_APPLICABLE = "Não se aplica"
RPT_NO_WEIGHT = "Sem peso RPT"
RPT_NO_TARGET = "Sem meta RPT"
RPT_NO_SOURCE = "Sem fonte de realizado RPT"
RPT_COMPUTABLE = "Calculável"

# Adherence gate labels of the RED component.
GATE_NO_ADHERENCE = "Sem aderência RED"
GATE_LOW = "Aderência abaixo de 85%"
GATE_OK = "Aderência OK"

# Provenance of the actual values.
RED_SOURCE_MISSING = "fonte_red_nao_encontrada"
RPT_SOURCE_MISSING = "fonte_rpt_nao_encontrada"

PROMOTER_BASE_COLUMNS = (
    "ChaveCentroRota", "Centro", "Rota", "TipoRota", "MetaRED", "MetaRPT", "RealizadoRED", "RealizadoRPT",
    "MetaREDEstruturaOriginal", "RealizadoREDEstruturaOriginal", "MetaRPTEstruturaOriginal",
    "RealizadoRPTEstruturaOriginal", "FonteEstrutura", "FonteMeta", "FonteRealizado",
    "FonteRealizadoRED", "FonteRealizadoRPT",
)

PROMOTER_SCORECARD_COLUMNS = (
    "ChaveCentroRota", "Centro", "Rota", "TipoRota", "MetaRED", "RealizadoRED", "PerformanceRED",
    "AderenciaRED", "AderenciaREDOriginal", "StatusAderenciaRED", "StatusGatilhoRED", "PesoRED",
    "AtingimentoRED", "MetaRPT", "RealizadoRPT", "FonteRealizadoRPT", "PerformanceRPT", "PesoRPT",
    "StatusRPT", "AtingimentoRPT", "AtingimentoTotal", "EscalaAtingida", "StatusPerformance", "Diagnostico",
)

PROMOTER_LONG_COLUMNS = (
    "ChaveCentroRota", "KPI", "Centro", "Rota", "TipoRota", "Meta", "Realizado", "Performance", "Peso",
    "Atingimento", "AderenciaRED", "StatusGatilhoRED", "StatusRPT", "AtingimentoTotal", "EscalaAtingida",
)


def _provenance(red, rpt, name: str):
    return (
        F.when(red.isNotNull() & rpt.isNotNull(), F.lit(name))
        .when(red.isNotNull(), F.lit(f"{name} parcial RED"))
        .when(rpt.isNotNull(), F.lit(f"{name} parcial RPT"))
        .otherwise(F.lit("Nao encontrada"))
    )


def first_red_rpt(facts: DataFrame, value: str, prefix: str) -> DataFrame:
    """First non-null RED and RPT value per route key (KPI spelled exactly RED / RPT)."""
    kpi = F.col("KPI")
    rows = facts.where(kpi.isin("RED", "RPT") & F.col(KEY).isNotNull()).select(KEY, "KPI", value, "row_no")
    return first_values(
        rows,
        [KEY],
        [
            (f"{prefix}RED", F.col(value), kpi == "RED", True),
            (f"{prefix}RPT", F.col(value), kpi == "RPT", True),
        ],
    )


def promoter_base(roster: DataFrame, targets: DataFrame, actuals: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per roster route with its first RED/RPT targets and actuals and their provenance.

    The roster's own measures are carried as ``*EstruturaOriginal`` and never
    scored; ``row_no`` is the roster line the route came from. Roster columns named in
    ``carry`` are kept.
    """
    base = roster.select(
        KEY,
        *carry,
        "row_no",
        "Centro",
        "Rota",
        "TipoRota",
        F.col("MetaRED").alias("MetaREDEstruturaOriginal"),
        F.col("RealizadoRED").alias("RealizadoREDEstruturaOriginal"),
        F.col("MetaRPT").alias("MetaRPTEstruturaOriginal"),
        F.col("RealizadoRPT").alias("RealizadoRPTEstruturaOriginal"),
        F.coalesce(F.col("FonteEstrutura"), F.lit("estrutura_mensal")).alias("FonteEstrutura"),
    )
    joined = base.join(first_red_rpt(targets, "Meta", "Meta"), KEY, "left").join(
        first_red_rpt(actuals, "REALIZADO", "Realizado"), KEY, "left"
    )
    red_a, rpt_a = F.col("RealizadoRED"), F.col("RealizadoRPT")
    return joined.select(
        *PROMOTER_BASE_COLUMNS[:13],
        _provenance(F.col("MetaRED"), F.col("MetaRPT"), "Metas").alias("FonteMeta"),
        _provenance(red_a, rpt_a, "Indicadores").alias("FonteRealizado"),
        F.when(red_a.isNotNull(), F.lit("indicadores")).otherwise(F.lit(RED_SOURCE_MISSING)).alias(
            "FonteRealizadoRED"
        ),
        F.when(rpt_a.isNotNull(), F.lit("indicadores")).otherwise(F.lit(RPT_SOURCE_MISSING)).alias(
            "FonteRealizadoRPT"
        ),
        "row_no",
        *carry,
    )


def route_type_weights(weights: DataFrame) -> DataFrame:
    """RED and RPT weight per route type (RPT is filed under OOS)."""
    kpi = F.col("KpiPeso")
    return weights.groupBy("TipoRota").agg(
        F.min_by("Peso", F.when(kpi == "RED", F.col("row_no"))).alias("PesoRED"),
        F.min_by("Peso", F.when(kpi == "OOS", F.col("row_no"))).alias("PesoRPT"),
    )


def promoter_diagnostics(scored: DataFrame):
    """Missing inputs of a scored route, joined by ' | ', or 'OK'."""
    c = F.col
    is_pa = F.coalesce(c("TipoRota") == "PA", F.lit(False))
    rpt_applies = ~F.coalesce(c("StatusRPT") == RPT_NOT_APPLICABLE, F.lit(False))
    no_rpt_source = F.coalesce(c("FonteRealizadoRPT") == RPT_SOURCE_MISSING, F.lit(False))
    return joined_notes(
        [
            (c("MetaRED").isNull(), "Sem meta RED"),
            (c("RealizadoRED").isNull(), "Sem realizado RED"),
            (c("AderenciaRED").isNull(), "Sem aderência RED"),
            (c("PesoRED").isNull(), "Sem peso RED"),
            (is_pa & c("MetaRPT").isNull(), "Sem meta RPT"),
            (is_pa & c("PesoRPT").isNull(), "Sem peso RPT"),
            (is_pa & rpt_applies & no_rpt_source, "Sem fonte RealizadoRPT"),
            (is_pa & rpt_applies & ~no_rpt_source & c("RealizadoRPT").isNull(), "Sem realizado RPT"),
            (c("AtingimentoTotal").isNotNull() & c("EscalaAtingida").isNull(), "Sem faixa escalonada"),
        ],
        " | ",
    )


def score_promoters(
    base: DataFrame, adherence: DataFrame, weights: DataFrame, ladder: DataFrame, limit: float | Column = ADHERENCE_GATE
) -> DataFrame:
    """Score every promoter base route. Returns the scorecard columns plus all others of the base.

    An adherence below ``limit`` zeroes the RED attainment.
    """
    c = F.col
    adh = adherence.select(
        KEY,
        c("AderenciaREDValida").alias("AderenciaRED"),
        c("AderenciaRED").alias("AderenciaREDOriginal"),
        "StatusAderenciaRED",
    )
    w = route_type_weights(weights)
    s = base.join(adh, KEY, "left").join(w, "TipoRota", "left")

    adherence_v = c("AderenciaRED")
    gate = (
        F.when(adherence_v.isNull(), F.lit(GATE_NO_ADHERENCE))
        .when(adherence_v < limit, F.lit(GATE_LOW))
        .otherwise(F.lit(GATE_OK))
    )
    perf_red = performance(c("MetaRED"), c("RealizadoRED"))
    ating_red = F.when(adherence_v.isNull(), F.lit(None).cast("double")).when(
        adherence_v < limit, F.lit(0.0)
    ).otherwise(perf_red * c("PesoRED"))

    is_pa = F.coalesce(c("TipoRota") == "PA", F.lit(False))
    status_rpt = (
        F.when(~is_pa | F.coalesce(c("PesoRPT") == 0, F.lit(False)), F.lit(RPT_NOT_APPLICABLE))
        .when(c("PesoRPT").isNull(), F.lit(RPT_NO_WEIGHT))
        .when(c("MetaRPT").isNull(), F.lit(RPT_NO_TARGET))
        .when(c("RealizadoRPT").isNull(), F.lit(RPT_NO_SOURCE))
        .otherwise(F.lit(RPT_COMPUTABLE))
    )
    s = s.select(
        "*",
        perf_red.alias("PerformanceRED"),
        gate.alias("StatusGatilhoRED"),
        ating_red.alias("AtingimentoRED"),
        status_rpt.alias("StatusRPT"),
    )
    na = c("StatusRPT") == RPT_NOT_APPLICABLE
    perf_rpt = F.when(~na, performance(c("MetaRPT"), c("RealizadoRPT"), lower_is_better=True))
    s = s.withColumn("PerformanceRPT", perf_rpt)
    s = s.withColumn("AtingimentoRPT", F.when(na, F.lit(0.0)).otherwise(c("PerformanceRPT") * c("PesoRPT")))
    total = F.when(is_pa, null_skipping_sum([c("AtingimentoRED"), c("AtingimentoRPT")])).otherwise(
        null_skipping_sum([c("AtingimentoRED")])
    )
    s = s.withColumn("AtingimentoTotal", total)
    s = with_tier(s, "EscalaAtingida", "AtingimentoTotal", ladder)
    s = s.withColumn("StatusPerformance", band(c("AtingimentoTotal")))
    return s.withColumn("Diagnostico", promoter_diagnostics(s))


def promoter_scorecard(scored: DataFrame) -> DataFrame:
    """The 24 scorecard columns of scored routes."""
    return scored.select(*PROMOTER_SCORECARD_COLUMNS)


def promoter_long(scored: DataFrame) -> DataFrame:
    """Two rows per scored route, one per KPI (RED, RPT)."""
    c = F.col
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")

    def kpi_row(kpi, meta, real, perf, peso, ating, adh, gate, status_rpt):
        return F.struct(
            F.lit(kpi).alias("KPI"), meta.alias("Meta"), real.alias("Realizado"), perf.alias("Performance"),
            peso.alias("Peso"), ating.alias("Atingimento"), adh.alias("AderenciaRED"),
            gate.alias("StatusGatilhoRED"), status_rpt.alias("StatusRPT"),
        )

    rows = F.array(
        kpi_row("RED", c("MetaRED"), c("RealizadoRED"), c("PerformanceRED"), c("PesoRED"), c("AtingimentoRED"),
                c("AderenciaRED"), c("StatusGatilhoRED"), null_s),
        kpi_row("RPT", c("MetaRPT"), c("RealizadoRPT"), c("PerformanceRPT"), c("PesoRPT"), c("AtingimentoRPT"),
                null_d, null_s, c("StatusRPT")),
    )
    exploded = scored.select(
        KEY, "Centro", "Rota", "TipoRota", "AtingimentoTotal", "EscalaAtingida", F.inline(rows)
    )
    return exploded.select(*PROMOTER_LONG_COLUMNS)


def band_rules(scored: DataFrame) -> DataFrame:
    """Band and diagnostic text of each scored route."""
    return scored.select("AtingimentoTotal", "StatusPerformance", "Diagnostico", KEY)
