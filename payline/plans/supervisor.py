"""Supervisor plan: seven KPIs scored from the roster's own targets and actuals.

Grain is site + supervision. Adherence is looked up by site and supervision,
falling back to the supervision alone. Weights come by supervisor type, then
from the default plan. RED and FRD are gated by adherence, but a missing
adherence scores normally. The staged KPI targets and actuals of each
supervisor's own route are used only to audit the roster's numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions.scoring import ADHERENCE_GATE, band, joined_notes, null_skipping_sum, performance
from payline.operators.relational import first_values, with_tier
from payline.staging.tables import SUPERVISOR_KPIS

KEY = "ChaveSupervisor"

# KPIs zeroed when adherence is below the gate.
GATED_KPIS = ("RED", "FRD")

# KPIs the roster states on a 0-100 scale while staged facts use fractions.
PERCENT_SCALE_KPIS = ("RED", "FRD", "EFV")

# Adherence lookup statuses.
FOUND_BY_SITE = "Encontrada por Centro+Supervisao"
FOUND_BY_SUPERVISION = "Encontrada por Supervisao"
NOT_FOUND = "Nao encontrada"

DUPLICATE_NOTE = "ChaveSupervisor duplicada na estrutura; mantida primeira ocorrencia"

SUPERVISOR_SCORECARD_COLUMNS = (
    ("ChaveSupervisor", "Centro", "Supervisao", "TipoSupervisor", "AderenciaRED", "StatusGatilhoRED")
    + tuple(
        f"{field}{kpi}"
        for kpi in SUPERVISOR_KPIS
        for field in ("Meta", "Realizado", "Peso", "StatusPeso", "Performance", "Atingimento")
    )
    + ("AtingimentoTotal", "EscalaAtingida", "StatusPerformance", "Diagnostico")
)


def supervisor_adherence(roster: DataFrame, adherence: DataFrame) -> DataFrame:
    """Adherence of each supervisor: by site + supervision, else by supervision in any site.

    The value is the supervisor column of the adherence extract (no 1.5 cap).
    Step one takes the first matching row even if its value is null; step two
    only fills a still-null value with a non-null one.
    """
    src = adherence.select(
        "row_no", "Centro", F.col("SupervisorDescricao").alias("Supervisao"),
        F.col("AderenciaSupervisor").alias("Valor"),
    )
    by_site = src.groupBy("Centro", "Supervisao").agg(
        F.min_by("Valor", F.col("row_no")).alias("ValorCentro"), F.lit(True).alias("AchouCentro")
    )
    by_sup = src.groupBy("Supervisao").agg(F.min_by("Valor", F.col("row_no")).alias("ValorSupervisao"))
    r = roster.select(KEY, "Centro", "Supervisao", "TipoSupervisor")
    s = by_site.withColumnRenamed("Centro", "_c").withColumnRenamed("Supervisao", "_s")
    j = r.join(
        s, (r["Centro"].eqNullSafe(s["_c"])) & (r["Supervisao"].eqNullSafe(s["_s"])), "left"
    ).drop("_c", "_s")
    u = by_sup.withColumnRenamed("Supervisao", "_s")
    j = j.join(u, j["Supervisao"].eqNullSafe(u["_s"]), "left").drop("_s")
    use_fallback = F.col("ValorCentro").isNull() & F.col("ValorSupervisao").isNotNull()
    value = F.when(use_fallback, F.col("ValorSupervisao")).otherwise(F.col("ValorCentro"))
    status = (
        F.when(use_fallback, F.lit(FOUND_BY_SUPERVISION))
        .when(F.col("AchouCentro"), F.lit(FOUND_BY_SITE))
        .otherwise(F.lit(NOT_FOUND))
    )
    return j.select(KEY, "Centro", "Supervisao", "TipoSupervisor", value.alias("AderenciaRED"),
                    status.alias("StatusAderenciaRED"))


def score_supervisors(
    roster: DataFrame, adherence: DataFrame, weights: DataFrame, ladder: DataFrame, limit: float | Column = ADHERENCE_GATE, carry: Sequence[str] = ()
) -> DataFrame:
    """Score every staged supervisor on the seven KPIs.

    Weights are those of the supervisor's type, else of the default plan. An adherence
    below ``limit`` zeroes the gated KPIs. Roster columns named in ``carry`` are kept.
    """
    c = F.col
    by_kpi = [F.max(F.when(c("KPI") == k, c("Peso"))).alias(k) for k in SUPERVISOR_KPIS]
    own = weights.groupBy(c("TipoSupervisor").alias("_tipo")).agg(F.struct(*by_kpi).alias("_own"))
    default = weights.where("TipoSupervisor = ''").agg(F.struct(*by_kpi).alias("_default")).scalar()
    adh = adherence.select(KEY, "AderenciaRED", "StatusAderenciaRED")
    s = roster.join(adh, KEY, "left").withColumn("_tipo", F.coalesce("TipoSupervisor", F.lit("")))
    s = s.join(own, "_tipo", "left").withColumn("_default", default)
    a = c("AderenciaRED")
    cols: list[Column] = [
        c(KEY), c("Centro"), c("Supervisao"), c("TipoSupervisor"), a,
        F.when(a.isNull(), F.lit("Sem aderencia numerica - gabarito calcula normalmente"))
        .when(a < limit, F.lit("Zerado por aderencia RED < 85%"))
        .otherwise(F.lit("Aderencia numerica >= 85%")).alias("StatusGatilhoRED"),
    ]
    attainments = []
    notes = [(a.isNull(), "Sem aderencia RED")]
    for kpi in SUPERVISOR_KPIS:
        meta, real = c(f"Meta{kpi}Estrutura"), c(f"Realizado{kpi}Estrutura")
        peso = F.coalesce(c(f"_own.{kpi}"), c(f"_default.{kpi}"))
        perf = performance(meta, real)
        ating = perf * peso
        if kpi in GATED_KPIS:
            ating = F.when(F.coalesce(a < limit, F.lit(False)), F.lit(0.0)).otherwise(ating)
        attainments.append(ating)
        notes.append((meta.isNotNull() & peso.isNull(), f"Sem peso {kpi}"))
        cols += [
            meta.alias(f"Meta{kpi}"), real.alias(f"Realizado{kpi}"), peso.alias(f"Peso{kpi}"),
            F.when(peso.isNotNull(), F.lit("Peso encontrado")).otherwise(F.lit("Peso nao encontrado"))
            .alias(f"StatusPeso{kpi}"),
            perf.alias(f"Performance{kpi}"), ating.alias(f"Atingimento{kpi}"),
        ]
    notes.append((c("QtdDuplicidadeChaveSupervisor") > 1, DUPLICATE_NOTE))
    cols += [
        null_skipping_sum(attainments).alias("AtingimentoTotal"),
        joined_notes(notes, "; ").alias("Diagnostico"), *carry,
    ]
    scored = s.select(*cols)
    scored = with_tier(scored, "EscalaAtingida", "AtingimentoTotal", ladder)
    scored = scored.withColumn("StatusPerformance", band(c("AtingimentoTotal")))
    return scored.select(*SUPERVISOR_SCORECARD_COLUMNS, *carry)


def supervisor_long(scored: DataFrame) -> DataFrame:
    """Seven rows per supervisor, one per KPI, totals repeated."""
    c = F.col
    rows = F.array(*[
        F.struct(
            F.lit(k).alias("KPI"), c(f"Meta{k}").alias("Meta"), c(f"Realizado{k}").alias("Realizado"),
            c(f"Peso{k}").alias("Peso"), c(f"Performance{k}").alias("Performance"),
            c(f"Atingimento{k}").alias("Atingimento"),
        )
        for k in SUPERVISOR_KPIS
    ])
    return scored.select(KEY, "AtingimentoTotal", "EscalaAtingida", "StatusPerformance", F.inline(rows)).select(
        KEY, "KPI", "Meta", "Realizado", "Peso", "Performance", "Atingimento",
        "AtingimentoTotal", "EscalaAtingida", "StatusPerformance",
    )


def _route_facts(roster: DataFrame, facts: DataFrame, value: str) -> DataFrame:
    """First non-null ``value`` per supervisor route and KPI, rescaled to fractions where needed.

    Facts are first narrowed to the supervisors' routes with a semi join, so only
    those rows are shuffled for the aggregation.
    """
    routes = (
        roster.where(F.col("ChaveRotaSup").isNotNull()).select(F.col("ChaveRotaSup").alias("ChaveCentroRota"))
        .distinct()
    )
    rows = facts.where(F.col("KPI").isin(*SUPERVISOR_KPIS)).join(routes, "ChaveCentroRota", "left_semi")
    specs = [(k, F.col(value), F.col("KPI") == k, True) for k in SUPERVISOR_KPIS]
    firsts = first_values(rows.select("ChaveCentroRota", "KPI", value, "row_no"), ["ChaveCentroRota"], specs)
    return firsts.select(
        F.col("ChaveCentroRota").alias("ChaveRotaSup"),
        *[(F.col(k) / 100 if k in PERCENT_SCALE_KPIS else F.col(k)).alias(f"_stg{k}") for k in SUPERVISOR_KPIS],
    )


def _audit_long(roster: DataFrame, facts: DataFrame, value: str, field: str) -> DataFrame:
    staged = _route_facts(roster, facts, value)
    j = roster.join(staged, "ChaveRotaSup", "left")
    rows = F.array(*[
        F.struct(F.lit(k).alias("KPI"), F.col(f"{field}{k}Estrutura").alias("Estrutura"),
                 F.col(f"_stg{k}").alias("Stg"))
        for k in SUPERVISOR_KPIS
    ])
    return j.select(KEY, F.inline(rows))


def supervisor_actuals_audit(roster: DataFrame, actuals: DataFrame) -> DataFrame:
    """Roster actuals against the staged actuals of each supervisor's route, per KPI."""
    a = _audit_long(roster, actuals, "REALIZADO", "Realizado")
    diff = F.col("Stg") - F.col("Estrutura")
    status = (
        F.when(F.col("Estrutura").isNull(), F.lit("Nao se aplica"))
        .when(F.col("Stg").isNull(), F.lit("Fonte nao encontrada"))
        .when(F.abs(diff) <= 0.01, F.lit("OK"))
        .otherwise(F.lit("Diferente"))
    )
    return a.select(
        KEY, "KPI", F.col("Estrutura").alias("RealizadoEstrutura"), F.col("Stg").alias("RealizadoStg"),
        diff.alias("Diferenca"), status.alias("StatusAuditoria"),
    )


def supervisor_targets_audit(roster: DataFrame, targets: DataFrame) -> DataFrame:
    """Roster targets against the staged official targets of each supervisor's route, per KPI."""
    a = _audit_long(roster, targets, "Meta", "Meta")
    diff = F.col("Stg") - F.col("Estrutura")
    status = (
        F.when(F.col("Estrutura").isNull(), F.lit("Nao se aplica"))
        .when(F.col("Stg").isNull(), F.lit("Fonte nao encontrada"))
        .when(F.abs(diff) <= 0.01, F.lit("OK"))
        .otherwise(F.lit("Nao rastreavel em stg_metas"))
    )
    return a.select(
        KEY, "KPI", F.col("Estrutura").alias("MetaEstrutura"), F.col("Stg").alias("MetaStg"),
        diff.alias("Diferenca"),
        F.try_divide(diff, F.abs(F.col("Estrutura"))).alias("DiferencaPercentual"),
        status.alias("StatusAuditoria"),
        (status == "OK").alias("MetaRastreavel"),
    )
