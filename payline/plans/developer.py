"""Developer plans: HID (route RG600) and CF (routes RB*).

Both take their population from the staff list and their actuals from the
staged KPI actuals (the first row per route and KPI, even if its value is
null). HID has no targets, so its attainment is 0 by construction. CF has
targets only for SEG and MIS; the other four KPIs are blocked, so only a partial
diagnostic total is produced.

Actuals are narrowed to the population's routes with a semi join before they
are aggregated, and the population is built once per plan in wide form, then
projected to the long (one row per KPI) and wide scorecards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.functions.scoring import ADHERENCE_GATE, null_skipping_sum, performance
from payline.operators.relational import first_values, keep_first

KEY = "ChaveCentroRota"

# HID developer KPIs and their fixed weights, in plan order.
HID_WEIGHTS = (("VMS", 0.40), ("CCH", 0.20), ("CGD", 0.15), ("CPW", 0.25))
HID_ROUTE = "RG600"

# CF developer KPIs and their fixed weights, in plan order.
CF_WEIGHTS = (("MKO", 0.30), ("MCN", 0.10), ("RED", 0.20), ("PRC", 0.20), ("SEG", 0.10), ("MIS", 0.10))
# CF targets that exist; every other CF KPI is blocked (no adjusted target source).
CF_TARGETS = {"SEG": 70.0, "MIS": 1.0}
CF_GATED = ("RED",)
CF_ROUTE_PREFIX = "RB"
CF_EXCLUDED_ROUTE = "RB900"

CF_BLOCKED = "Nao calculado: fonte de meta ajustada ausente"
CF_NO_ACTUAL = "Nao calculado: realizado ausente"
CF_COMPUTED = "Calculado para diagnostico"


def _first_actuals(population: DataFrame, actuals: DataFrame, kpis: Sequence[str]) -> DataFrame:
    """First staged actual row per population route and KPI (its value may be null)."""
    keys = population.select(KEY).distinct()
    rows = actuals.where(F.col("KPI").isin(*kpis)).join(keys, KEY, "left_semi")
    specs = [(f"_real{k}", F.col("REALIZADO"), F.col("KPI") == k, False) for k in kpis]
    return first_values(rows.select(KEY, "KPI", "REALIZADO", "row_no"), [KEY], specs)


def hid_population(agents: DataFrame) -> DataFrame:
    """First staff row per key on route RG600."""
    rows = agents.where((F.col("Rota") == HID_ROUTE) & F.col(KEY).isNotNull()).select(
        "row_no", KEY, "Centro", "Rota", "Nome"
    )
    return keep_first(rows, [KEY])


def hid_wide(agents: DataFrame, actuals: DataFrame) -> DataFrame:
    pop = hid_population(agents)
    kpis = [k for k, _ in HID_WEIGHTS]
    return pop.join(_first_actuals(pop, actuals, kpis), KEY, "left")


def hid_long(agents: DataFrame, actuals: DataFrame) -> DataFrame:
    """Four KPI rows per HID route with its actual and fixed weight."""
    wide = hid_wide(agents, actuals)
    rows = F.array(*[
        F.struct(F.lit(k).alias("KPI"), F.col(f"_real{k}").alias("Realizado"), F.lit(w).alias("Peso"))
        for k, w in HID_WEIGHTS
    ])
    long = wide.select(KEY, "Centro", "Rota", "Nome", F.inline(rows))
    return long.select(
        KEY, "KPI", "Centro", "Rota", "Nome", "Realizado", "Peso",
        F.lit(None).cast("double").alias("Meta"),
        F.lit(None).cast("double").alias("Performance"),
        F.lit(0.0).alias("AtingimentoKPI"),
        F.when(F.col("Realizado").isNotNull(), F.lit("stg_indicadores.csv"))
        .otherwise(F.lit("Realizado nao encontrado")).alias("FonteRealizado"),
    )


def hid_scorecard(agents: DataFrame, actuals: DataFrame) -> DataFrame:
    """One wide row per HID route; total and payout are 0 and the band 'Irregular'."""
    wide = hid_wide(agents, actuals)
    return wide.select(
        KEY, "Centro", "Rota", "Nome",
        *[F.col(f"_real{k}").alias(f"Realizado{k}") for k, _ in HID_WEIGHTS],
        *[F.lit(w).alias(f"Peso{k}") for k, w in HID_WEIGHTS],
        F.lit(0.0).alias("AtingimentoTotal"),
        F.lit(0.0).alias("EscalaAtingida"),
        F.lit("Irregular").alias("StatusPerformance"),
    )


def cf_population(
    agents: DataFrame,
    exclusions: Sequence[tuple[str, str]] = (),
    inclusions: Sequence[tuple[str, str]] = (),
    spark: SparkSession | None = None,
) -> DataFrame:
    """CF population: staff routes starting RB except RB900 and excluded keys, first row per key;
    then each listed inclusion not yet present, tagged as a controlled exception."""
    excluded = [f"{c}{r}" for c, r in exclusions]
    rota = F.col("Rota")
    rows = agents.where(
        rota.startswith(CF_ROUTE_PREFIX) & (rota != CF_EXCLUDED_ROUTE) & F.col(KEY).isNotNull()
        & ~F.col(KEY).isin(*excluded)
    ).select("row_no", KEY, "Centro", "Rota", "Nome")
    pop = keep_first(rows, [KEY]).select(
        KEY, "Centro", "Rota", "Nome",
        F.lit("AGENTES | rota RB | exclui RB900").alias("FontePopulacao"),
        F.lit("OK").alias("StatusPopulacao"),
    )
    if not inclusions:
        return pop
    spark = spark or agents.sparkSession
    extra = spark.createDataFrame(
        [(f"{c}{r}", c, r) for c, r in inclusions], f"{KEY} string, Centro string, Rota string"
    )
    missing = extra.join(pop.select(KEY), KEY, "left_anti").select(
        KEY, "Centro", "Rota", F.lit(None).cast("string").alias("Nome"),
        F.lit("Excecao controlada").alias("FontePopulacao"),
        F.lit("Presente no gabarito/indicadores e ausente em AGENTES").alias("StatusPopulacao"),
    )
    return pop.unionByName(missing)


def cf_wide(population: DataFrame, actuals: DataFrame, adherence: DataFrame) -> DataFrame:
    kpis = [k for k, _ in CF_WEIGHTS]
    adh = adherence.select(KEY, F.col("AderenciaREDValida").alias("_adh"))
    return population.join(_first_actuals(population, actuals, kpis), KEY, "left").join(adh, KEY, "left")


def _cf_kpi(kpi: str, weight: float) -> Column:
    """One KPI of a wide CF row as a struct; without a target or an actual it attains 0."""
    meta, real = F.lit(CF_TARGETS.get(kpi)).cast("double"), F.col(f"_real{kpi}")
    perf = performance(meta, real)
    ating = perf * F.lit(weight)
    if kpi in CF_GATED:
        ating = F.when(F.coalesce(F.col("_adh") < ADHERENCE_GATE, F.lit(False)), F.lit(0.0)).otherwise(ating)
    status = F.lit(CF_BLOCKED) if kpi not in CF_TARGETS else F.when(real.isNull(), F.lit(CF_NO_ACTUAL)).otherwise(F.lit(CF_COMPUTED))
    return F.struct(
        F.lit(kpi).alias("KPI"), meta.alias("Meta"), real.alias("Realizado"), perf.alias("Performance"), F.lit(weight).alias("Peso"),
        F.coalesce(ating, F.lit(0.0)).alias("AtingimentoKPI"), status.alias("StatusCalculoKPI"),
    )


def cf_long(population: DataFrame, actuals: DataFrame, adherence: DataFrame) -> DataFrame:
    """Six KPI rows per CF route; only SEG and MIS have targets."""
    return cf_wide(population, actuals, adherence).select(KEY, F.inline(F.array(*[_cf_kpi(k, w) for k, w in CF_WEIGHTS])))


def cf_scorecard(population: DataFrame, actuals: DataFrame, adherence: DataFrame) -> DataFrame:
    """One wide row per CF route with the partial diagnostic total of the six KPIs."""
    wide = cf_wide(population, actuals, adherence).select(KEY, *[_cf_kpi(k, w).alias(k) for k, w in CF_WEIGHTS])
    return wide.select(
        KEY, *[F.col(f"{k}.Realizado").alias(f"Realizado{k}") for k in CF_TARGETS], *[F.col(f"{k}.AtingimentoKPI").alias(f"Atingimento{k}") for k in CF_TARGETS],
        null_skipping_sum([F.col(f"{k}.AtingimentoKPI") for k, _ in CF_WEIGHTS]).alias("AtingimentoTotalDiagnosticoParcial"),
    )
