"""Summary tables of staging, scoring and reconciliation runs.

All are exact aggregations. Metric lists are (Metrica, Categoria, Valor) rows
built from one global aggregation plus ``groupBy`` distributions, so each
summary is a handful of partial aggregates and never collects detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.text import clean_text
from payline.operators.relational import distribution_rows, key_overlap, metric_rows, tagged_union
from payline.reconcile import promoter as rc

KEY = "ChaveCentroRota"


def _union(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def _abs_stats(total: str, payout: str):
    return [
        F.avg(F.abs(F.col(total))).alias("MediaAbsDifAtingimento"),
        F.max(F.abs(F.col(total))).alias("MaxAbsDifAtingimento"),
        F.avg(F.abs(F.col(payout))).alias("MediaAbsDifEscala"),
        F.max(F.abs(F.col(payout))).alias("MaxAbsDifEscala"),
    ]


# Staging summaries ----------------------------------------------------------

def adherence_summary(adherence: DataFrame) -> DataFrame:
    """Adherence rows per quality grade with range and distinct keys."""
    return adherence.groupBy("StatusAderenciaRED").agg(
        F.count(F.lit(1)).alias("Linhas"),
        F.min("AderenciaRED").alias("Minimo"),
        F.max("AderenciaRED").alias("Maximo"),
        F.count_distinct(KEY).alias("Chaves"),
    )


def weight_totals(route_weights: DataFrame, supervisor_weights: DataFrame) -> DataFrame:
    """Distinct KPIs and sum of weights per plan and type; a sum other than 1 is reported, not fixed."""
    route = route_weights.groupBy(F.col("TipoRota").alias("Tipo")).agg(
        F.count_distinct("KpiPeso").alias("QtdKpis"), F.sum("Peso").alias("SomaPesos")
    )
    sup = supervisor_weights.groupBy(F.col("TipoPeso").alias("Tipo")).agg(
        F.count_distinct("KPI").alias("QtdKpis"), F.sum("Peso").alias("SomaPesos")
    )
    return _union(
        route.select(F.lit("ROTA").alias("Plano"), "Tipo", "QtdKpis", "SomaPesos"),
        sup.select(F.lit("SUPERVISOR").alias("Plano"), "Tipo", "QtdKpis", "SomaPesos"),
    )


def promoter_roster_summary(raw_roster: DataFrame, roster_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster staging counts: source, raw lines, keys, duplicated lines, null sites and routes, types."""
    raw_counts = metric_rows(
        raw_roster,
        [
            ("linhas_brutas", F.count(F.lit(1))),
            ("centro_nulo", F.count_if(clean_text("unidade").isNull())),
            ("rota_nula", F.count_if(clean_text("rota").isNull())),
        ],
    )
    staged_counts = metric_rows(
        roster,
        [
            ("chaves", F.count_distinct(KEY)),
            ("duplicidades_chave", F.sum(F.when(F.col("LinhasChave") > 1, F.col("LinhasChave")).otherwise(0))),
        ],
    )
    source = roster.sparkSession.createDataFrame(
        [("fonte", "estrutura_mensal", 1)], "Metrica string, Categoria string, Valor long"
    )
    types = distribution_rows(roster, "TipoRota", "TipoRota")
    return _union(source, raw_counts, staged_counts, types)


def route_duplicates(roster_rows: DataFrame) -> DataFrame:
    """Route keys with more than one valid roster line."""
    return (
        roster_rows.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("Linhas"))
        .where(F.col("Linhas") > 1)
        .select(KEY, "Linhas", F.lit("Duplicada na estrutura").alias("StatusDuplicidade"))
    )


def supervisor_roster_summary(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Supervisor roster staging counts, and lines per duplicate status before dedup."""
    q = F.col("QtdDuplicidadeChaveSupervisor")
    raw_counts = metric_rows(raw, [("linhas_brutas", F.count(F.lit(1)))])
    staged = metric_rows(
        roster,
        [
            ("linhas_staging", F.count(F.lit(1))),
            ("chaves", F.count_distinct("ChaveSupervisor")),
            ("linhas_duplicadas", F.sum(F.when(q > 1, q).otherwise(0))),
        ],
    )
    status = distribution_rows(roster, "StatusDuplicidadeChaveSupervisor", "StatusDuplicidade", value=F.sum(q))
    return _union(raw_counts, staged, status)


# Promoter summaries -------------------------------------------------------

def promoter_coverage(base: DataFrame) -> DataFrame:
    """Coverage of the promoter base: targets, actuals and provenance distributions."""
    c = F.col
    counts = metric_rows(
        base,
        [
            ("rotas", F.count(F.lit(1))),
            ("com_meta_red", F.count_if(c("MetaRED").isNotNull())),
            ("com_meta_rpt", F.count_if(c("MetaRPT").isNotNull())),
            ("com_realizado_red", F.count_if(c("RealizadoRED").isNotNull())),
            ("com_realizado_rpt", F.count_if(c("RealizadoRPT").isNotNull())),
            (
                "sem_meta_nem_realizado",
                F.count_if(
                    c("MetaRED").isNull() & c("MetaRPT").isNull() & c("RealizadoRED").isNull()
                    & c("RealizadoRPT").isNull()
                ),
            ),
        ],
    )
    dists = [distribution_rows(base, col, col) for col in ("FonteMeta", "FonteRealizado", "FonteEstrutura")]
    return _union(counts, *dists)


def rpt_coverage(scored: DataFrame, compared: DataFrame) -> DataFrame:
    """RPT readiness of PA routes, RPT actual provenance, and PA routes without source that disagree."""
    c = F.col
    pa = F.coalesce(c("TipoRota") == "PA", F.lit(False))
    no_source = c("FonteRealizadoRPT") == "fonte_rpt_nao_encontrada"
    counts = metric_rows(
        scored,
        [
            ("rotas_pa", F.count_if(pa)),
            ("pa_com_meta_rpt", F.count_if(pa & c("MetaRPT").isNotNull())),
            ("pa_com_realizado_rpt", F.count_if(pa & c("RealizadoRPT").isNotNull())),
            ("pa_sem_fonte_rpt", F.count_if(pa & no_source)),
        ],
    )
    dist = distribution_rows(scored, "FonteRealizadoRPT", "FonteRealizadoRPT")
    flagged = scored.where(pa & no_source).select(KEY).join(
        compared.where(c("StatusComparacao") != rc.AGREE).select(KEY), KEY, "left_semi"
    )
    nao_ok = metric_rows(flagged, [("pa_sem_fonte_rpt_nao_ok", F.count(F.lit(1)))])
    return _union(counts, dist, nao_ok)


def diagnostic_summary(scored: DataFrame) -> DataFrame:
    """Routes per band and diagnostic text."""
    return scored.groupBy("StatusPerformance", "Diagnostico").agg(F.count(F.lit(1)).alias("Rotas"))


def red_cross_check(scored: DataFrame, monthly_red: DataFrame) -> DataFrame:
    """Each scored RED actual against the first monthly RED row of its route."""
    first = monthly_red.groupBy(KEY).agg(
        F.min_by("RealizadoRED", F.col("row_no")).alias("RealizadoREDMensal"), F.lit(True).alias("_existe")
    )
    j = scored.select(KEY, "RealizadoRED").join(first, KEY, "left")
    diff = F.abs(F.col("RealizadoRED") - F.col("RealizadoREDMensal"))
    return j.select(
        KEY, "RealizadoRED", "RealizadoREDMensal",
        F.when(F.col("_existe"), F.lit("Existe nos dois")).otherwise(F.lit("Só no Promotor")).alias("StatusComparacao"),
        diff.alias("DiferencaAbs"),
        F.coalesce(diff > rc.TOLERANCE, F.lit(False)).alias("TemDiferenca"),
    )


def red_cross_check_summary(check: DataFrame) -> DataFrame:
    """One row: routes, found, not found, compared, differing, mean and max difference."""
    c = F.col
    return check.agg(
        F.count(F.lit(1)).alias("Rotas"),
        F.count_if(c("StatusComparacao") == "Existe nos dois").alias("Encontradas"),
        F.count_if(c("StatusComparacao") == "Só no Promotor").alias("NaoEncontradas"),
        F.count_if(c("DiferencaAbs").isNotNull()).alias("Comparadas"),
        F.count_if(c("TemDiferenca")).alias("ComDiferenca"),
        F.avg("DiferencaAbs").alias("MediaDiferenca"),
        F.max("DiferencaAbs").alias("MaxDiferenca"),
    )


def kpi_spelling_catalog(targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Distinct cleaned KPI spellings across targets and actuals with weight key and direction."""
    cols = ["KPI", "KpiPeso", "TipoCalculo"]
    both = targets.where(F.col("KPI").isNotNull()).select(*cols).unionByName(actuals.select(*cols))
    return both.groupBy("KPI").agg(
        F.first("KpiPeso").alias("KpiPeso"),
        F.first("TipoCalculo").alias("TipoCalculo"),
        F.count(F.lit(1)).alias("Linhas"),
    )


def roster_legacy_key_overlap(roster: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Key overlap of the staged roster and the legacy answer key."""
    counts = key_overlap(roster, answer_key, KEY)
    rows = F.array(
        F.struct(F.lit("comum").alias("Conjunto"), F.col("comum").alias("Chaves")),
        F.struct(F.lit("so_roster").alias("Conjunto"), F.col("so_a").alias("Chaves")),
        F.struct(F.lit("so_gabarito").alias("Conjunto"), F.col("so_b").alias("Chaves")),
    )
    return counts.select(F.inline(rows))


# Reconciliation summaries ---------------------------------------------------

def promoter_reconcile_summary(compared: DataFrame) -> DataFrame:
    """Per verdict: routes and mean/max absolute differences of total and payout."""
    return compared.groupBy("StatusComparacao").agg(
        F.count(F.lit(1)).alias("Rotas"), *_abs_stats("DiferencaAtingimento", "DiferencaEscala")
    )


def component_summary(components: DataFrame) -> DataFrame:
    """Routes differing in each scoring input, then routes per root cause."""
    inputs = ("MetaRED", "RealizadoRED", "AderenciaRED", "PesoRED", "RealizadoRPT")
    agg = components.agg(*[
        F.count_if(rc._differs(F.col(k), F.col(f"{k}Gabarito"))).alias(k) for k in inputs
    ])
    differing = agg.select(F.inline(F.array(*[
        F.struct(F.lit("rotas_com_diferenca").alias("Metrica"), F.lit(k).alias("Categoria"),
                 F.col(k).cast("long").alias("Valor"))
        for k in inputs
    ])))
    causes = distribution_rows(components, "CausaRaiz", "CausaRaiz")
    return _union(differing, causes)


def explained_differences(compared: DataFrame, types: DataFrame) -> DataFrame:
    """Routes that agree and routes per explained difference, with totals."""
    spark = compared.sparkSession
    fixed = spark.createDataFrame(
        [(t,) for t in (rc.TYPE_NO_RPT_SOURCE, rc.TYPE_NO_TARGET, rc.TYPE_NO_RPT_TARGET, rc.TYPE_PAYOUT_ONLY)],
        "Categoria string",
    )
    per_type = types.groupBy(F.col("TipoDiferenca").alias("Categoria")).agg(F.count(F.lit(1)).alias("Rotas"))
    categories = fixed.join(per_type, "Categoria", "full").select(
        "Categoria", F.coalesce(F.col("Rotas"), F.lit(0)).cast("long").alias("Rotas")
    )
    # Every 'Diferente' route has exactly one difference type, so both totals
    # come from one aggregation over the comparison.
    totals = compared.agg(
        F.count_if(F.col("StatusComparacao") == rc.AGREE).alias("ok"),
        F.count_if(F.col("StatusComparacao") == rc.DIFFERENT).alias("dif"),
    ).select(F.inline(F.array(
        F.struct(F.lit("OK").alias("Categoria"), F.col("ok").alias("Rotas")),
        F.struct(F.lit("total_diferencas").alias("Categoria"), F.col("dif").alias("Rotas")),
        F.struct(F.lit("total_geral").alias("Categoria"), (F.col("ok") + F.col("dif")).alias("Rotas")),
    )))
    return _union(totals.select("Categoria", F.col("Rotas").cast("long")), categories)


# Fixed order of the executive view.
EXECUTIVE_ORDER = (
    "OK",
    rc.TYPE_NO_RPT_SOURCE,
    rc.TYPE_NO_TARGET,
    rc.TYPE_NO_RPT_TARGET,
    rc.TYPE_PAYOUT_ONLY,
    "total_geral",
)


def executive_summary(explained: DataFrame) -> DataFrame:
    """The six executive categories of the explained differences, in fixed order."""
    order = F.array_position(F.array(*[F.lit(x) for x in EXECUTIVE_ORDER]), F.col("Categoria"))
    return explained.where(F.col("Categoria").isin(*EXECUTIVE_ORDER)).select(
        order.alias("Ordem"), "Categoria", "Rotas"
    )


def difference_breakdown(compared: DataFrame, types: DataFrame) -> DataFrame:
    """Counts and mean/max absolute differences per verdict and diagnostic, and per type and diagnostic."""
    by_status = compared.groupBy(F.col("StatusComparacao").alias("Categoria"), "Diagnostico").agg(
        F.count(F.lit(1)).alias("Rotas"), *_abs_stats("DiferencaAtingimento", "DiferencaEscala")
    )
    by_type = types.groupBy(F.col("TipoDiferenca").alias("Categoria"), "Diagnostico").agg(
        F.count(F.lit(1)).alias("Rotas"), *_abs_stats("DiferencaAtingimento", "DiferencaEscala")
    )
    cols = ["Categoria", "Diagnostico", "Rotas", "MediaAbsDifAtingimento", "MaxAbsDifAtingimento",
            "MediaAbsDifEscala", "MaxAbsDifEscala"]
    return _union(
        by_status.select(F.lit("status").alias("Agrupamento"), *cols),
        by_type.select(F.lit("tipo").alias("Agrupamento"), *cols),
    )


def top_differences(compared: DataFrame, types: DataFrame, overall: int = 10, per_type: int = 20) -> DataFrame:
    """Largest differences: top ``overall`` of all differing routes, top ``per_type`` for the
    total-attainment and payout-only types. Ties go to the lower key.

    Each list is a distributed top-k (``orderBy().limit()``: every partition keeps
    its own k best before one small merge), so no list is ever sorted whole;
    positions are then numbered within the few surviving rows.
    """
    from pyspark.sql import Window

    c = F.col

    def top(df: DataFrame, name: str, rank_by, k: int) -> DataFrame:
        picked = df.select(
            F.lit(name).alias("Lista"), KEY, c("DiferencaAtingimento").alias("DifAtingimento"),
            c("DiferencaEscala").alias("DifEscala"), rank_by.alias("_rank"),
        ).orderBy(c("_rank").desc_nulls_last(), c(KEY).asc()).limit(k)
        return picked

    lists = _union(
        top(compared.where(c("StatusComparacao") == rc.DIFFERENT), "geral", F.abs(c("DiferencaAtingimento")), overall),
        top(types.where(c("TipoDiferencaBase") == rc.TYPE_TOTAL), "atingimento", F.abs(c("DiferencaAtingimento")),
            per_type),
        top(types.where(c("TipoDiferencaBase") == rc.TYPE_PAYOUT_ONLY), "escala", F.abs(c("DiferencaEscala")),
            per_type),
    )
    w = Window.partitionBy("Lista").orderBy(c("_rank").desc_nulls_last(), c(KEY).asc())
    return lists.select(
        "Lista", F.row_number().over(w).cast("long").alias("Posicao"), KEY, "DifAtingimento", "DifEscala"
    )


# Slices of the promoter comparison, in report order.
EXCEPTION_SLICES = ("diferente", "sem_calculo", "so_gabarito", "so_python", "sem_faixa", "nao_ok")


def reconcile_exceptions(compared: DataFrame) -> DataFrame:
    """Rows of the comparison tagged with each follow-up slice they fall in."""
    c = F.col
    status = c("StatusComparacao")
    conds = {
        "diferente": status == rc.DIFFERENT,
        "sem_calculo": status.contains("sem"),
        "so_gabarito": status == rc.ONLY_LEGACY,
        "so_python": status == rc.ONLY_OURS,
        "sem_faixa": F.coalesce(c("Diagnostico").contains("Sem faixa escalonada"), F.lit(False)),
        "nao_ok": status != rc.AGREE,
    }
    tags = F.filter(
        F.array(*[F.when(F.coalesce(conds[s], F.lit(False)), F.lit(s)) for s in EXCEPTION_SLICES]),
        lambda x: x.isNotNull(),
    )
    return compared.select(
        F.explode(tags).alias("Recorte"), KEY, "StatusComparacao", "Diagnostico",
        c("DiferencaAtingimento").alias("DifAtingimento"), c("DiferencaEscala").alias("DifEscala"),
    )


def combined_summaries(coverage: DataFrame, rpt: DataFrame, components: DataFrame, explained: DataFrame) -> DataFrame:
    """One long table of the promoter summaries, tagged with the summary they come from."""
    as_metrics = explained.select(
        F.lit("categoria").alias("Metrica"), "Categoria", F.col("Rotas").alias("Valor")
    )
    parts = [
        ("promoter_coverage", coverage),
        ("rpt_coverage", rpt),
        ("component_summary", components),
        ("explained_differences", as_metrics),
    ]
    out = tagged_union([(n, d.withColumn("Valor", F.col("Valor").cast("double"))) for n, d in parts])
    return out.select("FonteResumo", "Metrica", "Categoria", "Valor")


# Supervisor summaries -------------------------------------------------------

def supervisor_summary(
    scored: DataFrame, roster: DataFrame, adherence: DataFrame, actuals_audit: DataFrame, targets_audit: DataFrame
) -> DataFrame:
    """Supervisor run summary: rows, keys, duplicates, adherence and bands, audit agreement per KPI."""
    counts = metric_rows(
        scored, [("linhas", F.count(F.lit(1))), ("chaves", F.count_distinct("ChaveSupervisor"))], "double"
    )
    dup = metric_rows(roster, [("duplicadas", F.count_if(F.col("QtdDuplicidadeChaveSupervisor") > 1))], "double")
    adh = distribution_rows(adherence, "StatusAderenciaRED", "StatusAderenciaRED", value_type="double")
    bands = distribution_rows(scored, "StatusPerformance", "StatusPerformance", value_type="double")

    def pct(audit: DataFrame, metric: str) -> DataFrame:
        v = F.bround(100.0 * F.count_if(F.col("StatusAuditoria") == "OK") / F.count(F.lit(1)), 2)
        return distribution_rows(audit, "KPI", metric, value=v, value_type="double")

    return _union(counts, dup, adh, bands, pct(actuals_audit, "pct_ok_realizado"), pct(targets_audit, "pct_ok_meta"))


# Developer summaries -------------------------------------------------------------

def cf_summary(cf_long: DataFrame, cf_population: DataFrame, hid_long: DataFrame) -> DataFrame:
    """CF coverage per KPI, CF population statuses and HID actuals found per KPI."""
    c = F.col
    per_kpi = cf_long.groupBy(c("KPI").alias("Categoria")).agg(
        F.count_if(c("Realizado").isNotNull()).alias("realizados_encontrados"),
        F.count_if(c("Meta").isNotNull()).alias("metas_preenchidas"),
        F.count_if(c("StatusCalculoKPI") == "Nao calculado: fonte de meta ajustada ausente").alias("metas_bloqueadas"),
    )
    kpi_rows = per_kpi.select("Categoria", F.inline(F.array(*[
        F.struct(F.lit(m).alias("Metrica"), c(m).cast("long").alias("Valor"))
        for m in ("realizados_encontrados", "metas_preenchidas", "metas_bloqueadas")
    ]))).select("Metrica", "Categoria", "Valor")
    pop = distribution_rows(cf_population, "StatusPopulacao", "StatusPopulacao")
    hid = distribution_rows(hid_long, "KPI", "hid_realizados_encontrados",
                            value=F.count_if(c("Realizado").isNotNull()))
    return _union(kpi_rows, pop, hid)

