"""Questions about scored plans: late imports, other adherence limits, the next payout tier, who is paid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.functions.scoring import ADHERENCE_GATE
from payline.plans import supervisor
from payline.plans.promoter import GATE_OK, KEY, promoter_base, score_promoters

PROMOTERS, SUPERVISORS = "PROMOTOR DE VENDAS", "SUPERVISOR DE VENDAS"
LIMITS = (70, 75, 80, 85, 90, 95, 100)
BANDS = {"QtdIrregular": "Irregular", "QtdRegular": "Regular", "QtdEmLinha": "Em linha", "QtdAlta": "Alta"}


def band_counts():
    """Rows per performance band, as aggregates."""
    return [F.count_if(F.col("StatusPerformance") == band).alias(name) for name, band in BANDS.items()]


def late_import_impact(
    roster: DataFrame, targets: DataFrame, actuals: DataFrame, adherence: DataFrame, weights: DataFrame, ladder: DataFrame
) -> DataFrame:
    """Routes whose RED or RPT actual was imported again with another value, scored with the first and the last one.

    One aggregation finds both values of every route; only routes where they differ are scored.
    It passes over rows without a value itself: a filter on the value would parse the number
    of every import again, for all KPIs, as it is moved to the scan.
    """
    value, has_value = F.col("REALIZADO"), F.col("REALIZADO").isNotNull()
    ends = []
    for kpi in ("RED", "RPT"):
        at = F.when((F.col("KPI") == kpi) & has_value, F.col("row_no"))
        ends += [F.min_by(value, at).alias(f"{kpi}Primeiro"), F.max_by(value, at).alias(f"{kpi}Ultimo")]
    changed = actuals.where(F.col("KPI").isin("RED", "RPT")).groupBy(KEY).agg(*ends)
    changed = changed.where("REDPrimeiro <> REDUltimo or RPTPrimeiro <> RPTUltimo")
    versions = F.explode(F.array(*[
        F.struct(F.lit(v).alias("versao"), F.col(f"RED{v}").alias("RED"), F.col(f"RPT{v}").alias("RPT")) for v in ("Primeiro", "Ultimo")
    ]))
    base = promoter_base(roster.join(changed, KEY), targets, actuals.where(F.lit(False)), carry=[c for c in changed.columns if c != KEY])
    base = base.select("*", versions.alias("_v")).withColumns({"RealizadoRED": F.col("_v.RED"), "RealizadoRPT": F.col("_v.RPT")})
    scored = score_promoters(base, adherence, weights, ladder)
    of = lambda column, v: F.max(F.when(F.col("_v.versao") == v, F.col(column))).alias(f"{column}{v}")
    columns = ("RealizadoRED", "RealizadoRPT", "AtingimentoTotal", "EscalaAtingida")
    both = scored.groupBy(KEY).agg(*[of(c, v) for c in columns for v in ("Primeiro", "Ultimo")])
    change = lambda c: F.col(f"{c}Ultimo") - F.col(f"{c}Primeiro")
    return both.select(
        KEY, *[f"{c}{v}" for c in columns[:3] for v in ("Primeiro", "Ultimo")], change("AtingimentoTotal").alias("DiferencaAtingimento"),
        "EscalaAtingidaPrimeiro", "EscalaAtingidaUltimo", change("EscalaAtingida").alias("DiferencaEscala"),
        (~F.col("EscalaAtingidaPrimeiro").eqNullSafe(F.col("EscalaAtingidaUltimo"))).alias("MudaEscala"),
    )


def _under_limits(scored: DataFrame, key: str, role: str) -> DataFrame:
    """Results of one plan per limit, from its rows scored under each."""
    today = F.max(F.when(F.col("LimitePct") == round(ADHERENCE_GATE * 100), F.col("EscalaAtingida"))).over(Window.partitionBy(key))
    paid, now = F.coalesce("EscalaAtingida", F.lit(0.0)), F.coalesce("_today", F.lit(0.0))
    return scored.withColumn("_today", today).groupBy("LimitePct").agg(
        F.count_if(F.col("AderenciaRED") < F.col("LimitePct") / 100).alias("QtdZerados"), F.avg("AtingimentoTotal").alias("MediaAtingimento"),
        F.avg("EscalaAtingida").alias("MediaEscala"), *band_counts(), F.count_if(paid > now).alias("QtdEscalaMaior"), F.count_if(paid < now).alias("QtdEscalaMenor"),
    ).select(F.lit(role).alias("Figura"), "*")


def gate_scenarios(close, limits: Sequence[int] = LIMITS) -> DataFrame:
    """What the promoter and supervisor plans of a monthly close would pay with other adherence limits, in percent.

    Every limit has a row for each plan, also if the plan has nobody to score.
    """
    each = F.explode(F.array(*[F.lit(x).cast("long") for x in limits])).alias("LimitePct")
    limit = F.col("LimitePct") / 100
    promoters = score_promoters(
        close.promoter_base.select("*", each), close.adherence, close.route_weights, close.ladder.where("Plano = 'PROMOTOR'"), limit
    )
    supervisors = supervisor.score_supervisors(
        close.supervisor_roster.select("*", each), close.supervisor_adherence, close.supervisor_weights, close.ladder.where("Plano = 'SUPERVISOR'"), limit,
        carry=["LimitePct"],
    )
    found = _under_limits(promoters, KEY, PROMOTERS).unionByName(_under_limits(supervisors, supervisor.KEY, SUPERVISORS))
    every = close.spark.createDataFrame([(role, x) for role in (PROMOTERS, SUPERVISORS) for x in limits], "Figura string, LimitePct long")
    return every.join(found, ["Figura", "LimitePct"], "left").na.fill(0, [c for c in found.columns if c.startswith("Qtd")])


def next_tier_gap(scored: DataFrame, ladder: DataFrame) -> DataFrame:
    """How far each scored route is from the next payout tier, and which RED actual would reach it.

    ``ladder`` holds the promoter tiers; of tiers that start alike the later line counts. The
    actual is only given where RED counts: adherence is sufficient, target and weight are above 0.
    """
    tier = F.struct(F.col("FaixaDe").alias("from"), (-F.col("row_no")).alias("later"), F.col("EscalaAtingida").alias("payout"))
    tiers = ladder.agg(F.sort_array(F.collect_list(tier))).scalar()
    above = F.filter("_tiers", lambda t: t["from"] > F.col("AtingimentoTotal"))
    found = scored.withColumn("_tiers", tiers).withColumn("_next", F.get(above, F.lit(0)))
    gap = F.col("_next.from") - F.col("AtingimentoTotal")
    counts = (F.col("StatusGatilhoRED") == GATE_OK) & (F.col("MetaRED") > 0) & (F.col("PesoRED") > 0)
    needed = F.when(counts, F.col("MetaRED") * (gap + F.coalesce("AtingimentoRED", F.lit(0.0))) / F.col("PesoRED"))
    return found.select(
        KEY, "AtingimentoTotal", "EscalaAtingida", "StatusGatilhoRED", F.col("_next.from").alias("ProximaFaixaDe"), F.col("_next.payout").alias("EscalaProxima"),
        gap.alias("FaltaAtingimento"), needed.alias("RealizadoREDNecessario"),
    )


def payout_list(scored: DataFrame, agents: DataFrame) -> DataFrame:
    """Each promoter of the staff list with the result of their route, and routes without a promoter."""
    people = agents.where((F.col("Figura") == PROMOTERS) & F.col(KEY).isNotNull()).select(KEY, "Nome").distinct()
    counts = people.groupBy(KEY).agg(F.count("*").alias("_people"))
    results = scored.select(KEY, "AtingimentoTotal", "EscalaAtingida", "StatusPerformance", F.lit(True).alias("_scored"))
    routes = results.join(counts, KEY, "full").withColumn("QtdPromotores", F.coalesce("_people", F.lit(0).cast("long")))
    status = (
        F.when(F.col("_scored").isNull(), "Fora da estrutura").when(F.col("QtdPromotores") == 0, "Sem promotor")
        .when(F.col("QtdPromotores") > 1, "Vários promotores").otherwise("OK")
    )
    return routes.withColumn("Situacao", status).join(people, KEY, "left").select(
        KEY, "Nome", "QtdPromotores", "Situacao", "AtingimentoTotal", "EscalaAtingida", "StatusPerformance"
    )


def team_results(scored: DataFrame) -> DataFrame:
    """Scored routes (with UF, Gerencia and Supervisor) per supervisor, region and state, and in total.

    Null is a team of its own: subtotals are told apart by the grouping, not by nulls.
    """
    level = F.element_at(F.array(*map(F.lit, ("supervisor", "gerencia", "uf", "total"))), F.bit_count(F.grouping_id()) + 1)
    names = [F.col(c) for c in ("UF", "Gerencia", "Supervisor")]
    return scored.rollup(*names).agg(
        level.alias("Nivel"), F.count("*").alias("Rotas"), F.avg("AtingimentoTotal").alias("MediaAtingimento"), F.avg("EscalaAtingida").alias("MediaEscala"), *band_counts()
    ).select("Nivel", "UF", "Gerencia", "Supervisor", "Rotas", "MediaAtingimento", "MediaEscala", *BANDS)
