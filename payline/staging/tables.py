"""Staging jobs: raw spreadsheet extracts to typed, keyed tables.

Each job is a chain of projections of built-in expressions over its raw table
(text cleaned and numbers parsed once per column, see
:func:`payline.functions.text.clean_columns`), plus at most one aggregation
when it keeps the first row per key. Text is stripped and upper-cased, null
tokens become null, numbers are parsed from their exported text, and route
keys are site + route with no separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.text import (
    adherence_status,
    agent_role,
    clean_columns,
    kpi_direction,
    kpi_weight_key,
    route_key,
    route_type,
    clean_route_once,
    supervisor_type,
)
from payline.operators.relational import keep_first
from payline.sources.tables import require_columns

# The seven supervisor KPIs, in plan order.
SUPERVISOR_KPIS = ("MKO", "MKR", "MKD", "MCN", "RED", "FRD", "EFV")

# Roster source tag of the monthly promoter roster.
ROSTER_SOURCE = "estrutura_mensal"

ROUTE_ROSTER_COLUMNS = (
    "ChaveCentroRota", "Centro", "Rota", "TipoRota", "UF", "Gerencia", "Supervisor", "UnidadeOriginal",
    "MetaRED", "RealizadoRED", "MetaRPT", "RealizadoRPT", "FonteEstrutura", "LinhasChave",
)


def _raw_or_null(df: DataFrame, name: str, dtype: str = "string"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def stage_targets(raw: DataFrame) -> DataFrame:
    """Official targets per route and KPI. Keeps null keys and repeated rows."""
    require_columns(raw, "kpi_targets")
    c = clean_columns(
        raw, keep=["row_no"],
        text={"Chave": "chave", "KPI": "kpi", "Centro": "centro", "Rota": "rota"},
        numbers={"Meta": "meta", "RealizadoArquivoMetas": "realizado"},
    )
    kpi, parts = F.col("KPI"), ("Centro", "Rota", "KPI")
    return c.select(
        "row_no", "Chave", "KPI", "Centro", "Rota", route_key(F.col("Centro"), F.col("Rota")).alias("ChaveCentroRota"),
        F.when(F.coalesce(*parts).isNotNull(), F.concat_ws("", *parts)).alias("ChaveIndicador"),
        kpi_weight_key(kpi).alias("KpiPeso"),
        kpi_direction(kpi).alias("TipoCalculo"),
        "Meta", "RealizadoArquivoMetas",
    )


def stage_actuals(raw: DataFrame) -> DataFrame:
    """KPI actuals per import row; rows lacking site, route or KPI are dropped, repeats kept."""
    require_columns(raw, "kpi_actuals")
    src = raw.select(
        "row_no", _raw_or_null(raw, "ano_mes").alias("AnoMes"),
        F.col("centro").alias("CentroOriginal"), F.col("rota").alias("RotaOriginal"),
        _raw_or_null(raw, "data_importacao", "timestamp").alias("DataImportacao"),
        "kpi", "centro", "rota", *[c for c in ("meta", "realizado") if c in raw.columns],
    )
    c = clean_columns(
        src, keep=["row_no", "AnoMes", "CentroOriginal", "RotaOriginal", "DataImportacao"],
        text={"KPI": "kpi", "Centro": "centro", "Rota": "rota"},
        numbers={"Meta": "meta", "REALIZADO": "realizado"},
    )
    kpi = F.col("KPI")
    key = route_key(F.col("Centro"), F.col("Rota"))
    return c.where(kpi.isNotNull() & F.col("Centro").isNotNull() & F.col("Rota").isNotNull()).select(
        "row_no", "AnoMes", "KPI", "Centro", "Rota", "CentroOriginal", "RotaOriginal",
        key.alias("ChaveCentroRota"),
        F.concat(key, kpi).alias("ChaveIndicador"),
        kpi_weight_key(kpi).alias("KpiPeso"),
        kpi_direction(kpi).alias("TipoCalculo"),
        "Meta", "REALIZADO", "DataImportacao",
    )


def monthly_red_of(actuals: DataFrame) -> DataFrame:
    """The monthly RED extract of staged actuals: only their KPI RED rows; repeats kept."""
    return actuals.where(F.col("KPI") == "RED").select(
        "row_no", "AnoMes", "Centro", "Rota", "ChaveCentroRota", F.col("REALIZADO").alias("RealizadoRED")
    )


def stage_monthly_red(raw: DataFrame) -> DataFrame:
    """The monthly RED extract: only KPI RED rows with site and route; repeats kept."""
    return monthly_red_of(stage_actuals(raw))


def stage_agents(raw: DataFrame) -> DataFrame:
    """The staff list with route key, route type and role; no row dropped."""
    require_columns(raw, "field_agents")
    c = clean_columns(
        raw, keep=["row_no"],
        text={"Centro": "centro", "Rota": "rota", "Nome": "nome", "DescricaoFuncao": "descricao_funcao"},
    )
    return c.select(
        "row_no", "Centro", "Rota", "Nome", "DescricaoFuncao",
        route_key(F.col("Centro"), F.col("Rota")).alias("ChaveCentroRota"),
        route_type(F.col("Rota")).alias("TipoRota"),
        agent_role(F.col("DescricaoFuncao")).alias("Figura"),
    )


def promoter_agents(agents: DataFrame) -> DataFrame:
    """The promoter subset of the staged staff list."""
    return agents.where(F.col("Figura") == "PROMOTOR DE VENDAS")


def route_roster_rows(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Valid promoter roster lines, keyed, before keeping one per key.

    Repeated header lines (ROTA, UNIDADE, CENTRO) and lines without site or route
    are dropped. Columns named in ``carry`` are kept unchanged.
    """
    require_columns(raw, "route_roster")
    src = raw.select("*", F.col("unidade").alias("UnidadeOriginal"))
    c = clean_columns(
        src, keep=["row_no", "UnidadeOriginal", *carry],
        text={"Centro": "unidade", "Rota": "rota", "UF": "uf", "Gerencia": "gerencia", "Supervisor": "supervisor"},
        numbers={"MetaRED": "meta_red", "RealizadoRED": "real_red", "MetaRPT": "meta_rpt", "RealizadoRPT": "real_rpt"},
    )
    centro, rota = F.col("Centro"), F.col("Rota")
    valid = centro.isNotNull() & rota.isNotNull() & (rota != "ROTA") & ~centro.isin("UNIDADE", "CENTRO")
    return c.where(valid).select(
        "row_no", *carry,
        route_key(centro, rota).alias("ChaveCentroRota"),
        "Centro", "Rota",
        route_type(rota).alias("TipoRota"),
        "UF", "Gerencia", "Supervisor", "UnidadeOriginal",
        "MetaRED", "RealizadoRED", "MetaRPT", "RealizadoRPT",
        F.lit(ROSTER_SOURCE).alias("FonteEstrutura"),
    )


def stage_route_roster(raw: DataFrame) -> DataFrame:
    """Monthly promoter roster: the first valid line per route key, with the key's line count.

    Keeps ``row_no`` of the kept line for tracing.
    """
    return keep_first(route_roster_rows(raw), ["ChaveCentroRota"], count_as="LinhasChave")


def route_dimension(roster: DataFrame) -> DataFrame:
    """Route dimension: key, site, route and route type."""
    return roster.select("ChaveCentroRota", "Centro", "Rota", "TipoRota")


def stage_adherence(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Route adherence with cleaned route codes and a quality grade; first line per key.

    The route label loses a leading 'ROTA - ' / 'ROTA-' / 'ROTA' and a trailing
    copy of the site code; the supervisor's adherence is kept beside the route's. With
    ``by``, the first line per key and values of these columns is kept.
    """
    require_columns(raw, "route_adherence")
    src = raw.select("*", F.col("rota").alias("RotaOriginal"))
    c = clean_columns(
        src, keep=["row_no", "RotaOriginal", *by],
        text={"Centro": "centro", "_rota": "rota", "SupervisorDescricao": "supervisor_descricao"},
        numbers={"AderenciaRED": "pct_1", "AderenciaSupervisor": "pct"},
    )
    routed = c.select("*", clean_route_once(F.col("_rota"), F.col("Centro")).alias("Rota"))
    red = F.col("AderenciaRED")
    rows = routed.where(
        F.col("Centro").isNotNull() & F.col("Rota").isNotNull() & (F.col("Centro") != "CENTRO")
    ).select(
        "row_no", *by,
        route_key(F.col("Centro"), F.col("Rota")).alias("ChaveCentroRota"),
        "Centro", "Rota", "RotaOriginal", "SupervisorDescricao", "AderenciaRED",
        F.when(red <= 1.5, red).alias("AderenciaREDValida"),
        "AderenciaSupervisor",
        adherence_status(red).alias("StatusAderenciaRED"),
    )
    return keep_first(rows, [*by, "ChaveCentroRota"])


def stage_route_weights(raw: DataFrame) -> DataFrame:
    """KPI weight per route type; first line per type and KPI, KPI names kept as filed."""
    require_columns(raw, "route_weights")
    c = clean_columns(raw, keep=["row_no"], text={"TipoRota": "tipo_rota", "KpiPeso": "kpi"}, numbers={"Peso": "peso"})
    rows = c.where(F.col("TipoRota").isNotNull() & F.col("KpiPeso").isNotNull() & F.col("Peso").isNotNull())
    first = keep_first(rows, ["TipoRota", "KpiPeso"])
    return first.withColumn("ChaveTipoKPI", F.concat("TipoRota", "KpiPeso"))


def stage_ladder(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Payout ladders of both plans, one row per kept tier.

    Promoter tiers need from, to and payout; a tier starting in [1, 2] whose
    upper bound is above 10 gets the bound from + 0.0099. Supervisor tiers need
    from and payout and are not repaired. Columns named in ``carry`` are kept unchanged.
    """
    require_columns(raw, "payout_ladder")
    src = raw.select(
        "*",
        F.when(F.upper(F.col("plano")).contains("PROMOTOR"), F.lit("PROMOTOR")).otherwise(F.lit("SUPERVISOR"))
        .alias("_plan_kind"),
    )
    typed = clean_columns(
        src, keep=["row_no", "_plan_kind", *carry],
        numbers={"FaixaDe": "faixa_de", "FaixaAte": "faixa_ate", "Acelerado": "acelerado", "EscalaAtingida": "ganha"},
    )
    typed = typed.withColumnRenamed("_plan_kind", "Plano")
    promoter = F.col("Plano") == "PROMOTOR"
    keep = F.col("FaixaDe").isNotNull() & F.col("EscalaAtingida").isNotNull() & (
        ~promoter | F.col("FaixaAte").isNotNull()
    )
    repair = promoter & F.col("FaixaDe").between(1, 2) & (F.col("FaixaAte") > 10)
    return typed.where(keep).select(
        "row_no", *carry, "Plano", "FaixaDe",
        F.when(repair, F.col("FaixaDe") + 0.0099).otherwise(F.col("FaixaAte")).alias("FaixaAte"),
        "Acelerado", "EscalaAtingida",
    )


def plan_ladder(ladder: DataFrame, plan: str) -> DataFrame:
    """The tiers of one plan ('PROMOTOR' or 'SUPERVISOR')."""
    return ladder.where(F.col("Plano") == plan)


def supervisor_roster_rows(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Supervisor roster lines with site and supervision, keyed and typed, before dedup.

    Lines are kept when the raw site and supervision are present; an error text
    such as '#N/D' in the site survives, to be reported as not comparable later.
    """
    require_columns(raw, "supervisor_roster")
    numbers = {}
    for kpi in SUPERVISOR_KPIS:
        numbers[f"Meta{kpi}Estrutura"] = f"meta_{kpi.lower()}"
        numbers[f"Realizado{kpi}Estrutura"] = f"real_{kpi.lower()}"
    present = raw.where(F.col("centro").isNotNull() & F.col("supervisao").isNotNull())
    c = clean_columns(
        present, keep=["row_no", *by],
        text={"UF": "uf", "Gerencia": "gerencia", "Supervisao": "supervisao", "Centro": "centro",
              "RotaSup": "matricula", "Nome": "nome"},
        numbers=numbers,
    )
    centro, sup, rota = F.col("Centro"), F.col("Supervisao"), F.col("RotaSup")
    return c.select(
        "row_no", *by,
        F.concat_ws("", centro, sup).alias("ChaveSupervisor"),
        "UF", "Gerencia", "Supervisao", "Centro", "RotaSup", "Nome",
        route_key(centro, rota).alias("ChaveRotaSup"),
        route_type(rota).alias("TipoRotaSup"),
        supervisor_type(sup).alias("TipoSupervisor"),
        *numbers.keys(),
    )


def stage_supervisor_roster(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One supervisor per site + supervision: the line with the smallest route key
    (nulls last, then lowest ``row_no``), with the key's line count and status. With ``by``, per values of these columns too."""
    rows = supervisor_roster_rows(raw, by)
    first = keep_first(
        rows,
        [*by, "ChaveSupervisor"],
        order=[F.col("ChaveRotaSup").isNull(), F.col("ChaveRotaSup"), F.col("row_no")],
        count_as="QtdDuplicidadeChaveSupervisor",
    )
    return first.withColumn(
        "StatusDuplicidadeChaveSupervisor",
        F.when(F.col("QtdDuplicidadeChaveSupervisor") > 1, F.lit("Duplicada na estrutura")).otherwise(
            F.lit("Unica")
        ),
    )


def stage_supervisor_weights(raw: DataFrame) -> DataFrame:
    """Supervisor KPI weights; a blank type is the default plan ('Geral')."""
    require_columns(raw, "supervisor_weights")
    c = clean_columns(raw, keep=["row_no"], text={"_tipo": "tipo_supervisor", "KPI": "kpi"}, numbers={"Peso": "peso"})
    tipo = F.coalesce(F.col("_tipo"), F.lit(""))
    rows = c.where(F.col("KPI").isNotNull() & F.col("Peso").isNotNull()).select(
        "row_no",
        F.concat(tipo, F.col("KPI")).alias("ChavePeso"),
        tipo.alias("TipoSupervisor"),
        "KPI", "Peso",
        F.when(tipo == "", F.lit("Geral")).otherwise(tipo).alias("TipoPeso"),
    )
    return keep_first(rows, ["ChavePeso"])
