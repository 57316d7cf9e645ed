"""Reference SQL (DuckDB) of the staging jobs, over the raw tables as views.

Each ``*_CTE`` is a ``WITH`` entry computing one staged table the way the
staging job defines it; each ``*_SQL`` is a complete query returning the
job's columns. They are an independent statement of the rules, used by the
tests to check the Spark jobs.
"""

from __future__ import annotations

from payline.functions.sqltext import adherence_status, clean, clean_route, direction, num, weight_key

STG_TARGETS_CTE = f"""
stg_targets AS (
  SELECT row_no, Chave, KPI, Centro, Rota, Centro || Rota AS ChaveCentroRota,
    CASE WHEN coalesce(Centro, Rota, KPI) IS NOT NULL THEN concat(Centro, Rota, KPI) END AS ChaveIndicador,
    {weight_key('KPI')} AS KpiPeso, {direction('KPI')} AS TipoCalculo, Meta, RealizadoArquivoMetas
  FROM (SELECT row_no, {clean('chave')} AS Chave, {clean('kpi')} AS KPI, {clean('centro')} AS Centro,
          {clean('rota')} AS Rota, {num('meta')} AS Meta, {num('realizado')} AS RealizadoArquivoMetas
        FROM kpi_targets) t
)"""

STG_ACTUALS_CTE = f"""
stg_actuals AS (
  SELECT row_no, AnoMes, KPI, Centro, Rota, CentroOriginal, RotaOriginal, Centro || Rota AS ChaveCentroRota,
    Centro || Rota || KPI AS ChaveIndicador, {weight_key('KPI')} AS KpiPeso, {direction('KPI')} AS TipoCalculo,
    Meta, REALIZADO, DataImportacao
  FROM (SELECT row_no, ano_mes AS AnoMes, {clean('kpi')} AS KPI, {clean('centro')} AS Centro,
          {clean('rota')} AS Rota, centro AS CentroOriginal, rota AS RotaOriginal, {num('meta')} AS Meta,
          {num('realizado')} AS REALIZADO, data_importacao AS DataImportacao
        FROM kpi_actuals) t
  WHERE KPI IS NOT NULL AND Centro IS NOT NULL AND Rota IS NOT NULL
)"""

STG_MONTHLY_RED_CTE = f"""
stg_monthly_red AS (
  SELECT row_no, AnoMes, Centro, Rota, Centro || Rota AS ChaveCentroRota, RealizadoRED
  FROM (SELECT row_no, ano_mes AS AnoMes, {clean('kpi')} AS KPI, {clean('centro')} AS Centro,
          {clean('rota')} AS Rota, {num('realizado')} AS RealizadoRED FROM kpi_actuals) t
  WHERE KPI = 'RED' AND Centro IS NOT NULL AND Rota IS NOT NULL
)"""

STG_AGENTS_CTE = f"""
stg_agents AS (
  SELECT row_no, Centro, Rota, Nome, DescricaoFuncao, Centro || Rota AS ChaveCentroRota,
    substr(Rota, 1, 2) AS TipoRota,
    CASE WHEN coalesce(contains(DescricaoFuncao, 'PROMOTOR DE VENDAS'), false)
         THEN 'PROMOTOR DE VENDAS' ELSE 'OUTROS' END AS Figura
  FROM (SELECT row_no, {clean('centro')} AS Centro, {clean('rota')} AS Rota, {clean('nome')} AS Nome,
          {clean('descricao_funcao')} AS DescricaoFuncao FROM field_agents) t
)"""

ROSTER_ROWS_CTE = f"""
roster_rows AS (
  SELECT row_no, Centro || Rota AS ChaveCentroRota, Centro, Rota, substr(Rota, 1, 2) AS TipoRota, UF, Gerencia,
    Supervisor, UnidadeOriginal, MetaRED, RealizadoRED, MetaRPT, RealizadoRPT, 'estrutura_mensal' AS FonteEstrutura
  FROM (SELECT row_no, {clean('unidade')} AS Centro, {clean('rota')} AS Rota, {clean('uf')} AS UF,
          {clean('gerencia')} AS Gerencia, {clean('supervisor')} AS Supervisor, unidade AS UnidadeOriginal,
          {num('meta_red')} AS MetaRED, {num('real_red')} AS RealizadoRED, {num('meta_rpt')} AS MetaRPT,
          {num('real_rpt')} AS RealizadoRPT FROM route_roster) t
  WHERE Centro IS NOT NULL AND Rota IS NOT NULL AND Rota <> 'ROTA' AND Centro NOT IN ('UNIDADE', 'CENTRO')
)"""

STG_ROSTER_CTE = ROSTER_ROWS_CTE + """,
stg_roster AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ChaveCentroRota ORDER BY row_no) AS rn,
      count(*) OVER (PARTITION BY ChaveCentroRota) AS LinhasChave
    FROM roster_rows) t
  WHERE rn = 1
)"""

STG_ADHERENCE_CTE = f"""
stg_adherence AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT row_no, Centro || Rota AS ChaveCentroRota, Centro, Rota, RotaOriginal, SupervisorDescricao,
      AderenciaRED, CASE WHEN AderenciaRED <= 1.5 THEN AderenciaRED END AS AderenciaREDValida,
      AderenciaSupervisor, {adherence_status('AderenciaRED')} AS StatusAderenciaRED,
      row_number() OVER (PARTITION BY Centro || Rota ORDER BY row_no) AS rn
    FROM (SELECT row_no, {clean('centro')} AS Centro, {clean_route('rota', clean('centro'))} AS Rota,
            rota AS RotaOriginal, {clean('supervisor_descricao')} AS SupervisorDescricao,
            {num('pct_1')} AS AderenciaRED, {num('pct')} AS AderenciaSupervisor FROM route_adherence) a
    WHERE Centro IS NOT NULL AND Rota IS NOT NULL AND Centro <> 'CENTRO') t
  WHERE rn = 1
)"""

STG_WEIGHTS_CTE = f"""
stg_weights AS (
  SELECT TipoRota, KpiPeso, Peso, TipoRota || KpiPeso AS ChaveTipoKPI, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY TipoRota, KpiPeso ORDER BY row_no) AS rn FROM (
      SELECT row_no, {clean('tipo_rota')} AS TipoRota, {clean('kpi')} AS KpiPeso, {num('peso')} AS Peso
      FROM route_weights) w
    WHERE TipoRota IS NOT NULL AND KpiPeso IS NOT NULL AND Peso IS NOT NULL) t
  WHERE rn = 1
)"""

STG_LADDER_CTE = f"""
stg_ladder AS (
  SELECT row_no, Plano, FaixaDe,
    CASE WHEN Plano = 'PROMOTOR' AND FaixaDe BETWEEN 1 AND 2 AND FaixaAte > 10 THEN FaixaDe + 0.0099
         ELSE FaixaAte END AS FaixaAte,
    Acelerado, EscalaAtingida
  FROM (SELECT row_no, CASE WHEN contains(upper(plano), 'PROMOTOR') THEN 'PROMOTOR' ELSE 'SUPERVISOR' END AS Plano,
          {num('faixa_de')} AS FaixaDe, {num('faixa_ate')} AS FaixaAte, {num('acelerado')} AS Acelerado,
          {num('ganha')} AS EscalaAtingida FROM payout_ladder) t
  WHERE FaixaDe IS NOT NULL AND EscalaAtingida IS NOT NULL AND (Plano <> 'PROMOTOR' OR FaixaAte IS NOT NULL)
)"""

_SUP_KPIS = ("MKO", "MKR", "MKD", "MCN", "RED", "FRD", "EFV")
_SUP_MEASURES = ", ".join(
    f"{num('meta_' + k.lower())} AS Meta{k}Estrutura, {num('real_' + k.lower())} AS Realizado{k}Estrutura"
    for k in _SUP_KPIS
)

STG_SUPERVISOR_ROSTER_CTE = f"""
sup_rows AS (
  SELECT row_no, coalesce(Centro, '') || coalesce(Supervisao, '') AS ChaveSupervisor, UF, Gerencia, Supervisao,
    Centro, RotaSup, Nome, Centro || RotaSup AS ChaveRotaSup, substr(RotaSup, 1, 2) AS TipoRotaSup,
    CASE WHEN contains(coalesce(Supervisao, ''), 'AS 5+') THEN 'AS 5+'
         WHEN contains(coalesce(Supervisao, ''), 'AS5+') THEN 'AS5+'
         WHEN contains(coalesce(Supervisao, ''), 'SEGMENTAD') THEN 'SEGMENTAD' ELSE '' END AS TipoSupervisor,
    * EXCLUDE (row_no, UF, Gerencia, Supervisao, Centro, RotaSup, Nome)
  FROM (SELECT row_no, {clean('uf')} AS UF, {clean('gerencia')} AS Gerencia, {clean('supervisao')} AS Supervisao,
          {clean('centro')} AS Centro, {clean('matricula')} AS RotaSup, {clean('nome')} AS Nome, {_SUP_MEASURES}
        FROM supervisor_roster WHERE centro IS NOT NULL AND supervisao IS NOT NULL) t
),
stg_supervisor_roster AS (
  SELECT * EXCLUDE (rn),
    CASE WHEN QtdDuplicidadeChaveSupervisor > 1 THEN 'Duplicada na estrutura' ELSE 'Unica' END
      AS StatusDuplicidadeChaveSupervisor
  FROM (SELECT *, row_number() OVER (PARTITION BY ChaveSupervisor
                                     ORDER BY ChaveRotaSup ASC NULLS LAST, row_no) AS rn,
          count(*) OVER (PARTITION BY ChaveSupervisor) AS QtdDuplicidadeChaveSupervisor
        FROM sup_rows) t
  WHERE rn = 1
)"""

STG_SUPERVISOR_WEIGHTS_CTE = f"""
stg_supervisor_weights AS (
  SELECT ChavePeso, TipoSupervisor, KPI, Peso, TipoPeso, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY ChavePeso ORDER BY row_no) AS rn FROM (
      SELECT row_no, TipoSupervisor || KPI AS ChavePeso, TipoSupervisor, KPI, Peso,
        CASE WHEN TipoSupervisor = '' THEN 'Geral' ELSE TipoSupervisor END AS TipoPeso
      FROM (SELECT row_no, coalesce({clean('tipo_supervisor')}, '') AS TipoSupervisor, {clean('kpi')} AS KPI,
              {num('peso')} AS Peso FROM supervisor_weights) s
      WHERE KPI IS NOT NULL AND Peso IS NOT NULL) w) t
  WHERE rn = 1
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given CTE texts."""
    return "WITH " + ",".join(ctes)


STAGE_TARGETS_SQL = with_ctes(STG_TARGETS_CTE) + "\nSELECT * FROM stg_targets"
STAGE_ACTUALS_SQL = with_ctes(STG_ACTUALS_CTE) + "\nSELECT * FROM stg_actuals"
STAGE_MONTHLY_RED_SQL = with_ctes(STG_MONTHLY_RED_CTE) + "\nSELECT * FROM stg_monthly_red"
STAGE_AGENTS_SQL = with_ctes(STG_AGENTS_CTE) + "\nSELECT * FROM stg_agents"
STAGE_ROUTE_ROSTER_SQL = with_ctes(STG_ROSTER_CTE) + "\nSELECT * EXCLUDE (row_no) FROM stg_roster"
STAGE_ADHERENCE_SQL = with_ctes(STG_ADHERENCE_CTE) + "\nSELECT * EXCLUDE (row_no) FROM stg_adherence"
STAGE_ROUTE_WEIGHTS_SQL = with_ctes(STG_WEIGHTS_CTE) + "\nSELECT TipoRota, KpiPeso, Peso, ChaveTipoKPI FROM stg_weights"
STAGE_LADDER_SQL = with_ctes(STG_LADDER_CTE) + "\nSELECT * FROM stg_ladder"
STAGE_SUPERVISOR_ROSTER_SQL = with_ctes(STG_SUPERVISOR_ROSTER_CTE) + "\nSELECT * EXCLUDE (row_no) FROM stg_supervisor_roster"
STAGE_SUPERVISOR_WEIGHTS_SQL = (
    with_ctes(STG_SUPERVISOR_WEIGHTS_CTE) + "\nSELECT ChavePeso, TipoSupervisor, KPI, Peso, TipoPeso FROM stg_supervisor_weights"
)
