"""Reference SQL (DuckDB) of the promoter, supervisor and developer plans.

Composed from the staging CTEs of :mod:`payline.staging.sql`; the tests
compare each plan job with its query here.
"""

from __future__ import annotations

from payline.functions.sqltext import band, snap
from payline.staging.sql import (
    STG_ACTUALS_CTE,
    STG_ADHERENCE_CTE,
    STG_AGENTS_CTE,
    STG_LADDER_CTE,
    STG_MONTHLY_RED_CTE,
    STG_ROSTER_CTE,
    STG_SUPERVISOR_ROSTER_CTE,
    STG_SUPERVISOR_WEIGHTS_CTE,
    STG_TARGETS_CTE,
    STG_WEIGHTS_CTE,
    with_ctes,
)


def _div(num: str, den: str) -> str:
    return f"(CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN NULL ELSE {num} / {den} END)"


def _payout(total: str, plan: str) -> str:
    return (
        f"(SELECT l.EscalaAtingida FROM stg_ladder l WHERE l.Plano = '{plan}' AND l.FaixaDe <= {total} "
        f"ORDER BY l.FaixaDe DESC, l.row_no DESC LIMIT 1)"
    )


PROMOTER_BASE_CTE = """
first_targets AS (
  SELECT ChaveCentroRota,
    first(Meta ORDER BY row_no) FILTER (WHERE KPI = 'RED' AND Meta IS NOT NULL) AS MetaRED,
    first(Meta ORDER BY row_no) FILTER (WHERE KPI = 'RPT' AND Meta IS NOT NULL) AS MetaRPT
  FROM stg_targets WHERE ChaveCentroRota IS NOT NULL GROUP BY ChaveCentroRota
),
first_actuals AS (
  SELECT ChaveCentroRota,
    first(REALIZADO ORDER BY row_no) FILTER (WHERE KPI = 'RED' AND REALIZADO IS NOT NULL) AS RealizadoRED,
    first(REALIZADO ORDER BY row_no) FILTER (WHERE KPI = 'RPT' AND REALIZADO IS NOT NULL) AS RealizadoRPT
  FROM stg_actuals GROUP BY ChaveCentroRota
),
promoter_base AS (
  SELECT r.ChaveCentroRota, r.Centro, r.Rota, r.TipoRota, t.MetaRED, t.MetaRPT, a.RealizadoRED, a.RealizadoRPT,
    r.MetaRED AS MetaREDEstruturaOriginal, r.RealizadoRED AS RealizadoREDEstruturaOriginal,
    r.MetaRPT AS MetaRPTEstruturaOriginal, r.RealizadoRPT AS RealizadoRPTEstruturaOriginal, r.FonteEstrutura,
    CASE WHEN t.MetaRED IS NOT NULL AND t.MetaRPT IS NOT NULL THEN 'Metas'
         WHEN t.MetaRED IS NOT NULL THEN 'Metas parcial RED' WHEN t.MetaRPT IS NOT NULL THEN 'Metas parcial RPT'
         ELSE 'Nao encontrada' END AS FonteMeta,
    CASE WHEN a.RealizadoRED IS NOT NULL AND a.RealizadoRPT IS NOT NULL THEN 'Indicadores'
         WHEN a.RealizadoRED IS NOT NULL THEN 'Indicadores parcial RED'
         WHEN a.RealizadoRPT IS NOT NULL THEN 'Indicadores parcial RPT' ELSE 'Nao encontrada' END AS FonteRealizado,
    CASE WHEN a.RealizadoRED IS NOT NULL THEN 'indicadores' ELSE 'fonte_red_nao_encontrada' END AS FonteRealizadoRED,
    CASE WHEN a.RealizadoRPT IS NOT NULL THEN 'indicadores' ELSE 'fonte_rpt_nao_encontrada' END AS FonteRealizadoRPT
  FROM stg_roster r LEFT JOIN first_targets t ON t.ChaveCentroRota = r.ChaveCentroRota
  LEFT JOIN first_actuals a ON a.ChaveCentroRota = r.ChaveCentroRota
)"""

_GATED_RED = (
    "CASE WHEN AderenciaRED IS NULL THEN NULL WHEN AderenciaRED < 0.85 THEN 0.0 "
    "ELSE PerformanceRED * PesoRED END"
)

PROMOTER_SCORED_CTE = f"""
promoter_inputs AS (
  SELECT b.*, ad.AderenciaREDValida AS AderenciaRED, ad.AderenciaRED AS AderenciaREDOriginal,
    ad.StatusAderenciaRED, wr.Peso AS PesoRED, wo.Peso AS PesoRPT
  FROM promoter_base b LEFT JOIN stg_adherence ad ON ad.ChaveCentroRota = b.ChaveCentroRota
  LEFT JOIN stg_weights wr ON wr.TipoRota = b.TipoRota AND wr.KpiPeso = 'RED'
  LEFT JOIN stg_weights wo ON wo.TipoRota = b.TipoRota AND wo.KpiPeso = 'OOS'
),
promoter_rules AS (
  SELECT *, {_div('RealizadoRED', 'MetaRED')} AS PerformanceRED,
    CASE WHEN AderenciaRED IS NULL THEN 'Sem aderência RED' WHEN AderenciaRED < 0.85 THEN 'Aderência abaixo de 85%'
         ELSE 'Aderência OK' END AS StatusGatilhoRED,
    CASE WHEN coalesce(TipoRota, '') <> 'PA' OR coalesce(PesoRPT = 0, false) THEN 'Não se aplica'
         WHEN PesoRPT IS NULL THEN 'Sem peso RPT' WHEN MetaRPT IS NULL THEN 'Sem meta RPT'
         WHEN RealizadoRPT IS NULL THEN 'Sem fonte de realizado RPT' ELSE 'Calculável' END AS StatusRPT
  FROM promoter_inputs
),
promoter_attain AS (
  SELECT *, {_GATED_RED} AS AtingimentoRED,
    CASE WHEN StatusRPT = 'Não se aplica' THEN NULL ELSE {_div('MetaRPT', 'RealizadoRPT')} END AS PerformanceRPT
  FROM promoter_rules
),
promoter_total AS (
  SELECT *, CASE WHEN StatusRPT = 'Não se aplica' THEN 0.0 ELSE PerformanceRPT * PesoRPT END AS AtingimentoRPT
  FROM promoter_attain
),
promoter_scored0 AS (
  SELECT *, {snap("CASE WHEN TipoRota = 'PA' THEN coalesce(AtingimentoRED, 0.0) + coalesce(AtingimentoRPT, 0.0) "
                  "ELSE coalesce(AtingimentoRED, 0.0) END")} AS AtingimentoTotal
  FROM promoter_total
),
promoter_scored1 AS (
  SELECT s.*, {_payout('s.AtingimentoTotal', 'PROMOTOR')} AS EscalaAtingida FROM promoter_scored0 s
),
promoter_scored AS (
  SELECT *, {band('AtingimentoTotal')} AS StatusPerformance,
    coalesce(nullif(concat_ws(' | ',
      CASE WHEN MetaRED IS NULL THEN 'Sem meta RED' END,
      CASE WHEN RealizadoRED IS NULL THEN 'Sem realizado RED' END,
      CASE WHEN AderenciaRED IS NULL THEN 'Sem aderência RED' END,
      CASE WHEN PesoRED IS NULL THEN 'Sem peso RED' END,
      CASE WHEN TipoRota = 'PA' AND MetaRPT IS NULL THEN 'Sem meta RPT' END,
      CASE WHEN TipoRota = 'PA' AND PesoRPT IS NULL THEN 'Sem peso RPT' END,
      CASE WHEN TipoRota = 'PA' AND StatusRPT <> 'Não se aplica'
           AND FonteRealizadoRPT = 'fonte_rpt_nao_encontrada' THEN 'Sem fonte RealizadoRPT'
           WHEN TipoRota = 'PA' AND StatusRPT <> 'Não se aplica' AND RealizadoRPT IS NULL
           THEN 'Sem realizado RPT' END,
      CASE WHEN AtingimentoTotal IS NOT NULL AND EscalaAtingida IS NULL THEN 'Sem faixa escalonada' END
    ), ''), 'OK') AS Diagnostico
  FROM promoter_scored1
)"""

PROMOTER_CTES = (
    STG_TARGETS_CTE, STG_ACTUALS_CTE, STG_ROSTER_CTE, STG_ADHERENCE_CTE, STG_WEIGHTS_CTE, STG_LADDER_CTE,
    PROMOTER_BASE_CTE, PROMOTER_SCORED_CTE,
)

PROMOTER_BASE_SQL = with_ctes(STG_TARGETS_CTE, STG_ACTUALS_CTE, STG_ROSTER_CTE, PROMOTER_BASE_CTE) + """
SELECT * FROM promoter_base"""

PROMOTER_SCORECARD_SQL = with_ctes(*PROMOTER_CTES) + """
SELECT ChaveCentroRota, Centro, Rota, TipoRota, MetaRED, RealizadoRED, PerformanceRED, AderenciaRED,
  AderenciaREDOriginal, StatusAderenciaRED, StatusGatilhoRED, PesoRED, AtingimentoRED, MetaRPT, RealizadoRPT,
  FonteRealizadoRPT, PerformanceRPT, PesoRPT, StatusRPT, AtingimentoRPT, AtingimentoTotal, EscalaAtingida,
  StatusPerformance, Diagnostico
FROM promoter_scored"""

PROMOTER_BAND_RULES_SQL = with_ctes(*PROMOTER_CTES) + """
SELECT AtingimentoTotal, StatusPerformance, Diagnostico, ChaveCentroRota FROM promoter_scored"""

PROMOTER_LONG_SQL = with_ctes(*PROMOTER_CTES) + """
SELECT ChaveCentroRota, 'RED' AS KPI, Centro, Rota, TipoRota, MetaRED AS Meta, RealizadoRED AS Realizado,
  PerformanceRED AS Performance, PesoRED AS Peso, AtingimentoRED AS Atingimento, AderenciaRED, StatusGatilhoRED,
  CAST(NULL AS VARCHAR) AS StatusRPT, AtingimentoTotal, EscalaAtingida
FROM promoter_scored
UNION ALL
SELECT ChaveCentroRota, 'RPT', Centro, Rota, TipoRota, MetaRPT, RealizadoRPT, PerformanceRPT, PesoRPT,
  AtingimentoRPT, CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), StatusRPT, AtingimentoTotal, EscalaAtingida
FROM promoter_scored"""

DIAGNOSTIC_SUMMARY_SQL = with_ctes(*PROMOTER_CTES) + """
SELECT StatusPerformance, Diagnostico, count(*) AS Rotas FROM promoter_scored GROUP BY ALL"""

PROMOTER_COVERAGE_SQL = with_ctes(STG_TARGETS_CTE, STG_ACTUALS_CTE, STG_ROSTER_CTE, PROMOTER_BASE_CTE) + """
SELECT m AS Metrica, CAST(NULL AS VARCHAR) AS Categoria, v AS Valor FROM (
  SELECT unnest(['rotas', 'com_meta_red', 'com_meta_rpt', 'com_realizado_red', 'com_realizado_rpt',
                 'sem_meta_nem_realizado']) AS m,
         unnest([count(*), count(MetaRED), count(MetaRPT), count(RealizadoRED), count(RealizadoRPT),
                 count(*) FILTER (WHERE MetaRED IS NULL AND MetaRPT IS NULL AND RealizadoRED IS NULL
                                  AND RealizadoRPT IS NULL)]) AS v
  FROM promoter_base)
UNION ALL SELECT 'FonteMeta', FonteMeta, count(*) FROM promoter_base GROUP BY FonteMeta
UNION ALL SELECT 'FonteRealizado', FonteRealizado, count(*) FROM promoter_base GROUP BY FonteRealizado
UNION ALL SELECT 'FonteEstrutura', FonteEstrutura, count(*) FROM promoter_base GROUP BY FonteEstrutura"""

RED_CROSS_CHECK_CTE = """
first_monthly AS (
  SELECT ChaveCentroRota, first(RealizadoRED ORDER BY row_no) AS RealizadoREDMensal FROM stg_monthly_red
  GROUP BY ChaveCentroRota
),
red_check AS (
  SELECT s.ChaveCentroRota, s.RealizadoRED, m.RealizadoREDMensal,
    CASE WHEN m.ChaveCentroRota IS NOT NULL THEN 'Existe nos dois' ELSE 'Só no Promotor' END AS StatusComparacao,
    abs(s.RealizadoRED - m.RealizadoREDMensal) AS DiferencaAbs,
    coalesce(abs(s.RealizadoRED - m.RealizadoREDMensal) > 0.0001, false) AS TemDiferenca
  FROM promoter_scored s LEFT JOIN first_monthly m ON m.ChaveCentroRota = s.ChaveCentroRota
)"""

RED_CROSS_CHECK_SQL = with_ctes(*PROMOTER_CTES, STG_MONTHLY_RED_CTE, RED_CROSS_CHECK_CTE) + """
SELECT * FROM red_check"""

RED_CROSS_CHECK_SUMMARY_SQL = with_ctes(*PROMOTER_CTES, STG_MONTHLY_RED_CTE, RED_CROSS_CHECK_CTE) + """
SELECT count(*) AS Rotas, count(*) FILTER (WHERE StatusComparacao = 'Existe nos dois') AS Encontradas,
  count(*) FILTER (WHERE StatusComparacao = 'Só no Promotor') AS NaoEncontradas,
  count(DiferencaAbs) AS Comparadas, count(*) FILTER (WHERE TemDiferenca) AS ComDiferenca,
  avg(DiferencaAbs) AS MediaDiferenca, max(DiferencaAbs) AS MaxDiferenca
FROM red_check"""


# Supervisor plan ---------------------------------------------------------------

_SUP_KPIS = ("MKO", "MKR", "MKD", "MCN", "RED", "FRD", "EFV")

SUPERVISOR_ADHERENCE_CTE = """
adh_by_site AS (
  SELECT Centro, SupervisorDescricao AS Supervisao, first(AderenciaSupervisor ORDER BY row_no) AS ValorCentro
  FROM stg_adherence GROUP BY ALL
),
adh_by_sup AS (
  SELECT SupervisorDescricao AS Supervisao, first(AderenciaSupervisor ORDER BY row_no) AS ValorSupervisao
  FROM stg_adherence GROUP BY ALL
),
sup_adherence AS (
  SELECT r.ChaveSupervisor, r.Centro, r.Supervisao, r.TipoSupervisor,
    CASE WHEN c.ValorCentro IS NULL AND s.ValorSupervisao IS NOT NULL THEN s.ValorSupervisao ELSE c.ValorCentro END
      AS AderenciaRED,
    CASE WHEN c.ValorCentro IS NULL AND s.ValorSupervisao IS NOT NULL THEN 'Encontrada por Supervisao'
         WHEN c.Supervisao IS NOT NULL OR c.Centro IS NOT NULL OR c.ValorCentro IS NOT NULL
              OR EXISTS (SELECT 1 FROM stg_adherence a WHERE a.Centro IS NOT DISTINCT FROM r.Centro
                         AND a.SupervisorDescricao IS NOT DISTINCT FROM r.Supervisao)
           THEN 'Encontrada por Centro+Supervisao'
         ELSE 'Nao encontrada' END AS StatusAderenciaRED
  FROM stg_supervisor_roster r
  LEFT JOIN adh_by_site c ON c.Centro IS NOT DISTINCT FROM r.Centro AND c.Supervisao IS NOT DISTINCT FROM r.Supervisao
  LEFT JOIN adh_by_sup s ON s.Supervisao IS NOT DISTINCT FROM r.Supervisao
)"""


def _sup_weight(kpi: str) -> str:
    own = f"(SELECT w.Peso FROM stg_supervisor_weights w WHERE w.ChavePeso = r.TipoSupervisor || '{kpi}')"
    dflt = f"(SELECT w.Peso FROM stg_supervisor_weights w WHERE w.ChavePeso = '{kpi}')"
    return f"coalesce({own}, {dflt})"


def _sup_found(kpi: str) -> str:
    return (
        f"(EXISTS (SELECT 1 FROM stg_supervisor_weights w WHERE w.ChavePeso = r.TipoSupervisor || '{kpi}') "
        f"OR EXISTS (SELECT 1 FROM stg_supervisor_weights w WHERE w.ChavePeso = '{kpi}'))"
    )


_SUP_GATED = ("RED", "FRD")

SUPERVISOR_SCORED_CTE = f"""
sup_inputs AS (
  SELECT r.*, a.AderenciaRED, a.StatusAderenciaRED,
    {', '.join(f"{_sup_weight(k)} AS Peso{k}, {_sup_found(k)} AS _found{k}" for k in _SUP_KPIS)}
  FROM stg_supervisor_roster r LEFT JOIN sup_adherence a ON a.ChaveSupervisor = r.ChaveSupervisor
),
sup_perf AS (
  SELECT *, {', '.join(f"{_div(f'Realizado{k}Estrutura', f'Meta{k}Estrutura')} AS Performance{k}" for k in _SUP_KPIS)}
  FROM sup_inputs
),
sup_attain AS (
  SELECT *, {', '.join(
      (f"CASE WHEN coalesce(AderenciaRED < 0.85, false) THEN 0.0 ELSE Performance{k} * Peso{k} END"
       if k in _SUP_GATED else f"Performance{k} * Peso{k}") + f" AS Atingimento{k}" for k in _SUP_KPIS)}
  FROM sup_perf
),
sup_total AS (
  SELECT *, {snap(' + '.join(['0.0'] + [f'coalesce(Atingimento{k}, 0.0)' for k in _SUP_KPIS]))} AS AtingimentoTotal
  FROM sup_attain
),
sup_scored AS (
  SELECT ChaveSupervisor, Centro, Supervisao, TipoSupervisor, AderenciaRED,
    CASE WHEN AderenciaRED IS NULL THEN 'Sem aderencia numerica - gabarito calcula normalmente'
         WHEN AderenciaRED < 0.85 THEN 'Zerado por aderencia RED < 85%' ELSE 'Aderencia numerica >= 85%' END
      AS StatusGatilhoRED,
    {', '.join(
        f"Meta{k}Estrutura AS Meta{k}, Realizado{k}Estrutura AS Realizado{k}, Peso{k}, "
        f"CASE WHEN _found{k} THEN 'Peso encontrado' ELSE 'Peso nao encontrado' END AS StatusPeso{k}, "
        f"Performance{k}, Atingimento{k}" for k in _SUP_KPIS)},
    AtingimentoTotal, {_payout('s.AtingimentoTotal', 'SUPERVISOR')} AS EscalaAtingida,
    {band('AtingimentoTotal')} AS StatusPerformance,
    coalesce(nullif(concat_ws('; ',
      CASE WHEN AderenciaRED IS NULL THEN 'Sem aderencia RED' END,
      {', '.join(f"CASE WHEN Meta{k}Estrutura IS NOT NULL AND NOT _found{k} THEN 'Sem peso {k}' END" for k in _SUP_KPIS)},
      CASE WHEN QtdDuplicidadeChaveSupervisor > 1
           THEN 'ChaveSupervisor duplicada na estrutura; mantida primeira ocorrencia' END), ''), 'OK') AS Diagnostico
  FROM sup_total s
)"""

SUPERVISOR_CTES = (
    STG_ADHERENCE_CTE, STG_SUPERVISOR_ROSTER_CTE, STG_SUPERVISOR_WEIGHTS_CTE, STG_LADDER_CTE,
    SUPERVISOR_ADHERENCE_CTE, SUPERVISOR_SCORED_CTE,
)

SUPERVISOR_ADHERENCE_SQL = with_ctes(*SUPERVISOR_CTES[:3], SUPERVISOR_ADHERENCE_CTE) + "\nSELECT * FROM sup_adherence"

SUPERVISOR_SCORECARD_SQL = with_ctes(*SUPERVISOR_CTES) + "\nSELECT * FROM sup_scored"

SUPERVISOR_LONG_SQL = with_ctes(*SUPERVISOR_CTES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT ChaveSupervisor, '{k}' AS KPI, Meta{k} AS Meta, Realizado{k} AS Realizado, Peso{k} AS Peso, "
    f"Performance{k} AS Performance, Atingimento{k} AS Atingimento, AtingimentoTotal, EscalaAtingida, "
    f"StatusPerformance FROM sup_scored"
    for k in _SUP_KPIS
)


def _audit_sql(value: str, cte: str, field: str) -> str:
    scaled = {"RED", "FRD", "EFV"}
    firsts = ", ".join(
        f"first({value} ORDER BY row_no) FILTER (WHERE KPI = '{k}' AND {value} IS NOT NULL)"
        + (" / 100" if k in scaled else "") + f" AS stg{k}"
        for k in _SUP_KPIS
    )
    rows = "\nUNION ALL\n".join(
        f"SELECT r.ChaveSupervisor, '{k}' AS KPI, r.{field}{k}Estrutura AS Estrutura, f.stg{k} AS Stg "
        f"FROM stg_supervisor_roster r LEFT JOIN firsts f ON f.ChaveCentroRota = r.ChaveRotaSup"
        for k in _SUP_KPIS
    )
    return f"""firsts AS (SELECT ChaveCentroRota, {firsts} FROM {cte} WHERE ChaveCentroRota IS NOT NULL GROUP BY 1),
audit AS ({rows})"""


SUPERVISOR_ACTUALS_AUDIT_SQL = with_ctes(STG_ACTUALS_CTE, STG_SUPERVISOR_ROSTER_CTE, _audit_sql("REALIZADO", "stg_actuals", "Realizado")) + """
SELECT ChaveSupervisor, KPI, Estrutura AS RealizadoEstrutura, Stg AS RealizadoStg, Stg - Estrutura AS Diferenca,
  CASE WHEN Estrutura IS NULL THEN 'Nao se aplica' WHEN Stg IS NULL THEN 'Fonte nao encontrada'
       WHEN abs(Stg - Estrutura) <= 0.01 THEN 'OK' ELSE 'Diferente' END AS StatusAuditoria
FROM audit"""

SUPERVISOR_TARGETS_AUDIT_SQL = with_ctes(STG_TARGETS_CTE, STG_SUPERVISOR_ROSTER_CTE, _audit_sql("Meta", "stg_targets", "Meta")) + f"""
SELECT ChaveSupervisor, KPI, Estrutura AS MetaEstrutura, Stg AS MetaStg, Stg - Estrutura AS Diferenca,
  {_div('(Stg - Estrutura)', 'abs(Estrutura)')} AS DiferencaPercentual,
  CASE WHEN Estrutura IS NULL THEN 'Nao se aplica' WHEN Stg IS NULL THEN 'Fonte nao encontrada'
       WHEN abs(Stg - Estrutura) <= 0.01 THEN 'OK' ELSE 'Nao rastreavel em stg_metas' END AS StatusAuditoria,
  coalesce(Estrutura IS NOT NULL AND Stg IS NOT NULL AND abs(Stg - Estrutura) <= 0.01, false) AS MetaRastreavel
FROM audit"""


# Developer plans -----------------------------------------------------------------

_HID = (("VMS", 0.40), ("CCH", 0.20), ("CGD", 0.15), ("CPW", 0.25))
_CF = (("MKO", 0.30), ("MCN", 0.10), ("RED", 0.20), ("PRC", 0.20), ("SEG", 0.10), ("MIS", 0.10))
_CF_TARGETS = {"SEG": 70.0, "MIS": 1.0}

HID_CTE = f"""
hid_pop AS (
  SELECT ChaveCentroRota, Centro, Rota, Nome FROM (
    SELECT *, row_number() OVER (PARTITION BY ChaveCentroRota ORDER BY row_no) AS rn FROM stg_agents
    WHERE Rota = 'RG600' AND ChaveCentroRota IS NOT NULL) t WHERE rn = 1
),
hid_long AS (
  SELECT p.ChaveCentroRota, k.KPI, p.Centro, p.Rota, p.Nome,
    (SELECT first(a.REALIZADO ORDER BY a.row_no) FROM stg_actuals a
     WHERE a.ChaveCentroRota = p.ChaveCentroRota AND a.KPI = k.KPI) AS Realizado,
    k.Peso, CAST(NULL AS DOUBLE) AS Meta, CAST(NULL AS DOUBLE) AS Performance, CAST(0.0 AS DOUBLE) AS AtingimentoKPI
  FROM hid_pop p, (VALUES {', '.join(f"('{k}', CAST({w} AS DOUBLE))" for k, w in _HID)}) k(KPI, Peso)
)"""

HID_LONG_SQL = with_ctes(STG_AGENTS_CTE, STG_ACTUALS_CTE, HID_CTE) + """
SELECT *, CASE WHEN Realizado IS NOT NULL THEN 'stg_indicadores.csv' ELSE 'Realizado nao encontrado' END
  AS FonteRealizado FROM hid_long"""

HID_SCORECARD_SQL = with_ctes(STG_AGENTS_CTE, STG_ACTUALS_CTE, HID_CTE) + f"""
SELECT ChaveCentroRota, Centro, Rota, Nome,
  {', '.join(f"max(Realizado) FILTER (WHERE KPI = '{k}') AS Realizado{k}" for k, _ in _HID)},
  {', '.join(f"CAST({w} AS DOUBLE) AS Peso{k}" for k, w in _HID)},
  CAST(0.0 AS DOUBLE) AS AtingimentoTotal, CAST(0.0 AS DOUBLE) AS EscalaAtingida, 'Irregular' AS StatusPerformance
FROM hid_long GROUP BY ChaveCentroRota, Centro, Rota, Nome"""

CF_CTE = f"""
cf_pop AS (
  SELECT ChaveCentroRota, Centro, Rota, Nome, 'AGENTES | rota RB | exclui RB900' AS FontePopulacao,
    'OK' AS StatusPopulacao FROM (
    SELECT *, row_number() OVER (PARTITION BY ChaveCentroRota ORDER BY row_no) AS rn FROM stg_agents
    WHERE starts_with(Rota, 'RB') AND Rota <> 'RB900' AND ChaveCentroRota IS NOT NULL) t WHERE rn = 1
),
cf_base AS (
  SELECT p.ChaveCentroRota, k.KPI, k.Peso, k.Meta, k.ord,
    (SELECT first(a.REALIZADO ORDER BY a.row_no) FROM stg_actuals a
     WHERE a.ChaveCentroRota = p.ChaveCentroRota AND a.KPI = k.KPI) AS Realizado,
    ad.AderenciaREDValida AS adh
  FROM cf_pop p
  CROSS JOIN (VALUES {', '.join(f"('{k}', CAST({w} AS DOUBLE), CAST({_CF_TARGETS.get(k, 'NULL')} AS DOUBLE), {i})" for i, (k, w) in enumerate(_CF))})
    k(KPI, Peso, Meta, ord)
  LEFT JOIN stg_adherence ad ON ad.ChaveCentroRota = p.ChaveCentroRota
),
cf_long AS (
  SELECT ChaveCentroRota, KPI, Meta, Realizado, {_div('Realizado', 'Meta')} AS Performance, Peso,
    coalesce(CASE WHEN KPI = 'RED' AND coalesce(adh < 0.85, false) THEN 0.0
                  ELSE {_div('Realizado', 'Meta')} * Peso END, 0.0) AS AtingimentoKPI,
    CASE WHEN KPI NOT IN ('SEG', 'MIS') THEN 'Nao calculado: fonte de meta ajustada ausente'
         WHEN Meta IS NULL THEN 'Nao calculado: meta ausente'
         WHEN Realizado IS NULL THEN 'Nao calculado: realizado ausente'
         ELSE 'Calculado para diagnostico' END AS StatusCalculoKPI, ord
  FROM cf_base
)"""

_CF_CTES = (STG_AGENTS_CTE, STG_ACTUALS_CTE, STG_ADHERENCE_CTE, CF_CTE)

CF_POPULATION_SQL = with_ctes(STG_AGENTS_CTE, CF_CTE.split("),\ncf_base")[0] + ")") + "\nSELECT * FROM cf_pop"

CF_LONG_SQL = with_ctes(*_CF_CTES) + "\nSELECT * EXCLUDE (ord) FROM cf_long"

CF_SCORECARD_SQL = with_ctes(*_CF_CTES) + f"""
SELECT ChaveCentroRota,
  max(Realizado) FILTER (WHERE KPI = 'SEG') AS RealizadoSEG, max(Realizado) FILTER (WHERE KPI = 'MIS') AS RealizadoMIS,
  max(AtingimentoKPI) FILTER (WHERE KPI = 'SEG') AS AtingimentoSEG,
  max(AtingimentoKPI) FILTER (WHERE KPI = 'MIS') AS AtingimentoMIS,
  {snap(' + '.join(['0.0'] + [f"coalesce(max(AtingimentoKPI) FILTER (WHERE KPI = '{k}'), 0.0)" for k, _ in _CF]))}
    AS AtingimentoTotalDiagnosticoParcial
FROM cf_long GROUP BY ChaveCentroRota"""
