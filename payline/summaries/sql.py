"""Reference SQL (DuckDB) of the summary jobs."""

from __future__ import annotations

from payline.functions.sqltext import clean, is_error, num
from payline.plans.sql import PROMOTER_CTES
from payline.reconcile.sql import ANSWER_KEY_CTE, COMPARED_CTE
from payline.staging.sql import (
    STG_ACTUALS_CTE,
    STG_ADHERENCE_CTE,
    STG_ROSTER_CTE,
    STG_SUPERVISOR_ROSTER_CTE,
    STG_SUPERVISOR_WEIGHTS_CTE,
    STG_TARGETS_CTE,
    STG_WEIGHTS_CTE,
    ROSTER_ROWS_CTE,
    with_ctes,
)

ADHERENCE_SUMMARY_SQL = with_ctes(STG_ADHERENCE_CTE) + """
SELECT StatusAderenciaRED, count(*) AS Linhas, min(AderenciaRED) AS Minimo, max(AderenciaRED) AS Maximo,
  count(DISTINCT ChaveCentroRota) AS Chaves
FROM stg_adherence GROUP BY StatusAderenciaRED"""

WEIGHT_TOTALS_SQL = with_ctes(STG_WEIGHTS_CTE, STG_SUPERVISOR_WEIGHTS_CTE) + """
SELECT 'ROTA' AS Plano, TipoRota AS Tipo, count(DISTINCT KpiPeso) AS QtdKpis, sum(Peso) AS SomaPesos
FROM stg_weights GROUP BY TipoRota
UNION ALL
SELECT 'SUPERVISOR', TipoPeso, count(DISTINCT KPI), sum(Peso) FROM stg_supervisor_weights GROUP BY TipoPeso"""

ROUTE_DUPLICATES_SQL = with_ctes(ROSTER_ROWS_CTE) + """
SELECT ChaveCentroRota, count(*) AS Linhas, 'Duplicada na estrutura' AS StatusDuplicidade
FROM roster_rows GROUP BY ChaveCentroRota HAVING count(*) > 1"""

PROMOTER_ROSTER_SUMMARY_SQL = with_ctes(STG_ROSTER_CTE) + f"""
SELECT 'fonte' AS Metrica, 'estrutura_mensal' AS Categoria, CAST(1 AS BIGINT) AS Valor
UNION ALL SELECT 'linhas_brutas', NULL, count(*) FROM route_roster
UNION ALL SELECT 'centro_nulo', NULL, count(*) FILTER (WHERE {clean('unidade')} IS NULL) FROM route_roster
UNION ALL SELECT 'rota_nula', NULL, count(*) FILTER (WHERE {clean('rota')} IS NULL) FROM route_roster
UNION ALL SELECT 'chaves', NULL, count(DISTINCT ChaveCentroRota) FROM stg_roster
UNION ALL SELECT 'duplicidades_chave', NULL, coalesce(sum(LinhasChave) FILTER (WHERE LinhasChave > 1), 0)
  FROM stg_roster
UNION ALL SELECT 'TipoRota', TipoRota, count(*) FROM stg_roster GROUP BY TipoRota"""

KPI_SPELLING_CATALOG_SQL = with_ctes(STG_TARGETS_CTE, STG_ACTUALS_CTE) + """
SELECT KPI, any_value(KpiPeso) AS KpiPeso, any_value(TipoCalculo) AS TipoCalculo, count(*) AS Linhas FROM (
  SELECT KPI, KpiPeso, TipoCalculo FROM stg_targets WHERE KPI IS NOT NULL
  UNION ALL SELECT KPI, KpiPeso, TipoCalculo FROM stg_actuals) k
GROUP BY KPI"""

MEASURE_PARSING_SQL = f"""
SELECT row_no, realizado AS Texto, {num('realizado')} AS Valor, {is_error('realizado')} AS ErroPlanilha
FROM kpi_actuals"""

ROSTER_LEGACY_KEY_OVERLAP_SQL = with_ctes(STG_ROSTER_CTE, ANSWER_KEY_CTE) + """
, a AS (SELECT DISTINCT ChaveCentroRota k FROM stg_roster WHERE ChaveCentroRota IS NOT NULL),
b AS (SELECT DISTINCT ChaveCentroRota k FROM answer_key WHERE ChaveCentroRota IS NOT NULL)
SELECT 'comum' AS Conjunto, (SELECT count(*) FROM a JOIN b USING (k)) AS Chaves
UNION ALL SELECT 'so_roster', (SELECT count(*) FROM a ANTI JOIN b USING (k))
UNION ALL SELECT 'so_gabarito', (SELECT count(*) FROM b ANTI JOIN a USING (k))"""

SUPERVISOR_ROSTER_SUMMARY_SQL = with_ctes(STG_SUPERVISOR_ROSTER_CTE) + """
SELECT 'linhas_brutas' AS Metrica, CAST(NULL AS VARCHAR) AS Categoria, count(*) AS Valor FROM supervisor_roster
UNION ALL SELECT 'linhas_staging', NULL, count(*) FROM stg_supervisor_roster
UNION ALL SELECT 'chaves', NULL, count(DISTINCT ChaveSupervisor) FROM stg_supervisor_roster
UNION ALL SELECT 'linhas_duplicadas', NULL,
  coalesce(sum(QtdDuplicidadeChaveSupervisor) FILTER (WHERE QtdDuplicidadeChaveSupervisor > 1), 0)
  FROM stg_supervisor_roster
UNION ALL SELECT 'StatusDuplicidade', StatusDuplicidadeChaveSupervisor, sum(QtdDuplicidadeChaveSupervisor)
  FROM stg_supervisor_roster GROUP BY StatusDuplicidadeChaveSupervisor"""

RPT_COVERAGE_SQL = with_ctes(*PROMOTER_CTES, ANSWER_KEY_CTE, COMPARED_CTE) + """
SELECT 'rotas_pa' AS Metrica, CAST(NULL AS VARCHAR) AS Categoria, count(*) FILTER (WHERE TipoRota = 'PA') AS Valor
  FROM promoter_scored
UNION ALL SELECT 'pa_com_meta_rpt', NULL, count(*) FILTER (WHERE TipoRota = 'PA' AND MetaRPT IS NOT NULL)
  FROM promoter_scored
UNION ALL SELECT 'pa_com_realizado_rpt', NULL, count(*) FILTER (WHERE TipoRota = 'PA' AND RealizadoRPT IS NOT NULL)
  FROM promoter_scored
UNION ALL SELECT 'pa_sem_fonte_rpt', NULL,
  count(*) FILTER (WHERE TipoRota = 'PA' AND FonteRealizadoRPT = 'fonte_rpt_nao_encontrada') FROM promoter_scored
UNION ALL SELECT 'FonteRealizadoRPT', FonteRealizadoRPT, count(*) FROM promoter_scored GROUP BY FonteRealizadoRPT
UNION ALL SELECT 'pa_sem_fonte_rpt_nao_ok', NULL, count(*) FROM promoter_scored s
  WHERE TipoRota = 'PA' AND FonteRealizadoRPT = 'fonte_rpt_nao_encontrada'
    AND EXISTS (SELECT 1 FROM verdicts v WHERE v.ChaveCentroRota = s.ChaveCentroRota AND v.StatusComparacao <> 'OK')"""
