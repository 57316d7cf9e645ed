"""Reference SQL (DuckDB) of the reconciliation jobs: answer keys, verdicts, root causes."""

from __future__ import annotations

from payline.functions.sqltext import clean, is_error, num, strip
from payline.plans.sql import PROMOTER_CTES
from payline.staging.sql import with_ctes

_PROMOTER_MEASURES = (
    ("total", "AtingimentoTotalGabarito"), ("escala", "EscalaAtingidaGabarito"), ("aderencia", "AderenciaREDGabarito"),
    ("meta_red", "MetaREDGabarito"), ("real_red", "RealizadoREDGabarito"), ("perf_red", "PerformanceREDGabarito"),
    ("peso_red", "PesoREDGabarito"), ("ating_red", "AtingimentoREDGabarito"), ("meta_rpt", "MetaRPTGabarito"),
    ("real_rpt", "RealizadoRPTGabarito"), ("perf_rpt", "PerformanceRPTGabarito"), ("peso_rpt", "PesoRPTGabarito"),
    ("ating_rpt", "AtingimentoRPTGabarito"),
)

_VALUE_STATUS = (
    f"CASE WHEN total IS NULL OR upper({strip('total')}) IN ('', '-', 'NULL') THEN 'Sem cálculo no gabarito' "
    f"WHEN {num('total')} IS NOT NULL THEN 'Calculado no gabarito' ELSE 'Gabarito sem atingimento' END"
)

ANSWER_KEY_CTE = f"""
answer_rows AS (
  SELECT row_no, {clean('uf')} AS UF, {clean('gerencia')} AS Gerencia, {clean('supervisor')} AS Supervisor,
    {clean('rota')} AS Rota, {clean('centro')} AS Centro, {clean('centro')} || {clean('rota')} AS ChaveCentroRota,
    {clean('status')} AS StatusPerformanceGabarito,
    {', '.join(f"{num(src)} AS {dst}" for src, dst in _PROMOTER_MEASURES[:3])},
    {_VALUE_STATUS} AS StatusValorGabarito,
    {', '.join(f"{num(src)} AS {dst}" for src, dst in _PROMOTER_MEASURES[3:])}
  FROM legacy_route_scores
),
answer_key AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ChaveCentroRota ORDER BY row_no) AS rn FROM answer_rows
    WHERE Rota IS NOT NULL AND Centro IS NOT NULL AND Rota <> 'ROTA' AND Centro <> 'CENTRO') t
  WHERE rn = 1
)"""

PROMOTER_ANSWER_KEY_SQL = with_ctes(ANSWER_KEY_CTE) + "\nSELECT * FROM answer_key"

COMPARED_CTE = """
compared AS (
  SELECT coalesce(s.ChaveCentroRota, g.ChaveCentroRota) AS ChaveCentroRota,
    CASE WHEN s.ChaveCentroRota IS NOT NULL AND g.ChaveCentroRota IS NOT NULL THEN 'both'
         WHEN s.ChaveCentroRota IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS _merge,
    s.AtingimentoTotal, g.AtingimentoTotalGabarito, s.EscalaAtingida, g.EscalaAtingidaGabarito,
    s.AtingimentoTotal - g.AtingimentoTotalGabarito AS DiferencaAtingimento,
    s.EscalaAtingida - g.EscalaAtingidaGabarito AS DiferencaEscala, g.StatusValorGabarito,
    s.Diagnostico, s.StatusRPT
  FROM promoter_scored s FULL OUTER JOIN answer_key g ON s.ChaveCentroRota = g.ChaveCentroRota
),
verdicts AS (
  SELECT *, CASE
    WHEN _merge = 'left_only' THEN 'Só no Python'
    WHEN _merge = 'right_only' THEN 'Só no gabarito'
    WHEN AtingimentoTotal IS NULL AND StatusValorGabarito = 'Sem cálculo no gabarito' THEN 'OK - sem cálculo nos dois'
    WHEN AtingimentoTotal IS NULL THEN 'Python sem atingimento'
    WHEN StatusValorGabarito = 'Sem cálculo no gabarito' THEN 'Python calculou e gabarito não'
    WHEN AtingimentoTotalGabarito IS NULL THEN 'Gabarito sem atingimento'
    WHEN abs(DiferencaAtingimento) <= 0.0001
         AND (abs(DiferencaEscala) <= 0.0001 OR (EscalaAtingida IS NULL AND EscalaAtingidaGabarito IS NULL))
      THEN 'OK'
    ELSE 'Diferente' END AS StatusComparacao
  FROM compared
)"""

RECONCILE_CTES = PROMOTER_CTES + (ANSWER_KEY_CTE, COMPARED_CTE)

PROMOTER_RECONCILE_SQL = with_ctes(*RECONCILE_CTES) + """
SELECT ChaveCentroRota, _merge, AtingimentoTotal, AtingimentoTotalGabarito, EscalaAtingida, EscalaAtingidaGabarito,
  DiferencaAtingimento, DiferencaEscala, StatusValorGabarito, StatusComparacao FROM verdicts"""

PROMOTER_RECONCILE_SUMMARY_SQL = with_ctes(*RECONCILE_CTES) + """
SELECT StatusComparacao, count(*) AS Rotas, avg(abs(DiferencaAtingimento)) AS MediaAbsDifAtingimento,
  max(abs(DiferencaAtingimento)) AS MaxAbsDifAtingimento, avg(abs(DiferencaEscala)) AS MediaAbsDifEscala,
  max(abs(DiferencaEscala)) AS MaxAbsDifEscala
FROM verdicts GROUP BY StatusComparacao"""

DIFFERENCE_TYPE_CTE = """
target_presence AS (
  SELECT ChaveCentroRota, bool_or(KPI = 'RPT') AS tem_rpt FROM stg_targets
  WHERE ChaveCentroRota IS NOT NULL GROUP BY ChaveCentroRota
),
diff_base AS (
  SELECT ChaveCentroRota, abs(coalesce(DiferencaAtingimento, 0.0)) AS DifAbsAtingimento,
    abs(coalesce(DiferencaEscala, 0.0)) AS DifAbsEscala, DiferencaAtingimento, DiferencaEscala, Diagnostico, StatusRPT
  FROM verdicts WHERE StatusComparacao = 'Diferente'
),
diff_typed AS (
  SELECT *, CASE
    WHEN DifAbsAtingimento > 0.0001 AND StatusRPT = 'Sem fonte de realizado RPT'
      THEN 'Diferença por ausência de fonte RealizadoRPT'
    WHEN DifAbsAtingimento <= 0.0001 AND DifAbsEscala > 0.0001 THEN 'Diferença só na escala'
    WHEN DifAbsAtingimento > 0.0001 THEN 'Diferença no atingimento'
    ELSE 'Diferença sem classificação' END AS TipoDiferencaBase
  FROM diff_base
),
difference_types AS (
  SELECT d.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM stg_targets) THEN d.TipoDiferencaBase
    WHEN d.TipoDiferencaBase = 'Diferença por ausência de fonte RealizadoRPT' THEN d.TipoDiferencaBase
    WHEN p.ChaveCentroRota IS NULL THEN 'Diferença por meta não localizada na fonte oficial'
    WHEN NOT coalesce(p.tem_rpt, false) THEN 'Diferença por MetaRPT ausente na fonte oficial'
    ELSE 'Diferença fina de cálculo RED' END AS TipoDiferenca
  FROM diff_typed d LEFT JOIN target_presence p ON p.ChaveCentroRota = d.ChaveCentroRota
)"""

DIFF_CTES = RECONCILE_CTES + (DIFFERENCE_TYPE_CTE,)

DIFFERENCE_TYPE_SQL = with_ctes(*DIFF_CTES) + """
SELECT ChaveCentroRota, TipoDiferenca, DifAbsAtingimento, DifAbsEscala FROM difference_types"""

EXPLAINED_CTE = """
explained AS (
  SELECT 'OK' AS Categoria, count(*) FILTER (WHERE StatusComparacao = 'OK') AS Rotas FROM verdicts
  UNION ALL
  SELECT c.Categoria, coalesce(t.n, 0) FROM (VALUES ('Diferença por ausência de fonte RealizadoRPT'),
      ('Diferença por meta não localizada na fonte oficial'), ('Diferença por MetaRPT ausente na fonte oficial'),
      ('Diferença só na escala')) c(Categoria)
    LEFT JOIN (SELECT TipoDiferenca, count(*) AS n FROM difference_types GROUP BY 1) t ON t.TipoDiferenca = c.Categoria
  UNION ALL
  SELECT TipoDiferenca, count(*) FROM difference_types WHERE TipoDiferenca NOT IN (
      'Diferença por ausência de fonte RealizadoRPT', 'Diferença por meta não localizada na fonte oficial',
      'Diferença por MetaRPT ausente na fonte oficial', 'Diferença só na escala') GROUP BY 1
  UNION ALL
  SELECT 'total_diferencas', count(*) FROM difference_types
  UNION ALL
  SELECT 'total_geral', (SELECT count(*) FROM verdicts WHERE StatusComparacao = 'OK')
    + (SELECT count(*) FROM difference_types)
)"""

EXPLAINED_DIFFERENCES_SQL = with_ctes(*DIFF_CTES, EXPLAINED_CTE) + "\nSELECT Categoria, Rotas FROM explained"

EXECUTIVE_SUMMARY_SQL = with_ctes(*DIFF_CTES, EXPLAINED_CTE) + """
SELECT CAST(list_position(['OK', 'Diferença por ausência de fonte RealizadoRPT',
    'Diferença por meta não localizada na fonte oficial', 'Diferença por MetaRPT ausente na fonte oficial',
    'Diferença só na escala', 'total_geral'], Categoria) AS BIGINT) AS Ordem, Categoria, Rotas
FROM explained WHERE list_position(['OK', 'Diferença por ausência de fonte RealizadoRPT',
    'Diferença por meta não localizada na fonte oficial', 'Diferença por MetaRPT ausente na fonte oficial',
    'Diferença só na escala', 'total_geral'], Categoria) IS NOT NULL"""

TOP_DIFFERENCES_SQL = with_ctes(*DIFF_CTES) + """
SELECT Lista, Posicao, ChaveCentroRota, DifAtingimento, DifEscala FROM (
  SELECT 'geral' AS Lista, row_number() OVER (ORDER BY abs(DiferencaAtingimento) DESC NULLS LAST, ChaveCentroRota)
      AS Posicao, ChaveCentroRota, DiferencaAtingimento AS DifAtingimento, DiferencaEscala AS DifEscala
  FROM verdicts WHERE StatusComparacao = 'Diferente') g WHERE Posicao <= 10
UNION ALL
SELECT * FROM (
  SELECT 'atingimento' AS Lista,
    row_number() OVER (ORDER BY abs(DiferencaAtingimento) DESC NULLS LAST, ChaveCentroRota) AS Posicao,
    ChaveCentroRota, DiferencaAtingimento, DiferencaEscala
  FROM difference_types WHERE TipoDiferencaBase = 'Diferença no atingimento') a WHERE a.Posicao <= 20
UNION ALL
SELECT * FROM (
  SELECT 'escala' AS Lista,
    row_number() OVER (ORDER BY abs(DiferencaEscala) DESC NULLS LAST, ChaveCentroRota) AS Posicao,
    ChaveCentroRota, DiferencaAtingimento, DiferencaEscala
  FROM difference_types WHERE TipoDiferencaBase = 'Diferença só na escala') e WHERE e.Posicao <= 20"""

RECONCILE_EXCEPTIONS_SQL = with_ctes(*RECONCILE_CTES) + """
SELECT r.Recorte, v.ChaveCentroRota, v.StatusComparacao, v.Diagnostico, v.DiferencaAtingimento AS DifAtingimento,
  v.DiferencaEscala AS DifEscala
FROM verdicts v JOIN (VALUES ('diferente'), ('sem_calculo'), ('so_gabarito'), ('so_python'), ('sem_faixa'),
    ('nao_ok')) r(Recorte)
  ON (r.Recorte = 'diferente' AND v.StatusComparacao = 'Diferente')
  OR (r.Recorte = 'sem_calculo' AND contains(v.StatusComparacao, 'sem'))
  OR (r.Recorte = 'so_gabarito' AND v.StatusComparacao = 'Só no gabarito')
  OR (r.Recorte = 'so_python' AND v.StatusComparacao = 'Só no Python')
  OR (r.Recorte = 'sem_faixa' AND coalesce(contains(v.Diagnostico, 'Sem faixa escalonada'), false))
  OR (r.Recorte = 'nao_ok' AND v.StatusComparacao <> 'OK')"""

DIFFERENCE_BREAKDOWN_SQL = with_ctes(*DIFF_CTES) + """
SELECT 'status' AS Agrupamento, StatusComparacao AS Categoria, Diagnostico, count(*) AS Rotas,
  avg(abs(DiferencaAtingimento)) AS MediaAbsDifAtingimento, max(abs(DiferencaAtingimento)) AS MaxAbsDifAtingimento,
  avg(abs(DiferencaEscala)) AS MediaAbsDifEscala, max(abs(DiferencaEscala)) AS MaxAbsDifEscala
FROM verdicts GROUP BY StatusComparacao, Diagnostico
UNION ALL
SELECT 'tipo', TipoDiferenca, Diagnostico, count(*), avg(abs(DiferencaAtingimento)), max(abs(DiferencaAtingimento)),
  avg(abs(DiferencaEscala)), max(abs(DiferencaEscala))
FROM difference_types GROUP BY TipoDiferenca, Diagnostico"""

_COMPONENTS = (
    "MetaRED", "RealizadoRED", "AderenciaRED", "PesoRED", "MetaRPT", "RealizadoRPT", "PesoRPT",
    "PerformanceRED", "AtingimentoRED", "PerformanceRPT", "AtingimentoRPT", "AtingimentoTotal", "EscalaAtingida",
)
_SCALED = ("MetaRED", "RealizadoRED", "MetaRPT", "RealizadoRPT")
_CAUSE_INPUTS = ("MetaRED", "RealizadoRED", "AderenciaRED", "PesoRED", "MetaRPT", "RealizadoRPT", "PesoRPT")


def _legacy(comp: str) -> str:
    g = f"g.{comp}Gabarito"
    if comp in _SCALED:
        return f"CASE WHEN abs(s.{comp}) > 2 AND abs({g}) <= 2 THEN {g} * 100 ELSE {g} END"
    return g


def _differs(comp: str) -> str:
    a, b = comp, f"{comp}Gabarito"
    return f"(({a} IS NULL) <> ({b} IS NULL) OR coalesce(abs({a} - {b}) > 0.0001, false))"


_CAUSES = "\n".join(
    f"    WHEN {_differs(c)} THEN "
    + (
        "CASE WHEN FonteRealizadoRPT = 'fonte_rpt_nao_encontrada' THEN 'Diferença em RealizadoRPT / fonte ausente' "
        "ELSE 'Diferença em RealizadoRPT' END"
        if c == "RealizadoRPT" else f"'Diferença em {c}'"
    )
    for c in _CAUSE_INPUTS
)

COMPONENTS_CTE = f"""
components_wide AS (
  SELECT s.ChaveCentroRota, s.FonteRealizadoRPT,
    {', '.join(f"s.{c} AS {c}, {_legacy(c)} AS {c}Gabarito" for c in _COMPONENTS)}
  FROM promoter_scored s LEFT JOIN answer_key g ON g.ChaveCentroRota = s.ChaveCentroRota
),
components AS (
  SELECT ChaveCentroRota,
    {', '.join(f"{c}, {c}Gabarito, {c} - {c}Gabarito AS Dif{c}" for c in _COMPONENTS)},
    CASE
{_CAUSES}
    WHEN NOT {_differs('AtingimentoTotal')} AND {_differs('EscalaAtingida')} THEN 'Diferença apenas em escala'
    WHEN coalesce(greatest({', '.join(f'abs({c} - {c}Gabarito)' for c in _COMPONENTS)}) <= 0.001, true)
      THEN 'Diferença de arredondamento'
    ELSE 'Sem diferença de componentes identificada' END AS CausaRaiz
  FROM components_wide
)"""

COMPONENT_RECONCILE_SQL = with_ctes(*RECONCILE_CTES, COMPONENTS_CTE) + "\nSELECT * FROM components"

COMPONENT_SUMMARY_SQL = with_ctes(*RECONCILE_CTES, COMPONENTS_CTE) + "\n" + "\nUNION ALL\n".join(
    f"SELECT 'rotas_com_diferenca' AS Metrica, '{c}' AS Categoria, count(*) FILTER (WHERE {_differs(c)}) AS Valor "
    "FROM components"
    for c in ("MetaRED", "RealizadoRED", "AderenciaRED", "PesoRED", "RealizadoRPT")
) + "\nUNION ALL\nSELECT 'CausaRaiz', CausaRaiz, count(*) FROM components GROUP BY CausaRaiz"


_SUP_KPIS = ("MKO", "MKR", "MKD", "MCN", "RED", "FRD", "EFV")
_SUP_MEASURES = ("total", "AtingimentoTotalGabarito"), ("escala", "EscalaAtingidaGabarito")

SUPERVISOR_ANSWER_KEY_CTE = f"""
sup_answer_rows AS (
  SELECT CASE WHEN {clean('centro')} IS NULL OR {is_error('centro')} THEN 'ERRO_CENTRO::' || {clean('supervisao')}
              ELSE {clean('centro')} || {clean('supervisao')} END AS ChaveSupervisorGabarito,
    row_no, {clean('centro')} AS Centro, {clean('supervisao')} AS Supervisao, {clean('rota_sup')} AS RotaSup,
    {clean('status')} AS StatusPerformanceGabarito, {num('total')} AS AtingimentoTotalGabarito,
    {num('escala')} AS EscalaAtingidaGabarito, ({clean('centro')} IS NULL OR {is_error('centro')}) AS CentroErro,
    {', '.join(f"{num(f'{src}_{k.lower()}')} AS {dst}{k}Gabarito" for k in _SUP_KPIS
               for src, dst in (('perf', 'Performance'), ('peso', 'Peso'), ('ating', 'Atingimento')))}
  FROM legacy_supervisor_scores
  WHERE {clean('supervisao')} IS NOT NULL AND {clean('status')} IS NOT NULL AND {clean('supervisao')} <> 'SUPERVISAO'
),
sup_answer_key AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ChaveSupervisorGabarito ORDER BY row_no) AS rn FROM sup_answer_rows) t
  WHERE rn = 1
)"""

SUPERVISOR_ANSWER_KEY_SQL = with_ctes(SUPERVISOR_ANSWER_KEY_CTE) + "\nSELECT * FROM sup_answer_key"


_FIELDS = ("AtingimentoTotal", "EscalaAtingida") + tuple(
    f"{f}{k}" for k in _SUP_KPIS for f in ("Performance", "Peso", "Atingimento")
)
_CRITICAL = tuple(f for f in _FIELDS if not f.startswith("Peso"))


def _verdict(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN 'OK' "
        f"WHEN ({a} IS NULL AND abs({b}) <= 0.0001) OR ({b} IS NULL AND abs({a}) <= 0.0001) THEN 'OK_EQUIVALENTE_ZERO' "
        f"WHEN {a} IS NULL OR {b} IS NULL THEN 'DIVERGENTE_NULO_NUMERO' "
        f"WHEN abs({a} - {b}) <= 0.0001 THEN 'OK' ELSE 'DIVERGENTE' END"
    )


SUPERVISOR_COMPARED_CTE = f"""
sup_joined AS (
  SELECT coalesce(s.ChaveSupervisor, g.ChaveSupervisorGabarito) AS ChaveSupervisor,
    s.ChaveSupervisor IS NOT NULL AS in_ours, g.ChaveSupervisorGabarito IS NOT NULL AS in_legacy,
    coalesce(s.CentroErro, false) OR coalesce(g.CentroErro, false) AS CentroErro, s.StatusPerformance, g.StatusPerformanceGabarito,
    {', '.join(f"s.{f} AS {f}, g.{f}Gabarito AS {f}Gabarito" for f in _FIELDS)}
  FROM (SELECT *, Centro IS NULL OR {is_error('Centro')} AS CentroErro FROM sup_scored) s
    FULL OUTER JOIN sup_answer_key g
    ON CASE WHEN s.CentroErro THEN 'ERRO_CENTRO::' || s.Supervisao ELSE s.Centro || s.Supervisao END = g.ChaveSupervisorGabarito
),
sup_verdicts AS (
  SELECT ChaveSupervisor, in_ours, in_legacy, CentroErro,
    CASE WHEN CentroErro THEN 'Nao comparavel por erro Excel no centro' WHEN in_ours AND in_legacy THEN 'Comparavel'
         WHEN in_ours THEN 'So na pipeline' ELSE 'So no gabarito' END AS StatusChave,
    StatusPerformance, StatusPerformanceGabarito,
    {', '.join(f"{_verdict(f, f + 'Gabarito')} AS V_{f}" for f in _FIELDS)}
  FROM sup_joined
),
sup_compared AS (
  SELECT ChaveSupervisor, StatusChave,
    StatusChave = 'Comparavel' AND (
      NOT coalesce(upper(StatusPerformance) = upper(StatusPerformanceGabarito), false)
      OR {' OR '.join(f"starts_with(V_{f}, 'DIVERGENTE')" for f in _CRITICAL)}) AS Critica,
    V_AtingimentoTotal AS VerdictTotal, V_EscalaAtingida AS VerdictEscala,
    StatusChave = 'Comparavel' AND coalesce(upper(StatusPerformance) = upper(StatusPerformanceGabarito), false)
      AS BandaIgual,
    CAST({' + '.join(f"CASE WHEN starts_with(V_{f}, 'DIVERGENTE') THEN 1 ELSE 0 END" for f in _FIELDS)} AS BIGINT)
      AS QtdDivergencias,
    in_ours, in_legacy, CentroErro
  FROM sup_verdicts
)"""


def _supervisor_ctes():
    from payline.plans.sql import SUPERVISOR_CTES

    return SUPERVISOR_CTES + (SUPERVISOR_ANSWER_KEY_CTE, SUPERVISOR_COMPARED_CTE)


SUPERVISOR_RECONCILE_SQL = with_ctes(*_supervisor_ctes()) + """
SELECT ChaveSupervisor, StatusChave, Critica, VerdictTotal, VerdictEscala, BandaIgual, QtdDivergencias
FROM sup_compared"""

SUPERVISOR_RECONCILE_SUMMARY_SQL = with_ctes(*_supervisor_ctes()) + """,
counts AS (
  SELECT count(*) FILTER (WHERE in_ours) AS linhas_pipeline, count(*) FILTER (WHERE in_legacy) AS linhas_gabarito,
    count(*) FILTER (WHERE StatusChave = 'Comparavel') AS comparaveis,
    count(*) FILTER (WHERE CentroErro) AS excecoes_centro,
    count(*) FILTER (WHERE StatusChave = 'Comparavel' AND VerdictTotal = 'OK') AS total_ok_estrito,
    count(*) FILTER (WHERE StatusChave = 'Comparavel' AND VerdictTotal IN ('OK', 'OK_EQUIVALENTE_ZERO'))
      AS total_ok_equivalente,
    count(*) FILTER (WHERE BandaIgual) AS banda_ok, count(*) FILTER (WHERE Critica) AS criticas
  FROM sup_compared
)
SELECT m AS Metrica, v AS Valor FROM (
  SELECT unnest(['linhas_pipeline', 'linhas_gabarito', 'comparaveis', 'excecoes_centro', 'total_ok_estrito',
                 'total_ok_equivalente', 'banda_ok', 'criticas']) AS m,
         unnest([linhas_pipeline, linhas_gabarito, comparaveis, excecoes_centro, total_ok_estrito,
                 total_ok_equivalente, banda_ok, criticas])::DOUBLE AS v FROM counts)
UNION ALL
SELECT m, v FROM (
  SELECT unnest(['taxa_total_ok', 'taxa_banda_ok', 'taxa_criticas']) AS m,
         unnest([total_ok_estrito / comparaveis, banda_ok / comparaveis, criticas / comparaveis])::DOUBLE AS v,
         comparaveis FROM counts) WHERE comparaveis > 0"""
