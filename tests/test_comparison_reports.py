"""Comparisons with legacy results, and their summaries, worked by hand on made-up routes."""

import pytest

from payline import jobs
from payline.operators.relational import key_overlap
from payline.reconcile import promoter as rc
from payline.reconcile.trace import NO_ROW, entity_trace
from payline.summaries import reports

from raw_tables import base_case, write_close

NO_SOURCE = "Sem fonte de realizado RPT"


def values(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def metrics(df):
    return {(r.Metrica, r.Categoria): r.Valor for r in df.collect()}


@pytest.fixture(scope="module")
def compared(spark):
    """Route: verdict, differences of total and payout, diagnostic, RPT status."""
    rows = [
        ("A1", rc.DIFFERENT, 0.2, 0.0, "OK", NO_SOURCE), ("A2", rc.DIFFERENT, -0.3, 0.1, "OK", "x"), ("A3", rc.DIFFERENT, 0.00005, -0.4, "OK", NO_SOURCE),
        ("A4", rc.DIFFERENT, 0.1, None, "Sem faixa escalonada", None), ("A5", rc.AGREE, 0.0, 0.0, "OK", "x"), ("A6", rc.ONLY_OURS, None, None, "OK", "x"), ("A7", rc.ONLY_LEGACY, None, None, None, None),
        ("A8", rc.NEITHER_SCORED, None, None, "OK", "x"),
    ]
    return spark.createDataFrame(rows, "ChaveCentroRota string, StatusComparacao string, DiferencaAtingimento double, DiferencaEscala double, Diagnostico string, StatusRPT string")


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([("A1", "RED"), ("A2", "RED"), ("A2", "RPT"), ("A3", "RED"), (None, "RPT")], "ChaveCentroRota string, KPI string")


@pytest.fixture(scope="module")
def types(compared, targets):
    return rc.difference_type(compared, targets)


def test_difference_types(compared, types, targets):
    assert {k: (r.TipoDiferencaBase, r.TipoDiferenca) for k, r in values(types, "ChaveCentroRota").items()} == {
        "A1": (rc.TYPE_NO_RPT_SOURCE, rc.TYPE_NO_RPT_SOURCE), "A2": (rc.TYPE_TOTAL, rc.TYPE_FINE_RED),
        "A3": (rc.TYPE_PAYOUT_ONLY, rc.TYPE_NO_RPT_TARGET), "A4": (rc.TYPE_TOTAL, rc.TYPE_NO_TARGET)}
    unrefined = rc.difference_type(compared, targets.limit(0))
    assert {r.TipoDiferenca == r.TipoDiferencaBase for r in unrefined.collect()} == {True}


def test_explained_and_executive_counts(compared, types):
    explained = reports.explained_differences(compared, types)
    assert {r.Categoria: r.Rotas for r in explained.collect()} == {
        "OK": 1, "total_diferencas": 4, "total_geral": 5, rc.TYPE_NO_RPT_SOURCE: 1, rc.TYPE_NO_TARGET: 1, rc.TYPE_NO_RPT_TARGET: 1, rc.TYPE_PAYOUT_ONLY: 0, rc.TYPE_FINE_RED: 1}
    assert [(r.Ordem, r.Rotas) for r in reports.executive_summary(explained).orderBy("Ordem").collect()] == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 0), (6, 5)]


def test_breakdown_and_verdict_summary(compared, types):
    row = values(reports.promoter_reconcile_summary(compared), "StatusComparacao")[rc.DIFFERENT]
    assert row.Rotas == 4 and row.MediaAbsDifAtingimento == pytest.approx(0.60005 / 4) and row.MaxAbsDifAtingimento == 0.3
    assert row.MediaAbsDifEscala == pytest.approx(0.5 / 3) and row.MaxAbsDifEscala == 0.4  # the route without a payout difference is left out
    parts = values(reports.difference_breakdown(compared, types), "Agrupamento", "Categoria", "Diagnostico")
    assert parts["status", rc.DIFFERENT, "OK"].Rotas == 3 and parts["status", rc.DIFFERENT, "Sem faixa escalonada"].Rotas == 1
    assert parts["status", rc.ONLY_LEGACY, None].Rotas == 1 and parts["tipo", rc.TYPE_FINE_RED, "OK"].MaxAbsDifAtingimento == 0.3


def test_top_differences_and_exceptions(compared, types):
    top = values(reports.top_differences(compared, types, overall=2), "Lista", "Posicao")
    assert {k: r.ChaveCentroRota for k, r in top.items()} == {("geral", 1): "A2", ("geral", 2): "A1", ("atingimento", 1): "A2", ("atingimento", 2): "A4", ("escala", 1): "A3"}
    found = {}
    for r in reports.reconcile_exceptions(compared).collect():
        found.setdefault(r.Recorte, set()).add(r.ChaveCentroRota)
    assert found == {
        "diferente": {"A1", "A2", "A3", "A4"}, "sem_calculo": {"A8"}, "so_gabarito": {"A7"}, "so_python": {"A6"}, "sem_faixa": {"A4"},
        "nao_ok": {"A1", "A2", "A3", "A4", "A6", "A7", "A8"}}


def test_components_and_causes(spark):
    names = ["ChaveCentroRota", "FonteRealizadoRPT", *rc.COMPONENTS]
    same = dict.fromkeys(rc.COMPONENTS, 0.5) | {"MetaRED": 90.0}
    ours = {
        "A1": same, "A2": same | {"RealizadoRED": 0.6, "PesoRED": 0.1}, "A3": same | {"RealizadoRPT": None}, "A4": same | {"RealizadoRPT": None},
        "A5": same | {"EscalaAtingida": 0.9}, "A6": same | {"AtingimentoTotal": 0.7}, "A7": same,
    }
    source = {"A3": "fonte_rpt_nao_encontrada"}
    scored = spark.createDataFrame([(k, source.get(k, "x"), *[v[c] for c in rc.COMPONENTS]) for k, v in ours.items()], ", ".join(f"{n} {'double' if n in rc.COMPONENTS else 'string'}" for n in names))
    legacy = same | {"MetaRED": 0.9}  # a fraction where ours is a percentage
    answers = spark.createDataFrame([(f"A{i}", "A", "R", i, *legacy.values()) for i in range(1, 7)], "ChaveCentroRota string, Centro string, Rota string, row_no long, " + ", ".join(f"{c}Gabarito double" for c in legacy))
    parts = rc.component_reconcile(scored, answers)
    got = values(parts, "ChaveCentroRota")
    assert {k: r.CausaRaiz for k, r in got.items()} == {
        "A1": "Diferença de arredondamento", "A2": "Diferença em RealizadoRED", "A3": "Diferença em RealizadoRPT / fonte ausente", "A4": "Diferença em RealizadoRPT",
        "A5": "Diferença apenas em escala", "A6": "Sem diferença de componentes identificada", "A7": "Diferença em MetaRED"}
    assert (got["A1"].MetaREDGabarito, got["A1"].DifMetaRED) == (90.0, 0.0) and got["A2"].DifRealizadoRED == pytest.approx(0.1)
    counts = metrics(reports.component_summary(parts))
    assert [counts["rotas_com_diferenca", c] for c in ("MetaRED", "RealizadoRED", "AderenciaRED", "PesoRED", "RealizadoRPT")] == [1, 2, 1, 2, 3]
    assert counts["CausaRaiz", "Diferença em MetaRED"] == 1


def test_coverage(spark, compared):
    rows = [("A1", "PA", 1.0, None, None, None, "fonte_rpt_nao_encontrada"), ("A5", "PA", 1.0, 1.0, 1.0, 1.0, "fonte_rpt_nao_encontrada"), ("A6", "PB", None, None, None, None, "fonte_rpt_nao_encontrada"), ("A2", "PA", None, 1.0, 1.0, 1.0, "x")]
    base = spark.createDataFrame(rows, "ChaveCentroRota string, TipoRota string, MetaRED double, MetaRPT double, RealizadoRED double, RealizadoRPT double, FonteRealizadoRPT string")
    base = base.selectExpr("*", "'m' FonteMeta", "FonteRealizadoRPT FonteRealizado", "'e' FonteEstrutura")
    counts = metrics(reports.promoter_coverage(base))
    assert [counts[m, None] for m in ("rotas", "com_meta_red", "com_meta_rpt", "com_realizado_red", "com_realizado_rpt", "sem_meta_nem_realizado")] == [4, 2, 2, 2, 2, 1]
    assert (counts["FonteMeta", "m"], counts["FonteRealizado", "x"]) == (4, 1)
    counts = metrics(reports.rpt_coverage(base, compared))
    assert [counts[m, None] for m in ("rotas_pa", "pa_com_meta_rpt", "pa_com_realizado_rpt", "pa_sem_fonte_rpt", "pa_sem_fonte_rpt_nao_ok")] == [3, 2, 2, 2, 1]


def test_monthly_red_check(spark):
    scored = spark.createDataFrame([("A1", 0.9), ("A2", 0.9), ("A3", None), ("A4", 0.9)], "ChaveCentroRota string, RealizadoRED double")
    monthly = spark.createDataFrame([(2, "A1", 0.1), (1, "A1", 0.9), (3, "A2", 0.7), (4, "A3", 0.7)], "row_no long, ChaveCentroRota string, RealizadoRED double")
    check = reports.red_cross_check(scored, monthly)
    assert {k: (r.StatusComparacao, r.TemDiferenca) for k, r in values(check, "ChaveCentroRota").items()} == {
        "A1": ("Existe nos dois", False), "A2": ("Existe nos dois", True), "A3": ("Existe nos dois", False), "A4": ("Só no Promotor", False)}
    assert tuple(reports.red_cross_check_summary(check).first()) == pytest.approx((4, 3, 1, 2, 1, 0.1, 0.2))


def test_staging_summaries(spark):
    adherence = spark.createDataFrame([("OK", 0.5, "A1"), ("OK", 0.9, "A2"), ("Nula", None, "A3")], "StatusAderenciaRED string, AderenciaRED double, ChaveCentroRota string")
    assert {tuple(r) for r in reports.adherence_summary(adherence).collect()} == {("OK", 2, 0.5, 0.9, 2), ("Nula", 1, None, None, 1)}
    routes = spark.createDataFrame([("PA", "RED", 0.75), ("PA", "OOS", 0.5), ("PB", "RED", 1.0)], "TipoRota string, KpiPeso string, Peso double")
    supervisors = spark.createDataFrame([("Geral", "MKO", 0.5), ("Geral", "RED", 0.25)], "TipoPeso string, KPI string, Peso double")
    assert {tuple(r) for r in reports.weight_totals(routes, supervisors).collect()} == {("ROTA", "PA", 2, 1.25), ("ROTA", "PB", 1, 1.0), ("SUPERVISOR", "Geral", 2, 0.75)}
    raw = spark.createDataFrame([("A", "PA1"), ("A", "PA1"), ("-", "PB1"), ("A", None)], "unidade string, rota string")
    rows = spark.createDataFrame([("APA1",), ("APA1",), ("APB1",)], "ChaveCentroRota string")
    roster = spark.createDataFrame([("APA1", "PA", 2), ("APB1", "PB", 1)], "ChaveCentroRota string, TipoRota string, LinhasChave long")
    counts = metrics(reports.promoter_roster_summary(raw, rows, roster))
    assert [counts[m, None] for m in ("linhas_brutas", "centro_nulo", "rota_nula", "chaves", "duplicidades_chave")] == [4, 1, 1, 2, 2] and counts["TipoRota", "PB"] == 1
    assert [tuple(r)[:2] for r in reports.route_duplicates(rows).collect()] == [("APA1", 2)]


def test_supervisor_and_developer_summaries(spark):
    roster = spark.createDataFrame([("S1", 2, "Duplicada na estrutura"), ("S2", 1, "Unica")], "ChaveSupervisor string, QtdDuplicidadeChaveSupervisor long, StatusDuplicidadeChaveSupervisor string")
    counts = metrics(reports.supervisor_roster_summary(spark.range(5), roster))
    assert [counts[m, None] for m in ("linhas_brutas", "linhas_staging", "chaves", "linhas_duplicadas")] == [5, 2, 2, 2] and counts["StatusDuplicidade", "Duplicada na estrutura"] == 2
    scored = spark.createDataFrame([("S1", "Alta"), ("S2", "Alta")], "ChaveSupervisor string, StatusPerformance string")
    found = spark.createDataFrame([("S1", "x"), ("S2", "y")], "ChaveSupervisor string, StatusAderenciaRED string")
    audit = spark.createDataFrame([("MKO", "OK"), ("MKO", "Diferente"), ("MKO", "OK"), ("RED", "OK")], "KPI string, StatusAuditoria string")
    counts = metrics(reports.supervisor_summary(scored, roster, found, audit, audit.where("KPI = 'RED'")))
    assert (counts["linhas", None], counts["duplicadas", None], counts["StatusPerformance", "Alta"], counts["pct_ok_realizado", "MKO"], counts["pct_ok_meta", "RED"]) == (2, 1, 2, 66.67, 100)
    blocked = "Nao calculado: fonte de meta ajustada ausente"
    long = spark.createDataFrame([("SEG", 1.0, 70.0, "x"), ("SEG", None, 70.0, "x"), ("RED", 1.0, None, blocked)], "KPI string, Realizado double, Meta double, StatusCalculoKPI string")
    counts = metrics(reports.cf_summary(long, spark.createDataFrame([("OK",)], "StatusPopulacao string"), long))
    assert [counts[m, "SEG"] for m in ("realizados_encontrados", "metas_preenchidas", "metas_bloqueadas", "hid_realizados_encontrados")] == [1, 2, 0, 1]
    assert (counts["metas_bloqueadas", "RED"], counts["StatusPopulacao", "OK"]) == (1, 1)


def test_overlap_and_trace(spark):
    a = spark.createDataFrame([("A1",), ("A1",), ("A2",), (None,)], "ChaveCentroRota string")
    b = spark.createDataFrame([("A2", 7), ("A2", 8), ("A3", 9), (None, 10)], "ChaveCentroRota string, row_no long")
    assert tuple(key_overlap(a, b, "ChaveCentroRota").first()) == (1, 1, 1)
    sections = [("rows", b, b["row_no"], b["row_no"] * 2), ("keys", a, None, a["ChaveCentroRota"])]
    assert sorted(tuple(r) for r in entity_trace(a.where("ChaveCentroRota = 'A2' or ChaveCentroRota is null"), sections).collect()) == [("keys", "A2", None, "A2"), ("rows", "A2", 7, "14"), ("rows", "A2", 8, "16")]
    (missing,) = entity_trace(a.where("ChaveCentroRota = 'A1'"), sections[:1]).collect()
    assert tuple(missing) == ("rows", "A1", None, NO_ROW)


def test_combined_summaries_score_the_routes_once(spark, tmp_path):
    summaries = jobs.combined_summaries(spark, write_close(spark, tmp_path, **base_case()))
    assert not any("kpi_actuals" in f for f in summaries.inputFiles())
    assert {(r.Metrica, r.Valor) for r in summaries.where("FonteResumo = 'promoter_coverage'").collect()} >= {("rotas", 1.0), ("com_meta_red", 1.0)}
