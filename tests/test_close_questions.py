"""Questions about a monthly close, worked by hand on small tables and checked for their laws on larger ones."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from payline import jobs, runs, staging
from payline.close import MonthlyClose
from payline.operators.relational import with_positions
from payline.plans.supervisor import score_supervisors
from payline.reconcile.supervisor import FIELDS, supervisor_reconcile, supervisor_reconcile_summary
from payline.sources.tables import MissingColumnsError
from payline.staging.tables import SUPERVISOR_KPIS

from raw_tables import PROMOTER_PLAN, actual_row, base_case, legacy_row, roster_row, target_row, write_close


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_target_key_keeps_what_is_there(spark):
    rows = [(1, None, "RED", "PA304", None, None, None), (2, None, None, None, "CRBC", None, None), (3, None, None, None, None, None, None), (4, None, "RED", "PA1", "CRBC", None, None)]
    raw = spark.createDataFrame(rows, "row_no long, chave string, kpi string, rota string, centro string, meta string, realizado string")
    assert [(r.ChaveIndicador, r.ChaveCentroRota) for r in staging.stage_targets(raw).orderBy("row_no").collect()] == [
        ("PA304RED", None), ("CRBC", None), (None, None), ("CRBCPA1RED", "CRBCPA1")]


def supervisors(spark, *rows):
    """Staged supervisors: site, supervision, type, and the target and actual of MKO and RED."""
    names = [f"{m}{k}Estrutura" for k in SUPERVISOR_KPIS for m in ("Meta", "Realizado")]
    data = []
    for centro, sup, kind, mko, red in rows:
        values = dict.fromkeys(names) | {"MetaMKOEstrutura": 1.0, "RealizadoMKOEstrutura": mko, "MetaREDEstrutura": 100.0, "RealizadoREDEstrutura": red}
        data.append((f"{centro or ''}{sup}", centro, sup, kind, 1, *values.values()))
    schema = "ChaveSupervisor string, Centro string, Supervisao string, TipoSupervisor string, QtdDuplicidadeChaveSupervisor long, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(data, schema)


def test_supervisor_weights_gate_and_tier(spark):
    roster = supervisors(spark, ("A", "S1", "", 0.5, 90.0), ("A", "S2", "AS 5+", 0.5, 90.0), ("A", "S3", "", 0.5, 90.0))
    adherence = spark.createDataFrame([("AS1", 0.9, "x"), ("AS2", 0.84, "x")], "ChaveSupervisor string, AderenciaRED double, StatusAderenciaRED string")
    weights = spark.createDataFrame([("", "MKO", 0.6), ("", "RED", 0.4), ("AS 5+", "MKO", 0.0)], "TipoSupervisor string, KPI string, Peso double")
    ladder = spark.createDataFrame([(1, 0.0, 0.1), (2, 0.66, 0.2)], "row_no long, FaixaDe double, EscalaAtingida double")
    got = {r.Supervisao: r for r in score_supervisors(roster, adherence, weights, ladder).collect()}
    assert [got[s].AtingimentoTotal for s in ("S1", "S2", "S3")] == pytest.approx([0.3 + 0.36, 0.0, 0.66])  # S2: own weight 0, RED zeroed; S3: no adherence, no gate
    assert (got["S2"].PesoMKO, got["S2"].PesoRED, got["S2"].StatusPesoMKR) == (0.0, 0.4, "Peso nao encontrado")
    assert [got[s].EscalaAtingida for s in ("S1", "S2")] == [0.2, 0.1]


def test_supervisor_at_an_error_site_is_not_comparable(spark):
    names = ["Centro", "Supervisao", "ChaveSupervisor", "StatusPerformance", *FIELDS]
    schema = ", ".join(f"{n} {'double' if n in FIELDS else 'string'}" for n in names)
    scored = spark.createDataFrame([(c, s, f"{c}{s}", "Alta", *[1.0] * len(FIELDS)) for c, s in (("#N/D", "S1"), ("A", "S2"), ("#REF!", "S3"))], schema)
    answers = [("ERRO_CENTRO::S1", True), ("AS2", False), ("ERRO_CENTRO::S4", True), ("BS5", False)]
    key = spark.createDataFrame([(k, e, "ALTA", *[1.0] * len(FIELDS)) for k, e in answers], "ChaveSupervisorGabarito string, CentroErro boolean, StatusPerformanceGabarito string, " + ", ".join(f"{f}Gabarito double" for f in FIELDS))
    compared = supervisor_reconcile(scored, key)
    error = "Nao comparavel por erro Excel no centro"
    assert {r.ChaveSupervisor: r.StatusChave for r in compared.collect()} == {
        "#N/DS1": error, "AS2": "Comparavel", "#REF!S3": error, "ERRO_CENTRO::S4": error, "BS5": "So no gabarito"}
    counts = {r.Metrica: r.Valor for r in supervisor_reconcile_summary(compared).collect()}
    assert (counts["linhas_pipeline"], counts["linhas_gabarito"], counts["comparaveis"], counts["excecoes_centro"]) == (3, 4, 1, 3)


def test_positions_have_no_gaps(spark):
    df = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(97)).alias("a"), "id").repartition(7)
    rows = with_positions(df, [F.desc("a"), F.asc("id")], "n").collect()
    assert [(r.a, r.id) for r in sorted(rows, key=lambda r: r.n)] == sorted([(r.a, r.id) for r in rows], key=lambda x: (-x[0], x[1]))
    assert sorted(r.n for r in rows) == list(range(1, 5001))


def test_difference_detail_order(spark, odd):
    rows = sorted(jobs.difference_detail(spark, odd).collect(), key=lambda r: r.Posicao)
    assert [r.Posicao for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == jobs.difference_type(spark, odd).count() > 0
    last = lambda v: (v is None, -(v or 0))
    assert rows == sorted(rows, key=lambda r: (r.TipoDiferenca, last(r.DifAtingimento), last(r.DifEscala), r.ChaveCentroRota))


def test_rejected_and_staged_rows_make_up_the_input(spark, odd):
    found = Counter(r.Tabela for r in jobs.rejected_rows(spark, odd).collect())
    close = MonthlyClose(spark, odd)
    staged = {"kpi_actuals": close.actuals, "route_roster": close.roster, "route_adherence": close.adherence, "supervisor_roster": close.supervisor_roster}
    assert {t: close.raw(t).count() for t in staged} == {t: df.count() + found[t] for t, df in staged.items()}


def test_reasons_of_rejected_rows(spark, tmp_path):
    roster = [roster_row(1, "PA1", "CRBC"), roster_row(2, " pa1", "crbc"), roster_row(3, "ROTA", None), roster_row(4, "PA2", "Unidade"), roster_row(5, "-", "CRBC")]
    adherence = [(1, "CRBC", "ROTA - PA1CRBC", None, None, None, "1"), (2, "CRBC", "PA1", None, None, None, "1"), (3, "centro", None, None, None, None, None), (4, "CRBC", "Rota", None, None, None, "1")]
    folder = write_close(spark, tmp_path, route_roster=roster, route_adherence=adherence, kpi_actuals=[actual_row(1, "RED", "A", "B", "1"), actual_row(2, "RED", "A", "B", "1"), actual_row(3, " ", "A", "B", "1")])
    spark.createDataFrame([(1, None, "S"), (2, "A", "S"), (3, "A", "S ")], "row_no long, centro string, supervisao string").write.parquet(f"{folder}/supervisor_roster.parquet")
    got = defaultdict(dict)
    for r in jobs.rejected_rows(spark, folder).collect():
        got[r.Tabela][r.row_no] = r.Motivo.split()[1]
    assert got == {
        "kpi_actuals": {3: "incompleta"}, "route_roster": {2: "repetida", 3: "repetido", 4: "repetido", 5: "incompleta"},
        "route_adherence": {2: "repetida", 3: "repetido", 4: "incompleta"}, "supervisor_roster": {1: "incompleta", 3: "repetida"}}


TIERS = [(1, PROMOTER_PLAN, "0", "0.8", "0", "0,1"), (2, PROMOTER_PLAN, "0.8", "0.9", "0", "0,7"), (3, PROMOTER_PLAN, "0.9", "1", "0", "5"), (4, PROMOTER_PLAN, "0.9", "1", "0", "0.8")]


def test_late_import_impact(spark, tmp_path):
    actuals = [
        actual_row(1, "RED", "CRBC", "PA300", None), actual_row(2, "RED", "CRBC", "PA300", "90"), actual_row(3, "RPT", "CRBC", "PA300", "10"), actual_row(4, "RED", "CRBC", "PA300", "80"),
        actual_row(5, "RED", "CRBC", "PA300", "-"), actual_row(6, "RED", "CRBC", "PA301", "90"), actual_row(7, "RED", "CRBC", "PA301", "90"), actual_row(8, "RED", "CRBC", "PA999", "1"), actual_row(9, "RED", "CRBC", "PA999", "2"),
        actual_row(10, "RPT", "CRBC", "PA301", None), actual_row(11, "RED", "CRBC", "PA302", None), actual_row(12, "RED", "CRBC", "PA302", "-"),
    ]
    folder = write_close(spark, tmp_path, **base_case(kpi_actuals=actuals, payout_ladder=TIERS, route_roster=[roster_row(i, f"PA30{i}", "CRBC") for i in range(3)]))
    (r,) = jobs.late_import_impact(spark, folder).collect()
    assert tuple(r) == ("CRBCPA300", 90, 80, 10, 10, pytest.approx(0.84), pytest.approx(0.755), pytest.approx(-0.085), 0.7, 0.1, pytest.approx(-0.6), True)


def test_next_tier_gap(spark, tmp_path):
    folder = write_close(spark, tmp_path, **base_case(payout_ladder=TIERS))
    (r,) = jobs.next_tier_gap(spark, folder).collect()
    assert (r.ProximaFaixaDe, r.EscalaProxima, r.FaltaAtingimento) == (0.9, 0.8, pytest.approx(0.06))
    needed = r.RealizadoREDNecessario + 1e-6
    folder = write_close(spark, tmp_path / "again", **base_case(payout_ladder=TIERS, kpi_actuals=[actual_row(1, "RED", "CRBC", "PA300", f"{needed:.9f}"), actual_row(2, "RPT", "CRBC", "PA300", "10")]))
    (r,) = jobs.next_tier_gap(spark, folder).collect()
    assert r.EscalaAtingida == 0.8 and r.ProximaFaixaDe is None and r.RealizadoREDNecessario is None


def test_payout_list(spark, tmp_path):
    promoter = "Promotor de vendas"
    people = [(1, "CRBC", "PA300", "Ana", promoter), (2, "crbc", "PA300 ", " ana", promoter), (3, "CRBC", "PA301", "Bo", promoter), (4, "CRBC", "PA301", None, promoter), (5, "CRBC", "PA999", "Cy", promoter), (6, "CRBC", "PA302", "Di", "helper"), (7, None, "PA302", "Di", promoter)]
    folder = write_close(spark, tmp_path, **base_case(field_agents=people, route_roster=[roster_row(i, f"PA30{i}", "CRBC") for i in range(3)]))
    got = {(r.ChaveCentroRota[-5:], r.Nome, r.QtdPromotores, r.Situacao) for r in jobs.promoter_payout_list(spark, folder).collect()}
    assert got == {("PA300", "ANA", 1, "OK"), ("PA301", "BO", 2, "Vários promotores"), ("PA301", None, 2, "Vários promotores"), ("PA302", None, 0, "Sem promotor"), ("PA999", "CY", 1, "Fora da estrutura")}


def test_team_results_keep_null_teams_apart(spark, odd):
    close = MonthlyClose(spark, odd)
    names = {r.ChaveCentroRota: (r.UF, r.Gerencia, r.Supervisor) for r in close.roster.collect()}
    expected = defaultdict(list)
    for r in close.promoter_scored.collect():
        for level, n in (("total", 0), ("uf", 1), ("gerencia", 2), ("supervisor", 3)):
            expected[(level, *names[r.ChaveCentroRota][:n], *[None] * (3 - n))].append(r)
    got = {tuple(r)[:4]: r for r in jobs.team_results(spark, odd).collect()}
    assert {k: r.Rotas for k, r in got.items()} == {k: len(v) for k, v in expected.items()}
    for k, rows in expected.items():
        assert got[k].MediaAtingimento == pytest.approx(sum(r.AtingimentoTotal for r in rows) / len(rows))
        assert got[k].QtdIrregular == sum(r.StatusPerformance == "Irregular" for r in rows)
    assert any(None in k[1:2] for k in got if k[0] == "uf")


def test_gate_scenarios(spark, odd):
    close = MonthlyClose(spark, odd)
    rows = {(r.Figura, r.LimitePct): r for r in jobs.gate_scenarios(spark, odd).collect()}
    assert len(rows) == 14
    for role, scored in (("PROMOTOR DE VENDAS", close.promoter_scored), ("SUPERVISOR DE VENDAS", close.supervisor_scored)):
        today, results = rows[role, 85], scored.collect()
        assert (today.QtdEscalaMaior, today.QtdEscalaMenor) == (0, 0)
        assert today.MediaAtingimento == pytest.approx(sum(r.AtingimentoTotal for r in results) / len(results))
        assert today.QtdZerados == sum(r.AderenciaRED is not None and r.AderenciaRED < 0.85 for r in results)
        zeroed = [rows[role, x].QtdZerados for x in (70, 75, 80, 85, 90, 95, 100)]
        assert zeroed == sorted(zeroed) and rows[role, 100].QtdEscalaMaior == 0


def test_monthly_close_replaces_results_only_when_complete(spark, odd, tmp_path):
    out = str(tmp_path / "close")
    first = sorted(map(str, runs.run_monthly_close(spark, odd, out).collect()))
    close = MonthlyClose(spark, odd)
    plans = {"PROMOTOR DE VENDAS": close.promoter_scored, "SUPERVISOR DE VENDAS": close.supervisor_scored, "DESENVOLVEDOR HID": close.hid_scored, "DESENVOLVEDOR CF": close.cf_scored}
    assert Counter(r.Figura for r in runs.latest_output(spark, out, "results").collect()) == {role: df.count() for role, df in plans.items()}
    broken = str(tmp_path / "broken")  # a later month whose roster lacks a column
    for name in os.listdir(odd):
        os.makedirs(broken, exist_ok=True)
        if name != "route_roster.parquet":
            os.symlink(os.path.join(odd, name), os.path.join(broken, name))
    spark.range(1).write.parquet(f"{broken}/route_roster.parquet")
    with pytest.raises(MissingColumnsError, match="rota, unidade"):
        runs.run_monthly_close(spark, broken, out)
    assert sorted(map(str, runs.latest_output(spark, out, "results").collect())) == first
