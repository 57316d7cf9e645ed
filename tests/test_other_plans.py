"""Supervisor and developer plans, and the long promoter table, worked by hand on made-up rows."""

import pytest

from payline import jobs
from payline.plans import developer, supervisor
from payline.staging.tables import SUPERVISOR_KPIS

from raw_tables import base_case, write_close


def test_adherence_falls_back_to_the_supervision(spark):
    roster = spark.createDataFrame([("AS1", "A", "S1", ""), ("AS2", "A", "S2", ""), ("AS3", "A", "S3", ""), *[(f"AS{n}", "A", f"S{n}", "") for n in (4, 5, 6)]], "ChaveSupervisor string, Centro string, Supervisao string, TipoSupervisor string")
    rows = [(1, "B", "S1", 0.1), (2, "A", "S1", 0.9), (3, "A", "S1", 0.8), (4, "A", "S2", None), (5, "A", "S2", 0.3), (6, "B", "S2", 0.7), (7, "A", "S4", None), (8, "B", "S5", 0.6), (9, "A", "S5", None), (10, "B", "S6", 0.5)]
    adherence = spark.createDataFrame(rows, "row_no long, Centro string, SupervisorDescricao string, AderenciaSupervisor double")
    got = {r.ChaveSupervisor: (r.AderenciaRED, r.StatusAderenciaRED) for r in supervisor.supervisor_adherence(roster, adherence).collect()}
    by_site, by_name, none = "Encontrada por Centro+Supervisao", "Encontrada por Supervisao", "Nao encontrada"
    # The first row of S2 has no value, at its site and anywhere.
    assert got == {"AS1": (0.9, by_site), "AS2": (None, by_site), "AS3": (None, none), "AS4": (None, by_site), "AS5": (0.6, by_name), "AS6": (0.5, by_name)}


@pytest.fixture(scope="module")
def two_supervisors(spark):
    names = [f"{m}{k}Estrutura" for k in SUPERVISOR_KPIS for m in ("Meta", "Realizado")]
    values = dict.fromkeys(names) | {"MetaMKOEstrutura": 1.0, "RealizadoMKOEstrutura": 0.5, "MetaREDEstrutura": 0.9, "RealizadoREDEstrutura": 0.9}
    rows = [(key, "A", key[1:], "", route, n, *values.values()) for key, route, n in (("AS1", "APA1", 2), ("AS2", None, 1))]
    schema = "ChaveSupervisor string, Centro string, Supervisao string, TipoSupervisor string, ChaveRotaSup string, QtdDuplicidadeChaveSupervisor long, "
    return spark.createDataFrame(rows, schema + ", ".join(f"{n} double" for n in names))


def test_audits_of_actuals_and_targets(spark, two_supervisors):
    facts = [(1, "APA1", "RED", None, 80.0), (2, "APA1", "RED", 90.0, 90.0), (3, "APA1", "MKO", 0.52, 1.005), (4, "APA1", "MKR", 1.0, 1.0), (5, "APA2", "MKO", 0.5, 1.0)]
    facts = spark.createDataFrame(facts, "row_no long, ChaveCentroRota string, KPI string, REALIZADO double, Meta double")
    actuals = {(r.ChaveSupervisor, r.KPI): r for r in supervisor.supervisor_actuals_audit(two_supervisors, facts).collect()}
    targets = {(r.ChaveSupervisor, r.KPI): r for r in supervisor.supervisor_targets_audit(two_supervisors, facts).collect()}
    assert len(actuals) == len(targets) == 14
    assert [actuals["AS1", k].StatusAuditoria for k in ("RED", "MKO", "MKR")] == ["OK", "Diferente", "Nao se aplica"]
    assert actuals["AS1", "MKO"].Diferenca == pytest.approx(0.02) and actuals["AS1", "RED"].RealizadoStg == 0.9
    assert actuals["AS2", "MKO"].StatusAuditoria == targets["AS2", "RED"].StatusAuditoria == "Fonte nao encontrada"
    assert (targets["AS1", "MKO"].StatusAuditoria, targets["AS1", "MKO"].MetaRastreavel) == ("OK", True)
    red = targets["AS1", "RED"]  # 80 on a scale of 100 against 0.9
    assert (red.StatusAuditoria, red.MetaRastreavel) == ("Nao rastreavel em stg_metas", False) and red.DiferencaPercentual == pytest.approx(-1 / 9)


def test_supervisor_notes_and_long_rows(spark, two_supervisors):
    adherence = spark.createDataFrame([("AS1", 0.85, "x")], "ChaveSupervisor string, AderenciaRED double, StatusAderenciaRED string")
    weights = spark.createDataFrame([("", "MKO", 0.6)], "TipoSupervisor string, KPI string, Peso double")
    ladder = spark.createDataFrame([(1, 0.2, 0.1)], "row_no long, FaixaDe double, EscalaAtingida double")
    scored = supervisor.score_supervisors(two_supervisors, adherence, weights, ladder)
    notes = {r.ChaveSupervisor: r.Diagnostico for r in scored.collect()}
    assert notes == {"AS1": f"Sem peso RED; {supervisor.DUPLICATE_NOTE}", "AS2": "Sem aderencia RED; Sem peso RED"}
    long = supervisor.supervisor_long(scored).where("ChaveSupervisor = 'AS1'").collect()
    assert [r.KPI for r in long] == list(SUPERVISOR_KPIS)
    assert {r.KPI: r.Atingimento for r in long if r.Atingimento is not None} == {"MKO": pytest.approx(0.3)}
    assert {(r.AtingimentoTotal, r.EscalaAtingida, r.StatusPerformance) for r in long} == {(0.3, 0.1, "Irregular")}


AGENTS = "row_no long, ChaveCentroRota string, Centro string, Rota string, Nome string"
ACTUALS = "row_no long, ChaveCentroRota string, KPI string, REALIZADO double"


def test_hid_plan(spark):
    agents = spark.createDataFrame([(2, "ARG600", "A", "RG600", "Bia"), (1, "ARG600", "A", "RG600", "Ana"), (3, "APA1", "A", "PA1", "Cid"), (4, None, None, "RG600", "Dora")], AGENTS)
    actuals = spark.createDataFrame([(1, "ARG600", "VMS", 0.5), (2, "ARG600", "VMS", 0.9), (3, "ARG600", "CCH", None), (4, "ARG600", "CCH", 1.0), (5, "APA1", "CPW", 1.0)], ACTUALS)
    long = {r.KPI: r for r in developer.hid_long(agents, actuals).collect()}
    assert {k: (r.Nome, r.Realizado, r.Peso, r.AtingimentoKPI) for k, r in long.items()} == {
        "VMS": ("Ana", 0.5, 0.4, 0.0), "CCH": ("Ana", None, 0.2, 0.0), "CGD": ("Ana", None, 0.15, 0.0), "CPW": ("Ana", None, 0.25, 0.0)}
    assert long["VMS"].FonteRealizado != long["CCH"].FonteRealizado == "Realizado nao encontrado"
    (card,) = developer.hid_scorecard(agents, actuals).collect()
    assert (card.RealizadoVMS, card.PesoCPW, card.AtingimentoTotal, card.EscalaAtingida, card.StatusPerformance) == (0.5, 0.25, 0.0, 0.0, "Irregular")


def test_cf_plan(spark):
    agents = [(1, "ARB1", "A", "RB1", "Ana"), (2, "ARB900", "A", "RB900", "Bia"), (3, "ARB2", "A", "RB2", "Cid"), (4, "APA1", "A", "PA1", "Dora"), (5, "ARB3", "A", "RB3", "Eva")]
    people = developer.cf_population(spark.createDataFrame(agents, AGENTS), exclusions=[("A", "RB2")], inclusions=[("A", "RB1"), ("B", "RB7")])
    assert {r.ChaveCentroRota: (r.Nome, r.StatusPopulacao[:8]) for r in people.collect()} == {"ARB1": ("Ana", "OK"), "ARB3": ("Eva", "OK"), "BRB7": (None, "Presente")}
    actuals = spark.createDataFrame([(1, "ARB1", "SEG", 35.0), (2, "ARB1", "SEG", 70.0), (3, "ARB1", "MIS", 2.0), (4, "ARB1", "RED", 90.0), (5, "BRB7", "MIS", None)], ACTUALS)
    adherence = spark.createDataFrame([("ARB1", 0.5)], "ChaveCentroRota string, AderenciaREDValida double")
    long = {(r.ChaveCentroRota, r.KPI): r for r in developer.cf_long(people, actuals, adherence).collect()}
    assert len(long) == 18
    assert [long["ARB1", k].AtingimentoKPI for k in ("SEG", "MIS", "RED", "MKO")] == pytest.approx([0.05, 0.2, 0, 0])
    assert [long["ARB1", "SEG"].StatusCalculoKPI, long["ARB1", "RED"].StatusCalculoKPI, long["BRB7", "MIS"].StatusCalculoKPI] == [
        "Calculado para diagnostico", "Nao calculado: fonte de meta ajustada ausente", "Nao calculado: realizado ausente"]
    cards = {r.ChaveCentroRota: tuple(r)[1:] for r in developer.cf_scorecard(people, actuals, adherence).collect()}
    assert cards == {"ARB1": pytest.approx((35.0, 2.0, 0.05, 0.2, 0.25)), "ARB3": (None, None, 0.0, 0.0, 0.0), "BRB7": (None, None, 0.0, 0.0, 0.0)}


def test_promoter_long_and_layout(spark, tmp_path):
    folder = write_close(spark, tmp_path, **base_case())
    rows = {r.KPI: r for r in jobs.promoter_long(spark, folder).collect()}
    assert [rows["RED"].Atingimento, rows["RPT"].Performance, rows["RPT"].Atingimento] == pytest.approx([0.765, 0.5, 0.075])
    assert (rows["RED"].AderenciaRED, rows["RPT"].AderenciaRED, rows["RED"].StatusRPT) == (0.9, None, None)
    assert {(round(r.AtingimentoTotal, 9), r.EscalaAtingida) for r in rows.values()} == {(0.84, 0.7)}
    (card,) = jobs.answer_key_layout(spark, folder).collect()
    assert (card.UF, card.Gerencia, card.Supervisor, card.RED_Meta, card.RPT_Realizado) == ("UF", "GER", "SUP", 100.0, 10.0)
