"""Worked promoter cases, run end to end from raw tables written by the test."""

import pytest

from payline import jobs

from raw_tables import actual_row, base_case, legacy_row, roster_row, target_row, write_close


def score(spark, tmp_path, **overrides):
    folder = write_close(spark, tmp_path, **base_case(**overrides))
    rows = jobs.promoter_scorecard(spark, folder).collect()
    return {r.ChaveCentroRota: r for r in rows}


def test_base_case(spark, tmp_path):
    r = score(spark, tmp_path)["CRBCPA300"]
    assert r.AtingimentoRED == pytest.approx(0.765)
    assert r.AtingimentoRPT == pytest.approx(0.075)
    assert r.AtingimentoTotal == pytest.approx(0.84)
    assert r.StatusRPT == "Calculável"
    assert r.EscalaAtingida == pytest.approx(0.7)
    assert r.StatusPerformance == "Em linha"
    assert r.Diagnostico == "OK"


def test_low_adherence_zeroes_red(spark, tmp_path):
    r = score(spark, tmp_path, route_adherence=[(1, "CRBC", "PA300", None, "SUP", "0.9", "0.84")])["CRBCPA300"]
    assert r.AtingimentoRED == 0.0
    assert r.AtingimentoTotal == pytest.approx(0.075)
    assert r.StatusGatilhoRED == "Aderência abaixo de 85%"


@pytest.mark.parametrize("adh, red", [("0.85", 0.765), ("-0.1", 0.0)])
def test_adherence_edges(spark, tmp_path, adh, red):
    r = score(spark, tmp_path, route_adherence=[(1, "CRBC", "PA300", None, "SUP", None, adh)])["CRBCPA300"]
    assert r.AtingimentoRED == pytest.approx(red)


def test_missing_or_suspect_adherence_gives_no_red(spark, tmp_path):
    r = score(spark, tmp_path, route_adherence=[(1, "CRBC", "PA300", None, "SUP", None, "2.0")])["CRBCPA300"]
    assert r.AtingimentoRED is None and r.AderenciaRED is None and r.AderenciaREDOriginal == 2.0
    r = score(spark, tmp_path, route_adherence=[])["CRBCPA300"]
    assert r.AtingimentoRED is None
    assert r.AtingimentoTotal == pytest.approx(0.075)
    assert "Sem aderência RED" in r.Diagnostico


def test_no_rpt_target(spark, tmp_path):
    r = score(spark, tmp_path, kpi_targets=[target_row(1, "RED", "CRBC", "PA300", "100")])["CRBCPA300"]
    assert r.StatusRPT == "Sem meta RPT"
    assert "Sem meta RPT" in r.Diagnostico


def test_no_rpt_actual(spark, tmp_path):
    r = score(spark, tmp_path, kpi_actuals=[actual_row(1, "RED", "CRBC", "PA300", "90")])["CRBCPA300"]
    assert r.StatusRPT == "Sem fonte de realizado RPT"
    assert "Sem fonte RealizadoRPT" in r.Diagnostico


def test_zero_rpt_actual_earns_nothing(spark, tmp_path):
    acts = [actual_row(1, "RED", "CRBC", "PA300", "90"), actual_row(2, "RPT", "CRBC", "PA300", "0")]
    r = score(spark, tmp_path, kpi_actuals=acts)["CRBCPA300"]
    assert r.PerformanceRPT is None and r.StatusRPT == "Calculável"
    assert r.AtingimentoTotal == pytest.approx(0.765)


def test_pb_route_counts_red_only(spark, tmp_path):
    tables = dict(
        route_roster=[roster_row(1, "PB300", "CRBC")],
        kpi_targets=[target_row(1, "RED", "CRBC", "PB300", "100")],
        kpi_actuals=[actual_row(1, "RED", "CRBC", "PB300", "90")],
        route_adherence=[(1, "CRBC", "PB300", None, "SUP", None, "0.9")],
    )
    r = score(spark, tmp_path, **tables)["CRBCPB300"]
    assert r.StatusRPT == "Não se aplica" and r.AtingimentoRPT == 0.0
    assert r.AtingimentoTotal == pytest.approx(r.AtingimentoRED)
    assert "RPT" not in r.Diagnostico


def test_pc_zero_rpt_weight(spark, tmp_path):
    tables = dict(
        route_roster=[roster_row(1, "PC300", "CRBC")],
        kpi_targets=[target_row(1, "RED", "CRBC", "PC300", "100"), target_row(2, "RPT", "CRBC", "PC300", "5")],
        kpi_actuals=[actual_row(1, "RED", "CRBC", "PC300", "90"), actual_row(2, "RPT", "CRBC", "PC300", "10")],
        route_adherence=[(1, "CRBC", "PC300", None, "SUP", None, "0.9")],
    )
    r = score(spark, tmp_path, **tables)["CRBCPC300"]
    assert r.AtingimentoRPT == 0.0 and r.AtingimentoTotal == pytest.approx(0.9)


def test_no_facts_scores_zero(spark, tmp_path):
    r = score(spark, tmp_path, kpi_targets=[], kpi_actuals=[])["CRBCPA300"]
    assert r.AtingimentoTotal == 0.0 and r.StatusPerformance == "Irregular"


def test_base_prefers_official_targets_and_first_non_null_actual(spark, tmp_path):
    tables = base_case(
        route_roster=[roster_row(1, "PA300", "CRBC", meta_red="0.10")],
        kpi_targets=[target_row(1, "red ", "CRBC", "PA300", "0,65")],
        # a re-import: the first RED row has no value, the second one does
        kpi_actuals=[actual_row(1, "RED", "CRBC", "PA300", None), actual_row(2, "RED", "CRBC", "PA300", "0.88")],
    )
    folder = write_close(spark, tmp_path, **tables)
    r = jobs.promoter_base(spark, folder).collect()[0]
    assert r.MetaRED == pytest.approx(0.65) and r.MetaREDEstruturaOriginal == pytest.approx(0.10)
    assert r.RealizadoRED == pytest.approx(0.88)
    assert r.FonteRealizado == "Indicadores parcial RED" and r.FonteRealizadoRPT == "fonte_rpt_nao_encontrada"


def test_roster_duplicates_keep_first(spark, tmp_path):
    tables = base_case(route_roster=[roster_row(2, " pa300 ", " crbc "), roster_row(1, "PA300", "CRBC"),
                                     roster_row(3, "ROTA", "UNIDADE"), roster_row(4, None, "CRBC")])
    folder = write_close(spark, tmp_path, **tables)
    rows = jobs.stage_route_roster(spark, folder).collect()
    assert len(rows) == 1 and rows[0].LinhasChave == 2 and rows[0].UnidadeOriginal == "CRBC"


@pytest.mark.parametrize(
    "legacy_total, legacy_pay, status",
    [("0,84001", "0.7", "OK"), ("0.9", "0.7", "Diferente"), ("-", None, "Python calculou e gabarito não"),
     ("abc", None, "Gabarito sem atingimento")],
)
def test_reconcile_verdicts(spark, tmp_path, legacy_total, legacy_pay, status):
    tables = base_case(legacy_route_scores=[legacy_row(1, "PA300", "CRBC", legacy_total, legacy_pay),
                                            legacy_row(2, "PA999", "CRBC", "1", "1")])
    folder = write_close(spark, tmp_path, **tables)
    rows = {r.ChaveCentroRota: r for r in jobs.promoter_reconcile(spark, folder).collect()}
    assert rows["CRBCPA300"].StatusComparacao == status
    assert rows["CRBCPA999"].StatusComparacao == "Só no gabarito" and rows["CRBCPA999"]._merge == "right_only"
