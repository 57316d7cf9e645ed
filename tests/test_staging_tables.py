"""Staged tables worked by hand. All sites, routes, names and values are made up."""

import pytest

from payline import staging
from payline.sources.tables import MissingColumnsError, schema_violations

from raw_tables import RAW_SCHEMAS, actual_row


def picked(df, *columns, by="row_no"):
    return [tuple(r) for r in df.orderBy(by).select(*columns).collect()]


def test_actuals(spark):
    rows = [
        actual_row(1, " red ", "crbc", "pa300", "0,5"), actual_row(2, "Ruptura", "CRBC", "PA300", "#N/D"), actual_row(3, "RED", None, "PA300", "1"),
        actual_row(4, "-", "CRBC", "PA300", "1"), actual_row(5, "RED", "CRBC", "PA300", "15%"),
    ]
    got = picked(staging.stage_actuals(spark.createDataFrame(rows, RAW_SCHEMAS["kpi_actuals"])), "row_no", "ChaveIndicador", "KpiPeso", "TipoCalculo", "REALIZADO", "CentroOriginal")
    assert got == [
        (1, "CRBCPA300RED", "RED", "maior_melhor", 0.5, "crbc"), (2, "CRBCPA300RUPTURA", "OOS", "menor_melhor", None, "CRBC"), (5, "CRBCPA300RED", "RED", "maior_melhor", 0.15, "CRBC")]


def test_monthly_red_keeps_repeats_of_red_only(spark):
    rows = [actual_row(1, "red", "A", "PA1", "0.9"), actual_row(2, "RPT", "A", "PA1", "1"), actual_row(3, "RED", "A", "PA1", None), actual_row(4, "RED", "A", None, "1")]
    got = staging.stage_monthly_red(spark.createDataFrame(rows, RAW_SCHEMAS["kpi_actuals"]))
    assert picked(got, "row_no", "AnoMes", "ChaveCentroRota", "RealizadoRED") == [(1, "2026-11", "APA1", 0.9), (3, "2026-11", "APA1", None)]


def test_agents_and_their_roles(spark):
    rows = [(1, "a", "pa1", "Ana", "Promotor de Vendas II"), (2, "A", None, "Bia", "Supervisor"), (3, None, "RB2", None, None)]
    agents = staging.stage_agents(spark.createDataFrame(rows, RAW_SCHEMAS["field_agents"]))
    assert picked(agents, "ChaveCentroRota", "TipoRota", "Figura") == [("APA1", "PA", "PROMOTOR DE VENDAS"), (None, None, "OUTROS"), (None, "RB", "OUTROS")]
    assert [r.row_no for r in staging.promoter_agents(agents).collect()] == [1]


def test_adherence_labels_and_grades(spark):
    rows = [
        (1, "BDPO", "ROTA - PA068BDPO", None, "S1", "0,7", "0,9"), (2, "BDPO", "PA068", None, "S1", "1", "1"), (3, "BDPO", "ROTA-PA069", None, "S1", None, "1,6"),
        (4, "BDPO", "PA070", None, None, None, "-0,1"), (5, "BDPO", "PA071", None, None, None, "#DIV/0!"), (6, "Centro", "Rota", None, None, None, "1"), (7, "BDPO", "ROTA BDPO", None, None, None, "1"),
    ]
    got = staging.stage_adherence(spark.createDataFrame(rows, RAW_SCHEMAS["route_adherence"]))
    assert picked(got, "row_no", "Rota", "AderenciaRED", "AderenciaREDValida", "AderenciaSupervisor", "StatusAderenciaRED") == [
        (1, "PA068", 0.9, 0.9, 0.7, "OK"), (3, "PA069", 1.6, None, None, "Suspeita acima de 1.5"), (4, "PA070", -0.1, -0.1, None, "Suspeita abaixo de 0"), (5, "PA071", None, None, None, "Nula")]


def test_route_weights_keep_the_first(spark):
    rows = [(1, 1, "pa", "RED", "0,85"), (2, 2, "PA", "red", "0.5"), (3, 1, "PA", "OOS", "15%"), (4, 1, "PA", "XYZ", None), (5, 1, None, "RED", "1")]
    got = staging.stage_route_weights(spark.createDataFrame(rows, RAW_SCHEMAS["route_weights"]))
    assert picked(got, "row_no", "ChaveTipoKPI", "Peso") == [(1, "PARED", 0.85), (3, "PAOOS", 0.15)]


def test_ladder_repairs_promoter_bounds_only(spark):
    rows = [
        (1, "Promotor / Sup.", "0", "0,99", "0", "0,5"), (2, "Promotor / Sup.", "1,01", "1019", "0", "1,2"), (3, "Promotor / Sup.", "2,5", "99", "0", "2"),
        (4, "Promotor / Sup.", "3", None, "0", "2"), (5, "Supervisor", "1", None, None, "1"), (6, "Supervisor", "1,5", "99", None, None), (7, "Supervisor", "1,1", "99", None, "1,1"),
    ]
    ladder = staging.stage_ladder(spark.createDataFrame(rows, RAW_SCHEMAS["payout_ladder"]))
    got = [(r.row_no, r.Plano, r.FaixaDe, r.FaixaAte and round(r.FaixaAte, 6), r.EscalaAtingida) for r in ladder.orderBy("row_no").collect()]
    assert got == [(1, "PROMOTOR", 0.0, 0.99, 0.5), (2, "PROMOTOR", 1.01, 1.0199, 1.2), (3, "PROMOTOR", 2.5, 99.0, 2.0), (5, "SUPERVISOR", 1.0, None, 1.0), (7, "SUPERVISOR", 1.1, 99.0, 1.1)]


def test_supervisor_roster_keeps_the_smallest_route(spark):
    rows = [(1, "A", "Norte AS 5+", None, "1"), (2, "a", "NORTE AS 5+", "PB2", "2"), (3, "A", "Norte AS 5+", "PA9", "3"), (4, "#N/D", "Sul segmentado", "PA1", None), (5, None, "Sul", "PA1", "1")]
    raw = spark.createDataFrame(rows, "row_no long, centro string, supervisao string, matricula string, meta_mko string")
    raw = raw.selectExpr("*", "null uf", "null gerencia", "null nome", "null real_mko", *[f"null {m}_{k.lower()}" for k in staging.tables.SUPERVISOR_KPIS[1:] for m in ("meta", "real")])
    raw = raw.select(*[c if c == "row_no" else raw[c].cast("string").alias(c) for c in raw.columns])
    got = staging.stage_supervisor_roster(raw)
    assert picked(got, "row_no", "ChaveRotaSup", "TipoSupervisor", "MetaMKOEstrutura", "QtdDuplicidadeChaveSupervisor", "StatusDuplicidadeChaveSupervisor") == [
        (3, "APA9", "AS 5+", 3.0, 3, "Duplicada na estrutura"), (4, "#N/DPA1", "SEGMENTAD", None, 1, "Unica")]


def test_supervisor_weights_without_a_type_are_general(spark):
    rows = [(1, None, "mko", "0,3"), (2, " ", "MKO", "0,9"), (3, "AS 5+", "MKO", "0"), (4, None, "RED", "-")]
    got = staging.stage_supervisor_weights(spark.createDataFrame(rows, "row_no long, tipo_supervisor string, kpi string, peso string"))
    assert picked(got, "row_no", "ChavePeso", "TipoPeso", "Peso") == [(1, "MKO", "Geral", 0.3), (3, "AS 5+MKO", "AS 5+", 0.0)]


def test_missing_columns_are_named(spark):
    raw = spark.createDataFrame([(1, "A")], "row_no long, centro string")
    with pytest.raises(MissingColumnsError, match="kpi_targets: kpi, rota"):
        staging.stage_targets(raw)
    found = schema_violations(spark, {"kpi_targets": raw, "supervisor_roster": raw}).collect()
    assert [(r.Tabela, r.Coluna) for r in found] == [("kpi_targets", "kpi"), ("kpi_targets", "rota"), ("supervisor_roster", "supervisao")]
