"""Builders of small raw extract tables for end-to-end job tests.

All routes, names and values here are made up for the tests.
"""

import os

RAW_SCHEMAS = {
    "route_roster": "row_no long, uf string, gerencia string, supervisor string, rota string, unidade string, "
    "chave string, meta_red string, real_red string, meta_rpt string, real_rpt string",
    "kpi_targets": "row_no long, chave string, kpi string, rota string, centro string, meta string, realizado string",
    "kpi_actuals": "row_no long, ano_mes string, kpi string, centro string, rota string, meta string, realizado string, "
    "data_atualizacao string, data_importacao timestamp",
    "route_adherence": "row_no long, centro string, rota string, chave string, supervisor_descricao string, "
    "pct string, pct_1 string",
    "route_weights": "row_no long, bloco int, tipo_rota string, kpi string, peso string",
    "payout_ladder": "row_no long, plano string, faixa_de string, faixa_ate string, acelerado string, ganha string",
    "legacy_route_scores": "row_no long, uf string, gerencia string, supervisor string, rota string, centro string, "
    "status string, total string, escala string, aderencia string, meta_red string, real_red string, "
    "perf_red string, peso_red string, ating_red string, meta_rpt string, real_rpt string, perf_rpt string, "
    "peso_rpt string, ating_rpt string",
    "field_agents": "row_no long, centro string, rota string, nome string, descricao_funcao string",
}

PROMOTER_PLAN = "PROMOTOR / SUP. MERCHANDISING"


def roster_row(n, rota, unidade, meta_red=None, real_red=None, meta_rpt=None, real_rpt=None):
    return (n, "UF", "GER", "SUP", rota, unidade, None, meta_red, real_red, meta_rpt, real_rpt)


def actual_row(n, kpi, centro, rota, value, month="2026-11"):
    return (n, month, kpi, centro, rota, None, value, "01/12/2026", None)


def target_row(n, kpi, centro, rota, meta):
    return (n, None, kpi, rota, centro, meta, None)


def legacy_row(n, rota, centro, total, escala):
    return (n, "UF", "GER", "SUP", rota, centro, "Em linha", total, escala) + (None,) * 11


def write_close(spark, folder, **tables):
    """Write each given table (list of tuples) as ``<name>.parquet`` under ``folder``; others empty."""
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return str(folder)


def base_case(**overrides):
    """The reference worked case: route CRBC/PA300, RED 100 -> 90, RPT 5 -> 10, adherence 0.90,
    weights RED 0.85 and OOS 0.15, one payout tier from 0 paying 0.7."""
    tables = dict(
        route_roster=[roster_row(1, "PA300", "CRBC")],
        kpi_targets=[target_row(1, "RED", "CRBC", "PA300", "100"), target_row(2, "RPT", "CRBC", "PA300", "5")],
        kpi_actuals=[actual_row(1, "RED", "CRBC", "PA300", "90"), actual_row(2, "RPT", "CRBC", "PA300", "10")],
        route_adherence=[(1, "CRBC", "ROTA - PA300CRBC", None, "SUP", "0.9", "0,90")],
        route_weights=[(1, 1, "PA", "RED", "0,85"), (2, 1, "PA", "OOS", "15%"), (3, 1, "PB", "RED", "0.85"),
                       (4, 1, "PB", "OOS", "0.15"), (5, 2, "PC", "RED", "1"), (6, 2, "PC", "OOS", "0")],
        payout_ladder=[(1, PROMOTER_PLAN, "0", "9.99", "0", "0,7")],
    )
    tables.update(overrides)
    return tables
