"""Physical plan checks: no all-pairs joins, no Python evaluation, map-side aggregation, pruned scans."""

import os
import re

import pytest

from payline import jobs
from payline.close import MonthlyClose
from payline.functions.text import clean_columns
from payline.reconcile.answer_keys import PROMOTER_MEASURES
from payline.sources.tables import read_table

CORE_JOBS = ["promoter_scorecard", "promoter_reconcile", "component_reconcile", "supervisor_scorecard",
             "supervisor_reconcile", "supervisor_actuals_audit", "cf_long", "hid_long", "top_differences",
             "explained_differences", "entity_trace", "stage_actuals"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CORE_JOBS)
def test_no_cartesian_product_or_python(spark, data_root, job):
    text = plan_text(getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001")))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "MapInArrow", "FlatMapGroupsInPandas"):
        assert operator not in text, operator


def test_first_value_lookups_aggregate_map_side(spark, data_root):
    text = plan_text(jobs.promoter_base(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_min_by" in text and "partial_min" in text


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.promoter_base(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema" in text and "data_atualizacao" not in text


def test_small_lookups_are_broadcast(spark, data_root):
    text = plan_text(jobs.supervisor_actuals_audit(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_texts_are_cleaned_once_whatever_filters_follow(spark, data_root):
    df = jobs.stage_actuals(spark, os.path.join(data_root, "sf0.001")).where("KPI = 'RED' and ChaveCentroRota is not null")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert [text.count(f"trim({name}#") for name in ("kpi", "centro", "rota")] == [1, 1, 1]


def test_tables_with_many_numbers_keep_generated_methods_small(spark, data_root, capsys):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "legacy_route_scores")
    clean_columns(raw, keep=["row_no"], numbers={name: column for column, name in PROMOTER_MEASURES}).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM leaves longer methods uncompiled


@pytest.mark.parametrize("job, stored", [
    (jobs.comparison_report, {"roster", "adherence", "promoter_answer_key"}), (jobs.entity_trace, {"roster", "adherence"}),
])
def test_staged_tables_used_again_are_stored(spark, data_root, monkeypatch, job, stored):
    names, pin = set(), MonthlyClose.pin
    monkeypatch.setattr(MonthlyClose, "pin", lambda close, *some: names.update(some) or pin(close, *some))
    job(spark, os.path.join(data_root, "sf0.001"))
    assert stored <= names


def test_monthly_red_comes_from_the_stored_actuals(spark, data_root, tmp_path):
    close = MonthlyClose(spark, os.path.join(data_root, "sf0.001")).store(str(tmp_path), "actuals")
    assert all(str(tmp_path) in f for f in close.monthly_red.inputFiles())


def test_late_imports_are_not_filtered_by_their_parsed_value(spark, data_root):
    df = jobs.late_import_impact(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "realizado#" in text and not re.search(r"Filter [^\n]*realizado#", text)
