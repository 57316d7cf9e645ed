"""Each job against its DuckDB reference SQL, on the odd-rows tables and on the smallest scale."""

import os

import pytest

from payline import jobs
from payline.plans import sql as plans_sql
from payline.reconcile import sql as reconcile_sql
from payline.staging import sql as staging_sql
from payline.summaries import sql as summaries_sql

from conftest import assert_same_rows, duckdb_rows


def _reference_queries():
    found = {}
    for mod in (staging_sql, plans_sql, reconcile_sql, summaries_sql):
        for name in dir(mod):
            job = name[:-4].lower()
            if name.endswith("_SQL") and hasattr(jobs, job):
                found[job] = getattr(mod, name)
    return found


REFERENCE = _reference_queries()
FLAGSHIP_CHAIN = ["stage_actuals", "stage_targets", "promoter_base", "promoter_scorecard", "promoter_reconcile",
                  "supervisor_scorecard", "cf_long", "difference_type"]


@pytest.mark.parametrize("job", sorted(REFERENCE))
def test_matches_reference_on_odd_rows(spark, data_root, job):
    base = os.path.join(data_root, "odd")
    cols, rows = duckdb_rows(base, REFERENCE[job])
    assert_same_rows(getattr(jobs, job)(spark, base), cols, rows)


@pytest.mark.parametrize("job", FLAGSHIP_CHAIN)
def test_matches_reference_at_small_scale(spark, data_root, job):
    base = os.path.join(data_root, "sf0.001")
    cols, rows = duckdb_rows(base, REFERENCE[job])
    assert_same_rows(getattr(jobs, job)(spark, base), cols, rows)


def test_reference_covers_most_jobs():
    assert len(REFERENCE) >= 45
