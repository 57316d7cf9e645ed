"""Runs that write the tables of a monthly close.

Each run reads the raw extracts under ``input_dir`` and writes every output as
a Parquet table under ``output_dir``, replacing earlier outputs of the same
name, so a run restarted after a failure rewrites the same tables. Long plans
are cut at written tables: later outputs read the written scorecard and
comparison instead of recomputing their lineage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline import staging
from payline.close import MonthlyClose
from payline.operators.relational import materialize, scratch_root, tagged_union
from payline.plans import promoter, supervisor
from payline.reconcile import deliveries as delivery_rc, promoter as promoter_rc, supervisor as supervisor_rc
from payline.reports.layout import answer_key_layout
from payline.sources.tables import REQUIRED_COLUMNS, read_table, require_columns
from payline.staging import deliveries
from payline.summaries import reports


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run under :func:`scratch_root`."""
    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex}")


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table to ``folder/<name>`` and return a manifest (Tabela, Linhas, Caminho).

    The manifest counts the written files, not the plans, so it reflects what was stored.
    """
    manifest = None
    for name, df in tables.items():
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("Linhas")).select(
            F.lit(name).alias("Tabela"), "Linhas", F.lit(path).alias("Caminho")
        )
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest


def run_staging(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write every staged table, the route dimension, the per-plan ladders and the staging summaries."""
    c = MonthlyClose(spark, input_dir)
    return write_tables(spark, output_dir, {
        "stg_targets": c.targets,
        "stg_actuals": c.actuals,
        "stg_monthly_red": c.monthly_red,
        "stg_agents": c.agents,
        "stg_promoter_agents": staging.promoter_agents(c.agents),
        "stg_route_roster": c.roster,
        "dim_route": staging.route_dimension(c.roster),
        "summary_route_roster": reports.promoter_roster_summary(c.raw("route_roster"), c.roster_rows, c.roster),
        "stg_adherence": c.adherence,
        "summary_adherence": reports.adherence_summary(c.adherence),
        "stg_route_weights": c.route_weights,
        "stg_supervisor_weights": c.supervisor_weights,
        "summary_weights": reports.weight_totals(c.route_weights, c.supervisor_weights),
        "stg_ladder_promoter": staging.plan_ladder(c.ladder, "PROMOTOR"),
        "stg_ladder_supervisor": staging.plan_ladder(c.ladder, "SUPERVISOR"),
        "stg_supervisor_roster": c.supervisor_roster,
        "summary_supervisor_roster": reports.supervisor_roster_summary(c.raw("supervisor_roster"), c.supervisor_roster),
    })


def run_promoter_close(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage, score and compare the promoter plan, writing every table; returns the manifest."""
    c = MonthlyClose(spark, input_dir)
    first = write_tables(spark, output_dir, {
        "promoter_base": c.promoter_base,
        "promoter_scored": c.promoter_scored,
        "promoter_answer_key": c.promoter_answer_key,
    })
    scored = spark.read.parquet(os.path.join(output_dir, "promoter_scored"))
    answer = spark.read.parquet(os.path.join(output_dir, "promoter_answer_key"))
    compared = promoter_rc.promoter_reconcile(scored, answer)
    second = write_tables(spark, output_dir, {"promoter_compared": compared})
    compared = spark.read.parquet(os.path.join(output_dir, "promoter_compared"))
    types = promoter_rc.difference_type(compared, c.targets)
    third = write_tables(spark, output_dir, {
        "promoter_scorecard": promoter.promoter_scorecard(scored),
        "promoter_long": promoter.promoter_long(scored),
        "promoter_coverage": reports.promoter_coverage(spark.read.parquet(os.path.join(output_dir, "promoter_base"))),
        "diagnostic_summary": reports.diagnostic_summary(scored),
        "promoter_reconcile": compared.select(*promoter_rc.PROMOTER_RECONCILE_COLUMNS),
        "promoter_reconcile_not_ok": compared.where(F.col("StatusComparacao") != promoter_rc.AGREE)
        .select(*promoter_rc.PROMOTER_RECONCILE_COLUMNS),
        "promoter_reconcile_summary": reports.promoter_reconcile_summary(compared),
        "component_reconcile": promoter_rc.component_reconcile(scored, answer),
        "difference_type": types,
        "explained_differences": reports.explained_differences(compared, types),
        "rpt_coverage": reports.rpt_coverage(scored, compared),
        "answer_key_layout": answer_key_layout(scored, c.roster),
    })
    return first.unionByName(second).unionByName(third)


def run_supervisor_close(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Score and audit supervisors and compare them with the legacy results; returns the manifest."""
    c = MonthlyClose(spark, input_dir)
    first = write_tables(spark, output_dir, {"supervisor_scorecard": c.supervisor_scored})
    scored = spark.read.parquet(os.path.join(output_dir, "supervisor_scorecard"))
    compared = supervisor_rc.supervisor_reconcile(scored, c.supervisor_answer_key)
    return first.unionByName(write_tables(spark, output_dir, {
        "supervisor_long": supervisor.supervisor_long(scored),
        "supervisor_actuals_audit": supervisor.supervisor_actuals_audit(c.supervisor_roster, c.actuals),
        "supervisor_targets_audit": supervisor.supervisor_targets_audit(c.supervisor_roster, c.targets),
        "supervisor_reconcile": compared.select(*supervisor_rc.SUPERVISOR_RECONCILE_COLUMNS),
        "supervisor_reconcile_critical": compared.where("Critica").select(*supervisor_rc.SUPERVISOR_RECONCILE_COLUMNS),
        "supervisor_reconcile_summary": supervisor_rc.supervisor_reconcile_summary(compared),
    }))


STAGED = (
    "targets", "actuals", "monthly_red", "agents", "roster", "adherence", "route_weights", "ladder", "supervisor_roster", "supervisor_weights",
    "promoter_answer_key", "supervisor_answer_key",
)
SCORED = ("promoter_scored", "supervisor_scored", "hid_scored", "cf_scored")
COMPARED = ("promoter_compared", "supervisor_compared", "hid_compared")


def _complete(spark: SparkSession, output_dir: str, run: str) -> None:
    """List a run as complete; readers of :func:`latest_output` see it from now on."""
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished")).write.mode("append").parquet(f"{output_dir}/runs")


def latest_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A table of the last complete run under ``output_dir``, whatever a stopped run left there."""
    run = spark.read.parquet(f"{output_dir}/runs").agg(F.max_by("run", "finished")).first()[0]
    return spark.read.parquet(f"{output_dir}/{run}/{name}")


def run_monthly_close(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Close a month for all four plans and return everyone's result.

    Missing required columns stop the run before anything is written. Staged tables are
    written first and scored from there, then come scorecards, comparisons with the
    legacy results and the combined table ``results``. Each run has a folder of its own
    under ``output_dir``, so the outputs of the run before stay readable until it is complete.
    """
    close = MonthlyClose(spark, input_dir)
    for table in REQUIRED_COLUMNS:
        require_columns(close.raw(table), table)
    run = uuid.uuid4().hex
    close.store(f"{output_dir}/{run}", *STAGED, *SCORED, *COMPARED, "results")
    _complete(spark, output_dir, run)
    return close.results


def run_delivery_close(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage all delivered files, score and compare every delivery, and return the status of each.

    Writes the staged tables, what is wrong with files (``problems``), the scorecard and the
    comparison of all deliveries and their ``status``, in a folder of its own as
    :func:`run_monthly_close` does. A broken file only affects its delivery. Problems are
    looked for last, and only in deliveries that lack something, as this opens the files again.
    """
    close, files = MonthlyClose(spark, input_dir), read_table(spark, input_dir, "source_files")
    run = uuid.uuid4().hex

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output_dir}/{run}/{name}")
        return spark.read.parquet(f"{output_dir}/{run}/{name}")

    stored("monthly_red", deliveries.monthly_red_from_csv(files))
    weights = stored("weights", deliveries.delivery_weights(files))
    stored("weight_totals", weights.groupBy("entrega", "Plano", "Tipo").agg(F.count("*").alias("QtdKPI"), F.sum("Peso").alias("SomaPeso")))
    ladders = stored("ladders", deliveries.delivery_ladders(files))
    for plan in ("PROMOTOR", "SUPERVISOR"):
        stored(f"ladder_{plan.lower()}", staging.plan_ladder(ladders, plan))
    roster, answers = stored("roster", deliveries.delivery_roster(files)), stored("answer_keys", deliveries.delivery_answer_keys(files))
    ladder = staging.plan_ladder(close.ladder, "PROMOTOR")
    scored = stored("scored", delivery_rc.score_deliveries(roster, close.targets, close.actuals, close.adherence, close.route_weights, ladder))
    compared = stored("compared", delivery_rc.compare_deliveries(scored, answers))
    status = stored("status", delivery_rc.delivery_status(files, scored, compared))
    stored("problems", deliveries.source_problems(materialize(deliveries.incomplete_deliveries(files, status, weights, ladders))))
    _complete(spark, output_dir, run)
    return status


def write_result_report(spark: SparkSession, input_dir: str, folder: str) -> DataFrame:
    """The promoter result report: scorecard, long table, comparison, its summary, non-OK rows, diagnostics."""
    c = MonthlyClose(spark, input_dir).pin("promoter_scored", "promoter_compared")
    compared = c.promoter_compared
    return write_tables(spark, folder, {
        "resultado": promoter.promoter_scorecard(c.promoter_scored),
        "calculo": promoter.promoter_long(c.promoter_scored),
        "comparacao": compared.select(*promoter_rc.PROMOTER_RECONCILE_COLUMNS),
        "resumo_comparacao": reports.promoter_reconcile_summary(compared),
        "divergencias": compared.where(F.col("StatusComparacao") != promoter_rc.AGREE)
        .select(*promoter_rc.PROMOTER_RECONCILE_COLUMNS),
        "diagnosticos": reports.diagnostic_summary(c.promoter_scored),
    })


def write_comparison_report(spark: SparkSession, input_dir: str, folder: str) -> DataFrame:
    """The ten-table comparison report for business review."""
    c = MonthlyClose(spark, input_dir).pin(
        "roster", "adherence", "promoter_answer_key", "promoter_base", "promoter_scored", "promoter_compared", "difference_types"
    )
    compared, types = c.promoter_compared, c.difference_types
    explained = reports.explained_differences(compared, types)
    no_source = c.promoter_scored.where(
        (F.col("TipoRota") == "PA") & (F.col("FonteRealizadoRPT") == "fonte_rpt_nao_encontrada")
    )
    no_target = types.where(F.col("TipoDiferenca") == promoter_rc.TYPE_NO_TARGET)
    from payline.jobs import entity_trace_of

    return write_tables(spark, folder, {
        "resumo_executivo": reports.executive_summary(explained),
        "comparacao": compared.select(*promoter_rc.PROMOTER_RECONCILE_COLUMNS),
        "divergencias": compared.where(F.col("StatusComparacao") != promoter_rc.AGREE)
        .select(*promoter_rc.PROMOTER_RECONCILE_COLUMNS),
        "resumo_explicado": tagged_union(
            [("explained_differences", explained), ("executive_summary", reports.executive_summary(explained))]
        ),
        "resumo_tecnico": reports.combined_summaries(
            reports.promoter_coverage(c.promoter_base), reports.rpt_coverage(c.promoter_scored, compared),
            reports.component_summary(c.components), explained),
        "base": c.promoter_base.select(*promoter.PROMOTER_BASE_COLUMNS),
        "resultado": promoter.promoter_scorecard(c.promoter_scored),
        "rotas_sem_fonte_rpt": promoter.promoter_scorecard(no_source),
        "rotas_sem_meta": no_target.select("ChaveCentroRota", "TipoDiferenca", "DifAbsAtingimento", "DifAbsEscala"),
        "rastreio": entity_trace_of(c, types.select("ChaveCentroRota")),
    })
