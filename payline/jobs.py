"""Named jobs of a monthly close, each a function of ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw extract tables (one Parquet table per
name, see :mod:`payline.sources.tables`). Every job returns a lazy DataFrame
with a fixed column list; nothing is collected. Jobs that publish tables (the
staged inputs, scorecards, comparisons) are written by :mod:`payline.runs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.close import MonthlyClose
from payline.functions.text import clean_columns
from payline.plans import developer, promoter, scenarios, supervisor
from payline.reconcile import developer as developer_rc, promoter as promoter_rc, supervisor as supervisor_rc
from payline.reconcile.trace import entity_trace as trace_sections
from payline.sources.tables import REQUIRED_COLUMNS, read_table, schema_violations
from payline.sources import deliveries as delivered
from payline.staging import deliveries as delivery_staging, rejected
from payline.staging.tables import ROUTE_ROSTER_COLUMNS, plan_ladder
from payline.reports import layout
from payline.summaries import reports

# Staging ------------------------------------------------------------------

STAGE_TARGETS_COLUMNS = (
    "row_no", "Chave", "KPI", "Centro", "Rota", "ChaveCentroRota", "ChaveIndicador", "KpiPeso", "TipoCalculo",
    "Meta", "RealizadoArquivoMetas",
)
STAGE_ADHERENCE_COLUMNS = (
    "ChaveCentroRota", "Centro", "Rota", "RotaOriginal", "SupervisorDescricao", "AderenciaRED",
    "AderenciaREDValida", "AderenciaSupervisor", "StatusAderenciaRED",
)
STAGE_SUPERVISOR_ROSTER_COLUMNS = (
    "ChaveSupervisor", "UF", "Gerencia", "Supervisao", "Centro", "RotaSup", "Nome", "ChaveRotaSup", "TipoRotaSup",
    "TipoSupervisor",
) + tuple(
    f"{m}{k}Estrutura" for k in ("MKO", "MKR", "MKD", "MCN", "RED", "FRD", "EFV") for m in ("Meta", "Realizado")
) + ("QtdDuplicidadeChaveSupervisor", "StatusDuplicidadeChaveSupervisor")


def stage_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Official targets typed and keyed; null keys and repeats kept."""
    return MonthlyClose(spark, base_dir).targets.select(*STAGE_TARGETS_COLUMNS)


def stage_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI actuals typed and keyed; rows lacking site, route or KPI dropped."""
    return MonthlyClose(spark, base_dir).actuals


def stage_monthly_red(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly RED actuals per route for the cross-check."""
    return MonthlyClose(spark, base_dir).monthly_red


def stage_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff list with route keys and role."""
    return MonthlyClose(spark, base_dir).agents


def stage_route_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly promoter roster, one eligible row per route key."""
    return MonthlyClose(spark, base_dir).roster.select(*ROUTE_ROSTER_COLUMNS)


def stage_adherence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route adherence with cleaned route codes and a quality grade."""
    return MonthlyClose(spark, base_dir).adherence.select(*STAGE_ADHERENCE_COLUMNS)


def stage_route_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI weights per route type."""
    return MonthlyClose(spark, base_dir).route_weights.select("TipoRota", "KpiPeso", "Peso", "ChaveTipoKPI")


def stage_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payout ladders of the promoter and supervisor plans."""
    return MonthlyClose(spark, base_dir).ladder


def stage_supervisor_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The supervisor roster, one row per site and supervision."""
    return MonthlyClose(spark, base_dir).supervisor_roster.select(*STAGE_SUPERVISOR_ROSTER_COLUMNS)


def stage_supervisor_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervisor KPI weights per supervisor type."""
    return MonthlyClose(spark, base_dir).supervisor_weights.select("ChavePeso", "TipoSupervisor", "KPI", "Peso", "TipoPeso")


def schema_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per required column a raw table lacks (no rows when all are present)."""
    tables = {name: read_table(spark, base_dir, name) for name in REQUIRED_COLUMNS}
    return schema_violations(spark, tables)


def measure_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw actual value text, its parsed number and whether it is a spreadsheet error."""
    raw = read_table(spark, base_dir, "kpi_actuals").select("row_no", "realizado", F.col("realizado").alias("Texto"))
    return clean_columns(
        raw, keep=["row_no", "Texto"], numbers={"Valor": "realizado"}, errors={"ErroPlanilha": "realizado"}
    )


def kpi_spelling_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned KPI spellings in targets and actuals, with weight key and direction."""
    close = MonthlyClose(spark, base_dir)
    return reports.kpi_spelling_catalog(close.targets, close.actuals)


def adherence_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adherence rows per quality grade."""
    return reports.adherence_summary(MonthlyClose(spark, base_dir).adherence)


def weight_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct KPIs and weight sums per plan and type."""
    close = MonthlyClose(spark, base_dir)
    return reports.weight_totals(close.route_weights, close.supervisor_weights)


def promoter_roster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the promoter roster staging."""
    close = MonthlyClose(spark, base_dir)
    return reports.promoter_roster_summary(close.raw("route_roster"), close.roster_rows, close.roster)


def route_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route keys with more than one roster line."""
    return reports.route_duplicates(MonthlyClose(spark, base_dir).roster_rows)


def supervisor_roster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the supervisor roster staging."""
    close = MonthlyClose(spark, base_dir)
    return reports.supervisor_roster_summary(close.raw("supervisor_roster"), close.supervisor_roster)


# Promoter plan ---------------------------------------------------------------

def promoter_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each roster route with its first official targets and actuals and their provenance."""
    return MonthlyClose(spark, base_dir).promoter_base.select(*promoter.PROMOTER_BASE_COLUMNS)


def promoter_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every roster route scored: gated RED and RPT attainment, total, payout tier, band, diagnostics."""
    return promoter.promoter_scorecard(MonthlyClose(spark, base_dir).promoter_scored)


def promoter_band_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band and diagnostic text of each scored route."""
    return promoter.band_rules(MonthlyClose(spark, base_dir).promoter_scored)


def promoter_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promoter scorecard as two rows per route."""
    return promoter.promoter_long(MonthlyClose(spark, base_dir).promoter_scored)


def promoter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target, actual and provenance coverage of the promoter base."""
    return reports.promoter_coverage(MonthlyClose(spark, base_dir).promoter_base)


def rpt_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """RPT readiness of PA routes and RPT actual provenance."""
    close = MonthlyClose(spark, base_dir)
    return reports.rpt_coverage(close.promoter_scored, close.promoter_compared)


def diagnostic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes per band and diagnostic."""
    return reports.diagnostic_summary(MonthlyClose(spark, base_dir).promoter_scored)


def red_cross_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored RED actuals against the monthly RED extract."""
    close = MonthlyClose(spark, base_dir)
    return reports.red_cross_check(close.promoter_scored, close.monthly_red)


def red_cross_check_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the RED cross-check."""
    close = MonthlyClose(spark, base_dir)
    return reports.red_cross_check_summary(reports.red_cross_check(close.promoter_scored, close.monthly_red))


# Promoter reconciliation --------------------------------------------------------

def promoter_answer_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy promoter results, one row per route."""
    return MonthlyClose(spark, base_dir).promoter_answer_key


def promoter_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per route of our scores against the legacy results."""
    return MonthlyClose(spark, base_dir).promoter_compared.select(*promoter_rc.PROMOTER_RECONCILE_COLUMNS)


def promoter_reconcile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes and absolute differences per verdict."""
    return reports.promoter_reconcile_summary(MonthlyClose(spark, base_dir).promoter_compared)


def component_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ours, legacy and difference of 13 components per route, with a root cause."""
    return MonthlyClose(spark, base_dir).components


def component_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes differing per input and routes per root cause."""
    return reports.component_summary(MonthlyClose(spark, base_dir).components)


def difference_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind of difference of each differing route."""
    return MonthlyClose(spark, base_dir).difference_types.select(
        "ChaveCentroRota", "TipoDiferenca", "DifAbsAtingimento", "DifAbsEscala"
    )


def difference_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and absolute differences per verdict or type, and diagnostic."""
    close = MonthlyClose(spark, base_dir)
    return reports.difference_breakdown(close.promoter_compared, close.difference_types)


def explained_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that agree and routes per explained difference."""
    close = MonthlyClose(spark, base_dir)
    return reports.explained_differences(close.promoter_compared, close.difference_types)


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-order executive view of agreement and explained differences."""
    close = MonthlyClose(spark, base_dir)
    return reports.executive_summary(reports.explained_differences(close.promoter_compared, close.difference_types))


def top_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest differences overall and per main difference type."""
    close = MonthlyClose(spark, base_dir)
    return reports.top_differences(close.promoter_compared, close.difference_types)


def reconcile_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exception slices of the promoter comparison."""
    return reports.reconcile_exceptions(MonthlyClose(spark, base_dir).promoter_compared)


def combined_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """All promoter summaries in one long table tagged by source."""
    close = MonthlyClose(spark, base_dir).pin("promoter_answer_key", "promoter_base", "promoter_scored", "promoter_compared")
    return reports.combined_summaries(
        reports.promoter_coverage(close.promoter_base),
        reports.rpt_coverage(close.promoter_scored, close.promoter_compared),
        reports.component_summary(close.components),
        reports.explained_differences(close.promoter_compared, close.difference_types),
    )


def roster_legacy_key_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key overlap of the staged roster and the legacy answer key."""
    close = MonthlyClose(spark, base_dir)
    return reports.roster_legacy_key_overlap(close.roster, close.promoter_answer_key)


def entity_trace_of(close: MonthlyClose, keys: DataFrame) -> DataFrame:
    """Rows of every promoter stage for the route keys in ``keys``."""
    c = F.col
    sections = [
        ("stage_route_roster", close.roster, c("row_no"),
         F.concat_ws(" ", F.lit("TipoRota"), c("TipoRota"), F.lit("linhas"), c("LinhasChave"))),
        ("stage_targets", close.targets, c("row_no"),
         F.concat_ws(" ", c("KPI"), F.lit("Meta"), c("Meta").cast("string"))),
        ("stage_actuals", close.actuals, c("row_no"),
         F.concat_ws(" ", c("AnoMes"), c("KPI"), F.lit("Realizado"), c("REALIZADO").cast("string"))),
        ("stage_adherence", close.adherence, c("row_no"),
         F.concat_ws(" ", c("StatusAderenciaRED"), c("AderenciaRED").cast("string"))),
        ("promoter_scorecard", close.promoter_scored, c("row_no"),
         F.concat_ws(" | ", c("StatusPerformance"), c("AtingimentoTotal").cast("string"), c("Diagnostico"))),
        ("promoter_reconcile", close.promoter_compared, None,
         F.concat_ws(" | ", c("_merge"), c("StatusComparacao"))),
    ]
    return trace_sections(keys, sections)


def entity_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage's rows for each route whose score differs from the legacy result."""
    close = MonthlyClose(spark, base_dir).pin("roster", "adherence", "promoter_scored", "promoter_compared")
    keys = close.promoter_compared.where(F.col("StatusComparacao") == promoter_rc.DIFFERENT).select(
        "ChaveCentroRota"
    )
    return entity_trace_of(close, keys)


def answer_key_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promoter scorecard in the legacy workbook's layout with roster attributes."""
    close = MonthlyClose(spark, base_dir)
    return layout.answer_key_layout(close.promoter_scored, close.roster)


# Supervisor plan ------------------------------------------------------------------

def supervisor_adherence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supervisor's adherence by site and supervision, else by supervision."""
    return MonthlyClose(spark, base_dir).supervisor_adherence


def supervisor_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supervisor scored on seven KPIs from the roster's own numbers."""
    return MonthlyClose(spark, base_dir).supervisor_scored


def supervisor_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The supervisor scorecard as seven rows per supervisor."""
    return supervisor.supervisor_long(MonthlyClose(spark, base_dir).supervisor_scored)


def supervisor_actuals_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster actuals against the staged actuals of each supervisor's route."""
    close = MonthlyClose(spark, base_dir)
    return supervisor.supervisor_actuals_audit(close.supervisor_roster, close.actuals)


def supervisor_targets_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster targets against the staged targets of each supervisor's route."""
    close = MonthlyClose(spark, base_dir)
    return supervisor.supervisor_targets_audit(close.supervisor_roster, close.targets)


def supervisor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervisor run summary with audit agreement per KPI."""
    close = MonthlyClose(spark, base_dir)
    return reports.supervisor_summary(
        close.supervisor_scored,
        close.supervisor_roster,
        close.supervisor_adherence,
        supervisor.supervisor_actuals_audit(close.supervisor_roster, close.actuals),
        supervisor.supervisor_targets_audit(close.supervisor_roster, close.targets),
    )


def supervisor_answer_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy supervisor results, one row per site and supervision."""
    return MonthlyClose(spark, base_dir).supervisor_answer_key


def supervisor_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field-by-field comparison of supervisor scores with the legacy results."""
    return MonthlyClose(spark, base_dir).supervisor_compared.select(*supervisor_rc.SUPERVISOR_RECONCILE_COLUMNS)


def supervisor_reconcile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervisor agreement counts and rates."""
    return supervisor_rc.supervisor_reconcile_summary(MonthlyClose(spark, base_dir).supervisor_compared)


# Developer plans ------------------------------------------------------------------

def hid_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """HID developer plan, four KPI rows per RG600 route."""
    return MonthlyClose(spark, base_dir).hid_long


def hid_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """HID developer scorecard, one wide row per route."""
    close = MonthlyClose(spark, base_dir)
    return developer.hid_scorecard(close.agents, close.actuals)


def cf_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """CF developer population."""
    return MonthlyClose(spark, base_dir).cf_population


def cf_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """CF developer plan, six KPI rows per route."""
    return MonthlyClose(spark, base_dir).cf_long


def cf_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """CF developer scorecard with the partial total."""
    return MonthlyClose(spark, base_dir).cf_scored


def cf_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """CF and HID coverage counts."""
    close = MonthlyClose(spark, base_dir)
    return reports.cf_summary(close.cf_long, close.cf_population, close.hid_long)


def hid_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """HID scores against the legacy HID results."""
    return MonthlyClose(spark, base_dir).hid_compared


def hid_reconcile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, missing and critical rows of the HID comparison."""
    return developer_rc.hid_reconcile_summary(MonthlyClose(spark, base_dir).hid_compared)


def developer_answer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy HID results and CF routes, staged and tagged."""
    raw = MonthlyClose(spark, base_dir).raw
    return developer_rc.developer_answer_keys(
        developer_rc.hid_answer_key(raw("legacy_developer_scores")), developer_rc.cf_answer_roster(raw("legacy_cf_structure"))
    )


# Delivered files ------------------------------------------------------------------

def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered file, and the one chosen per delivery and folder."""
    return delivered.manifest(read_table(spark, base_dir, "source_files"))


def workbook_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets of every delivered workbook with their size and headers."""
    return delivered.inventory(read_table(spark, base_dir, "source_files"))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of every delivered workbook under each possible header row."""
    return delivered.column_profile(read_table(spark, base_dir, "source_files"))


def workbook_grid_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers, blocks and columns as found in the delivered workbooks."""
    return delivery_staging.sheet_layout(read_table(spark, base_dir, "source_files"))


def workbook_adherence_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route adherence read from the delivered workbooks."""
    return delivery_staging.delivery_adherence(read_table(spark, base_dir, "source_files")).select("entrega", *STAGE_ADHERENCE_COLUMNS)


def workbook_supervisor_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervisor rosters read from the delivered workbooks."""
    return delivery_staging.delivery_supervisors(read_table(spark, base_dir, "source_files")).select("entrega", *STAGE_SUPERVISOR_ROSTER_COLUMNS)


def delivery_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivery's promoter roster, with the answer key as fallback source."""
    return delivery_staging.delivery_roster(read_table(spark, base_dir, "source_files")).select(*delivery_staging.ROSTER_COLUMNS)


def answer_key_from_workbook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy promoter results read from the delivered answer-key workbooks."""
    return delivery_staging.delivery_answer_keys(read_table(spark, base_dir, "source_files"))


def monthly_red_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly RED actuals read from the delivered CSV files."""
    return delivery_staging.monthly_red_from_csv(read_table(spark, base_dir, "source_files"))


def weights_from_workbook(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI weights of both sales plans read from the delivered workbooks."""
    return delivery_staging.delivery_weights(read_table(spark, base_dir, "source_files"))


def ladder_from_workbook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payout ladders of both sales plans read from the delivered workbooks."""
    return delivery_staging.delivery_ladders(read_table(spark, base_dir, "source_files"))


def delivery_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery scored from its own roster and checked against its own answer key."""
    from payline.runs import new_run_dir, run_delivery_close

    return run_delivery_close(spark, base_dir, new_run_dir(spark, "delivery-close"))


# Questions about the close ----------------------------------------------------------

def difference_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every route that differs from the legacy result, with its components, in report order."""
    return MonthlyClose(spark, base_dir).pin("promoter_scored", "promoter_compared").difference_detail


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row that staging leaves out, with the reason."""
    raw = MonthlyClose(spark, base_dir).raw
    return rejected.rejected_rows(*map(raw, ("kpi_actuals", "route_roster", "route_adherence", "supervisor_roster")))


def late_import_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes whose result would change if the last import of an actual counted."""
    c = MonthlyClose(spark, base_dir)
    return scenarios.late_import_impact(c.roster, c.targets, c.actuals, c.adherence, c.route_weights, plan_ladder(c.ladder, "PROMOTOR"))


def gate_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """What both sales plans would pay with other adherence limits."""
    return scenarios.gate_scenarios(MonthlyClose(spark, base_dir))


def next_tier_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each route is from the next payout tier."""
    c = MonthlyClose(spark, base_dir)
    return scenarios.next_tier_gap(c.promoter_scored, plan_ladder(c.ladder, "PROMOTOR"))


def promoter_payout_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each promoter on the staff list with the payout of their route."""
    c = MonthlyClose(spark, base_dir)
    return scenarios.payout_list(c.promoter_scored, c.agents)


def team_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promoter results per state, region and supervisor, with subtotals."""
    c = MonthlyClose(spark, base_dir)
    base = promoter.promoter_base(c.roster, c.targets, c.actuals, carry=["UF", "Gerencia", "Supervisor"])
    return scenarios.team_results(promoter.score_promoters(base, c.adherence, c.route_weights, plan_ladder(c.ladder, "PROMOTOR")))


def monthly_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole close into a new folder; returns the result of everyone scored."""
    from payline.runs import new_run_dir, run_monthly_close

    return run_monthly_close(spark, base_dir, new_run_dir(spark, "monthly-close"))


# Exchange files and reports ---------------------------------------------------------

def semicolon_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged actuals written as semicolon CSV with header and byte-order mark, then read back.

    The files go to a new folder under the session's checkpoint directory; the
    result is the table as read back from them.
    """
    from payline.runs import new_run_dir
    from payline.sources.csv import read_semicolon_csv, write_semicolon_csv

    staged = MonthlyClose(spark, base_dir).actuals
    path = write_semicolon_csv(staged, os.path.join(new_run_dir(spark, "csv-export"), "stg_actuals"))
    return read_semicolon_csv(spark, path, staged.schema)


def result_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the promoter result report tables; returns their manifest (table, rows, path)."""
    from payline.runs import new_run_dir, write_result_report

    return write_result_report(spark, base_dir, new_run_dir(spark, "result-report"))


def comparison_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ten-table comparison report; returns its manifest (table, rows, path)."""
    from payline.runs import new_run_dir, write_comparison_report

    return write_comparison_report(spark, base_dir, new_run_dir(spark, "comparison-report"))
