"""One monthly incentive close: raw extracts in, staged tables and results out.

``MonthlyClose`` reads the raw tables of a folder lazily and builds each staged
table and result once, so jobs that need several of them share one plan.
Nothing is collected: every attribute is a lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline import staging
from payline.operators.relational import materialize
from payline.plans import developer, promoter, supervisor
from payline.reconcile import answer_keys, developer as developer_rc, promoter as promoter_rc, supervisor as supervisor_rc
from payline.sources.tables import read_table


class MonthlyClose:
    """Lazy staged tables and results of the raw extracts under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, cf_exclusions=(), cf_inclusions=()):
        self.spark = spark
        self.base_dir = base_dir
        self.cf_exclusions = tuple(cf_exclusions)
        self.cf_inclusions = tuple(cf_inclusions)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def pin(self, *names: str) -> MonthlyClose:
        """Checkpoint the named results, in order, so later results and jobs read them back.

        Each is written to the session's checkpoint directory (shared storage
        that survives lost executors); results built from a pinned one read the
        checkpoint instead of recomputing its lineage. Without a checkpoint
        directory nothing changes.
        """
        for name in names:
            self.__dict__[name] = materialize(getattr(self, name))
        return self

    def store(self, folder: str, *names: str) -> MonthlyClose:
        """Write the named results to ``folder``, in order, and read them from there from now on."""
        for name in names:
            path = f"{folder}/{name}"
            getattr(self, name).write.parquet(path)
            self.__dict__[name] = self.spark.read.parquet(path)
        return self

    # Staged tables -------------------------------------------------------
    @cached_property
    def targets(self) -> DataFrame:
        return staging.stage_targets(self.raw("kpi_targets"))

    @cached_property
    def actuals(self) -> DataFrame:
        return staging.stage_actuals(self.raw("kpi_actuals"))

    @cached_property
    def monthly_red(self) -> DataFrame:
        return staging.monthly_red_of(self.actuals)

    @cached_property
    def agents(self) -> DataFrame:
        return staging.stage_agents(self.raw("field_agents"))

    @cached_property
    def roster_rows(self) -> DataFrame:
        return staging.route_roster_rows(self.raw("route_roster"))

    @cached_property
    def roster(self) -> DataFrame:
        return staging.stage_route_roster(self.raw("route_roster"))

    @cached_property
    def adherence(self) -> DataFrame:
        return staging.stage_adherence(self.raw("route_adherence"))

    @cached_property
    def route_weights(self) -> DataFrame:
        return staging.stage_route_weights(self.raw("route_weights"))

    @cached_property
    def ladder(self) -> DataFrame:
        return staging.stage_ladder(self.raw("payout_ladder"))

    @cached_property
    def supervisor_roster_rows(self) -> DataFrame:
        return staging.supervisor_roster_rows(self.raw("supervisor_roster"))

    @cached_property
    def supervisor_roster(self) -> DataFrame:
        return staging.stage_supervisor_roster(self.raw("supervisor_roster"))

    @cached_property
    def supervisor_weights(self) -> DataFrame:
        return staging.stage_supervisor_weights(self.raw("supervisor_weights"))

    # Promoter plan ---------------------------------------------------------
    @cached_property
    def promoter_base(self) -> DataFrame:
        return promoter.promoter_base(self.roster, self.targets, self.actuals)

    @cached_property
    def promoter_scored(self) -> DataFrame:
        return promoter.score_promoters(
            self.promoter_base,
            self.adherence,
            self.route_weights,
            staging.plan_ladder(self.ladder, "PROMOTOR"),
        )

    @cached_property
    def promoter_answer_key(self) -> DataFrame:
        return answer_keys.promoter_answer_key(self.raw("legacy_route_scores"))

    @cached_property
    def promoter_compared(self) -> DataFrame:
        return promoter_rc.promoter_reconcile(self.promoter_scored, self.promoter_answer_key)

    @cached_property
    def components(self) -> DataFrame:
        return promoter_rc.component_reconcile(self.promoter_scored, self.promoter_answer_key)

    @cached_property
    def difference_types(self) -> DataFrame:
        return promoter_rc.difference_type(self.promoter_compared, self.targets)

    @cached_property
    def difference_detail(self) -> DataFrame:
        return promoter_rc.difference_detail(self.difference_types, self.promoter_compared, self.promoter_scored)

    # Supervisor plan -------------------------------------------------------
    @cached_property
    def supervisor_adherence(self) -> DataFrame:
        return supervisor.supervisor_adherence(self.supervisor_roster, self.adherence)

    @cached_property
    def supervisor_scored(self) -> DataFrame:
        return supervisor.score_supervisors(
            self.supervisor_roster,
            self.supervisor_adherence,
            self.supervisor_weights,
            staging.plan_ladder(self.ladder, "SUPERVISOR"),
        )

    @cached_property
    def supervisor_answer_key(self) -> DataFrame:
        return answer_keys.supervisor_answer_key(self.raw("legacy_supervisor_scores"))

    @cached_property
    def supervisor_compared(self) -> DataFrame:
        return supervisor_rc.supervisor_reconcile(self.supervisor_scored, self.supervisor_answer_key)

    # Developer plans -------------------------------------------------------
    @cached_property
    def hid_long(self) -> DataFrame:
        return developer.hid_long(self.agents, self.actuals)

    @cached_property
    def hid_scored(self) -> DataFrame:
        return developer.hid_scorecard(self.agents, self.actuals)

    @cached_property
    def hid_compared(self) -> DataFrame:
        return developer_rc.hid_reconcile(self.hid_scored, developer_rc.hid_answer_key(self.raw("legacy_developer_scores")))

    @cached_property
    def cf_scored(self) -> DataFrame:
        return developer.cf_scorecard(self.cf_population, self.actuals, self.adherence)

    @cached_property
    def cf_population(self) -> DataFrame:
        return developer.cf_population(self.agents, self.cf_exclusions, self.cf_inclusions, self.spark)

    @cached_property
    def cf_long(self) -> DataFrame:
        return developer.cf_long(self.cf_population, self.actuals, self.adherence)

    # All plans ---------------------------------------------------------------
    @cached_property
    def results(self) -> DataFrame:
        """Total, payout and band of everyone scored; CF developers have a provisional total only."""
        plans = [
            ("PROMOTOR DE VENDAS", self.promoter_scored, "ChaveCentroRota"), ("SUPERVISOR DE VENDAS", self.supervisor_scored, "ChaveSupervisor"),
            ("DESENVOLVEDOR HID", self.hid_scored, "ChaveCentroRota"),
        ]
        rows = [
            df.select(F.lit(role).alias("Figura"), F.col(key).alias("Chave"), "AtingimentoTotal", "EscalaAtingida", "StatusPerformance", F.lit(False).alias("Provisorio"))
            for role, df, key in plans
        ]
        rows.append(self.cf_scored.select(
            F.lit("DESENVOLVEDOR CF").alias("Figura"), F.col("ChaveCentroRota").alias("Chave"), F.col("AtingimentoTotalDiagnosticoParcial").alias("AtingimentoTotal"),
            F.lit(None).cast("double").alias("EscalaAtingida"), F.lit(None).cast("string").alias("StatusPerformance"), F.lit(True).alias("Provisorio"),
        ))
        return reduce(DataFrame.unionByName, rows)
