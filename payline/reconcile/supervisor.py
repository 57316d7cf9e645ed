"""Reconciliation of supervisor scores with the legacy answer key, field by field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.text import is_sheet_error
from payline.operators.relational import numeric_verdict
from payline.reconcile.answer_keys import supervisor_match_key
from payline.staging.tables import SUPERVISOR_KPIS

TOLERANCE = 0.0001

KEY_ERROR_SITE = "Nao comparavel por erro Excel no centro"
KEY_COMPARABLE = "Comparavel"
KEY_OURS_ONLY = "So na pipeline"
KEY_LEGACY_ONLY = "So no gabarito"

# Compared fields: total, payout, and per KPI performance, weight and attainment.
FIELDS = ("AtingimentoTotal", "EscalaAtingida") + tuple(
    f"{f}{k}" for k in SUPERVISOR_KPIS for f in ("Performance", "Peso", "Atingimento")
)
# Fields whose disagreement makes a comparable row critical (weights never do).
CRITICAL_FIELDS = tuple(f for f in FIELDS if not f.startswith("Peso"))


def supervisor_reconcile(scored: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Full outer join of the scorecard and the answer key with a verdict per field.

    Both sides are matched by the answer key's rule: a supervisor whose site is null or an
    error text has a key that names the error, and is never comparable.
    """
    centro_error = F.col("Centro").isNull() | is_sheet_error("Centro")
    ours = scored.select(
        supervisor_match_key(F.col("Centro"), F.col("Supervisao"), centro_error).alias("_key"), centro_error.alias("_l_error"),
        "ChaveSupervisor", "StatusPerformance", *FIELDS,
    ).withColumn("_l", F.lit(True))
    theirs = answer_key.select(
        F.col("ChaveSupervisorGabarito").alias("_key"), F.col("CentroErro").alias("_r_error"), "StatusPerformanceGabarito",
        *[f"{f}Gabarito" for f in FIELDS],
    ).withColumn("_r", F.lit(True))
    j = ours.join(theirs, "_key", "full").withColumn("ChaveSupervisor", F.when(F.col("_l"), F.col("ChaveSupervisor")).otherwise(F.col("_key")))
    j = j.withColumn("CentroErro", F.coalesce("_l_error", F.lit(False)) | F.coalesce("_r_error", F.lit(False)))
    c = F.col
    both = F.coalesce(c("_l") & c("_r"), F.lit(False))
    error_site = c("CentroErro")
    status = (
        F.when(error_site, F.lit(KEY_ERROR_SITE))
        .when(both, F.lit(KEY_COMPARABLE))
        .when(c("_l"), F.lit(KEY_OURS_ONLY))
        .otherwise(F.lit(KEY_LEGACY_ONLY))
    )
    verdicts = {f: numeric_verdict(c(f), c(f"{f}Gabarito"), TOLERANCE, zero_equivalent=True) for f in FIELDS}
    merge = F.when(both, F.lit("both")).when(c("_l"), F.lit("left_only")).otherwise(F.lit("right_only"))
    v = j.select(
        "*", status.alias("StatusChave"), merge.alias("_merge"),
        *[verdicts[f].alias(f"Verdict{f}") for f in FIELDS],
    )
    comparable = c("StatusChave") == KEY_COMPARABLE
    band_equal = comparable & F.coalesce(
        F.upper(c("StatusPerformance")) == F.upper(c("StatusPerformanceGabarito")), F.lit(False)
    )
    diverges = [c(f"Verdict{f}").startswith("DIVERGENTE") for f in FIELDS]
    critical = comparable & (~band_equal | F.exists(
        F.array(*[c(f"Verdict{f}") for f in CRITICAL_FIELDS]), lambda x: x.startswith("DIVERGENTE")
    ))
    count = sum((F.when(d, 1).otherwise(0) for d in diverges), F.lit(0))
    return v.select(
        "ChaveSupervisor", "StatusChave", critical.alias("Critica"),
        F.col("VerdictAtingimentoTotal").alias("VerdictTotal"),
        F.col("VerdictEscalaAtingida").alias("VerdictEscala"),
        band_equal.alias("BandaIgual"), count.cast("long").alias("QtdDivergencias"),
        "_merge", "CentroErro",
        *[f"Verdict{f}" for f in FIELDS],
    )


SUPERVISOR_RECONCILE_COLUMNS = (
    "ChaveSupervisor", "StatusChave", "Critica", "VerdictTotal", "VerdictEscala", "BandaIgual", "QtdDivergencias",
)


def supervisor_reconcile_summary(compared: DataFrame) -> DataFrame:
    """Agreement counts and, when anything is comparable, rates over the comparable keys."""
    c = F.col
    comparable = c("StatusChave") == KEY_COMPARABLE
    agg = compared.agg(
        F.count_if(c("_merge") != "right_only").alias("linhas_pipeline"),
        F.count_if(c("_merge") != "left_only").alias("linhas_gabarito"),
        F.count_if(comparable).alias("comparaveis"),
        F.count_if("CentroErro").alias("excecoes_centro"),
        F.count_if(comparable & (c("VerdictTotal") == "OK")).alias("total_ok_estrito"),
        F.count_if(comparable & c("VerdictTotal").isin("OK", "OK_EQUIVALENTE_ZERO")).alias("total_ok_equivalente"),
        F.count_if(c("BandaIgual")).alias("banda_ok"),
        F.count_if(c("Critica")).alias("criticas"),
    )
    counts = ["linhas_pipeline", "linhas_gabarito", "comparaveis", "excecoes_centro", "total_ok_estrito",
              "total_ok_equivalente", "banda_ok", "criticas"]
    rates = [("taxa_total_ok", "total_ok_estrito"), ("taxa_banda_ok", "banda_ok"), ("taxa_criticas", "criticas")]
    rows = [F.struct(F.lit(m).alias("Metrica"), c(m).cast("double").alias("Valor"),
                     F.lit(True).alias("_keep")) for m in counts]
    rows += [F.struct(F.lit(name).alias("Metrica"), F.try_divide(c(num).cast("double"), c("comparaveis")).alias("Valor"),
                      (c("comparaveis") > 0).alias("_keep")) for name, num in rates]
    return agg.select(F.inline(F.array(*rows))).where("_keep").drop("_keep")
