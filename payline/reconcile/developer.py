"""Developer plans against the legacy workbook: HID and CF answer keys and the HID comparison.

The legacy HID sheet gives, per route, the band, total, payout and for each
HID KPI the actual, weight and final attainment. The comparison is a full
outer join on the route key with a verdict per field: totals, payouts, weights
and attainments agree within 0.0001, actuals within 0.01, and a value missing
on one side never counts as zero. A comparable route is critical when its band
differs or its total, payout, VMS actual or any weight does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.text import clean_columns
from payline.operators.relational import keep_first, numeric_verdict, presence_join
from payline.plans.developer import HID_WEIGHTS

KEY = "ChaveCentroRota"
HID_KPIS = tuple(k for k, _ in HID_WEIGHTS)

TOLERANCE = 0.0001
ACTUAL_TOLERANCE = 0.01
HEADER_STATUS = "STATUS DA PERFORMANCE"

KEY_COMPARABLE = "Comparavel"
KEY_OURS_ONLY = "So na pipeline"
KEY_LEGACY_ONLY = "So no gabarito"

# Raw legacy HID columns: identity, band, total, payout, then actual, weight and
# final attainment per KPI (text as exported).
HID_ANSWER_KEY_RAW = ("row_no", "uf", "gerencia", "supervisor", "rota", "centro", "status", "total", "escala") + tuple(
    f"{m}_{k.lower()}" for k in HID_KPIS for m in ("real", "peso", "ating")
)

# Compared fields and their tolerance.
HID_FIELDS = (("AtingimentoTotal", TOLERANCE), ("EscalaAtingida", TOLERANCE)) + tuple(
    (f"{f}{k}", ACTUAL_TOLERANCE if f == "Real" else TOLERANCE) for k in HID_KPIS for f in ("Real", "Peso", "Atingimento")
)
# Fields whose disagreement makes a comparable route critical.
HID_CRITICAL_FIELDS = ("AtingimentoTotal", "EscalaAtingida", "RealVMS") + tuple(f"Peso{k}" for k in HID_KPIS)


def hid_answer_key(raw: DataFrame) -> DataFrame:
    """Legacy HID results, one row per route key (lowest ``row_no``), measures parsed.

    Rows need a site, a route and a band; repeated header lines are dropped.
    """
    numbers = {"AtingimentoTotalGabarito": "total", "EscalaAtingidaGabarito": "escala"}
    for k in HID_KPIS:
        for m, name in (("real", "Real"), ("peso", "Peso"), ("ating", "Atingimento")):
            numbers[f"{name}{k}Gabarito"] = f"{m}_{k.lower()}"
    c = clean_columns(
        raw, keep=["row_no"],
        text={"UF": "uf", "Gerencia": "gerencia", "Supervisor": "supervisor", "Rota": "rota", "Centro": "centro",
              "StatusPerformanceGabarito": "status"},
        numbers=numbers,
    )
    status = F.col("StatusPerformanceGabarito")
    rows = c.where(
        F.col("Centro").isNotNull() & F.col("Rota").isNotNull() & status.isNotNull() & (status != HEADER_STATUS)
    ).withColumn(KEY, F.concat("Centro", "Rota"))
    first = keep_first(rows, [KEY])
    return first.select(KEY, "row_no", "UF", "Gerencia", "Supervisor", "Centro", "Rota", *numbers.keys(),
                        "StatusPerformanceGabarito")


def cf_answer_roster(raw: DataFrame) -> DataFrame:
    """Keys of the legacy CF structure: cleaned site + route with a missing part as empty text.

    Half-filled keys (a site without a route, or the reverse) are kept; empty
    keys are dropped; the first row per key wins.
    """
    c = clean_columns(raw, keep=["row_no"], text={"Centro": "centro", "Rota": "rota"})
    key = F.concat(F.coalesce(F.col("Centro"), F.lit("")), F.coalesce(F.col("Rota"), F.lit("")))
    rows = c.withColumn(KEY, key).where(F.length(F.col(KEY)) > 0)
    return keep_first(rows, [KEY]).select(KEY, "row_no", "Centro", "Rota")


def developer_answer_keys(hid_key: DataFrame, cf_roster: DataFrame) -> DataFrame:
    """Both staged answer keys in one table tagged ``Fonte`` ('hid' results, 'cf' roster keys)."""
    hid = hid_key.select(
        F.lit("hid").alias("Fonte"), KEY, "row_no", "Centro", "Rota", "StatusPerformanceGabarito",
        "AtingimentoTotalGabarito", "EscalaAtingidaGabarito",
    )
    cf = cf_roster.select(F.lit("cf").alias("Fonte"), KEY, "row_no", "Centro", "Rota")
    return hid.unionByName(cf, allowMissingColumns=True)


def hid_reconcile(scored: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Full outer join of the HID scorecard and the HID answer key with a verdict per field.

    ``scored`` has the route key, band, total, payout and per KPI
    ``Realizado<K>`` and ``Peso<K>``; the plan's final attainment per KPI is 0.
    """
    c = F.col
    ours = scored.select(
        KEY, F.upper(c("StatusPerformance")).alias("StatusPerformanceNormalizado"),
        "AtingimentoTotal", "EscalaAtingida",
        *[x for k in HID_KPIS for x in (c(f"Realizado{k}").alias(f"Real{k}"), c(f"Peso{k}").cast("double").alias(f"Peso{k}"),
                                         F.lit(0.0).alias(f"Atingimento{k}"))],
    )
    theirs = answer_key.select(KEY, "StatusPerformanceGabarito", *[f"{f}Gabarito" for f, _ in HID_FIELDS])
    j = presence_join(ours, theirs, KEY)
    comparable = c("_merge") == "both"
    status = (
        F.when(comparable, F.lit(KEY_COMPARABLE))
        .when(c("_merge") == "left_only", F.lit(KEY_OURS_ONLY))
        .otherwise(F.lit(KEY_LEGACY_ONLY))
    )
    diffs = [(c(f) - c(f"{f}Gabarito")).alias(f"Dif{f}") for f, _ in HID_FIELDS]
    verdicts = [numeric_verdict(c(f), c(f"{f}Gabarito"), tol, zero_equivalent=False).alias(f"Status{f}")
                for f, tol in HID_FIELDS]
    v = j.select("*", status.alias("StatusChave"), comparable.alias("Comparavel"), *diffs, *verdicts)
    band_ok = comparable & F.coalesce(c("StatusPerformanceNormalizado") == c("StatusPerformanceGabarito"), F.lit(False))
    critical = comparable & (
        ~band_ok | F.exists(F.array(*[c(f"Status{f}") for f in HID_CRITICAL_FIELDS]), lambda s: s != "OK")
    )
    return v.select(
        KEY, "StatusChave", "Comparavel", "_merge", band_ok.alias("StatusPerformanceOK"),
        critical.alias("DivergenciaCritica"), "StatusPerformanceNormalizado", "StatusPerformanceGabarito",
        *[x for f, _ in HID_FIELDS for x in (f, f"{f}Gabarito", f"Dif{f}", f"Status{f}")],
    )


def hid_reconcile_summary(compared: DataFrame) -> DataFrame:
    """(Metrica, Categoria, Valor): rows per side, comparable, missing and extra keys, matches,
    critical routes, and per KPI the comparable routes whose weight agrees."""
    c = F.col
    comp = c("Comparavel")
    counts = [
        ("linhas_gabarito", c("_merge") != "left_only"),
        ("linhas_pipeline", c("_merge") != "right_only"),
        ("chaves_comparaveis", comp),
        ("chaves_faltantes", c("_merge") == "right_only"),
        ("chaves_extras", c("_merge") == "left_only"),
        ("vms_real_ok", comp & (c("StatusRealVMS") == "OK")),
        ("atingimento_total_ok", comp & (c("StatusAtingimentoTotal") == "OK")),
        ("status_performance_ok", c("StatusPerformanceOK")),
        ("divergencias_criticas", c("DivergenciaCritica")),
    ]
    per_kpi = [("peso_ok", k, comp & (c(f"StatusPeso{k}") == "OK")) for k in HID_KPIS]
    agg = compared.agg(
        *[F.count_if(cond).alias(f"_m{i}") for i, (_, cond) in enumerate(counts)],
        *[F.count_if(cond).alias(f"_k{i}") for i, (_, _, cond) in enumerate(per_kpi)],
    )
    rows = [F.struct(F.lit(m).alias("Metrica"), F.lit(None).cast("string").alias("Categoria"),
                     c(f"_m{i}").alias("Valor")) for i, (m, _) in enumerate(counts)]
    rows += [F.struct(F.lit(m).alias("Metrica"), F.lit(k).alias("Categoria"), c(f"_k{i}").alias("Valor"))
             for i, (m, k, _) in enumerate(per_kpi)]
    return agg.select(F.inline(F.array(*rows)))


def hid_critical(compared: DataFrame) -> DataFrame:
    """The critical rows of an HID comparison."""
    return compared.where(F.col("DivergenciaCritica"))
