"""The cleaning rules of :mod:`payline.functions.text`, written as DuckDB SQL.

These builders return SQL expression text. The reference SQL of each job is
composed from them, so a rule is stated once per engine and the tests compare
the Spark job with an independent DuckDB evaluation of the same definition.
"""

from __future__ import annotations

from payline.functions.text import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    OUT_OF_STOCK_KPIS,
    SHEET_ERROR_CODES,
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
)


def _lit_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


NULLS = _lit_list(NULL_TOKENS)
OOS = _lit_list(OUT_OF_STOCK_KPIS)
ERRORS = _lit_list(SHEET_ERROR_CODES)


def strip(x: str) -> str:
    return f"trim(CAST({x} AS VARCHAR), '{WHITESPACE_CHARS}')"


def clean(x: str) -> str:
    u = f"upper({strip(x)})"
    return f"(CASE WHEN {u} IN ({NULLS}) THEN NULL ELSE {u} END)"


def num(x: str) -> str:
    s = strip(x)
    t0 = strip(f"regexp_replace({s}, '[% ]', '', 'g')")
    t = (
        f"(CASE WHEN contains({t0}, ',') AND contains({t0}, '.') "
        f"THEN replace(replace({t0}, '.', ''), ',', '.') ELSE replace({t0}, ',', '.') END)"
    )
    v = f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"
    return (
        f"(CASE WHEN {s} IS NULL OR upper({s}) IN ({NULLS}) THEN NULL "
        f"WHEN contains({s}, '%') AND {v} > 1 THEN {v} / 100 ELSE {v} END)"
    )


def is_error(x: str) -> str:
    s = strip(x)
    return f"coalesce(starts_with({s}, '#N/') OR {s} IN ({ERRORS}), false)"


def num_or_error(x: str) -> str:
    return f"(CASE WHEN NOT {is_error(x)} THEN {num(x)} END)"


def weight_key(kpi: str) -> str:
    return f"(CASE WHEN {kpi} IN ({OOS}) THEN 'OOS' ELSE {kpi} END)"


def direction(kpi: str) -> str:
    return f"(CASE WHEN {kpi} IN ({OOS}) THEN 'menor_melhor' WHEN {kpi} IS NOT NULL THEN 'maior_melhor' END)"


def clean_route(rota: str, centro: str) -> str:
    ws = WHITESPACE_CLASS
    r = clean(rota)
    for prefix in (f"^ROTA[{ws}]*-[{ws}]*", f"^ROTA-[{ws}]*", f"^ROTA[{ws}]*"):
        r = strip(f"regexp_replace({r}, '{prefix}', '')")
    cut = (
        f"(CASE WHEN coalesce(ends_with({r}, {centro}), false) "
        f"THEN substr({r}, 1, length({r}) - length({centro})) ELSE {r} END)"
    )
    r2 = strip(cut)
    return f"(CASE WHEN length({r2}) > 0 AND {r2} <> 'ROTA' THEN {r2} END)"


def adherence_status(v: str) -> str:
    return (
        f"(CASE WHEN {v} IS NULL THEN 'Nula' WHEN {v} > 1.5 THEN 'Suspeita acima de 1.5' "
        f"WHEN {v} >= 0 THEN 'OK' ELSE 'Suspeita abaixo de 0' END)"
    )


def band(total: str) -> str:
    return (
        f"(CASE WHEN {total} IS NULL THEN 'Sem cálculo' WHEN {total} < 0.71 THEN 'Irregular' "
        f"WHEN {total} < 0.81 THEN 'Regular' WHEN {total} > 1 THEN 'Alta' ELSE 'Em linha' END)"
    )


def snap(x: str) -> str:
    return f"(round_even(({x}) * 1e9, 0) / 1e9)"
