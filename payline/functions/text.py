"""Cleaning expressions for spreadsheet-exported text.

Every helper returns a Spark ``Column`` built only from built-in functions, so
the cleaning stays inside whole-stage code generation and runs where the data
lives. Each has a twin in :mod:`payline.functions.sqltext` that writes the same
rule for DuckDB, used as an independent check in the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it: ASCII controls
# 0x09-0x0D and 0x1C-0x1F, space, NEL, NBSP and the Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class body.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_INNER_WS = rf"[{WHITESPACE_CLASS}]+"

# Text values that mean "no value" once stripped and upper-cased.
NULL_TOKENS = ("", "-", "NULL", "NAN", "NONE")

# KPI spellings of the out-of-stock indicator; weights file them under OOS
# and they are scored lower-is-better.
OUT_OF_STOCK_KPIS = ("RPT", "RUPTURA", "OOS")

# A decimal number as Python's float() accepts it, without inf/nan/underscores.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Number columns that :func:`clean_columns` parses in stacked projections.
FEW_NUMBERS = 2

# Spreadsheet error texts: anything starting '#N/' plus these exact codes.
SHEET_ERROR_CODES = ("#DIV/0!", "#VALUE!", "#REF!", "#NAME?", "#NULL!", "#NUM!")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The rules below are also written as Spark SQL text: one expression string is
# parsed on the JVM in a single call, where composing Column objects costs one
# gateway round trip per node. Wide staging projections use these.
_WS_LITERAL = "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE_CHARS)
_NULL_LIST = ", ".join(f"'{t}'" for t in NULL_TOKENS)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def strip_sql(x: str) -> str:
    """SQL text of :func:`strip_ws` applied to the SQL expression ``x``."""
    return f"btrim(CAST({x} AS STRING), '{_WS_LITERAL}')"


def strip_column_sql(c: str) -> str:
    """:func:`strip_sql` of a column ``c``, which looks for white space only where there can be any.

    Most values begin and end with a visible ASCII character. Comparisons tell that at once,
    while ``btrim`` searches the white space set for one character after another.
    """
    x = f"CAST({c} AS STRING)"
    visible = f"{x} >= '!' AND {x} < '\\u007f' AND substring({x}, -1, 1) BETWEEN '!' AND '~'"
    return f"(CASE WHEN {visible} THEN {x} ELSE {strip_sql(c)} END)"


def clean_stripped_sql(s: str) -> str:
    """SQL text of :func:`clean_stripped`."""
    return f"(CASE WHEN upper({s}) IN ({_NULL_LIST}) THEN NULL ELSE upper({s}) END)"


def number_text_sql(s: str) -> str:
    """SQL text of :func:`number_text`."""
    return f"(CASE WHEN contains({s}, '%') OR contains({s}, ' ') THEN {strip_sql(f"replace(replace({s}, '%', ''), ' ', '')")} ELSE {s} END)"


def number_norm_sql(t: str) -> str:
    """SQL text of a number text with its decimal mark made '.' (dots dropped when both marks occur)."""
    return (
        f"(CASE WHEN contains({t}, ',') AND contains({t}, '.') THEN replace(replace({t}, '.', ''), ',', '.') "
        f"ELSE replace({t}, ',', '.') END)"
    )


def number_value_sql(n: str) -> str:
    """SQL text of the double of a normalized number text, null unless it is a plain decimal number."""
    return f"(CASE WHEN {n} RLIKE '{NUMBER_PATTERN}' THEN try_cast({n} AS DOUBLE) END)"


def number_result_sql(s: str, v: str) -> str:
    """SQL text of the parsed number of stripped text ``s`` whose number value is ``v`` (null for null tokens)."""
    return f"(CASE WHEN contains({s}, '%') AND {v} > 1 THEN {v} / 100 ELSE {v} END)"


def _bound_sql(value: str, name: str, body: str) -> str:
    """SQL text of ``body`` with ``value``, evaluated once, as ``name`` (see :func:`bound_once`)."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def number_sql(c: str) -> str:
    """SQL text of :func:`parse_number` of a column ``c``, each step evaluated once."""
    value = _bound_sql(number_value_sql("_n"), "_v", number_result_sql("_s", "_v"))
    value = _bound_sql(number_norm_sql("_t"), "_n", value)
    return _bound_sql(strip_column_sql(c), "_s", _bound_sql(number_text_sql("_s"), "_t", value))


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (a plain trim, no regular expression)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE_CHARS))


def clean_stripped(s: Column) -> Column:
    """:func:`clean_text` of a value that is already stripped."""
    u = F.upper(s)
    return F.when(~u.isin(*NULL_TOKENS), u)


def clean_text(c: Column | str) -> Column:
    """Strip, upper-case (accents kept); empty, '-', NULL, NAN, NONE become null."""
    return clean_stripped(strip_ws(c))


def number_text(s: Column) -> Column:
    """Number text of a stripped value: '%' and spaces dropped, white space stripped again."""
    return strip_ws(F.translate(s, "% ", ""))


def number_from(s: Column, t: Column) -> Column:
    """The number of a stripped value ``s`` whose number text is ``t`` (see :func:`parse_number`).

    Both should be plain columns: each is referenced several times.
    """
    is_blank = s.isNull() | F.upper(s).isin(*NULL_TOKENS)
    normalized = F.when(
        t.contains(",") & t.contains("."), F.translate(F.translate(t, ".", ""), ",", ".")
    ).otherwise(F.translate(t, ",", "."))
    value = F.when(normalized.rlike(NUMBER_PATTERN), normalized.try_cast("double"))
    return F.when(~is_blank, F.when(s.contains("%") & (value > 1), value / 100).otherwise(value))


def parse_number(c: Column | str) -> Column:
    """Parse a spreadsheet number written as text.

    '%' and spaces are dropped; with both ',' and '.', dots are thousands
    separators; ',' is the decimal mark. A value written with '%' is divided by
    100 only when it exceeds 1 (so '1%' stays 1.0). Unparseable text is null.
    For many columns of a table use :func:`clean_columns`, which computes each
    intermediate once.
    """
    s = strip_ws(c)
    return number_from(s, number_text(s))


def clean_columns(
    df: DataFrame,
    keep: Sequence[str] = (),
    text: dict[str, str] | None = None,
    numbers: dict[str, str] | None = None,
    errors: dict[str, str] | None = None,
) -> DataFrame:
    """Project ``keep`` plus cleaned text, parsed numbers and error flags of raw columns.

    ``text`` and ``numbers`` map an output name to a raw column; ``errors`` maps
    an output name to a raw column flagged with :func:`is_sheet_error`. Missing
    raw columns read as null.

    Texts are cleaned in a step of their own (``inline``), which filters on them do not
    pass: each text is cleaned once per row, and rows that a filter drops are gone before
    numbers are parsed.

    Up to ``FEW_NUMBERS`` numbers are parsed in stacked projections, which Spark compiles
    into one method with the rest of the stage. With more of them that method would grow
    beyond the size up to which the JVM optimizes methods, and each row would take far
    longer; :func:`number_sql` keeps the rule out of it.
    """
    text, numbers, errors = dict(text or {}), dict(numbers or {}), dict(errors or {})

    def src(c):
        return _ident(c) if c in df.columns else "CAST(NULL AS STRING)"

    def s(c):
        return _ident(f"__s_{c}")

    def r(c):
        return _ident(f"__r_{c}")

    done = [_ident(k) for k in keep]
    unparsed = sorted(set(numbers.values()))
    stripped = [f"{strip_column_sql(src(c))} AS {s(c)}" for c in sorted(set(text.values()) | set(errors.values()))]
    out = df.selectExpr(*done, *[f"{src(c)} AS {r(c)}" for c in unparsed], *stripped)
    if stripped:
        fields = [f"{clean_stripped_sql(s(c))} AS {_ident(name)}" for name, c in text.items()]
        fields += [f"{_error_sql(s(c))} AS {_ident(name)}" for name, c in errors.items()]
        out = out.selectExpr(*done, *[r(c) for c in unparsed], f"inline(array(struct({', '.join(fields)})))")
    done += [_ident(name) for name in (*text, *errors)]
    if len(unparsed) > FEW_NUMBERS:
        values = [f"{number_sql(r(c))} AS {_ident(name)}" for name, c in numbers.items()]
    else:
        carried = [*done, *[s(c) for c in unparsed]]
        out = out.selectExpr(*done, *[f"{strip_column_sql(r(c))} AS {s(c)}" for c in unparsed])
        for rule, before, after in ((number_text_sql, "s", "t"), (number_norm_sql, "t", "n"), (number_value_sql, "n", "v")):
            out = out.selectExpr(*carried, *[f"{rule(_ident(f'__{before}_{c}'))} AS {_ident(f'__{after}_{c}')}" for c in unparsed])
        values = [f"{number_result_sql(s(c), _ident(f'__v_{c}'))} AS {_ident(name)}" for name, c in numbers.items()]
    return out.selectExpr(*done, *values).select(*keep, *text, *numbers, *errors)


def _error_sql(s: str) -> str:
    codes = ", ".join(f"'{c}'" for c in SHEET_ERROR_CODES)
    return f"coalesce(startswith({s}, '#N/') OR {s} IN ({codes}), false)"


def _error_stripped(s: Column) -> Column:
    return F.coalesce(s.startswith("#N/") | s.isin(*SHEET_ERROR_CODES), F.lit(False))


def is_sheet_error(c: Column | str) -> Column:
    """True for spreadsheet error texts such as '#N/D' or '#REF!' (after strip)."""
    return _error_stripped(strip_ws(c))


def parse_number_or_error(c: Column | str) -> Column:
    """As :func:`parse_number`, with spreadsheet error texts read as null."""
    return F.when(~is_sheet_error(c), parse_number(c))


def normalize_kpi(c: Column | str) -> Column:
    """Strip, upper-case and collapse inner white space of a KPI name."""
    return F.upper(strip_ws(F.regexp_replace(_col(c), _INNER_WS, " ")))


def route_key(centro: Column, rota: Column) -> Column:
    """Site + route with no separator; null when either part is null."""
    return F.concat(centro, rota)


def route_type(rota: Column) -> Column:
    """Route type: the first two characters of the route code."""
    return F.substring(rota, 1, 2)


def kpi_weight_key(kpi: Column) -> Column:
    """Weight key of a cleaned KPI: out-of-stock spellings map to OOS."""
    return F.when(kpi.isin(*OUT_OF_STOCK_KPIS), F.lit("OOS")).otherwise(kpi)


def kpi_direction(kpi: Column) -> Column:
    """'menor_melhor' for out-of-stock KPIs, else 'maior_melhor'; null KPI stays null."""
    return F.when(kpi.isin(*OUT_OF_STOCK_KPIS), F.lit("menor_melhor")).when(
        kpi.isNotNull(), F.lit("maior_melhor")
    )


ROUTE_PREFIXES = (
    rf"^ROTA[{WHITESPACE_CLASS}]*-[{WHITESPACE_CLASS}]*",
    rf"^ROTA-[{WHITESPACE_CLASS}]*",
    rf"^ROTA[{WHITESPACE_CLASS}]*",
)


def route_without_prefix(rota: Column) -> Column:
    """A cleaned route label without its leading 'ROTA - ', 'ROTA-' or 'ROTA' (removed in turn)."""
    r = rota
    for prefix in ROUTE_PREFIXES:
        r = strip_ws(F.regexp_replace(r, prefix, ""))
    return r


def route_without_site(r: Column, centro: Column) -> Column:
    """Drop a trailing copy of the cleaned site code; empty text or 'ROTA' gives null.

    ``r`` and ``centro`` should be plain columns: each is referenced several times.
    """
    cut = F.when(
        F.coalesce(r.endswith(centro), F.lit(False)), r.substr(F.lit(1), F.length(r) - F.length(centro))
    ).otherwise(r)
    return F.when((F.length(strip_ws(cut)) > 0) & (strip_ws(cut) != F.lit("ROTA")), strip_ws(cut))


def clean_route(rota: Column | str, centro: Column) -> Column:
    """Clean a raw route label such as 'ROTA - PA068BDPO' at site 'BDPO' to 'PA068'."""
    return route_without_site(route_without_prefix(clean_text(rota)), centro)


def bound_once(value: Column, body) -> Column:
    """``body(v)`` where ``v`` is ``value`` evaluated once per row.

    The optimizer inlines a projected expression wherever it is used, for
    instance into a filter pushed below the projection that defines it; a rule
    that refers to its input several times would then repeat all the work
    behind that input. Binding the input as a lambda variable keeps it a single
    evaluation however the expression is moved.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def clean_route_once(stripped_rota: Column, centro: Column) -> Column:
    """:func:`clean_route` of an already cleaned route label, each step evaluated once per row."""
    return bound_once(
        route_without_prefix(stripped_rota),
        lambda r: bound_once(
            F.when(F.coalesce(r.endswith(centro), F.lit(False)), r.substr(F.lit(1), F.length(r) - F.length(centro)))
            .otherwise(r),
            lambda cut: bound_once(strip_ws(cut), lambda t: F.when((F.length(t) > 0) & (t != F.lit("ROTA")), t)),
        ),
    )


def adherence_status(v: Column) -> Column:
    """Quality grade of an adherence fraction."""
    return (
        F.when(v.isNull(), F.lit("Nula"))
        .when(v > 1.5, F.lit("Suspeita acima de 1.5"))
        .when(v >= 0, F.lit("OK"))
        .otherwise(F.lit("Suspeita abaixo de 0"))
    )


def answer_value_status(raw: Column | str) -> Column:
    """Whether a legacy result cell holds a computed value."""
    s = F.upper(strip_ws(raw))
    return (
        F.when(s.isNull() | s.isin("", "-", "NULL"), F.lit("Sem cálculo no gabarito"))
        .when(parse_number(raw).isNotNull(), F.lit("Calculado no gabarito"))
        .otherwise(F.lit("Gabarito sem atingimento"))
    )


def agent_role(description: Column) -> Column:
    """'PROMOTOR DE VENDAS' when the cleaned role contains it, else 'OUTROS'."""
    return F.when(
        F.coalesce(description.contains("PROMOTOR DE VENDAS"), F.lit(False)),
        F.lit("PROMOTOR DE VENDAS"),
    ).otherwise(F.lit("OUTROS"))


def supervisor_type(supervisao: Column) -> Column:
    """Supervisor plan keyword found in the supervision name, else ''."""
    s = F.coalesce(supervisao, F.lit(""))
    return (
        F.when(s.contains("AS 5+"), F.lit("AS 5+"))
        .when(s.contains("AS5+"), F.lit("AS5+"))
        .when(s.contains("SEGMENTAD"), F.lit("SEGMENTAD"))
        .otherwise(F.lit(""))
    )
