"""Staging of delivered files: each delivery's roster, answer key, monthly actuals, weights and ladders.

Every job takes the table of delivered files (see :mod:`payline.sources.deliveries`) and
applies the cleaning rules of the matching extract to what it finds in the sheets.
Lines are read where they stand; only keeping the first line per key shuffles them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.text import clean_columns, number_sql
from payline.operators.relational import keep_first
from payline.reconcile.answer_keys import PROMOTER_ANSWER_KEY_COLUMNS, promoter_answer_key
from payline.sources.deliveries import (
    CSV_FOLDER,
    HEADER_LINES,
    cell,
    chosen_files,
    column_of,
    decoded,
    has_name,
    header_name,
    lines_after,
    manifest,
    sheet,
    top_headers,
)
from payline.sources.workbook import normalized_header
from payline.staging.tables import route_roster_rows, stage_adherence, stage_ladder, stage_supervisor_roster

ROSTER_FOLDER, ANSWER_FOLDER = "estrutura_promotor", "gabarito_validacao"
ROSTER_SHEET = "Estrutura Promotor"
MONTHLY, FALLBACK = "estrutura_mensal", "gabarito_fallback"

# Header names of each roster column.
ROSTER_NAMES = {
    "uf": ["UF"], "gerencia": ["GERENCIA", "GERENCIA_REGIONAL"], "supervisor": ["SUPERVISOR"], "rota": ["ROTA"], "unidade": ["CENTRO", "UNIDADE"],
    "meta_red": ["META_RED"], "real_red": ["REAL_RED", "REALIZADO_RED"], "meta_rpt": ["META_RPT", "META2"],
    "real_rpt": ["REAL_RPT", "REALIZADO_RPT", "REAL2"],
}
# Positions in the official layout, from 0: measures without a header name, and route and site of a sheet without header.
MEASURE_POSITIONS = {"meta_red": 12, "real_red": 13, "meta_rpt": 14, "real_rpt": 15}
KEY_POSITIONS = {"rota": 4, "unidade": 5}
OFFICIAL_WIDTH = 16
OFFICIAL_HEADER_ROW = 2

ROSTER_COLUMNS = (
    "entrega", "ChaveCentroRota", "file_id", "FonteEstrutura", "UF", "Gerencia", "Supervisor", "Centro", "Rota", "TipoRota",
    "MetaRED", "RealizadoRED", "MetaRPT", "RealizadoRPT",
)

# Positions of the legacy results in their sheet, from 0.
ANSWER_POSITIONS = {
    "uf": 1, "gerencia": 2, "supervisor": 3, "rota": 4, "centro": 5, "status": 9, "total": 11, "escala": 13, "aderencia": 15,
    "meta_red": 16, "real_red": 17, "perf_red": 18, "peso_red": 19, "ating_red": 20,
    "meta_rpt": 22, "real_rpt": 23, "perf_rpt": 24, "peso_rpt": 25, "ating_rpt": 26,
}
ANSWER_SHEET = "PROMOTOR DE VENDAS"

CSV_REQUIRED = ("KPI", "CENTRO", "ROTA", "REALIZADO")
WEIGHT_NAMES = ("TIPO_ROTA", "KPI", "PESO")
LADDER_COLUMNS = ("faixa_de", "faixa_ate", "acelerado", "ganha")


def roster_sources(files: DataFrame, allow_fallback: bool = True) -> DataFrame:
    """The roster file of every delivery (entrega, file_id, FonteEstrutura); both null where it has no source.

    The monthly roster comes first; without one the answer key serves, if ``allow_fallback``.
    """
    folders = [ROSTER_FOLDER, ANSWER_FOLDER] if allow_fallback else [ROSTER_FOLDER]
    rank = F.array_position(F.array(*map(F.lit, folders)), F.col("pasta"))
    usable = F.when(F.col("Escolhido") & (rank > 0), F.struct(rank.alias("rank"), "file_id"))
    best = manifest(files).groupBy("entrega").agg(F.min(usable).alias("best"))
    return best.select("entrega", "best.file_id", F.when(F.col("best.rank") == 1, MONTHLY).when(F.col("best.rank") == 2, FALLBACK).alias("FonteEstrutura"))


def roster_sheets(files: DataFrame, allow_fallback: bool = True) -> DataFrame:
    """The roster sheet of each delivery's source with the position of its columns; ``error`` names what is wrong with a file.

    The header is the first top line that names the route and the site. A sheet of the
    official width has its measures, and without a header all it needs, at fixed positions.
    """
    found = decoded(files, roster_sources(files, allow_fallback).where("file_id is not null"), [None, ROSTER_SHEET]).select(
        "entrega", "file_id", "error", F.when(F.col("pasta") == ROSTER_FOLDER, MONTHLY).otherwise(FALLBACK).alias("FonteEstrutura"),
        sheet(ROSTER_SHEET, or_first=True).alias("sheet"),
    )
    is_header = lambda l: has_name(l, "ROTA") & has_name(l, "CENTRO", "UNIDADE")
    found = found.withColumn("header", F.get(F.filter(top_headers(F.col("sheet.lines")), is_header), F.lit(0)))
    official = F.col("sheet.width") >= OFFICIAL_WIDTH
    places = []
    for name, aliases in ROSTER_NAMES.items():
        place = column_of(F.col("header.names"), aliases)
        if name in MEASURE_POSITIONS:
            place = F.coalesce(place, F.when(official, MEASURE_POSITIONS[name]))
        elif name in KEY_POSITIONS:
            place = F.coalesce(place, F.when(official & F.col("header").isNull(), KEY_POSITIONS[name]))
        places.append(place.alias(name))
    no_columns = F.when(F.col("header").isNull() & ~F.coalesce(official, F.lit(False)), "sem rota ou centro")
    first = F.coalesce("header.row", F.lit(OFFICIAL_HEADER_ROW))
    return found.select(
        "entrega", "file_id", "FonteEstrutura", F.coalesce("error", no_columns).alias("error"), F.struct(*places).alias("at"),
        lines_after(F.col("sheet.lines"), first).alias("lines"), first.alias("header_row"),
    )


def delivery_roster(files: DataFrame, allow_fallback: bool = True) -> DataFrame:
    """One row per delivery and route: the topmost valid line of the delivery's roster."""
    lines = roster_sheets(files, allow_fallback).where("error is null").select("entrega", "file_id", "FonteEstrutura", "at", F.explode("lines").alias("line"))
    raw = lines.select("entrega", "file_id", F.col("FonteEstrutura").alias("_fonte"), F.col("line.row").alias("row_no"), *[cell(F.col(f"at.{c}")).alias(c) for c in ROSTER_NAMES])
    rows = route_roster_rows(raw, carry=("entrega", "file_id", "_fonte")).withColumn("FonteEstrutura", F.col("_fonte")).drop("_fonte")
    return keep_first(rows, ["entrega", "ChaveCentroRota"])


def roster_problems(files: DataFrame, allow_fallback: bool = True) -> DataFrame:
    """Deliveries without a roster: no source at all, an unreadable file, or one without route or site (entrega, file_id, Problema)."""
    missing = roster_sources(files, allow_fallback).where("file_id is null").select("entrega", "file_id", F.lit("sem fonte de estrutura").alias("Problema"))
    return missing.unionByName(roster_sheets(files, allow_fallback).where("error is not null").select("entrega", "file_id", F.col("error").alias("Problema")))


def delivery_answer_keys(files: DataFrame) -> DataFrame:
    """Legacy promoter results of each delivery, read by column position; the topmost line per route."""
    lines = chosen_files(files, ANSWER_FOLDER, ANSWER_SHEET).select("entrega", F.explode(sheet(ANSWER_SHEET)["lines"]).alias("line"))
    raw = lines.select("entrega", F.col("line.row").alias("row_no"), *[cell(place).alias(name) for name, place in ANSWER_POSITIONS.items()])
    columns = [c for c in PROMOTER_ANSWER_KEY_COLUMNS if c != "row_no"]
    return promoter_answer_key(raw, by=["entrega"], site_header="UNIDADE").select("entrega", *columns)


def answer_key_problems(files: DataFrame) -> DataFrame:
    """Answer-key files that can't be read or lack the sheet (entrega, file_id, Problema)."""
    problem = F.coalesce("error", F.when(sheet(ANSWER_SHEET).isNull(), F.lit(f"sem a aba {ANSWER_SHEET}")))
    return chosen_files(files, ANSWER_FOLDER).select("entrega", "file_id", problem.alias("Problema")).where("Problema is not null")


def _csv_columns(files: DataFrame) -> DataFrame:
    lines = sheet(None)["lines"]
    headers = F.transform_values(F.get(lines, F.lit(0))["cells"], lambda _, v: header_name(v))
    return chosen_files(files, CSV_FOLDER).select("entrega", "file_id", headers.alias("names"), lines_after(lines, F.lit(0)).alias("lines"))


def monthly_red_from_csv(files: DataFrame) -> DataFrame:
    """Monthly RED actuals of the delivered CSV files, one row per record with KPI RED, site and route."""
    found = _csv_columns(files)
    found = found.select("file_id", "entrega", *[column_of(F.col("names"), [c]).alias(c) for c in ("ANO_MES", *CSV_REQUIRED)], F.explode("lines").alias("line"))
    raw = found.select("file_id", "entrega", F.col("line.row").cast("long").alias("Linha"), *[cell(F.col(c)).alias(c) for c in ("ANO_MES", *CSV_REQUIRED)])
    raw = raw.withColumn("AnoMes", F.nullif("ANO_MES", F.lit("")))
    rows = clean_columns(
        raw, keep=["file_id", "Linha", "entrega", "AnoMes"], text={"KPI": "KPI", "Centro": "CENTRO", "Rota": "ROTA"}, numbers={"RealizadoRED": "REALIZADO"}
    )
    rows = rows.where("KPI = 'RED' and Centro is not null and Rota is not null")
    return rows.select("file_id", "Linha", "entrega", "AnoMes", "Centro", "Rota", F.concat("Centro", "Rota").alias("ChaveCentroRota"), "RealizadoRED")


def csv_problems(files: DataFrame) -> DataFrame:
    """CSV files that lack a required column, with all that are missing (entrega, file_id, Problema)."""
    missing = F.filter(F.array(*map(F.lit, CSV_REQUIRED)), lambda c: ~F.coalesce(F.array_contains(F.map_values("names"), c), F.lit(False)))
    problem = F.concat(F.lit("colunas ausentes: "), F.array_join(missing, ", "))
    return _csv_columns(files).where(F.size(missing) > 0).select("entrega", "file_id", problem.alias("Problema"))


def weight_blocks(files: DataFrame) -> DataFrame:
    """The blocks of weights that stand side by side, with the positions of their columns (``at``) and their lines."""
    lines = sheet(None)["lines"]
    sheets = chosen_files(files, "pesos", None).select("entrega", "file_id", lines.alias("lines"), top_headers(lines).alias("top"))
    top_row = F.get(F.filter("top", lambda l: l["row"] == 0), F.lit(0))
    sheets = sheets.withColumn("header", F.coalesce(F.get(F.filter("top", lambda l: has_name(l, *WEIGHT_NAMES)), F.lit(0)), top_row))
    names = F.col("header.names")
    follows = lambda c, i: F.coalesce(F.try_element_at(names, c + i) == WEIGHT_NAMES[i], F.lit(False))
    starts = F.array_sort(F.filter(F.map_keys(names), lambda c: follows(c, 0) & follows(c, 1) & follows(c, 2)))
    triples = F.transform(starts, lambda c: F.array(c, c + 1, c + 2))
    anywhere = F.array(F.array(*[column_of(names, [n]) for n in WEIGHT_NAMES]))
    header_row = F.coalesce("header.row", F.lit(0))
    places = F.posexplode(F.when(F.size(starts) > 0, triples).otherwise(anywhere)).alias("block", "at")
    return sheets.select("entrega", "file_id", header_row.alias("header_row"), places, lines_after(F.col("lines"), header_row).alias("lines"))


def delivery_weights(files: DataFrame) -> DataFrame:
    """KPI weights of both plans per delivery: promoter blocks side by side, left block first, and the supervisors' range."""
    blocks = weight_blocks(files).select("entrega", "block", "at", F.explode("lines").alias("line"))
    promoter = blocks.select("entrega", F.lit("PROMOTOR").alias("Plano"), "block", F.col("line.row").alias("row"), *[cell(F.get("at", F.lit(i))).alias(f"v{i}") for i in range(3)])
    ranged = lines_after(sheet("Apoio Sup. Vendas")["lines"], F.lit(0))
    supervisor = chosen_files(files, ANSWER_FOLDER, "Apoio Sup. Vendas").select("entrega", F.explode(ranged).alias("line"))
    supervisor = supervisor.select("entrega", F.lit("SUPERVISOR").alias("Plano"), F.lit(0).alias("block"), F.col("line.row").alias("row"), *[cell(14 + i).alias(f"v{i}") for i in range(3)])
    rows = clean_columns(promoter.unionByName(supervisor), keep=["entrega", "Plano", "block", "row", "v2"], text={"Tipo": "v0", "KPI": "v1"})
    rows = rows.withColumn("Peso", F.expr(number_sql("v2")))  # the filter below repeats this expression, so each of its steps must stand in it once
    rows = rows.withColumn("Tipo", F.coalesce("Tipo", F.when(F.col("Plano") == "SUPERVISOR", "")))
    rows = rows.where("Tipo is not null and KPI is not null and Peso is not null")
    return keep_first(rows, ["entrega", "Plano", "Tipo", "KPI"], order=[F.col("block"), F.col("row")]).select("entrega", "Plano", "Tipo", "KPI", "Peso")


def ladder_blocks(files: DataFrame) -> DataFrame:
    """The promoters' tiers, found by their label: its row and column, the header's row, and the lines below."""
    lines = sheet(None)["lines"]
    is_label = lambda v: F.upper(v).contains("PROMOTOR") & F.upper(v).contains("MERCHANDISING")
    labels = F.transform(lines, lambda l: F.struct(l["row"].alias("row"), F.array_min(F.map_keys(F.map_filter(l["cells"], lambda _, v: is_label(v)))).alias("col")))
    labelled = chosen_files(files, "escalonada", None).select("entrega", "file_id", lines.alias("lines"), F.get(F.filter(labels, lambda l: l["col"].isNotNull()), F.lit(0)).alias("label")).where("label is not null")
    column = F.col("label.col")

    def is_header(line):
        near = F.map_filter(line["cells"], lambda c, _: (c >= column) & (c < column + 6))
        names = F.transform(F.map_values(near), header_name)
        return (line["row"] > F.col("label.row")) & (line["row"] <= F.col("label.row") + 10) & F.array_contains(names, "DE") & F.array_contains(names, "PARA")

    header = F.coalesce(F.get(F.filter("lines", is_header), F.lit(0))["row"], F.col("label.row") + 1)
    return labelled.select("entrega", "file_id", "label", header.alias("header_row"), lines_after(F.col("lines"), header).alias("lines"))


def delivery_ladders(files: DataFrame) -> DataFrame:
    """Payout tiers of both plans per delivery: the block under the promoters' label, and the supervisors' range."""
    promoter = ladder_blocks(files).select("entrega", F.col("label.col").alias("col"), F.explode("lines").alias("line"))
    promoter = promoter.select("entrega", F.lit("PROMOTOR").alias("plano"), F.col("line.row").alias("row"), *[cell(F.col("col") + i).alias(c) for i, c in enumerate(LADDER_COLUMNS)])
    ranged = lines_after(sheet("Escalonada")["lines"], F.lit(2))
    supervisor = chosen_files(files, ANSWER_FOLDER, "Escalonada").select("entrega", F.explode(ranged).alias("line"))
    supervisor = supervisor.select("entrega", F.lit("SUPERVISOR").alias("plano"), F.col("line.row").alias("row"), *[cell(1 + i).alias(c) for i, c in enumerate(LADDER_COLUMNS)])
    raw = promoter.unionByName(supervisor).withColumn("row_no", F.col("row").cast("long") + 1)
    return stage_ladder(raw, carry=("entrega",)).select("entrega", "Plano", F.col("row_no").alias("Linha"), "FaixaDe", "FaixaAte", "Acelerado", "EscalaAtingida")


def sheet_layout(files: DataFrame) -> DataFrame:
    """Where the readers found what they read (entrega, file_id, Elemento, LinhaCabecalho, Coluna), positions from 0.

    Roster columns, blocks of weights and the ladder's label; useful when a new layout arrives.
    """
    roster = F.inline(F.array(*[F.struct(F.lit(f"estrutura.{c}").alias("Elemento"), F.col(f"at.{c}").alias("Coluna")) for c in ROSTER_NAMES]))
    parts = [
        roster_sheets(files).where("error is null").select("entrega", "file_id", F.col("header_row").alias("LinhaCabecalho"), roster).where("Coluna is not null"),
        weight_blocks(files).select("entrega", "file_id", F.col("header_row").alias("LinhaCabecalho"), F.concat(F.lit("pesos."), F.col("block") + 1).alias("Elemento"), F.get("at", F.lit(0)).alias("Coluna")),
        ladder_blocks(files).select("entrega", "file_id", F.col("header_row").alias("LinhaCabecalho"), F.lit("escalonada.PROMOTOR").alias("Elemento"), F.col("label.col").alias("Coluna")),
    ]
    return reduce(DataFrame.unionByName, parts).select("entrega", "file_id", "Elemento", "LinhaCabecalho", "Coluna")


# Header names of the adherence workbook; of two columns headed '%' the right one is the route's.
ADHERENCE_NAMES = {"centro": ["CENTRO"], "chave": ["CHAVE"], "rota": ["ROTA"], "supervisor_descricao": ["SUPERVISOR", "SUPERVISOR_DESCRICAO"]}


def delivery_adherence(files: DataFrame) -> DataFrame:
    """Route adherence of each delivery: the columns below the first line that names site, key, route and two percentages."""
    lines = sheet(None)["lines"]
    top = F.transform(F.filter(F.slice(lines, 1, HEADER_LINES), lambda l: l["row"] < HEADER_LINES), lambda l: F.struct(
        l["row"].alias("row"), F.transform_values(l["cells"], lambda _, v: normalized_header(v)).alias("names")))
    percents = lambda names: F.array_sort(F.map_keys(F.map_filter(names, lambda _, v: v == "%")))
    is_header = lambda l: has_name(l, "CENTRO") & has_name(l, "CHAVE") & has_name(l, "ROTA") & (F.size(percents(l["names"])) > 1)
    found = chosen_files(files, "aderencia_red", None).select("entrega", lines.alias("lines"), F.get(F.filter(top, is_header), F.lit(0)).alias("header")).where("header is not null")
    names = F.col("header.names")
    places = [column_of(names, aliases).alias(c) for c, aliases in ADHERENCE_NAMES.items()]
    places += [F.get(percents(names), F.lit(i)).alias(c) for i, c in enumerate(("pct", "pct_1"))]
    found = found.select("entrega", F.struct(*places).alias("at"), lines_after(F.col("lines"), F.col("header.row")).alias("lines"))
    found = found.select("entrega", "at", F.explode("lines").alias("line"))
    raw = found.select("entrega", F.col("line.row").alias("row_no"), *[cell(F.col(f"at.{c}")).alias(c) for c in (*ADHERENCE_NAMES, "pct", "pct_1")])
    return stage_adherence(raw, by=["entrega"])


# Header texts of the supervisor roster, in row 3 from column B on. Targets and actuals carry the workbook's own numbers.
SUPERVISOR_SHEET, SUPERVISOR_HEADER_ROW = "Estrutura Supervisor Vendas", 2
SUPERVISOR_HEADERS = {
    "uf": "UF", "gerencia": "Gerência", "supervisao": "Supervisão", "centro": "Centro", "matricula": "Matrícula", "nome": "Nome",
    "meta_mko": "META", "real_mko": "REAL", "meta_mkr": "META3", "real_mkr": "REAL4", "meta_mkd": "META7", "real_mkd": "REAL8", "meta_mcn": "META2", "real_mcn": "REAL3",
    "meta_red": "META4", "real_red": "REAL5", "meta_frd": "META6", "real_frd": "REAL7", "meta_efv": "META8", "real_efv": "REAL9",
}


def delivery_supervisors(files: DataFrame) -> DataFrame:
    """Supervisor roster of each delivery's answer-key workbook, to the end of the sheet.

    A site that is an error cell keeps its text, as in the extract, so that it can be reported.
    """
    lines = sheet(SUPERVISOR_SHEET)["lines"]
    header = F.get(F.filter(lines, lambda l: l["row"] == SUPERVISOR_HEADER_ROW), F.lit(0))["cells"]
    found = chosen_files(files, ANSWER_FOLDER, SUPERVISOR_SHEET).select("entrega", lines_after(lines, F.lit(SUPERVISOR_HEADER_ROW)).alias("lines"), header.alias("names"))
    places = [column_of(F.col("names"), [text]).alias(c) for c, text in SUPERVISOR_HEADERS.items()]
    found = found.select("entrega", F.struct(*places).alias("at"), "lines").select("entrega", "at", F.explode("lines").alias("line"))
    value = {c: cell(F.col(f"at.{c}")) for c in SUPERVISOR_HEADERS}
    value["centro"] = F.coalesce(value["centro"], F.try_element_at("line.errors", F.col("at.centro")))
    return stage_supervisor_roster(found.select("entrega", F.col("line.row").alias("row_no"), *[v.alias(c) for c, v in value.items()]), by=["entrega"])


def block_problems(files: DataFrame) -> DataFrame:
    """Files of weights and ladders that can't be read or lack what is looked for in them (entrega, file_id, Problema)."""
    found = {"pesos": (weight_blocks(files).where("at[2] is not null"), "sem pesos"), "escalonada": (ladder_blocks(files), "sem o rótulo dos promotores")}
    parts = []
    for folder, (blocks, text) in found.items():
        lacking = chosen_files(files, folder).join(blocks.select("file_id"), "file_id", "left_anti")
        parts.append(lacking.select("entrega", "file_id", F.coalesce("error", F.lit(text)).alias("Problema")))
    missing = F.array_compact(F.array(*[F.when(sheet(name).isNull(), F.lit(f"sem a aba {name}")) for name in ("Apoio Sup. Vendas", "Escalonada")]))
    parts.append(chosen_files(files, ANSWER_FOLDER).where("error is null").select("entrega", "file_id", F.explode(missing).alias("Problema")))
    return reduce(DataFrame.unionByName, parts)


def incomplete_deliveries(files: DataFrame, status: DataFrame, weights: DataFrame, ladders: DataFrame) -> DataFrame:
    """All files of the deliveries that lack something their folders should give, or columns of a CSV file.

    A source that gave rows has no problem, so :func:`source_problems` finds the same in
    these files as in all. ``status`` says which deliveries have routes and an answer key.
    """
    promoters, supervisors = F.col("Plano") == "PROMOTOR", F.col("Plano") == "SUPERVISOR"
    results = [  # the folder that should give it (None: any delivery has it), and where it was found
        (None, status.where("Rotas > 0")), (ANSWER_FOLDER, status.where("QtdOK is not null")),
        ("pesos", weights.where(promoters)), (ANSWER_FOLDER, weights.where(supervisors)), ("escalonada", ladders.where(promoters)), (ANSWER_FOLDER, ladders.where(supervisors)),
    ]
    found = reduce(DataFrame.union, [rows.select("entrega", F.lit(i).alias("result")).distinct() for i, (_, rows) in enumerate(results)])
    due = F.explode(F.array_compact(F.array(*[F.lit(i) if folder is None else F.when(F.col("pasta") == folder, i) for i, (folder, _) in enumerate(results)])))
    lacking = files.select("entrega", due.alias("result")).distinct().join(found, ["entrega", "result"], "left_anti")
    lacking = lacking.select("entrega").union(csv_problems(files).select("entrega")).select(F.col("entrega").alias("_lacking")).distinct()
    return files.join(lacking, F.col("entrega").eqNullSafe(F.col("_lacking")), "left_semi")


def source_problems(files: DataFrame) -> DataFrame:
    """Everything that keeps delivered files from being staged (Fonte, entrega, file_id, Problema)."""
    parts = {"estrutura": roster_problems, "gabarito": answer_key_problems, "red_mes_rota": csv_problems, "pesos e escalonada": block_problems}
    return reduce(DataFrame.unionByName, [find(files).select(F.lit(name).alias("Fonte"), "*") for name, find in parts.items()])
