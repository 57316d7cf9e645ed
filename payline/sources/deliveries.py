"""Files as sites deliver them: a table with one row per file (file_id, entrega, pasta, arquivo, conteudo).

A delivery (``entrega``) has a folder (``pasta``) per source. In each folder one file
counts: the first by name, whatever its state. Files are decoded on the executors, each
into one row with all its sheets. A sheet is a list of lines, and a line maps column
positions to texts, so finding headers and reading columns needs no join.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payline.functions.text import bound_once, clean_text, parse_number
from payline.sources.workbook import LOCK_PREFIX, WORKBOOK_PATTERN, normalized_header, read_sheets

CSV_FOLDER = "red_mes_rota"
CSV_PATTERN = r"(?i)\.csv$"
#: Header rows are looked for in the first lines of a sheet.
HEADER_LINES = 30

_LINES = pa.list_(pa.struct([("row", pa.int32()), ("cells", pa.map_(pa.int32(), pa.string())), ("errors", pa.map_(pa.int32(), pa.string()))]))
_SHEETS = pa.list_(pa.struct([("name", pa.string()), ("width", pa.int32()), ("lines", _LINES)]))
DECODED = (
    "file_id long, entrega string, pasta string, arquivo string, error string, "
    "sheets array<struct<name: string, width: int, lines: array<struct<row: int, cells: map<int, string>, errors: map<int, string>>>>>"
)


def manifest(files: DataFrame) -> DataFrame:
    """Every delivered file without its content, and whether it is the one chosen in its folder (``Escolhido``).

    Only workbooks can be chosen, and only CSV files in the folder that holds these. Lock
    files don't count as workbooks. The first by lower-cased name is chosen, then by file_id.
    """
    is_csv = (F.col("pasta") == CSV_FOLDER) & F.col("arquivo").rlike(CSV_PATTERN)
    is_book = (F.col("pasta") != CSV_FOLDER) & F.col("arquivo").rlike(WORKBOOK_PATTERN) & ~F.col("arquivo").startswith(LOCK_PREFIX)
    listed = files.select("file_id", "entrega", "pasta", "arquivo", F.octet_length("conteudo").cast("long").alias("Bytes"), (is_csv | is_book).alias("Legivel"))
    first = listed.where("Legivel").groupBy("entrega", "pasta").agg(F.min(F.struct(F.lower("arquivo"), "file_id"))["file_id"].alias("_first"))
    return listed.join(first, ["entrega", "pasta"], "left").select(
        "file_id", "entrega", "pasta", "arquivo", "Bytes", "Legivel", F.coalesce(F.col("file_id") == F.col("_first"), F.lit(False)).alias("Escolhido")
    )


def _line(row: int, cells: dict, errors: dict = {}) -> dict:
    return {"row": row, "cells": list(cells.items()), "errors": list(errors.items())}


def _book(data: bytes, wanted: Sequence[str | None] | None = None) -> list[dict]:
    sheets = []
    for name, cells in read_sheets(data, lambda index, name: wanted is None or name in wanted or (index == 0 and None in wanted)):
        lines: dict[int, list] = {}
        width = 0
        for row, col, kind, text in cells:
            width = max(width, col + 1)
            if kind != "blank":
                lines.setdefault(row, ({}, {}))[kind == "error"][col] = text
        sheets.append({"name": name, "width": width, "lines": [_line(row, *maps) for row, maps in sorted(lines.items())]})
    return sheets


def _records(data: bytes) -> list[dict]:
    """A semicolon CSV file as one sheet: its records, the header included, are numbered without blank lines."""
    csv.field_size_limit(max(len(data), 1 << 17))
    records = [r for r in csv.reader(io.StringIO(data.decode("utf-8-sig", "replace"), newline=""), delimiter=";") if r]
    return [{"name": "", "width": max(map(len, records), default=0), "lines": [_line(i, dict(enumerate(r))) for i, r in enumerate(records)]}]


def _decode(batches: Iterator[pa.RecordBatch], wanted: Sequence[str | None] | None = None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):  # one file at a time, so memory is bounded by the largest
            file = batch.slice(i, 1)
            data = file.column("conteudo")[0].as_py()
            try:
                sheets, error = _records(data) if file.column("pasta")[0].as_py() == CSV_FOLDER else _book(data, wanted), None
            except Exception as err:  # one unreadable file must not stop the others
                sheets, error = [], f"{type(err).__name__}: {err}"
            yield pa.RecordBatch.from_arrays(
                [*(file.column(c) for c in ("file_id", "entrega", "pasta", "arquivo")), pa.array([error], pa.string()), pa.array([sheets], _SHEETS)],
                names=["file_id", "entrega", "pasta", "arquivo", "error", "sheets"],
            )


def decoded(files: DataFrame, chosen: DataFrame, sheets: Sequence[str | None] | None = None) -> DataFrame:
    """The sheets of the files whose ``file_id`` is in ``chosen``; ``error`` says why a file can't be read.

    With ``sheets``, only workbook sheets of these names have lines; None stands for the first sheet.
    """
    found = files.join(chosen.select("file_id"), "file_id", "left_semi").select("file_id", "entrega", "pasta", "arquivo", "conteudo")
    return found.mapInArrow(lambda batches: _decode(batches, sheets), DECODED)


def all_workbooks(files: DataFrame) -> DataFrame:
    """Every delivered workbook, chosen or not, decoded."""
    return decoded(files, manifest(files).where((F.col("pasta") != CSV_FOLDER) & F.col("Legivel")))


def chosen_files(files: DataFrame, folder: str, *sheets: str | None) -> DataFrame:
    """The decoded chosen file of each delivery in a folder, with the lines of these sheets (see :func:`decoded`)."""
    wanted = files.where(F.col("pasta") == folder)
    return decoded(wanted, manifest(wanted).where("Escolhido"), sheets)


def sheet(name: str | None, or_first: bool = False) -> Column:
    """The sheet of that name, or the first sheet; null if there is none."""
    first = F.get("sheets", F.lit(0))
    if name is None:
        return first
    named = F.get(F.filter("sheets", lambda s: s["name"] == name), F.lit(0))
    return F.coalesce(named, first) if or_first else named


def header_name(text: Column) -> Column:
    """A header as compared with names: case and accents dropped, runs of other characters as '_'."""
    return normalized_header(text, "")


def top_headers(lines: Column) -> Column:
    """The first lines of a sheet with normalized header names in place of the texts."""
    top = F.filter(F.slice(lines, 1, HEADER_LINES), lambda l: l["row"] < HEADER_LINES)
    return F.transform(top, lambda l: F.struct(l["row"].alias("row"), F.transform_values(l["cells"], lambda _, v: header_name(v)).alias("names")))


def has_name(line: Column, *names: str) -> Column:
    """Whether a line of :func:`top_headers` has any of these names."""
    return F.arrays_overlap(F.map_values(line["names"]), F.array(*map(F.lit, names)))


def column_of(names: Column, aliases: Sequence[str]) -> Column:
    """Position of the leftmost header with one of the names, null if none has."""
    return F.array_min(F.map_keys(F.map_filter(names, lambda _, v: v.isin(*aliases))))


def lines_after(lines: Column, row: Column) -> Column:
    """The lines below a row, which is found once per sheet and not again for each of its lines."""
    return bound_once(row, lambda first: F.filter(lines, lambda l: l["row"] > first))


def cell(position: Column | int, line: str = "line") -> Column:
    """The text of an exploded line at a position; null where the cell is blank or the position is."""
    return F.try_element_at(F.col(line)["cells"], position if isinstance(position, Column) else F.lit(position))


def inventory(files: DataFrame) -> DataFrame:
    """Per workbook and sheet: lines below the first, columns, and the first line's texts joined by '|'.

    An unreadable workbook has one row with an empty sheet name, zero counts and its error.
    """
    opened = all_workbooks(files)
    sheets = opened.select("file_id", "entrega", "pasta", "arquivo", "error", F.explode_outer("sheets").alias("s"))
    lines = F.col("s.lines")
    texts = F.transform(F.array_sort(F.map_entries(F.get(lines, F.lit(0))["cells"])), lambda e: e["value"])
    return sheets.select(
        "file_id", "entrega", "pasta", "arquivo", F.coalesce("s.name", F.lit("")).alias("Aba"),
        F.coalesce(F.get(lines, F.size(lines) - 1)["row"] - F.get(lines, F.lit(0))["row"], F.lit(0)).cast("long").alias("LinhasDados"),
        F.coalesce("s.width", F.lit(0)).cast("long").alias("Colunas"),
        F.coalesce(F.concat(F.lit("ERRO: "), "error"), F.array_join(texts, "|"), F.lit("")).alias("Cabecalhos"),
    )


#: A column of percentages has at least so many numbers, and so large a part of them in this range.
PERCENT_NUMBERS, PERCENT_SHARE, PERCENT_RANGE = 10, 0.8, (0, 1.5)


def column_profile(files: DataFrame, candidates: int = 12, examples: int = 5) -> DataFrame:
    """What stands below each possible header of every workbook column, to tell which are percentages.

    Any of the first ``candidates`` rows may be the header. Cells are counted once, by the
    last of these rows that is above them; the counts are then added up from the bottom.
    """
    sheets = all_workbooks(files).select("file_id", F.posexplode("sheets").alias("sheet_no", "s"))
    lines = sheets.select("file_id", "sheet_no", F.col("s.name").alias("Aba"), F.explode("s.lines").alias("line"))
    cells = lines.select("file_id", "sheet_no", "Aba", F.col("line.row").alias("row"), F.explode("line.cells").alias("col", "text"))
    number, text = parse_number("text"), clean_text("text")
    part = cells.withColumns({"part": F.least("row", F.lit(candidates)), "number": number}).groupBy("file_id", "sheet_no", "Aba", "col", "part").agg(
        F.max(F.when(F.col("row") < candidates, F.col("text"))).alias("header"), F.count_if(text.isNotNull()).alias("filled"), F.count("number").alias("numbers"),
        F.count_if(F.col("number").between(*PERCENT_RANGE)).alias("in_range"), F.min("number").alias("low"), F.max("number").alias("high"),
        F.slice(F.sort_array(F.collect_list(F.struct("row", "text"))), 1, examples).alias("first"),  # as long as a sheet at most
    )
    below = Window.partitionBy("file_id", "sheet_no", "col").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(below), F.lit(0)).cast("long")
    shown = F.slice(F.sort_array(F.flatten(F.collect_list("first").over(below))), 1, examples)
    name = F.coalesce(F.nullif(normalized_header(F.col("header")), F.lit("")), F.concat(F.lit("Unnamed: "), "col"))
    found = part.select(
        "file_id", "Aba", F.col("part").alias("LinhaCabecalho"), F.col("col").alias("PosicaoColuna"), name.alias("Coluna"), total("filled").alias("Preenchidos"),
        total("numbers").alias("Numericos"), F.min("low").over(below).alias("Minimo"), F.max("high").over(below).alias("Maximo"),
        F.array_join(F.transform(shown, lambda e: e["text"]), " | ").alias("Exemplos"), total("in_range").alias("_in_range"),
    ).where(F.col("LinhaCabecalho") < candidates)
    is_percent = (F.col("Numericos") >= PERCENT_NUMBERS) & (F.col("_in_range") >= PERCENT_SHARE * F.col("Numericos")) & F.col("Coluna").rlike("%|ADERENCIA")
    return found.withColumn("ParecePercentual", is_percent).drop("_in_range")
