"""Files of a delivery staged and closed. All workbooks, texts and routes here are made up for the tests."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from payline import jobs, runs
from payline.sources import deliveries as source
from payline.staging import deliveries as staging

from raw_tables import base_case, write_close

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
FILES = "file_id long, entrega string, pasta string, arquivo string, conteudo binary"


def book(**sheets):
    """A workbook of lists of lines; text, number, None (no cell), '' (blank cell) or '#N/D' (error cell)."""

    def cell(col, v):
        at = f'r="{chr(65 + col) if col < 26 else "A" + chr(39 + col)}1"'
        if v == "":
            return f"<c {at}/>"
        if isinstance(v, (int, float)):
            return f"<c {at}><v>{v}</v></c>"
        return f'<c {at} t="e"><v>{v}</v></c>' if v.startswith("#") else f'<c {at} t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = "".join(f'<sheet name="{n.replace("_", " ")}"/>' for n in sheets)
        z.writestr("xl/workbook.xml", f"<workbook {MAIN}><sheets>{names}</sheets></workbook>")
        for i, lines in enumerate(sheets.values(), 1):
            rows = "".join(f'<row r="{r}">{"".join(cell(c, v) for c, v in enumerate(line) if v is not None)}</row>' for r, line in enumerate(lines, 1))
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def files(spark, *rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)], FILES)


NAMED = book(Other=[["x"]], Estrutura_Promotor=[["title"], [], ["Gerência regional", "UF", "Rota", "Centro", "Meta RED"], ["g", "ua", " pa001 ", "crbc", 0.9], ["g2", "ub", "PA001", "CRBC", 1], ["g", "ua", "ROTA", "CENTRO"], [None, None, "PA002", "#N/D"], ["g", "ua", "PA003", "CRBC", "87,5%"]])
WIDE = [["a"], ["b"], ["c"], [""] * 4 + ["PB001", "CRBC"] + [None] * 6 + [0.8, "0,7", "#N/D", ""]]


def test_manifest_chooses_the_first_workbook_by_name(spark):
    given = files(
        spark, ("E1", "estrutura_promotor", "b.xlsx", b"1"), ("E1", "estrutura_promotor", "A.XLSM", b"2"), ("E1", "estrutura_promotor", "~$0.xlsx", b"3"),
        ("E1", "estrutura_promotor", "0.txt", b"4"), ("E1", "red_mes_rota", "x.CSV", b"5"), ("E2", "estrutura_promotor", "b.xlsx", b"6"), ("E2", "estrutura_promotor", "B.xlsx", b"7"),
    )
    assert {r.file_id for r in source.manifest(given).where("Escolhido").collect()} == {2, 5, 6}


def test_roster_of_each_layout_with_fallback(spark):
    given = files(
        spark, ("E1", "estrutura_promotor", "r.xlsx", NAMED), ("E1", "gabarito_validacao", "g.xlsx", NAMED), ("E2", "estrutura_promotor", "r.xlsx", book(First=WIDE)),
        ("E3", "gabarito_validacao", "g.xlsx", NAMED), ("E4", "estrutura_promotor", "broken.xlsx", b"no workbook"), ("E4", "gabarito_validacao", "g.xlsx", NAMED),
        ("E5", "estrutura_promotor", "r.xlsx", book(First=[["no", "header"]])), ("E6", "red_mes_rota", "r.csv", b""),
    )
    columns = ("entrega", "ChaveCentroRota", "file_id", "FonteEstrutura", "UF", "Gerencia", "MetaRED", "RealizadoRED", "MetaRPT")
    got = sorted(tuple(r[c] for c in columns) for r in staging.delivery_roster(given).collect())
    assert got == [
        ("E1", "CRBCPA001", 1, "estrutura_mensal", "UA", "G", 0.9, None, None), ("E1", "CRBCPA003", 1, "estrutura_mensal", "UA", "G", 0.875, None, None),
        ("E2", "CRBCPB001", 3, "estrutura_mensal", None, None, 0.8, 0.7, None),
        ("E3", "CRBCPA001", 4, "gabarito_fallback", "UA", "G", 0.9, None, None), ("E3", "CRBCPA003", 4, "gabarito_fallback", "UA", "G", 0.875, None, None),
    ]
    assert {r.entrega for r in staging.delivery_roster(given, allow_fallback=False).collect()} == {"E1", "E2"}
    problems = {r.entrega: r.Problema for r in staging.roster_problems(given).collect()}
    assert set(problems) == {"E4", "E5", "E6"} and problems["E6"] == "sem fonte de estrutura" and "zip" in problems["E4"].lower()


def answer_line(route, site, total, payout=0.7):
    line = [None] * 27
    line[1:6] = ["ua", "g", "s", route, site]
    line[9], line[11], line[13], line[15], line[16], line[26] = "Em linha", total, payout, "90%", 100, "0,075"
    return line


def test_answer_key_by_position(spark):
    lines = [["text"], answer_line("ROTA", "UNIDADE", "TOTAL"), answer_line("PA300", "crbc", 0.84), answer_line("PA300", "CRBC", 1), answer_line("PA301", "CRBC", "#N/D"), answer_line("PA302", "CRBC", "-"), answer_line("PA303", "CRBC", "?"), answer_line("", "CRBC", 1), answer_line("PA304", "CRBC", 1)[:12]]
    given = files(spark, ("E1", "gabarito_validacao", "g.xlsx", book(PROMOTOR_DE_VENDAS=lines)), ("E2", "gabarito_validacao", "g.xlsx", NAMED))
    got = {r.ChaveCentroRota: r for r in staging.delivery_answer_keys(given).collect()}
    assert sorted(got) == ["CRBCPA300", "CRBCPA301", "CRBCPA302", "CRBCPA303", "CRBCPA304"]
    r = got["CRBCPA300"]
    assert (r.AtingimentoTotalGabarito, r.AderenciaREDGabarito, r.MetaREDGabarito, r.AtingimentoRPTGabarito, r.StatusPerformanceGabarito) == (0.84, 0.9, 100, 0.075, "EM LINHA")
    assert [got[f"CRBCPA30{i}"].StatusValorGabarito for i in range(4)] == ["Calculado no gabarito", "Sem cálculo no gabarito", "Sem cálculo no gabarito", "Gabarito sem atingimento"]
    assert got["CRBCPA304"].EscalaAtingidaGabarito is None
    assert [r.entrega for r in staging.answer_key_problems(given).collect()] == ["E2"]


def test_monthly_red_from_csv(spark):
    text = '﻿Obs;Realizado;rota;CENTRO;Kpi;Ano mês\n"a;b\nc ""d""";"0,9";PA001;crbc; red ;2026-11\n;1;PA001;CRBC;RED;\n;2;PA001;CRBC;RPT;x\n;3;;CRBC;RED;x\n;;PA002;CRBC;RED\n'
    given = files(
        spark, ("E1", "red_mes_rota", "b.csv", b"KPI\nRED"), ("E1", "red_mes_rota", "A.CSV", text.encode()), ("E2", "red_mes_rota", "x.csv", b"KPI;ROTA\nRED;PA001"), ("E3", "red_mes_rota", "x.csv", b""),
    )
    got = sorted(tuple(r) for r in staging.monthly_red_from_csv(given).collect())
    assert got == [
        (2, 1, "E1", "2026-11", "CRBC", "PA001", "CRBCPA001", 0.9), (2, 2, "E1", None, "CRBC", "PA001", "CRBCPA001", 1.0), (2, 5, "E1", None, "CRBC", "PA002", "CRBCPA002", None)]
    assert {r.entrega: r.Problema for r in staging.csv_problems(given).collect()} == {
        "E2": "colunas ausentes: CENTRO, REALIZADO", "E3": "colunas ausentes: KPI, CENTRO, ROTA, REALIZADO"}


def test_weights_of_blocks_and_range(spark):
    head = ["Tipo rota", "KPI", "Peso"]
    blocks = [["t"], head + [None] + head, ["PA", "RED", 0.85, None, "PA", "RED", 0.5], ["PA", "OOS", "15%", None, "PC", "RED", "#N/D"], ["PA", "OOS", 1, None, "PB", "RED", 0]]
    apart = [["KPI", None, "TIPO_ROTA", "PESO"], ["RED", None, "PA", 1], [None, None, "PB", 1]]
    ranged = [[None] * 14 + ["x", "y", 1], [None] * 15 + ["MKO", "0,25"], [None] * 14 + ["as 5+", "mko", 0]]
    given = files(spark, ("E1", "pesos", "p.xlsx", book(P=blocks)), ("E2", "pesos", "p.xlsx", book(P=apart)), ("E1", "gabarito_validacao", "g.xlsx", book(**{"Apoio_Sup._Vendas": ranged})))
    assert sorted(tuple(r) for r in staging.delivery_weights(given).collect()) == [
        ("E1", "PROMOTOR", "PA", "OOS", 0.15), ("E1", "PROMOTOR", "PA", "RED", 0.85), ("E1", "PROMOTOR", "PB", "RED", 0.0),
        ("E1", "SUPERVISOR", "", "MKO", 0.25), ("E1", "SUPERVISOR", "AS 5+", "MKO", 0.0), ("E2", "PROMOTOR", "PA", "RED", 1.0)]
    plan = staging.delivery_weights(given)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[eE][+-]") <= 3  # the filter on weights doesn't repeat the steps of parsing them


def test_ladder_under_its_label(spark):
    under = [["x", "Promotor / sup. Merchandising"], [None, "note"], [None, "de", "Para"], [None, 1, 99, 0, 1.2], [None, 0, "71%", 0, 0], [None, 2, None, 0, 1], [None, 1, 99, 0, 1.2]]
    plain = [[None, "PROMOTOR MERCHANDISING"], [None, "0", "1", "0", "1"], [None, "0.5", "1", "0", "0.9"]]
    ranged = [["x"], ["x"], [None, 9, 9, 9, 9], [None, 0.7, None, 0.44, 0.4]]
    given = files(
        spark, ("E1", "escalonada", "e.xlsx", book(A=under)), ("E2", "escalonada", "e.xlsx", book(A=plain)), ("E3", "escalonada", "e.xlsx", book(A=[["none"]])), ("E1", "gabarito_validacao", "g.xlsx", book(Escalonada=ranged)),
    )
    got = sorted(tuple(r) for r in staging.delivery_ladders(given).collect())
    assert got == [
        ("E1", "PROMOTOR", 4, 1.0, pytest.approx(1.0099), 0.0, 1.2), ("E1", "PROMOTOR", 5, 0.0, 0.71, 0.0, 0.0), ("E1", "PROMOTOR", 7, 1.0, pytest.approx(1.0099), 0.0, 1.2),
        ("E1", "SUPERVISOR", 4, 0.7, None, 0.44, 0.4), ("E2", "PROMOTOR", 3, 0.5, 1.0, 0.0, 0.9)]


def test_deliveries_are_closed_on_their_own(spark, tmp_path):
    roster = book(Estrutura_Promotor=[["ROTA", "CENTRO"], ["PA300", "CRBC"]])
    answer = lambda total: book(PROMOTOR_DE_VENDAS=[answer_line("PA300", "CRBC", total)])
    given = files(
        spark, ("E1", "estrutura_promotor", "r.xlsx", roster), ("E1", "gabarito_validacao", "g.xlsx", answer(0.84)), ("E2", "estrutura_promotor", "r.xlsx", roster),
        ("E2", "gabarito_validacao", "g.xlsx", answer(0.5)), ("E3", "estrutura_promotor", "r.xlsx", roster), ("E4", "estrutura_promotor", "r.xlsx", b"broken"), ("E5", "pesos", "p.xlsx", b""),
    )
    folder = write_close(spark, tmp_path, **base_case())
    given.write.parquet(f"{folder}/source_files.parquet")
    got = {r.entrega: tuple(r)[1:] for r in jobs.delivery_close(spark, folder).collect()}
    total, payout = pytest.approx(0.84), pytest.approx(0.7)
    assert got == {
        "E1": ("estrutura_mensal", "Conferida", 1, total, payout, 1, 0, 0, 0), "E2": ("estrutura_mensal", "Com diferenças", 1, total, payout, 0, 1, 0, 0),
        "E3": ("estrutura_mensal", "Sem gabarito", 1, total, payout, None, None, None, None),
        "E4": (None, "Sem estrutura", 0, None, None, None, None, None, None), "E5": (None, "Sem estrutura", 0, None, None, None, None, None, None),
    }
    status = runs.run_delivery_close(spark, folder, f"{folder}/out")
    problems = runs.latest_output(spark, f"{folder}/out", "problems").collect()
    assert {(r.Fonte, r.entrega) for r in problems} >= {("estrutura", "E4"), ("estrutura", "E5"), ("pesos e escalonada", "E5"), ("pesos e escalonada", "E1")}
    assert status.count() == 5 and not any(r.entrega == "E3" for r in problems)


def test_problems_are_looked_for_only_in_incomplete_deliveries(spark, tmp_path, monkeypatch):
    roster = book(Estrutura_Promotor=[["ROTA", "CENTRO"], ["PA300", "CRBC"]])
    answers = {"PROMOTOR_DE_VENDAS": [answer_line("PA300", "CRBC", 0.84)], "Apoio_Sup._Vendas": [[], [None] * 15 + ["MKO", 1]], "Escalonada": [[], [], [], [None, 0.7, 1, 0, 0.4]]}
    parts = {
        "estrutura_promotor": roster, "gabarito_validacao": book(**answers), "pesos": book(A=[["TIPO_ROTA", "KPI", "PESO"], ["PA", "RED", 1]]),
        "escalonada": book(A=[["PROMOTOR MERCHANDISING"], ["x"], [0, 1, 0, 1]]), "red_mes_rota": b"KPI;CENTRO;ROTA;REALIZADO\nRED;CRBC;PA300;1",
    }
    # Each further delivery has one source that is broken or lacks something on purpose.
    worse = {
        "estrutura_promotor": b"broken", "gabarito_validacao": book(**{k: v for k, v in answers.items() if k != "Escalonada"}), "pesos": book(A=[["x"]]), "escalonada": b"",
        "red_mes_rota": b"KPI;CENTRO;ROTA\nRED;CRBC;PA300",
    }
    rows = [(f"E{i}", folder, "a.xlsx" if folder != "red_mes_rota" else "a.csv", {**parts, **changed}[folder]) for i, changed in enumerate([{}, *({k: v} for k, v in worse.items())]) for folder in parts]
    rows += [("ONLY", "estrutura_promotor", "a.xlsx", roster), ("NONE", "pesos", "a.xlsx", parts["pesos"]), (None, "estrutura_promotor", "a.xlsx", roster), ("E2", None, None, b"")]
    given = files(spark, *rows)
    given = given.union(given.where("entrega in ('E0', 'E1')"))  # rows that come twice
    folder = write_close(spark, tmp_path, **base_case())
    given.write.parquet(f"{folder}/source_files.parquet")
    opened, find = [], staging.source_problems
    monkeypatch.setattr(staging, "source_problems", lambda some: opened.append(some) or find(some))
    runs.run_delivery_close(spark, folder, f"{folder}/out")
    assert {r.entrega for r in opened[0].collect()} == {"E1", "E2", "E3", "E4", "E5", "NONE", None}
    found = sorted(map(str, runs.latest_output(spark, f"{folder}/out", "problems").collect()))
    assert found == sorted(map(str, find(given).collect())) and len(found) >= 7


def test_a_blank_cell_counts_for_the_width(spark):
    decoded = files(spark, ("E1", "pesos", "p.xlsx", book(A=WIDE))).mapInArrow(source._decode, source.DECODED)
    assert decoded.select(F.col("sheets")[0]["width"]).first()[0] == 16


def test_inventory_and_profile(spark):
    sheet = [["title"], ["ROTA", "% RED"], *[[f"PA{i}", i / 10] for i in range(12)], ["end", "x"]]
    given = files(spark, ("E1", "pesos", "p.xlsx", book(A=sheet, B=[])), ("E1", "pesos", "q.xlsx", b"broken"), ("E1", "pesos", "~$p.xlsx", b""))
    listed = {(r.arquivo, r.Aba): (r.LinhasDados, r.Colunas, r.Cabecalhos) for r in source.inventory(given).collect()}
    assert listed.pop(("q.xlsx", ""))[2].startswith("ERRO: BadZipFile")
    assert listed == {("p.xlsx", "A"): (14, 2, "title"), ("p.xlsx", "B"): (0, 0, "")}
    got = {(r.LinhaCabecalho, r.PosicaoColuna): r for r in source.column_profile(given).collect()}
    assert sorted(got) == sorted([(0, 0)] + [(row, col) for row in range(1, 12) for col in (0, 1)])
    r = got[1, 1]
    assert (r.Coluna, r.Preenchidos, r.Numericos, r.Minimo, r.Maximo, r.Exemplos, r.ParecePercentual) == ("%_RED", 13, 12, 0.0, 1.1, "0.0 | 0.1 | 0.2 | 0.3 | 0.4", True)
    assert (got[1, 0].Preenchidos, got[1, 0].Numericos, got[0, 0].Preenchidos, got[11, 1].Numericos) == (13, 0, 14, 2)
    assert not got[5, 1].ParecePercentual


def test_adherence_and_supervisors(spark):
    adherence = [["x"], ["CENTRO", "CHAVE", "ROTA", "%"], ["CENTRO", "CHAVE", "ROTA", "SUPERVISOR", "%", "%"], ["crbc", None, "ROTA - PA1CRBC", "sup", 0.9, "87%"], ["CRBC", None, "PA1", "sup", 1, 1]]
    people = [[], [], [None, "UF", "Gerência", "Supervisão", "Centro", "Matrícula", "META4", "REAL5"], [None, "ua", "g", "s1", "#N/D", "RV1", 100, "98,5"], [None, "ua", "g", "s1", "#N/D", "RV0", 1, 1], [None, "ua", "g", None, "A", "RV1"]]
    given = files(spark, ("E1", "aderencia_red", "a.xlsx", book(Base=adherence)), ("E1", "gabarito_validacao", "g.xlsx", book(Estrutura_Supervisor_Vendas=people)))
    (r,) = staging.delivery_adherence(given).collect()
    assert (r.entrega, r.ChaveCentroRota, r.AderenciaSupervisor, r.AderenciaRED, r.SupervisorDescricao) == ("E1", "CRBCPA1", 0.9, 0.87, "SUP")
    (r,) = staging.delivery_supervisors(given).collect()
    assert (r.ChaveSupervisor, r.RotaSup, r.MetaREDEstrutura, r.QtdDuplicidadeChaveSupervisor) == ("#N/DS1", "RV0", 1.0, 2)


def test_the_row_above_the_lines_is_found_once_per_sheet(spark):
    # A row drawn at random differs each time it is looked for, so lines would be missing in between.
    lines = F.transform(F.sequence(F.lit(0), F.lit(999)), lambda i: F.struct(i.alias("row")))
    (r,) = spark.range(1).select(source.lines_after(lines, F.floor(F.rand(7) * 900)).alias("lines")).collect()
    rows = [line.row for line in r.lines]
    assert rows == list(range(rows[0], 1000)) and len(rows) > 90


def test_only_the_sheets_asked_for_have_lines(spark):
    data = book(A=[["x"]], B=[["y"]], C=[["z"]])
    given = files(spark, ("E1", "pesos", "p.xlsx", data))
    read = lambda *sheets: [(s.name, len(s.lines)) for s in source.chosen_files(given, "pesos", *sheets).first().sheets]
    assert read(None, "C") == [("A", 1), ("B", 0), ("C", 1)] and read() == [("A", 0), ("B", 0), ("C", 0)]
    assert [len(s.lines) for s in source.all_workbooks(given).first().sheets] == [1, 1, 1]


def test_a_broken_sheet_makes_the_file_unreadable_even_if_not_asked_for(spark):
    # The second sheet is cut off on purpose.
    whole = book(A=[["x"]], B=[["y"]])
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as z, zipfile.ZipFile(out, "w") as cut:
        for name in z.namelist():
            cut.writestr(name, z.read(name)[: -20 if name.endswith("sheet2.xml") else None])
    row = source.chosen_files(files(spark, ("E1", "pesos", "p.xlsx", out.getvalue())), "pesos", None).first()
    assert row.error.startswith("ParseError: ") and not row.sheets
