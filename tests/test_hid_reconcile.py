"""HID answer-key staging and comparison on small built rows (sites, routes and values are made up)."""

from payline.reconcile.developer import (
    HID_ANSWER_KEY_RAW,
    cf_answer_roster,
    hid_answer_key,
    hid_reconcile,
    hid_reconcile_summary,
)

SCORED = (
    "ChaveCentroRota string, StatusPerformance string, AtingimentoTotal double, EscalaAtingida double, "
    "RealizadoVMS double, RealizadoCCH double, RealizadoCGD double, RealizadoCPW double, "
    "PesoVMS double, PesoCCH double, PesoCGD double, PesoCPW double"
)


def legacy(spark, lines):
    """Legacy HID lines as text; each line gives the leading fields, the rest are blank."""
    width = len(HID_ANSWER_KEY_RAW)
    rows = [tuple(line) + (None,) * (width - len(line)) for line in lines]
    schema = ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in HID_ANSWER_KEY_RAW)
    return spark.createDataFrame(rows, schema)


def kpi_text(vms, peso="40%"):
    # real, weight and attainment for VMS, then the other three KPIs with their weights
    return (vms, peso, "0", None, "20%", "0", None, "15%", "0", None, "25%", "0")


def test_answer_key_drops_header_lines_and_keeps_first_per_key(spark):
    raw = legacy(spark, [
        (1, "UF", "GERENCIA", "SUPERVISOR", "ROTA", "CENTRO", "Status da Performance"),
        (2, "sp", None, None, " rg600 ", "abcd", "Irregular", "0", "0") + kpi_text("1.234,5"),
        (3, "sp", None, None, "RG600", "ABCD", "Regular", "0", "0") + kpi_text("9"),
        (4, "sp", None, None, "RG600", None, "Irregular", "0", "0"),
        (5, "sp", None, None, "RG600", "EFGH", None, "0", "0"),
    ])
    rows = hid_answer_key(raw).collect()
    assert [(r.ChaveCentroRota, r.row_no, r.StatusPerformanceGabarito, r.RealVMSGabarito, r.PesoVMSGabarito)
            for r in rows] == [("ABCDRG600", 2, "IRREGULAR", 1234.5, 0.4)]


def test_verdicts_presence_and_critical_rows(spark):
    scored = spark.createDataFrame([
        ("AAAARG600", "Irregular", 0.0, 0.0, 10.0, None, 3.0, 4.0, 0.4, 0.2, 0.15, 0.25),
        ("BBBBRG600", "Irregular", 0.0, 0.0, 10.0, 2.0, None, 4.0, 0.4, 0.2, 0.15, 0.25),
        ("CCCCRG600", "Irregular", 0.0, 0.0, 10.0, 2.0, 3.0, 4.0, 0.4, 0.2, 0.15, 0.25),
    ], SCORED)
    raw = legacy(spark, [
        (1, None, None, None, "RG600", "AAAA", "IRREGULAR", "0", "0") + ("10,005", "40%", "0", "0", "20%", "0",
                                                                          "3", "15%", "0", "4", "25%", "0"),
        (2, None, None, None, "RG600", "BBBB", "Irregular", "0", "0") + ("10,02", "40%", "0", "2", "20%", "0",
                                                                         None, "15%", "0", "4", "30%", "0"),
        (3, None, None, None, "RG600", "DDDD", "Irregular", "0", "0"),
    ])
    compared = {r.ChaveCentroRota: r for r in hid_reconcile(scored, hid_answer_key(raw)).collect()}
    a, b = compared["AAAARG600"], compared["BBBBRG600"]
    assert a.StatusChave == "Comparavel" and a.StatusRealVMS == "OK"
    assert a.StatusRealCCH == "DIVERGENTE_NULO_NUMERO"  # null against 0 is a difference here
    assert not a.DivergenciaCritica  # CCH actual is not a critical field
    assert b.StatusRealVMS == "DIVERGENTE" and b.StatusPesoCPW == "DIVERGENTE" and b.DivergenciaCritica
    assert compared["CCCCRG600"].StatusChave == "So na pipeline" and not compared["CCCCRG600"].DivergenciaCritica
    assert compared["DDDDRG600"].StatusChave == "So no gabarito"
    summary = {(r.Metrica, r.Categoria): r.Valor for r in hid_reconcile_summary(hid_reconcile(scored, hid_answer_key(raw))).collect()}
    assert summary[("chaves_comparaveis", None)] == 2 and summary[("chaves_faltantes", None)] == 1
    assert summary[("chaves_extras", None)] == 1 and summary[("divergencias_criticas", None)] == 1
    assert summary[("vms_real_ok", None)] == 1 and summary[("peso_ok", "CPW")] == 1


def test_cf_roster_keeps_half_filled_keys(spark):
    raw = spark.createDataFrame(
        [(1, "abcd", "rb101"), (2, None, "RB102"), (3, "EFGH", None), (4, None, " - "), (5, "ABCD", "RB101")],
        "row_no long, centro string, rota string",
    )
    got = sorted((r.ChaveCentroRota, r.row_no) for r in cf_answer_roster(raw).collect())
    assert got == [("ABCDRB101", 1), ("EFGH", 3), ("RB102", 2)]
