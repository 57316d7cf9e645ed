"""Entity trace: every row touching a set of route keys, from each stage of a close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.operators.relational import materialize

KEY = "ChaveCentroRota"
NO_ROW = "nenhuma_linha_encontrada"


def entity_trace(keys: DataFrame, sections: Sequence[tuple[str, DataFrame, Column | None, Column]]) -> DataFrame:
    """Rows (Secao, ChaveCentroRota, row_no, Detalhe) of each section whose key is in ``keys``.

    Each section is ``(name, table, row_no, detail)``. A section with no row for
    a key gives one placeholder row with Detalhe 'nenhuma_linha_encontrada'.
    ``keys`` is a table of route keys. The rows found are written once, then used for
    the result and to tell which keys lack rows.
    """
    wanted = keys.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    found = None
    for name, table, row_no, detail in sections:
        rows = table.join(wanted, KEY, "left_semi").select(
            F.lit(name).alias("Secao"), KEY,
            (row_no if row_no is not None else F.lit(None)).cast("long").alias("row_no"),
            detail.cast("string").alias("Detalhe"),
        )
        found = rows if found is None else found.unionByName(rows)
    found = materialize(found)
    names = F.array(*[F.lit(n) for n, *_ in sections])
    expected = wanted.select(F.explode(names).alias("Secao"), KEY)
    missing = expected.join(found.select("Secao", KEY).distinct(), ["Secao", KEY], "left_anti").select(
        "Secao", KEY, F.lit(None).cast("long").alias("row_no"), F.lit(NO_ROW).alias("Detalhe")
    )
    return found.unionByName(missing)
