"""Raw extract tables stored as Parquet, one file or folder per table.

The raw tables keep every measure as the text the spreadsheet exported; the
staging jobs type and key them. Reads are plain Parquet scans, so Spark prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw tables of a monthly incentive close.
RAW_TABLES = (
    "kpi_actuals",
    "kpi_targets",
    "route_roster",
    "route_adherence",
    "field_agents",
    "supervisor_roster",
    "legacy_route_scores",
    "legacy_supervisor_scores",
    "route_weights",
    "supervisor_weights",
    "payout_ladder",
    "legacy_developer_scores",
    "legacy_cf_structure",
    "source_files",
)

# Columns each staging job cannot work without, per raw table.
REQUIRED_COLUMNS = {
    "kpi_targets": ("kpi", "rota", "centro"),
    "kpi_actuals": ("kpi", "centro", "rota"),
    "route_roster": ("rota", "unidade"),
    "route_adherence": ("centro", "rota", "pct_1"),
    "field_agents": ("centro", "rota", "descricao_funcao"),
    "route_weights": ("tipo_rota", "kpi", "peso"),
    "payout_ladder": ("faixa_de", "faixa_ate", "ganha"),
    "supervisor_roster": ("centro", "supervisao"),
    "supervisor_weights": ("kpi", "peso"),
}


class MissingColumnsError(ValueError):
    """A raw table lacks columns that its staging job requires."""


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table under ``base_dir`` (``name.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table."""
    return spark.read.parquet(table_path(base_dir, name))


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns of ``table`` that ``df`` lacks, in their listed order."""
    present = {c.lower() for c in df.columns}
    return [c for c in REQUIRED_COLUMNS.get(table, ()) if c not in present]


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail, naming every missing column, unless ``df`` has all required columns of ``table``."""
    missing = missing_columns(df, table)
    if missing:
        raise MissingColumnsError(f"required columns missing in {table}: {', '.join(missing)}")
    return df


def schema_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row (Tabela, Coluna, Problema) per required column a table lacks.

    Only schemas are inspected; no data is read.
    """
    rows = [
        (table, column, "coluna ausente")
        for table, df in tables.items()
        for column in missing_columns(df, table)
    ]
    schema = "Tabela string, Coluna string, Problema string"
    return spark.createDataFrame(rows, schema)


def with_source_order(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add a source-order column to a table read without one (e.g. a CSV extract).

    The id is taken right at the scan, so it follows file and line order.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
