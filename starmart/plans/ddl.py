"""Creating, dropping and resetting the warehouse tables.

Tables are created empty from their specs, with the same layout the writers
use (sorted dimensions; ``time`` and ``songplays`` bucketed on
``start_time``), so appends into them keep the layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans.warehouse import Warehouse
from starmart.schema import ALL_TABLES, QUARANTINE_TABLES, STAGING_TABLES, STAR_TABLES, TableSpec


def create_table(wh: Warehouse, spec: TableSpec) -> None:
    layout = ""
    if spec.bucket_by:
        layout = f" CLUSTERED BY ({spec.bucket_by}) SORTED BY ({spec.sort_by or spec.bucket_by}) INTO {wh.buckets} BUCKETS"
    wh.spark.sql(f"CREATE TABLE {wh.qualified(spec.name)} ({spec.ddl()}) USING parquet{layout}")


def create_staging_tables(wh: Warehouse) -> None:
    """Create the two landing tables and their quarantines; fails if one exists."""
    for spec in STAGING_TABLES + QUARANTINE_TABLES:
        create_table(wh, spec)


def create_star_tables(wh: Warehouse) -> None:
    """Create the four dimensions and the fact; fails if one exists."""
    for spec in STAR_TABLES:
        create_table(wh, spec)


def drop_tables(wh: Warehouse) -> None:
    """Drop all seven tables and the quarantines; absent ones are skipped."""
    for spec in ALL_TABLES + QUARANTINE_TABLES:
        wh.drop(spec.name)


def reset_warehouse(wh: Warehouse) -> None:
    """Drop and recreate every table, leaving them all empty."""
    drop_tables(wh)
    create_staging_tables(wh)
    create_star_tables(wh)


def catalog(wh: Warehouse) -> DataFrame:
    """(table_name, column_name, data_type, bucketed) of what the catalog holds."""
    rows = []
    for name in sorted(wh.tables()):
        for col in wh.spark.catalog.listColumns(f"{wh.database}.{name}"):
            rows.append((name, col.name, col.dataType, bool(col.isBucket)))
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, bucketed boolean")
