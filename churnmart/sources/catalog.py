"""Register the warehouse and feature store in the Spark catalog for SQL access.

The seven relations in ``dw`` and ``fs`` are either external tables that :func:`bootstrap` populates
with a copy of the data, or views that track the published versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import chain
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.operators.columns import conform_to_schema, union_all
from churnmart.operators.constraints import check_not_null
from churnmart.schema import NAMESPACES, SNAPSHOT, Table, ddl
from churnmart.session import run_concurrently
from churnmart.sources.publishing import Manifest, TableFiles

CATALOG_TABLES: Mapping[str, Table] = {
    f"{namespace}.{table.name}": table
    for namespace, tables in NAMESPACES.items()
    for table in tables
}

# Catalog names are application-wide. Hold this lock when a thread needs exclusive access to them.
CATALOG_LOCK = RLock()


def show_warehouse(tables: Mapping[str, TableFiles], manifest: Manifest) -> None:
    """Register the six ``dw`` views over a published version, one at a time."""
    with CATALOG_LOCK:
        for name, files in tables.items():
            _register_view(f"dw.{name}", files, manifest.parts.get(name, ()))


def show_snapshots(files: TableFiles, manifest: Manifest) -> None:
    """Register the feature store view over a published version."""
    with CATALOG_LOCK:
        _register_view(
            f"fs.{SNAPSHOT.name}", files, chain.from_iterable(manifest.parts.values())
        )


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the ``dw`` and ``fs`` namespaces if missing and recreate their seven tables empty.

    The tables are external and use new directories under ``root``, so recreating them unregisters
    the previous files without deleting them. The snapshot table is not partitioned, because the
    catalog would move ``as_of_date`` from the first column to the last.
    """
    for namespace in NAMESPACES:
        location = _quote_literal(f"{root}/{namespace}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}")
    for name, table in CATALOG_TABLES.items():
        location = _quote_literal(f"{root}/{name.replace('.', '/')}/{uuid.uuid4().hex}")
        spark.sql(
            f"DROP {'VIEW' if _table_type(spark, name) == 'VIEW' else 'TABLE'} IF EXISTS {name}"
        )
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {location}"
        )


def table_append(frame: DataFrame, name: str) -> None:
    """Append ``frame`` to a table in ``CATALOG_TABLES``, matching columns by name."""
    conform_to_schema(frame, CATALOG_TABLES[name]).write.insertInto(name)


def bootstrap(spark: SparkSession, root: str, dfs: Mapping[str, DataFrame]) -> None:
    """Recreate the seven tables and load them from ``dfs``, keyed by unqualified table name."""
    create_tables(spark, root)
    run_concurrently(
        spark,
        [
            partial(table_append, dfs[t.name], name)
            for name, t in CATALOG_TABLES.items()
        ],
    )


def query_scan(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a SQL query's result, registering ``tables`` as temp views only during analysis."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(query)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


def describe_tables(spark: SparkSession) -> DataFrame:
    """Return catalog metadata, row count and null count for each column of the seven tables."""
    return union_all(_describe(spark.table(name), name) for name in CATALOG_TABLES)


def _register_view(name: str, files: TableFiles, partition_dirs: Iterable[str]) -> None:
    """Register ``name`` as a view over ``partition_dirs`` without copying or deleting data.

    The directories become partitions of a new external table, enabling partition pruning by date.
    The view restores the declared column order, and replacing it switches all readers atomically.
    """
    spark, table, (namespace, _) = files.spark, CATALOG_TABLES[name], name.split(".")
    table_type = _table_type(spark, name)
    backing_namespace = f"{namespace}_files"
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table, and replacing it would delete its rows"
        )
    root = files.folder.create().uri.rpartition("/")[0]
    for ns in (namespace, backing_namespace):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION {_quote_literal(f'{root}/_{ns}')}"
        )
    stale_tables = spark.sql(
        f"SHOW TABLES IN {backing_namespace} LIKE '{table.name}_v*'"
    ).collect()

    backing_table = f"{backing_namespace}.{table.name}_v{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {backing_table} ({ddl({**table.types, 'write_id': 'string'})}) USING parquet"
        f" PARTITIONED BY ({', '.join(filter(None, ['write_id', files.by_date]))})"
        f" LOCATION {_quote_literal(files.folder.uri)}"
    )
    if partition_specs := " ".join(map(_partition_spec, partition_dirs)):
        spark.sql(f"ALTER TABLE {backing_table} ADD {partition_specs}")
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(table.columns)} FROM {backing_table}"
    )
    for row in stale_tables:
        spark.sql(f"DROP TABLE {backing_namespace}.{row.tableName}")


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{key} = {_quote_literal(value)}' for key, value in pairs)})"


def _table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _describe(df: DataFrame, name: str) -> DataFrame:
    columns, types = map(list, zip(*df.dtypes))
    ordinal = F.array_position(F.lit(columns), F.col("column_name")).cast("int")
    return check_not_null(df, columns).select(
        F.lit(name).alias("table_name"),
        "column_name",
        ordinal.alias("ordinal"),
        F.element_at(F.lit(types), ordinal).alias("data_type"),
        "row_count",
        "null_count",
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
