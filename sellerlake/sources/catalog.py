"""Publishing report tables to the catalog and reading back its metadata.

Silver views are published as temporary views. A report table is a name in the
catalog for the newest complete set of its files: every run writes the whole
table to a folder of its own and then points the name at it in one catalog
change. A reader sees the old table or the new one, and a run that breaks off
leaves the old one in place. The time of the write is kept with the name, so it
is known even when the table has no rows. Folders that no name points at any
more are left for the storage's own retention rules to remove.

Catalog metadata (tables, columns, comments) lives on the driver by nature;
it is small and bounded by the number of columns, never by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.session import run_folder

LAST_WRITE = "sellerlake.last_write"
LOCATION = "sellerlake.location"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{where}")


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a silver view under ``name`` for SQL users of the session."""
    df.createOrReplaceTempView(name)


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _publish(spark: SparkSession, namespace: str, name: str, path: str, written_at: str, comments: dict[str, str | None]) -> str:
    """Point ``namespace.name`` at the Parquet folder ``path``, with a comment for each of its columns."""
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    columns = ", ".join(_quote(c) + (f" COMMENT {text(comment)}" if comment else "") for c, comment in comments.items())
    table = f"{_quote(namespace)}.{_quote(name)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} ({columns}) "
        f"TBLPROPERTIES ({text(LAST_WRITE)} = {text(written_at)}, {text(LOCATION)} = {text(path)}) AS SELECT * FROM parquet.{_quote(path)}"
    )
    return table


def materialize(df: DataFrame, namespace: str, name: str, written_at: dt.datetime | None = None) -> str:
    """Replace the report table ``namespace.name`` with ``df``, once it is written as a whole. Returns its full name.

    Comments of columns that stay are kept.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"tables/{namespace}/{name}")
    df.write.parquet(path)
    known = {}
    if spark.catalog.tableExists(f"{_quote(namespace)}.{_quote(name)}"):
        known = {c.name: c.description for c in spark.catalog.listColumns(f"{_quote(namespace)}.{_quote(name)}")}
    when = (written_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return _publish(spark, namespace, name, path, when, {c: known.get(c) for c in df.columns})


def catalog_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table and column of ``namespace``: ``table_name, column_name, comment``.

    Read from the catalog each time, so tables created since appear without
    being named anywhere.
    """
    rows = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary:
            continue
        for c in spark.catalog.listColumns(f"{_quote(namespace)}.{_quote(t.name)}"):
            rows.append((t.name, c.name, c.description))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def persist_docs(spark: SparkSession, namespace: str, dictionary: DataFrame) -> int:
    """Store dictionary descriptions as column comments of the namespace's tables.

    A dictionary row documents a column when its ``tabela`` and ``campo`` name
    that table and column exactly. Returns the number of comments written.
    When a column is described twice, the greatest description is kept.
    """
    cols = catalog_columns(spark, namespace).select("table_name", "column_name")
    docs = dictionary.filter(F.col("descricao").isNotNull()).groupBy(
        F.col("tabela").alias("table_name"), F.col("campo").alias("column_name")
    ).agg(F.max("descricao").alias("descricao"))
    matched = cols.join(docs, ["table_name", "column_name"]).collect()  # at most one row per catalog column
    found: dict[str, dict[str, str]] = {}
    for r in matched:
        found.setdefault(r["table_name"], {})[r["column_name"]] = r["descricao"]
    for name, comments in found.items():
        table = f"{_quote(namespace)}.{_quote(name)}"
        kept, now = _properties(spark, table), {c.name: c.description for c in spark.catalog.listColumns(table)}
        _publish(spark, namespace, name, kept[LOCATION], kept[LAST_WRITE], now | comments)
    return len(matched)


def _last_write(spark: SparkSession, table: str):
    value = _properties(spark, table).get(LAST_WRITE)
    return dt.datetime.fromisoformat(value) if value else None


def table_stats(spark: SparkSession, namespace: str) -> DataFrame:
    """Row count and last write time per table of ``namespace``.

    Counts come from one aggregate per table (a metadata-only count for
    Parquet); the write time is the one ``materialize`` recorded.
    """
    out = None
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary:
            continue
        name = f"{_quote(namespace)}.{_quote(t.name)}"
        when = _last_write(spark, name)
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.name).alias("table_name"), "row_count",
            (F.to_timestamp(F.lit(str(when))) if when else F.lit(None).cast("timestamp")).alias("last_write"),
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "table_name string, row_count bigint, last_write timestamp")
    return out


def structure_snapshot(spark: SparkSession, namespace: str, taken_at: dt.datetime | None = None) -> DataFrame:
    """Today's structure snapshot of every table: columns, signature, rows and last write.

    Tables without statistics stay, with NULL rows and write time.
    """
    from sellerlake.plans.monitor import signature

    when = (taken_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    sig = signature(catalog_columns(spark, namespace))
    stats = table_stats(spark, namespace).select(
        F.col("table_name").alias("tabela"), F.col("row_count").alias("linhas"), F.col("last_write").alias("ultima_escrita")
    )
    return sig.join(stats, "tabela", "left").select(
        F.to_timestamp(F.lit(str(when))).alias("aferido_em"), "tabela", "colunas", "assinatura", "linhas", "ultima_escrita"
    )
