"""Table-health monitoring from structure snapshots.

Each day the monitor appends one snapshot row per report table: when it was
taken, the column count, the signature (column names sorted and comma-joined),
the row count and the last write time. From that history it detects schema
regressions (a signature change that lost columns), tables that were not
rewritten or came out empty, and columns without documentation; the first
failing class becomes the day's verdict.

The history is small (a row per table per day), but nothing here assumes it:
every step is a window or aggregation partitioned by table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import BUSINESS_ZONE, instant, local_date

HISTORY_COLUMNS = ["aferido_em", "tabela", "colunas", "assinatura", "linhas", "ultima_escrita"]


def _order_newest_first():
    """Newest snapshot first; equal times broken by signature, then more rows first."""
    return [F.col("aferido_em").desc(), F.col("assinatura").asc(), F.col("linhas").desc_nulls_last()]


def _ranked(history: DataFrame) -> DataFrame:
    """Distinct snapshots numbered per table from the newest."""
    w = Window.partitionBy("tabela").orderBy(*_order_newest_first())
    return history.select(*HISTORY_COLUMNS).distinct().withColumn("__n", F.row_number().over(w))


def rows_at_newest(history: DataFrame) -> DataFrame:
    """Every row at each table's greatest snapshot time (ties and repeats kept)."""
    w = Window.partitionBy("tabela")
    return history.withColumn("__max", F.max("aferido_em").over(w)).filter(F.col("aferido_em") == F.col("__max")).drop("__max")


def signature(columns: DataFrame, table: str = "table_name", column: str = "column_name") -> DataFrame:
    """Per table: column count and the column names sorted and comma-joined."""
    return columns.groupBy(F.col(table).alias("tabela")).agg(
        F.count_distinct(column).cast("bigint").alias("colunas"),
        F.array_join(F.array_sort(F.collect_set(column)), ",").alias("assinatura"),
    )


def newest_columns(history: DataFrame) -> DataFrame:
    """``table_name, column_name`` of each table's newest signature (distinct)."""
    newest = rows_at_newest(history)
    return newest.select(
        F.col("tabela").alias("table_name"), F.explode(F.split(F.col("assinatura"), ",")).alias("column_name")
    ).filter(F.col("column_name") != "").distinct()


def schema_signature(history: DataFrame) -> DataFrame:
    """Per table at its newest snapshot: column count and names in name order."""
    return signature(newest_columns(history))


def previous_snapshot(history: DataFrame) -> DataFrame:
    """The second newest distinct snapshot per table; tables with one snapshot give none."""
    return _ranked(history).filter(F.col("__n") == 2).select(*HISTORY_COLUMNS)


def structure_changes(history: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Snapshots whose signature differs from the table's previous one, with the business day."""
    w = Window.partitionBy("tabela").orderBy(
        F.col("aferido_em").asc(), F.col("assinatura").desc(), F.col("linhas").asc_nulls_first()
    )
    rows = history.select(*HISTORY_COLUMNS).distinct().withColumn("previous_signature", F.lag("assinatura").over(w))
    return rows.filter(F.col("previous_signature").isNotNull() & (F.col("assinatura") != F.col("previous_signature"))).select(
        "tabela", "aferido_em", local_date(F.col("aferido_em"), zone).alias("day"), "previous_signature", "assinatura"
    )


def latest_table_status(history: DataFrame, as_of=None, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Rows at each table's newest snapshot with row count and business days since the last write."""
    newest = rows_at_newest(history)
    days = F.datediff(local_date(instant(as_of), zone), local_date(F.col("ultima_escrita"), zone))
    return newest.select("tabela", "aferido_em", "linhas", days.cast("int").alias("days_since_write"))


def schema_regressions(history: DataFrame) -> DataFrame:
    """Tables whose newest signature changed from the previous snapshot and lost columns."""
    ranked = _ranked(history)
    newest = ranked.filter(F.col("__n") == 1).select("tabela", F.col("assinatura").alias("now_sig"), F.col("colunas").alias("current_columns"))
    before = ranked.filter(F.col("__n") == 2).select("tabela", F.col("assinatura").alias("old_sig"), F.col("colunas").alias("previous_columns"))
    both = newest.join(before, "tabela")
    return both.filter((F.col("now_sig") != F.col("old_sig")) & (F.col("current_columns") < F.col("previous_columns"))).select(
        "tabela", "previous_columns", "current_columns"
    )


def stale_or_empty_tables(history: DataFrame, as_of=None, max_hours: int = 30) -> DataFrame:
    """Tables not rewritten for more than ``max_hours`` whole hours, and tables with no rows.

    Measured at each table's newest snapshot. It measures write time, not data
    age: a table rebuilt every day over unchanged data is healthy.
    """
    newest = rows_at_newest(history)
    hours = F.timestamp_diff("HOUR", F.col("ultima_escrita"), instant(as_of))
    rows = newest.select("tabela", "linhas", hours.alias("hours"))
    empty = rows.filter(F.col("linhas") == 0).select("tabela", F.lit("empty").alias("problem"), "hours")
    stale = rows.filter(F.col("hours") > max_hours).select("tabela", F.lit("stale").alias("problem"), "hours")
    both = empty.unionByName(stale)
    return both.groupBy("tabela", "problem").agg(F.max("hours").cast("bigint").alias("hours"))


def undocumented_columns(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Columns with no dictionary entry for that same table and field (exact text)."""
    docs = dictionary.select(F.col("tabela").alias("table_name"), F.col("campo").alias("column_name")).distinct()
    return columns.select("table_name", "column_name").join(docs, ["table_name", "column_name"], "left_anti")


def health_verdict(regressions: DataFrame, stale_or_empty: DataFrame, undocumented: DataFrame) -> DataFrame:
    """One row for the first failing class (regression, stale, empty, undocumented), none when healthy.

    ``tables`` lists the distinct table names sorted and joined by ``', '``;
    for undocumented columns it is their count.
    """
    classes = (
        regressions.select(F.lit(1).alias("__p"), F.lit("regression").alias("class"), F.col("tabela").alias("name"))
        .unionByName(stale_or_empty.filter(F.col("problem") == "stale").select(F.lit(2).alias("__p"), F.lit("stale").alias("class"), F.col("tabela").alias("name")))
        .unionByName(stale_or_empty.filter(F.col("problem") == "empty").select(F.lit(3).alias("__p"), F.lit("empty").alias("class"), F.col("tabela").alias("name")))
        .unionByName(undocumented.select(F.lit(4).alias("__p"), F.lit("undocumented").alias("class"), F.concat_ws(".", "table_name", "column_name").alias("name")))
    )
    per_class = classes.groupBy("__p", "class").agg(
        F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("__names"),
        F.count_distinct("name").alias("__count"),
    )
    first = per_class.orderBy("__p").limit(1)
    return first.select(
        "class", F.when(F.col("class") == "undocumented", F.col("__count").cast("string")).otherwise(F.col("__names")).alias("tables")
    )


def judge(history: DataFrame, dictionary: DataFrame, as_of=None) -> DataFrame:
    """The health verdict of a snapshot history at ``as_of``."""
    return health_verdict(
        schema_regressions(history), stale_or_empty_tables(history, as_of=as_of), undocumented_columns(newest_columns(history), dictionary)
    )


class UnhealthyTables(RuntimeError):
    """Raised when the monitor's verdict names a failing class."""


def require_healthy(verdict: DataFrame) -> None:
    """Raises if the verdict has a row; call it once the snapshot and the verdict are stored."""
    failing = verdict.first()
    if failing is not None:
        raise UnhealthyTables(f"{failing['class']}: {failing['tables']}")
