"""Helpers shared by the corpus operators: text splitting, stored steps, size-checked broadcasts, running totals."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellerlake.session import run_folder

#: The space characters that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
#: A side of a join is broadcast only when its hash table takes at most this.
BROADCAST_BYTES = 256 << 20
#: Slices that a group is cut into for running totals; each slice is one sort of its own.
SLICES = 1024
#: Columns of ``with_file_rows``, in the order that rows were written. The last two tell rows apart.
FILE_PLACE = ("(part)", "(file)", "(row)")
FILE_ROW = FILE_PLACE[1:]


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character unchanged."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, separators: str) -> Column:
    """The pieces of ``text`` between runs of ``separators`` (a regular expression); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder and read back.

    It cuts the lineage: an executor lost later costs a read, not the work before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Marks a stored table for broadcast if its row count times ``row_bytes`` (in a hash table) is within the bound.

    Otherwise it is returned as it is, and the join shuffles both sides.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def with_file_rows(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet files, with the place of each row in them: ``FILE_PLACE``.

    No two rows have the same place, and by these columns rows sort as they were written.
    """
    file = F.col("_metadata.file_name")
    part = F.coalesce(F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
    place = (part, file, F.col("_metadata.row_index"))
    return docs.select("*", *(column.alias(name) for column, name in zip(place, FILE_PLACE)))


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` stored in ``order``, with the number of each row in it from 0 as ``name``.

    Rows are sorted in ranges, each in a task of its own. Equal rows get different numbers. What is broadcast has a
    row for each file written.
    """
    part, file, row = FILE_PLACE
    rows = with_file_rows(stored(df.orderBy(*order), "sorted"))
    before = Window.orderBy(part, file).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(part, file).agg(F.count("*").alias("(n)"))
    starts = files.select(file, F.coalesce(F.sum("(n)").over(before), F.lit(0)).alias("(start)"))
    return rows.join(F.broadcast(starts), file).select(*df.columns, (F.col("(start)") + F.col(row)).alias(name))


def running_total(
    df: DataFrame, group: list[str], amount: Column, order: list[Column], name: str, slices: Column | None = None
) -> DataFrame:
    """Adds ``name``, the sum of ``amount`` over the rows before this one in its group.

    The order is that of ``slices``, by default hash slices of the first column of ``order``, and that of ``order``
    within them. A group is never sorted in one task: each slice sums its own rows, and starts from the total of
    the slices before it.
    """
    slices = F.pmod(F.xxhash64(order[0]), F.lit(SLICES)) if slices is None else slices
    groups, sorts = [f"group{i}" for i in range(len(group))], [f"order{i}" for i in range(len(order))]
    # Group and slice are one column, in which nulls are equal: the rows, dealt out by it once, are summed and joined there.
    place = F.struct(*(F.col(g).alias(name) for g, name in zip(group, groups)), slices.alias("slice"))
    # The columns of ``df`` are packed, so that none can clash with those added.
    cut = df.select(
        F.struct(*df.columns).alias("row"), place.alias("place"), amount.alias("amount"), *(o.alias(name) for o, name in zip(order, sorts))
    )
    totals = cut.groupBy("place").agg(F.sum("amount").alias("sum"))
    earlier = Window.partitionBy(*(f"place.{g}" for g in groups)).orderBy("place.slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("place").alias("of_place"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("place").orderBy(*sorts).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("within", F.coalesce(F.sum("amount").over(within), F.lit(0)))
    return summed.join(starts, F.col("place") == F.col("of_place")).select("row.*", (F.col("start") + F.col("within")).alias(name))
