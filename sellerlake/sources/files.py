"""Landing files, bronze logs, hand-kept sheets and the legacy database sink.

The daily extraction saves each run's records as JSON under the run date
(``write_landing``). The loader reads those files (``read_landing``), wraps
each record as a bronze envelope with its key, full JSON, run date and one
load time (``to_bronze``), rejects records without a complete key, and
appends to the bronze log partitioned by run date (``write_bronze``).

Landing files are JSON: either one array of records or one object per file
(as the API client saves them), or JSON Lines under ``<date column>=<date>``
folders (as ``write_landing`` writes them, which splits across tasks).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sellerlake.functions.json import is_falsy, variant_kind

#: The folders, one per run date, that ``write_landing`` saves records in.
DATED_FOLDERS = "extraction_date=*"
BRONZE_COLUMNS = ["raw_data", "extraction_date", "loaded_at"]


def _empty_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "record variant, extraction_date date")


def read_landing(spark: SparkSession, folder: str, include_archived: bool = False) -> DataFrame:
    """One row per record of the landing files in ``folder``: ``record`` (variant) and ``extraction_date``.

    A ``*.json`` file directly in ``folder`` holds a JSON array of records or
    a lone object (one record); its name's stem is the date, NULL when it is
    not one. The dated folders that ``write_landing`` saves hold one record a
    line. Files under ``loaded/`` (already loaded) are read only on request. A
    missing folder reads as no records.
    """
    root = folder.rstrip("/")
    layouts = [(f"{root}/*.json", True)]
    if include_archived:
        layouts.append((f"{root}/loaded/*.json", True))
    layouts.append((f"{root}/{DATED_FOLDERS}", False))
    found = _empty_records(spark)
    for path, whole in layouts:
        try:
            text = spark.read.text(path, wholetext=whole)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            continue
        found = found.unionByName(records_of_files(text) if whole else records_of_lines(text))
    return found


def records_of_files(files: DataFrame) -> DataFrame:
    """The records of whole files read as text, dated by the file name's stem."""
    doc = F.parse_json(F.col("value"))
    as_list = F.when(variant_kind(doc).startswith("ARRAY"), F.try_variant_get(doc, "$", "array<variant>")).otherwise(F.array(doc))
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1)
    return files.select(
        F.explode(as_list).alias("record"),
        F.try_to_date(stem, "yyyy-MM-dd").alias("extraction_date"),
    )


def records_of_lines(lines: DataFrame) -> DataFrame:
    """The records of JSON Lines read as text, dated by the ``<column>=<date>`` folder they lie in."""
    day = F.regexp_extract(F.col("_metadata.file_path"), r"=([^/=]*)/[^/]*$", 1)
    return lines.filter(F.trim("value") != "").select(
        F.parse_json("value").alias("record"), F.try_to_date(day, "yyyy-MM-dd").alias("extraction_date")
    )


def key_text(record: Column, field: str) -> Column:
    """A key field of a record as text (numbers as their digits); NULL when missing or JSON null."""
    return F.try_variant_get(record, f"$.{field}", "string")


@dataclass
class BronzeBatch:
    """Accepted bronze rows and the rejected records (with the reason) of one load."""

    accepted: DataFrame
    rejected: DataFrame


def to_bronze(
    records: DataFrame,
    key_fields: Sequence[str],
    loaded_at: dt.datetime | Column,
    key_name: str,
    zero_is_missing: bool = True,
    counts: str | None = None,
) -> BronzeBatch:
    """Wrap records as bronze envelopes, rejecting incomplete keys.

    The key is the key fields' text joined by ``|``. A key part that is
    missing, JSON null or empty text is incomplete; so is a numeric 0 when
    ``zero_is_missing`` (order and keyword loads; the ads load keeps 0).
    ``raw_data`` is the record re-encoded as JSON. One ``loaded_at`` stamps
    the whole load. With ``counts``, Spark counts ``records`` and ``rejected``
    while the accepted rows are written, as observed metrics of that name.
    """
    parts = [key_text(F.col("record"), f) for f in key_fields]
    bad = F.lit(False)
    for f, p in zip(key_fields, parts):
        if zero_is_missing:
            bad = bad | is_falsy(F.try_variant_get(F.col("record"), f"$.{f}", "variant"))
        else:
            bad = bad | p.isNull() | (p == "")
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    tagged = records.select("*", bad.alias("__bad"), F.concat_ws("|", *parts).alias("__key"))
    if counts:
        tagged = tagged.observe(counts, F.count("*").alias("records"), F.count_if("__bad").alias("rejected"))
    accepted = tagged.filter(~F.col("__bad")).select(
        F.col("__key").alias(key_name),
        F.to_json(F.col("record")).alias("raw_data"),
        "extraction_date",
        stamp.alias("loaded_at"),
    )
    rejected = tagged.filter(F.col("__bad")).select(
        F.to_json(F.col("record")).alias("raw_data"), "extraction_date", F.lit("incomplete_key").alias("reason")
    )
    return BronzeBatch(accepted, rejected)


@dataclass
class WriteResult:
    loaded: int
    total: int


def write_bronze(df: DataFrame, path: str, truncate: bool = False) -> WriteResult:
    """Append (or with ``truncate`` replace) a bronze log partitioned by ``extraction_date``.

    Empty input writes nothing, even with ``truncate``. Returns the rows
    loaded, counted while writing, and the log's total afterwards.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return WriteResult(0, count_rows(spark, path))
    obs = Observation("bronze_load")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite" if truncate else "append").partitionBy("extraction_date").parquet(path)
    return WriteResult(int(obs.get["rows"]), count_rows(spark, path))


def count_rows(spark: SparkSession, path: str) -> int:
    """The rows of a Parquet folder by its files' footers; 0 if there is none yet."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """A bronze log written by ``write_bronze``."""
    return spark.read.parquet(path)


def write_landing(records: DataFrame, folder: str, date_column: str = "extraction_date") -> None:
    """Save records (``raw_data`` JSON text) as JSON Lines in one folder per run date.

    A rerun for a date replaces only that date's folder: partitions are
    overwritten dynamically, so other dates stay.
    """
    out = records.select(F.col("raw_data").alias("value"), F.col(date_column))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column)
        .text(folder)
    )


def read_landing_lines(spark: SparkSession, folder: str, date_column: str = "extraction_date") -> DataFrame:
    """Records saved by ``write_landing``: ``raw_data`` and the run date of its folder."""
    df = spark.read.option("basePath", folder).text(f"{folder.rstrip('/')}/{date_column}=*")
    return df.select(F.col("value").alias("raw_data"), F.col(date_column).cast("date").alias(date_column))


# What the reader returns for a quoted empty field, so it can be told from an empty (NULL) one.
_QUOTED_EMPTY = "\u0000"


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV with a header under a declared schema.

    Quoted fields may hold commas and doubled quotes; an empty unquoted field
    is NULL while a quoted one keeps its text exactly, spaces included (so
    ``""`` is the empty text). A line that does not fit the schema fails the
    read.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _QUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields
    ])


def write_seed(df: DataFrame, path: str) -> None:
    """Write a hand-kept table as one CSV with a header: ISO dates, NULL empty, text quoted when needed."""
    (
        df.coalesce(1).write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def append_config(rows: DataFrame, path: str, audit_time: dt.datetime | Column, audit_column: str = "alterado_em") -> DataFrame:
    """Append hand-entered rows to a configuration table, never editing old rows.

    Rows without an audit time get ``audit_time``. Returns the table after the
    append, as the next build reads it.
    """
    stamp = audit_time if isinstance(audit_time, Column) else F.lit(audit_time).cast("timestamp")
    new = rows.withColumn(audit_column, F.coalesce(F.col(audit_column), stamp))
    new.write.mode("append").parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table over JDBC (the legacy sink of order and settlement envelopes)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A relational table over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


@dataclass
class LandingLoad:
    """What one landing load did: rows appended, the log's total, and the rejected records."""

    loaded: int
    total: int
    rejected: DataFrame


def load_landing(
    spark: SparkSession,
    landing_folder: str,
    bronze_path: str,
    key_fields: Sequence[str],
    key_name: str,
    loaded_at: dt.datetime,
    zero_is_missing: bool = True,
) -> LandingLoad:
    """Read a landing folder, reject incomplete keys and append the rest to a bronze log.

    Empty input writes nothing. The rejected records are returned lazily for
    the caller to report or keep.
    """
    batch = to_bronze(read_landing(spark, landing_folder), key_fields, loaded_at, key_name, zero_is_missing)
    result = write_bronze(batch.accepted, bronze_path)
    return LandingLoad(result.loaded, result.total, batch.rejected)
