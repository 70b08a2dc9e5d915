"""Incremental ingestion with Structured Streaming.

``ingest_new_files`` loads each landing file into bronze exactly once: the
file source remembers which files it has read in the checkpoint and the
Parquet sink commits each micro-batch atomically, so a restart after a stop,
or a run with no new files, adds nothing. Every micro-batch is one load and
gets one ``loaded_at`` (the batch's timestamp).

``latest_versions_stream`` keeps the newest version of each key while a
bronze log is read as a stream, in Spark's own state store. No watermark is
used: a late or backfilled version is never dropped, it simply loses to a
newer one. ``apply_late_updates`` does the same for one batch at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlake.operators.dedup import latest_per_key
from sellerlake.sources.files import DATED_FOLDERS, count_rows, records_of_files, records_of_lines, to_bronze


@dataclass
class FileLoad:
    """One load: records accepted and rejected, and the rows of the log after it."""

    accepted: int
    rejected: int
    total: int


def ingest_new_files(
    spark: SparkSession,
    landing_folder: str,
    bronze_path: str,
    checkpoint: str,
    key_fields: Sequence[str],
    key_name: str,
    zero_is_missing: bool = True,
    max_files_per_trigger: int | None = None,
    dated_lines: bool = False,
) -> list[FileLoad]:
    """Append the records of landing files not loaded before to a bronze log, then stop.

    Files are ``*.json`` in the landing folder or, with ``dated_lines``, the
    JSON Lines in dated folders that ``write_landing`` saves.

    Runs with ``availableNow``: everything that has arrived is processed in
    one or more micro-batches and the query ends. Records with an incomplete
    key are left out of bronze. Returns what each micro-batch loaded, counted
    while it ran, oldest first; Spark remembers the last hundred
    (``spark.sql.streaming.numRecentProgressUpdates``).
    """
    reader = spark.readStream.format("text")
    if not dated_lines:
        reader = reader.option("wholetext", True).option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if dated_lines:
        records = records_of_lines(reader.load(f"{landing_folder.rstrip('/')}/{DATED_FOLDERS}"))
    else:
        records = records_of_files(reader.load(landing_folder))
    batch = to_bronze(records, key_fields, F.current_timestamp(), key_name, zero_is_missing, counts="landing")
    query = (
        batch.accepted.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("extraction_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    query.awaitTermination()
    counted = [p.observedMetrics["landing"] for p in query.recentProgress if p.numInputRows]
    loads, total = [], count_rows(spark, bronze_path)
    for row in reversed(counted):
        accepted = row["records"] - row["rejected"]
        loads.append(FileLoad(accepted, row["rejected"], total))
        total -= accepted
    return loads[::-1]


def merge_latest(state: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version per key over the previous state and a new batch.

    Keys absent from the batch keep their version; the same batch applied
    twice gives the same result.
    """
    rows = batch if state is None else state.unionByName(batch)
    return latest_per_key(rows, list(keys))


def apply_late_updates(state: DataFrame | None, batch: DataFrame, keys: Sequence[str], new_state_path: str) -> DataFrame:
    """Merge a batch of versions into the current state and store the result as a new state in a folder of its own.

    The old state stays as it is, so a run that breaks off is simply repeated from it.
    """
    merged = merge_latest(state, batch, keys)
    merged.write.parquet(new_state_path)
    return batch.sparkSession.read.schema(merged.schema).parquet(new_state_path)


def latest_versions_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    updates_path: str,
    checkpoint: str,
    keys: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet bronze log as a stream and keep the newest version of each key; returns them all.

    The newest versions are the state of a streaming aggregation, kept in the checkpoint. Each micro-batch appends the
    keys it was given, with their newest version, to ``updates_path``. A restart goes on where the last run stopped; a
    micro-batch that is repeated only repeats rows, of which the newest counts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    version = ["loaded_at", "extraction_date", "raw_data"]  # compared in this order, NULL lowest
    newest = reader.parquet(source_path).groupBy(*keys).agg(F.max(F.struct(*version)).alias("newest"))

    def append(updates: DataFrame, batch_id: int) -> None:
        updates.select(*keys, "newest.*").write.mode("append").parquet(updates_path)

    query = (
        newest.writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    columns = StructType([f for f in schema if f.name in (*keys, *version)])
    try:
        updates = spark.read.schema(columns).parquet(updates_path)
    except AnalysisException:  # nothing has ever arrived
        return spark.createDataFrame([], columns)
    return latest_per_key(updates, list(keys))
