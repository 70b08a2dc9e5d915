"""The hand-kept expense sheet: validation and CSV export.

The sheet is edited by hand, so it is checked before it is published: a
month must be dated on its first day and a channel must be one of the three
known ones. Any rejected row blocks the export, and a blocked export writes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.plans.checks import CHANNELS
from sellerlake.sources.files import read_seed, write_seed

SHEET_COLUMNS = ["competencia", "canal", "categoria", "descricao", "valor", "observacao"]


class RejectedRows(ValueError):
    """Raised when a validation step finds rows that block a write."""


def non_blank_rows(sheet: DataFrame) -> DataFrame:
    """Rows with at least one non-NULL column (fully blank sheet lines dropped)."""
    return sheet.dropna(how="all", subset=SHEET_COLUMNS)


def expense_validation(sheet: DataFrame) -> DataFrame:
    """One row per non-blank row and failed rule, with the reason.

    ``month_not_first_day``: the month is not dated on its first day;
    ``bad_channel``: the channel is not exactly one of the known channels.
    NULLs are not judged here (the report table's not-null checks are).
    """
    rows = non_blank_rows(sheet).select(*[F.col(c) for c in SHEET_COLUMNS[:5]])
    reasons = F.array_compact(F.array(
        F.when(F.col("competencia").isNotNull() & (F.dayofmonth("competencia") != 1), F.lit("month_not_first_day")),
        F.when(F.col("canal").isNotNull() & ~F.col("canal").isin(CHANNELS), F.lit("bad_channel")),
    ))
    return rows.select("*", F.explode(reasons).alias("reason"))


def export_expenses(sheet: DataFrame, path: str) -> DataFrame:
    """Validate, then write the non-blank rows as one CSV with a header under ``path``.

    Raises ``RejectedRows`` (writing nothing) if validation finds any row.
    Months are written as ISO dates and NULL as an empty field. Returns the
    rows read back from the written file.
    """
    rejected = expense_validation(sheet).limit(1).count()
    if rejected:
        raise RejectedRows("expense sheet has rows that fail validation; nothing was exported")
    rows = non_blank_rows(sheet).select(*SHEET_COLUMNS)
    write_seed(rows, path)
    return read_expense_csv(sheet.sparkSession, path)


def read_expense_csv(spark, path: str) -> DataFrame:
    """Read an exported or hand-written expense CSV under the sheet's declared schema."""
    return read_seed(spark, path, EXPENSE_SCHEMA)


EXPENSE_SCHEMA = (
    "competencia DATE, canal STRING, categoria STRING, descricao STRING, valor DECIMAL(18,2), observacao STRING"
)
