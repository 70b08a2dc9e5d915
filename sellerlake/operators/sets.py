"""Set differences on composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def missing_from(left: DataFrame, right: DataFrame, keys: Sequence[str], null_equal: bool = False) -> DataFrame:
    """Rows of ``left`` whose key has no row in ``right`` (an anti-join on all ``keys``).

    With ``null_equal`` a NULL key part matches a NULL on the other side.
    """
    r = right.select(*[right[k].alias(f"__r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"]) if null_equal else left[k] == r[f"__r_{k}"]
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")
