"""Helpers for small rule and geometry tables.

Rule tables (species groups, code fixes, taxa, strata) have a fixed size that
does not grow with the survey.  Before one is broadcast its rows and bytes
are counted, and a table over the bounds is joined by shuffling instead.
Before one is embedded in an expression or a pivot its row count is
checked, so an oversized input fails loudly instead of exhausting memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark import defaults


class RuleTableTooLarge(ValueError):
    """A rule table exceeds the size the jobs are allowed to broadcast."""


def checked_rows(df: DataFrame, what: str, max_rows: int = defaults.MAX_RULE_ROWS) -> list:
    """Collect a rule table whose row count is at most ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise RuleTableTooLarge(f"{what} has more than {max_rows} rows")
    return rows


def checked_broadcast(df: DataFrame, max_rows: int = defaults.MAX_RULE_ROWS,
                      max_bytes: int = defaults.MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else unchanged.

    The proof is one pass over at most ``max_rows + 1`` rows counting them
    and their size as JSON text (an upper bound of their in-memory size for
    the numbers and strings of rule tables).  A table over either bound gets
    no hint: its join is then planned as a shuffle join, which works at any
    size.
    """
    stats = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes")).first()
    if stats["n"] <= max_rows and (stats["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def unique_labels(names: list[str], taken: Iterable[str] = ()) -> list[str]:
    """Column labels for ``names`` that differ by more than case from each other and from ``taken``."""
    used, labels = {t.lower() for t in taken}, []
    for name in names:
        label, number = name, 1
        while label.lower() in used:
            number += 1
            label = f"{name} ({number})"
        used.add(label.lower())
        labels.append(label)
    return labels


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: list[str]):
    """``left.c <=> right.c`` for every column: nulls match nulls."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
