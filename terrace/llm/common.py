"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import checkpoint_root

# A lookup table is broadcast up to this many rows. The rows are a few numbers or short strings wide,
# so the broadcast stays within some tens of megabytes; a larger table is joined by a shuffle.
BROADCAST_ROWS = 200_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder, so that later steps neither
    compute it again nor depend on the executors that did."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def lookup(saved_table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved table, marked for broadcasting if it has at most ``max_rows`` rows."""
    return F.broadcast(saved_table) if saved_table.count() <= max_rows else saved_table


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given column names, each lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free
