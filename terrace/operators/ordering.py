"""Numbering the rows of a table in a total order, without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.session import checkpoint_root

# `monotonically_increasing_id` holds the partition above this many bits and the row's number below them.
ROW_BITS = 33


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with the column ``name``: their place in the given order, from 0.

    The rows are dealt to partitions by range and sorted there. A row's place is then its number within its
    partition plus the rows of the partitions before, of which there is one sum per partition.
    """
    part, before, row = "_numbered_part", "_numbered_before", "_numbered_row"
    checkpoint_root(rows.sparkSession)
    numbers = (rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
               .withColumn(row, F.monotonically_increasing_id())
               .withColumn(part, F.shiftright(row, ROW_BITS)))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbers.groupBy(part).agg(F.count(F.lit(1)).alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    place = F.col(before) + F.col(row).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return numbers.join(F.broadcast(starts), part).select(*[F.col(f"`{c}`") for c in rows.columns], place.alias(name))
