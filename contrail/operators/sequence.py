"""Dense, gap-free numbering of rows in a global order, without one-task windows.

``row_number().over(Window.orderBy(...))`` moves every row into a single
partition.  Here rows are range-partitioned on the order key and sorted within
each partition; ``monotonically_increasing_id`` then carries (partition index,
position in partition).  The per-partition row counts - one row per partition,
so their size is bounded by the partition count - give each partition its
starting offset, which is broadcast back.

The numbered rows are materialised once with a reliable ``checkpoint`` (in
the session's shared checkpoint folder) before counts and offsets are taken,
so both read the same numbering even when the input itself is not
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_POSITION_BITS = 33


def assign_sequence(df: DataFrame, order: list[Column], name: str = "id",
                    start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (ascending keys).

    ``order`` should be a total order; among exact ties the numbering is
    arbitrary.  ``start`` may be a literal or a one-value column expression.
    """
    spark = df.sparkSession
    start_col = start if isinstance(start, Column) else F.lit(start)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = "__contrail_mid"
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(mid, F.monotonically_increasing_id())).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col(mid), _POSITION_BITS)
    pos = F.col(mid).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__base"))
    out = (ranged.join(F.broadcast(offsets), part == F.col("__part"))
           .withColumn(name, (F.col("__base") + pos + start_col).cast("long"))
           .drop(mid, "__part", "__base"))
    return out
