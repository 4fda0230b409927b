"""Successor pairs: each row with the next row of its group, in a given order.

The rows are sorted globally by ``(group, order..., value)``.  Range
partitioning splits a hot group (a very active user, a huge order) over many
partitions along its order columns.  Within a partition, a window over
``(partition, group)`` finds each row's successor.  The last row of a
partition takes the first row of the next non-empty partition when that row is
in the same group.  The sorted table is checkpointed, so every read sees the
same partitions.  The table of first rows has one row per partition, a bound
that does not grow with any group, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def successor_pairs(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    value: str,
    nulls_last: Sequence[str] = (),
) -> DataFrame:
    """``(src, dst)``: ``value`` of each row and of the next row of its group.

    Rows are ordered by ``order`` then ``value`` (ascending, nulls first
    except for the columns in ``nulls_last``).  The last row of each group
    has no successor and gives no pair.  Rows with a null ``group`` should be
    removed by the caller.
    """
    cols = [F.col(group).alias("_g")]
    keys = ["_g"]
    for i, c in enumerate(order):
        if c in nulls_last:
            cols.append(F.col(c).isNull().alias(f"_n{i}"))
            keys.append(f"_n{i}")
        cols.append(F.col(c).alias(f"_o{i}"))
        keys.append(f"_o{i}")
    cols.append(F.col(value).alias("_v"))
    keys.append("_v")

    ordered = (
        df.select(*cols)
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    firsts = ordered.groupBy("_pid").agg(F.min(F.struct(*[F.col(k) for k in keys])).alias("_first"))
    following = firsts.select(
        "_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_next")
    ).select("_pid", F.col("_next._g").alias("_next_g"), F.col("_next._v").alias("_next_v"))

    segment = Window.partitionBy("_pid", "_g").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    is_last = F.lead(F.lit(1)).over(segment).isNull()
    carried = F.when(F.col("_next_g") == F.col("_g"), F.col("_next_v"))
    return (
        ordered.join(F.broadcast(following), "_pid", "left")
        .select(
            F.col("_v").alias("src"),
            F.when(is_last, carried).otherwise(F.lead("_v").over(segment)).alias("dst"),
        )
        .where(F.col("dst").isNotNull())
    )
