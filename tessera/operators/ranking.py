"""Global row numbers without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here the
rows are range-partitioned and sorted on the full ordering (Spark samples the
key range, so hot values are split across tasks), each row gets its position
inside its sorted partition, the sorted result is checkpointed so positions are
stable, and a per-partition offset (one row per partition, a size known in
advance) is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..n (bigint) following ``order`` across the whole DataFrame.

    ``order`` should be a total order (add tie-breakers); rows equal on every
    ordering column may swap numbers.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    # Materialize once: later reads see exactly the same partitions and positions.
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    pos = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this tiny window and broadcast are bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = sorted_df.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return numbered.withColumn(name, (F.col("_offset") + pos + 1).cast("bigint")).drop(
        "_rid", "_part", "_offset"
    )
