"""Shards of equal row counts along a Hilbert curve over several columns of metadata.

Every column is cut into cells of about equal frequency; the cells are the coordinates of a row. Rows are
sorted by their place on the curve and cut into runs of equal length. Rows close in all columns end up in
the same files, so a filter on any of the columns skips most of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.tables import stored
from tessera.operators.ranking import global_row_number

BITS = 5


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points, one row per dimension, each below ``2 ** bits``."""
    x = coordinates.astype(np.int64).copy()
    top = 1 << (bits - 1)
    # Undo the rotations of the sub-cubes, from the largest to the smallest.
    level = top
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            flipped = (x[i] & level) != 0
            swap = np.where(flipped, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flipped, low, swap)
            x[i] ^= swap
        level >>= 1
    # Number the cells of each cube so that neighbours differ in one coordinate.
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = top
    while level > 1:
        turn ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def _as_numbers(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a double in the same order; nulls come first.

    Texts count by the six bytes after the start that all of them share.
    """
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, StringType)]
    ends = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max)]).first() if texts else None
    found = []
    for column in columns:
        value = F.col(column)
        if column in texts:
            pair = [(ends[f"{f}_{column}"] or "").encode() for f in ("min", "max")]
            rest = F.substring(value.cast("binary"), len(os.path.commonprefix(pair)) + 1, 6)
            value = F.conv(F.rpad(F.hex(rest), 12, "0"), 16, 10)
        found.append(F.coalesce(value.cast("double"), F.lit(-1.0)))
    return found


def assign_shards(rows: DataFrame, columns: Sequence[str], shards: int, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in the shard.

    Shards differ by one row at most; with fewer rows than shards some stay empty. ``columns`` may hold
    numbers or text, and nulls. Repeated rows count singly and lie next to each other.
    """
    names = [f"_axis{i}" for i in range(len(columns))]
    table = stored(rows.select("*", *[c.alias(n) for c, n in zip(_as_numbers(rows, columns), names)]), "shard-rows")
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = table.agg(F.count(F.lit(1)).alias("total"), *[F.percentile_approx(n, steps).alias(n) for n in names]).first()
    bounds = [np.unique(cuts[n] or []) for n in names]

    @F.pandas_udf("bigint")
    def place(axes: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(bound, axes[name], "right") for bound, name in zip(bounds, names)]
        return pd.Series(hilbert_index(np.array(cells), BITS))

    placed = table.withColumn("_place", place(F.struct(*names))).drop(*names)
    number = F.col("_number") - 1
    total = F.lit(max(cuts["total"], 1))
    numbered = global_row_number(placed, [F.col("_place"), F.col(id_col)], "_number").withColumn(
        "shard", F.floor(number * shards / total).cast("int"))
    start = F.expr(f"(shard * {max(cuts['total'], 1)}L + {shards - 1}) div {shards}")
    return numbered.withColumn("slot", number - start).drop("_place", "_number")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards``, with all their columns, to one folder per shard, in the order of their slots."""
    ordered = assigned.repartitionByRange("shard", "slot")
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
