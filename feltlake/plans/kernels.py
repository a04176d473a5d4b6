"""Pairwise sums within a group, computed without materializing the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feltlake.plans.pairs import max_tile_members


def reciprocal_sums(
    members: DataFrame, keys: Sequence[str], member_col: str, value_col: str
) -> DataFrame:
    """Compute partial sums of 1 / (own value + other value) over each member's group, self included.

    ``n_members`` must hold the group size. Groups are split into tiles that fit in one task. Each
    member gets one row per tile, with the partial sum in ``reciprocals``. ``is_own_tile`` flags the
    tile that contains the member.
    """
    n_tiles = F.ceil(F.col("n_members") / max_tile_members(members.sparkSession))
    replicated = members.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).withColumn(
        "is_own_tile", F.pmod(F.xxhash64(member_col), n_tiles) == F.col("_tile")
    )
    tile_values = F.collect_list(F.when(F.col("is_own_tile"), F.col(value_col)))
    partial_sum = F.expr(
        f"aggregate(_values, 0D, (total, other) -> total + 1 / ({value_col} + other))"
    )
    return (
        replicated.withColumn(
            "_values", tile_values.over(Window.partitionBy(*keys, "_tile"))
        )
        .withColumn("reciprocals", partial_sum)
        .drop("_tile", "_values")
    )
