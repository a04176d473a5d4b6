"""Co-occurrence counts for reports with one row per pair of group members.

The groups are hands and tables, which have about ten players and often repeat the same ones.
Identical member lists are therefore counted first and exploded into pairs only once. Groups too
large for one task, which occur only in corrupt data, are split into tiles and paired in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.plans.skew import find_large_groups, lookup_join

MAX_TILE_MEMBERS = "spark.feltlake.maxTileMembers"
_DEFAULT_MAX_TILE_MEMBERS = "1000"


def max_tile_members(spark: SparkSession) -> int:
    """Return the maximum number of group members to compare pairwise in one task."""
    return int(spark.conf.get(MAX_TILE_MEMBERS, _DEFAULT_MAX_TILE_MEMBERS))


def count_cooccurrences(
    members: DataFrame, group_col: str, probe: DataFrame | None = None
) -> DataFrame:
    """Return partial co-occurrence counts (``a``, ``b``, ``n_groups``) for the caller to sum per pair.

    ``members`` has one row per group member. ``a`` and ``b`` are structs of all columns except
    ``group_col``, with ``a < b``. If given, ``probe`` replaces ``members`` in the group size check.
    """
    tile_size = max_tile_members(members.sparkSession)
    member = F.struct(*(name for name in members.columns if name != group_col))
    sorted_members = F.sort_array(F.collect_list(member)).alias("line_up")
    large_groups = find_large_groups(
        members if probe is None else probe, [group_col], tile_size
    )
    if large_groups is None:
        return _pairs_within_tiles(members.groupBy(group_col).agg(sorted_members))

    n_tiles = F.coalesce(F.ceil(F.col("group_rows") / tile_size), F.lit(1))
    tiles = (
        lookup_join(members, large_groups, [group_col])
        .groupBy(
            group_col,
            n_tiles.alias("n_tiles"),
            F.pmod(F.xxhash64(member), n_tiles).alias("tile"),
        )
        .agg(sorted_members)
    )
    return _pairs_within_tiles(tiles).unionByName(
        _pairs_across_tiles(tiles.filter("n_tiles > 1"), group_col)
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys in ``left`` into task-sized tiles.

    Adaptive query execution splits joins by input bytes, which are a poor predictor of output size.
    """
    spark = left.sparkSession
    tile_size = max_tile_members(spark)
    large_groups = find_large_groups(left, keys, tile_size)
    if large_groups is None:
        return left.join(right, list(keys))

    n_tiles = F.coalesce(F.ceil(F.col("group_rows") / tile_size), F.lit(1))
    salt = F.pmod(F.xxhash64(*left.columns), n_tiles)
    salted = lookup_join(left, large_groups, keys).withColumn("_tile", salt)
    replicated = lookup_join(right, large_groups, keys).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_tile"]
    salted, replicated = (
        df.drop("group_rows").repartition(n_partitions, *join_keys)
        for df in (salted, replicated)
    )
    return salted.join(replicated, join_keys).drop("_tile")


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    return (
        tiles.filter("size(line_up) > 1")
        .groupBy("line_up")
        .agg(F.count("*").alias("n_groups"))
        .selectExpr("*", "posexplode(line_up) AS (place, a)")
        .selectExpr(
            "a", "explode(slice(line_up, place + 2, size(line_up))) AS b", "n_groups"
        )
    )


def _pairs_across_tiles(tiles: DataFrame, group_col: str) -> DataFrame:
    tile_pairs = tiles.selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS other")
    lower_tiles = tile_pairs.filter("tile < other")
    upper_tiles = tile_pairs.filter("tile > other").selectExpr(
        group_col, "other AS tile", "tile AS other", "line_up AS others"
    )
    # Set the partition count explicitly: the rows are small, but each explodes into many pairs.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lower_tiles.join(upper_tiles, [group_col, "tile", "other"])
        .groupBy("line_up", "others")
        .agg(F.count("*").alias("n_groups"))
        .repartition(n_partitions)
        .selectExpr("explode(line_up) AS one", "others", "n_groups")
        .selectExpr("one", "explode(others) AS another", "n_groups")
        .selectExpr(
            "least(one, another) AS a", "greatest(one, another) AS b", "n_groups"
        )
    )
