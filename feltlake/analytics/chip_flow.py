"""Weighted PageRank over cash-game money flows from losers to winners.

The graph has one node per currency and nickname, plus two kinds of auxiliary node. These do not
affect the scores, but reduce each iteration to one join and sum over a linear number of edges.

- A *house* node per currency holds the score to redistribute uniformly across its players: the
  teleport mass and the score of dangling nodes (players who never lost). This avoids computing
  and broadcasting a global total.
- A *pot* node connects the losers and winners of a hand with many winners, which avoids an edge
  from every loser to every winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.analytics.money import compute_cash_net_winnings
from feltlake.plans.graphs import iterate
from feltlake.plans.parallel import union_by_name
from feltlake.plans.scratch import checkpoint, spill
from feltlake.plans.skew import lookup_join
from feltlake.sources.warehouse import Warehouse

DAMPING = 0.85

# A pot with more winners than this becomes a node.
_MAX_DIRECT_WINNERS = 10

_PLAYER_NODE_EXPR = "struct(currency_key, name_key, bigint(NULL) AS pot)"
_POT_NODE_EXPR = "struct(currency_key, string(NULL) AS name_key, hand_id AS pot)"


def chip_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank nicknames per currency by weighted PageRank over money flows from losers to winners.

    In each hand, losses are allocated to the winners in proportion to their gains. Winning from
    other winners scores highest. Scores sum to 1 within each currency.
    """
    net_results = compute_cash_net_winnings(
        Warehouse(spark, data_dir), "currency_key IS NOT NULL", "currency_key"
    )
    flows = checkpoint(
        _aggregate_money_flows(
            checkpoint(net_results.filter("net != 0").drop("wagered", "won"))
        )
    )
    nodes = spill(_build_nodes(flows))
    edges = spill(_build_edges(flows, nodes))
    pot_edges = edges.filter("from_pot")
    has_pots = not pot_edges.isEmpty()

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = lookup_join(
            edges.filter("NOT from_pot"), scores, ["id"], "inner"
        ).selectExpr("target_id AS id", "score * weight AS score")
        if has_pots:
            contributions = _propagate_pot_scores(contributions, pot_edges)
        teleport_mass = F.when(F.col("id") < 0, 1 - DAMPING).otherwise(0)
        return contributions.groupBy("id").agg(
            (F.sum("score") + teleport_mass).alias("score")
        )

    # All score starts on the house nodes; one extra iteration distributes it uniformly.
    initial_scores = edges.filter("id < 0").selectExpr("id", "1D AS score").distinct()
    scores = iterate(initial_scores, update_scores, iterations + 1)
    return (
        _select_player_nodes(nodes)
        .join(scores, "id")
        .select("currency_key", "name_key", "score")
    )


def _aggregate_money_flows(net_results: DataFrame) -> DataFrame:
    """Return the total ``flow`` from each ``node`` to each ``target``."""
    winners = net_results.filter("net > 0")
    is_winner = F.col("net") > 0
    pots = (
        net_results.groupBy("hand_id", "currency_key")
        .agg(
            F.sum(F.when(is_winner, F.col("net"))).alias("gains"),
            (F.count_if(is_winner) > _MAX_DIRECT_WINNERS).alias("crowded"),
            (F.bool_or(is_winner) & F.bool_or(~is_winner)).alias("changed_hands"),
        )
        .filter("changed_hands")
    )
    shares = lookup_join(
        winners, pots.drop("currency_key"), ["hand_id"], "inner"
    ).selectExpr(
        "*", f"{_PLAYER_NODE_EXPR} AS target", "double(net) / double(gains) AS share"
    )
    payees = union_by_name(
        [
            shares.filter("NOT crowded").select("hand_id", "target", "share"),
            pots.filter("crowded").selectExpr(
                "hand_id", f"{_POT_NODE_EXPR} AS target", "1D AS share"
            ),
        ]
    )
    losses = net_results.filter("net < 0").join(payees, "hand_id")
    flows = union_by_name(
        [
            losses.selectExpr(
                f"{_PLAYER_NODE_EXPR} AS node", "target", "-double(net) * share AS flow"
            ),
            shares.filter("crowded").selectExpr(
                f"{_POT_NODE_EXPR} AS node", "target", "share AS flow"
            ),
        ]
    )
    return flows.groupBy("node", "target").agg(F.sum("flow").alias("flow"))


def _build_nodes(flows: DataFrame) -> DataFrame:
    """Return each ``node`` with its total outflow (``sent``) and a non-negative ``id``.

    The IDs are only stable once the result is materialized.
    """
    return (
        flows.selectExpr("stack(2, node, flow, target, NULL) AS (node, sent)")
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _select_player_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("node.pot IS NULL").select("id", "sent", "node.*")


def _build_edges(flows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build weighted edges from ``id`` to ``target_id``. House nodes have negative IDs."""
    players = _select_player_nodes(nodes)
    houses = players.groupBy("currency_key").agg(
        F.expr("-1 - min(id) AS house_id"), F.count("*").alias("n_players")
    )
    targets = nodes.selectExpr(
        "node AS target", "id AS target_id", "sent IS NULL AS unbeaten"
    )
    flow_edges = lookup_join(
        lookup_join(flows, nodes, ["node"]), targets, ["target"]
    ).selectExpr(
        "node.currency_key",
        "id",
        "target_id",
        "unbeaten",
        "node.pot IS NOT NULL AS from_pot",
        f"IF(from_pot, 1, {DAMPING}D) * flow / sent AS weight",
    )
    house_out_edges = lookup_join(players, houses, ["currency_key"]).selectExpr(
        "currency_key",
        "house_id AS id",
        "id AS target_id",
        "sent IS NULL AS unbeaten",
        "false AS from_pot",
        "1 / n_players AS weight",
    )
    edges = union_by_name([flow_edges, house_out_edges])
    # The house redistributes the score that dangling nodes received in the previous iteration.
    house_in_edges = edges.groupBy("currency_key", "id", "from_pot").agg(
        F.expr(f"{DAMPING}D * sum(IF(unbeaten, weight, 0)) AS weight")
    )
    house_ids = houses.selectExpr("currency_key", "house_id AS target_id")
    house_in_edges = lookup_join(
        house_in_edges.filter("weight > 0 OR id < 0"), house_ids, ["currency_key"]
    )
    return union_by_name([edges, house_in_edges]).select(
        "id", "target_id", "weight", "from_pot"
    )


def _propagate_pot_scores(contributions: DataFrame, pot_edges: DataFrame) -> DataFrame:
    """Forward pot node scores to the winners in the same iteration. Other scores pass through."""
    incoming_scores = contributions.groupBy("id").agg(F.sum("score").alias("score"))
    return incoming_scores.join(pot_edges, "id", "left").selectExpr(
        "coalesce(target_id, id) AS id", "score * coalesce(weight, 1) AS score"
    )
