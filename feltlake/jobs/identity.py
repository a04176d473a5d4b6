"""Jobs that maintain the global players table and the references to it."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.session_xml import Projection
from feltlake.functions.text import key
from feltlake.functions.times import as_utc
from feltlake.operators import identity
from feltlake.operators.documents import loadable_documents
from feltlake.operators.elements import shred_players
from feltlake.operators.keys import assign_keys, first_unused_ids
from feltlake.operators.novelty import ELEMENT_ORDER
from feltlake.plans.parallel import run_in_parallel
from feltlake.plans.scratch import checkpoint
from feltlake.schemas import GLOBAL_PLAYERS, PLAYERS
from feltlake.sources.lake import read_pending
from feltlake.sources.warehouse import Tables, Warehouse, replace


def merge_global_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert the nicknames from pending documents into the global players table.

    Existing nicknames have ``last_seen`` set to ``now``. New ones get an unused ID and keep the
    first spelling seen. Returns the full merged table, with each row marked ``inserted``,
    ``updated`` or ``unchanged``.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    existing = warehouse.read(GLOBAL_PLAYERS)
    pending = loadable_documents(read_pending(warehouse), Projection(players=True))
    names, next_ids = run_in_parallel(
        spark,
        [
            partial(checkpoint, identity.distinct_player_names(shred_players(pending))),
            partial(
                first_unused_ids,
                [existing, warehouse.read(PLAYERS)],
                GLOBAL_PLAYERS.key,
            ),
        ],
    )
    incoming = assign_keys(names, ELEMENT_ORDER, "new_id", next_ids["global_player_id"])
    upserted = identity.merge_global_players(existing, incoming, as_utc(now))
    unchanged = existing.withColumn("name_key", key("player_name")).join(
        names, "name_key", "anti"
    )
    merged = checkpoint(upserted.unionByName(unchanged, allowMissingColumns=True))
    warehouse.load("merge global players", [replace(GLOBAL_PLAYERS, merged)])
    return merged.selectExpr(
        "name_key",
        "IF(inserted, NULL, global_player_id) AS stored_id",
        "player_name",
        "first_seen",
        "last_seen",
        "CASE inserted WHEN true THEN 'inserted' WHEN false THEN 'updated' ELSE 'unchanged' END"
        " AS change",
    )


def link_global_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each seat to its global player by nickname, and list the changed or unmatched seats.

    The outcome is ``linked`` for a new link, ``relinked`` for a corrected one, or ``unmatched`` for
    a seat left without a link.
    """
    return link_seats_to_global_players(Warehouse.branch(spark, data_dir, output_dir))


def link_seats_to_global_players(warehouse: Tables) -> DataFrame:
    """Link the seats in ``warehouse`` to global players; see :func:`link_global_players`."""
    seats = warehouse.read(PLAYERS).withColumns(
        {"name_key": key("player_name"), "old_global_id": F.col("global_player_id")}
    )
    linked = checkpoint(
        identity.link_global_players(seats, warehouse.read(GLOBAL_PLAYERS))
    )
    warehouse.load("link global players", [replace(PLAYERS, linked)])
    return linked.filter("(old_global_id = global_player_id) IS NOT TRUE").selectExpr(
        "player_id",
        "old_global_id",
        "global_player_id AS new_global_id",
        """CASE WHEN global_player_id IS NULL THEN 'unmatched'
                WHEN old_global_id IS NULL THEN 'linked'
                ELSE 'relinked' END AS outcome""",
    )
