"""Shred lake documents into new rows for the core tables.

1. The XML is parsed once, into columns that later steps read separately.
2. One prefix sum over the documents reserves an id for every element, in load order. New elements
   use their reserved ids, so child rows never wait for parent ids and task retries are
   deterministic. Duplicates leave gaps in the ids.
3. New records are detected from document metadata: headers, players and hand numbers.
4. Actions and results, about 90% of the data, are joined to the resulting load plan just once.
   The prefix sum also measures the metadata size. If it is small, the plan is broadcast, so
   actions, results and the raw XML are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake import schemas
from feltlake.functions.session_xml import FULL_PROJECTION, Projection
from feltlake.operators import elements, identity, novelty, rejects
from feltlake.operators.documents import LAKE_ORDER, parse_documents
from feltlake.plans.ordered import add_prefix_sums
from feltlake.plans.parallel import run_in_parallel, spread, union_by_name
from feltlake.plans.scratch import checkpoint, spill
from feltlake.plans.skew import BYTES_PER_FACT, join_document_facts, lookup_join
from feltlake.sources.lake import CoreTables

COUNTERS = tuple(name for name in schemas.LEDGER.columns if name.startswith("new_"))

# Number of ids each document reserves per id column. Every hand gets a range sized for the largest.
_ID_RESERVATION_SQL = {
    "session_id": "1",
    "player_id": "size(players)",
    "global_player_id": "size(players)",
    "hand_id": "size(hands)",
    "action_id": "size(hands) * most_actions",
    "result_id": "size(hands) * most_results",
}
ID_COLUMNS = tuple(_ID_RESERVATION_SQL)

# Upper bound on the size in bytes of a document's header and load plan.
_METADATA_BYTES_SQL = """octet_length(to_json(struct(session_code, session_key, lake, general, actors)))
    + 200 + 24 * size(actors) + 56 * size(hands)"""


class ShredResult(NamedTuple):
    """The result of shredding. Every row carries its document's zero-based ``doc_order``."""

    added: CoreTables
    """New rows, plus updates for existing global players that were seen again."""
    rejected: DataFrame
    """Quarantine records."""
    report: DataFrame
    """One row per document, with its ``loaded`` flag and the ``COUNTERS``."""
    next_ids: dict[str, int]
    """The first unreserved id for each of the ``ID_COLUMNS``."""
    n_documents: int


def parse_for_loading(documents: DataFrame) -> DataFrame:
    """Fully parse and validate lake documents, and spill the result as input for :func:`shred`."""
    parsed = rejects.add_validation_errors(
        parse_documents(spread(documents), FULL_PROJECTION)
    )
    return spill(split_hands(parsed, FULL_PROJECTION, "faults"))


def split_hands(
    parsed: DataFrame, projection: Projection, *extra_columns: str
) -> DataFrame:
    """Move the actions and results nested in ``hands`` into top-level columns.

    ``actions`` and ``results`` hold one array per hand, and ``hands`` keeps only their sizes.
    ``actors`` lists the distinct raw nicknames they reference.
    """
    containers = list(projection.hand_children)
    sizes_sql = ", ".join(f"size(hand.{name}) AS n_{name}" for name in containers)
    actors_sql = ", ".join(f"flatten(hands.{name}).player" for name in containers)
    return parsed.selectExpr(
        "doc_id",
        "lake",
        "loadable",
        "session_code",
        "session_key",
        "general",
        "players",
        f"array_compact(array_distinct(concat({actors_sql}))) AS actors",
        *(f"hands.{name} AS {name}" for name in containers),
        f"transform(hands, hand -> struct(hand.id AS id, hand.pot AS pot, {sizes_sql})) AS hands",
        *extra_columns,
    )


def shred(
    documents: DataFrame,
    parsed: DataFrame,
    stored: CoreTables,
    first_ids: Mapping[str, int],
    now: datetime,
    order: Sequence[str] = LAKE_ORDER,
) -> ShredResult:
    """Compute the rows that the ``parsed`` documents, loaded in ``order``, add to the ``stored`` tables.

    ``first_ids`` gives the starting value for each of the ``ID_COLUMNS``. New sessions get their
    raw XML from ``documents``.
    """
    spark = parsed.sparkSession
    (metadata, totals), existing = run_in_parallel(
        spark,
        [
            lambda: _build_document_metadata(parsed, order, first_ids),
            lambda: _prune_stored_tables(stored, parsed),
        ],
    )
    loadable = metadata.filter("loadable")
    seats = _build_seat_rows(loadable)
    sessions, players, hands, global_players = run_in_parallel(
        spark,
        [
            lambda: checkpoint(
                novelty.new_sessions(_build_session_rows(loadable), existing.sessions)
            ),
            lambda: checkpoint(
                novelty.new_players(seats, existing.sessions, existing.players)
            ),
            lambda: checkpoint(
                novelty.new_hands(
                    _build_hand_rows(loadable), existing.sessions, existing.hands
                )
            ),
            lambda: checkpoint(
                _build_global_player_upserts(seats, stored.global_players, now)
            ),
        ],
    )
    all_seats = novelty.union_seats(players, existing.sessions, existing.players)
    hand_columns = ("doc_order", "hand_id", "first_action_id", "first_result_id")
    load_plan = checkpoint(
        novelty.build_load_plan(loadable, all_seats, hands, *hand_columns)
    )
    n_facts = totals["outline_bytes"] // BYTES_PER_FACT
    with_xml = join_document_facts(
        documents.select("doc_id", "xml_content"), sessions, "doc_id", n_facts
    )

    session_ids = union_by_name(
        [
            novelty.get_stored_sessions(existing.sessions),
            sessions.select("session_key", "session_id"),
        ]
    )
    parent_columns = ("hand.doc_order", "hand.hand_id")
    added = CoreTables(
        sessions=with_xml.withColumn("upload_time", F.lit(now)),
        players=identity.link_global_players(
            lookup_join(players, session_ids, ["session_key"]), global_players
        ),
        hands=lookup_join(hands, session_ids, ["session_key"]),
        actions=elements.resolve_actions(parsed, load_plan, n_facts).selectExpr(
            "*", *parent_columns, "hand.first_action_id + action_order - 1 AS action_id"
        ),
        results=elements.resolve_results(parsed, load_plan, n_facts).selectExpr(
            "*", *parent_columns, "hand.first_result_id + position - 1 AS result_id"
        ),
        global_players=global_players,
    )
    rejected = rejects.build_load_rejects(parsed, load_plan)
    report = _build_report(
        metadata, added._replace(players=players, hands=hands), rejected
    )
    rejected = rejected.join(metadata.select("doc_id", "doc_order"), "doc_id")
    next_ids = {name: first_ids[name] + totals[name] for name in ID_COLUMNS}
    return ShredResult(
        added, rejected, report, next_ids, n_documents=totals["session_id"]
    )


def _build_document_metadata(
    parsed: DataFrame, order: Sequence[str], first_ids: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Return each document's metadata and first reserved ids, plus the batch's id and byte totals."""
    projected = parsed.selectExpr(
        "* EXCEPT (actions, results, faults)",
        "bigint(array_max(hands.n_actions)) AS most_actions",
        "bigint(array_max(hands.n_results)) AS most_results",
    )
    sizes = {**_ID_RESERVATION_SQL, "outline_bytes": _METADATA_BYTES_SQL}
    numbered, totals = add_prefix_sums(
        projected, order, **{name: F.expr(sql) for name, sql in sizes.items()}
    )
    metadata = numbered.selectExpr(
        f"* EXCEPT ({', '.join(sizes)})",
        "session_id AS doc_order",
        *(f"{name} + {first_ids[name]:d} AS first_{name}" for name in ID_COLUMNS),
    )
    return metadata, totals


def _prune_stored_tables(stored: CoreTables, parsed: DataFrame) -> CoreTables:
    """Prune the stored tables to the sessions that the documents belong to.

    Growing files are recent and ids increase over time, so a range filter on those sessions' ids
    usually lets the players and hands scans skip nearly every file.
    """
    stored_keys = stored.sessions.select(
        "session_id", "session_code", novelty.session_key()
    )
    batch_keys = parsed.select("session_key").distinct()
    sessions = spill(
        lookup_join(stored_keys, batch_keys, ["session_key"], "semi").drop(
            "session_key"
        )
    )
    min_id, max_id = sessions.agg(F.min("session_id"), F.max("session_id")).first()
    in_range = F.col("session_id").between(min_id, max_id)
    return stored._replace(
        sessions=sessions,
        players=stored.players.filter(in_range),
        hands=stored.hands.filter(in_range),
    )


def _build_session_rows(metadata: DataFrame) -> DataFrame:
    headers = elements.shred_sessions(metadata, "first_session_id")
    return headers.withColumnRenamed("first_session_id", "session_id")


def _build_seat_rows(metadata: DataFrame) -> DataFrame:
    return elements.shred_players(
        metadata, "first_player_id", "first_global_player_id"
    ).selectExpr(
        "* EXCEPT (first_player_id, first_global_player_id)",
        "first_player_id + position AS player_id",
        "first_global_player_id + position AS new_id",
    )


def _build_hand_rows(metadata: DataFrame) -> DataFrame:
    temp_columns = (
        "first_hand_id",
        "first_action_id",
        "first_result_id",
        "most_actions",
        "most_results",
    )
    return elements.shred_hands(
        metadata, "hand.n_actions", "hand.n_results", *temp_columns
    ).selectExpr(
        f"* EXCEPT ({', '.join(temp_columns)})",
        "first_hand_id + position AS hand_id",
        "first_action_id + position * most_actions AS first_action_id",
        "first_result_id + position * most_results AS first_result_id",
    )


def _build_global_player_upserts(
    seats: DataFrame, global_players: DataFrame, now: datetime
) -> DataFrame:
    names = checkpoint(identity.distinct_player_names(seats, "doc_id", "new_id"))
    return identity.merge_global_players(global_players, names, now)


def _build_report(
    metadata: DataFrame, added: CoreTables, rejected: DataFrame
) -> DataFrame:
    """Count new rows per document. Action and result counts are the new hands' totals minus dropped rows."""
    deltas = [
        added.sessions.selectExpr("doc_id", "1 AS new_sessions"),
        added.players.selectExpr("doc_id", "1 AS new_players"),
        added.global_players.selectExpr(
            "doc_id", "int(inserted) AS new_global_players"
        ),
        added.hands.selectExpr(
            "doc_id",
            "1 AS new_hands",
            "n_actions AS new_actions",
            "n_results AS new_results",
        ),
        rejected.filter("reason = 'unknown_player'").selectExpr(
            "doc_id",
            "-int(entity = 'action') AS new_actions",
            "-int(entity = 'result') AS new_results",
        ),
    ]
    counts = (
        union_by_name(deltas)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in COUNTERS))
    )
    documents = metadata.selectExpr(
        "doc_id", "doc_order", "session_key", "loadable AS loaded"
    )
    return documents.join(counts, "doc_id", "left").fillna(0, list(COUNTERS))
