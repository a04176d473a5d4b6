"""Recover missing data in the lake from the warehouse, and vice versa."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feltlake.functions.session_xml import ACTION_FIELDS, RESULT_FIELDS, Projection
from feltlake.functions.text import key
from feltlake.functions.times import as_utc
from feltlake.functions.values import is_invalid_value, is_true, sum_money, read_value
from feltlake.maintenance.archive import find_unarchived_hands
from feltlake.operators.documents import (
    fingerprint_text,
    loadable_documents,
    parse_documents,
)
from feltlake.operators.elements import hand_number
from feltlake.operators.keys import assign_keys, first_unused_ids, next_id
from feltlake.operators.novelty import HAND_KEY, session_key
from feltlake.operators.play import get_named_seats
from feltlake.operators.render import render_sessions
from feltlake.plans.ordered import count, add_running_aggregates
from feltlake.plans.parallel import run_in_parallel, spread, union_by_name
from feltlake.plans.scratch import spill
from feltlake.plans.skew import join_document_facts, first_per_key, lookup_join
from feltlake.schemas import (
    ACTIONS,
    LAKE,
    MONEY,
    MONEY_TOTAL,
    REJECTED_ELEMENTS,
    RESULTS,
    Table,
)
from feltlake.sources.lake import CoreTables, read_core
from feltlake.sources.warehouse import Change, Warehouse, append, upsert

_PLAY_PROJECTION = Projection(players=True, hands=True, actions=True, results=True)
_GAP_KEY = ["hand_id", "part"]
# Actions and results are processed together as "entries" with one combined schema.
_ENTRY_FIELDS = ACTION_FIELDS | RESULT_FIELDS


def archive_stored_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive stored sessions as new XML if they, or any of their hands, are missing from the lake.

    This preserves them across a rebuild. Each document is appended to its session's lake and marked
    as processed, unless that lake already contains the same text. Returns the documents with their
    parsed element counts and money totals.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    core = read_core(warehouse)
    lake = warehouse.read(LAKE)
    sessions = lookup_join(
        core.sessions, _find_unarchived_session_ids(lake, core), ["session_id"], "semi"
    )
    documents = spill(
        fingerprint_text(render_sessions(core._replace(sessions=sessions)))
    )

    content_key = ["lake", "sha256_hash"]
    first_id = next_id(lake, "doc_id")
    existing_docs = (
        fingerprint_text(lake).groupBy(content_key).agg(F.min("doc_id").alias("doc_id"))
    )
    first_sessions = documents.groupBy(content_key).agg(
        F.min("session_id").alias("session_id")
    )
    unique_docs = spill(first_sessions.join(existing_docs, content_key, "left"))
    new_docs = unique_docs.filter("doc_id IS NULL").drop("doc_id")
    new_docs = assign_keys(new_docs, ["session_id"], "doc_id", first_id)
    new_rows = join_document_facts(
        documents,
        new_docs.select("session_id", "doc_id"),
        "session_id",
        new_docs.count(),
    )
    new_rows = new_rows.withColumn("upload_time", F.lit(as_utc())).selectExpr(
        "*",
        "concat('stored-session-', session_id, '.xml') AS file_name",
        "octet_length(xml_content) AS file_size",
        "sha256_hash AS text_sha256",
        "true AS processed",
    )
    warehouse.load("archive sessions", [append(LAKE, new_rows)])

    doc_ids = union_by_name([unique_docs.filter("doc_id IS NOT NULL"), new_docs]).drop(
        "session_id"
    )
    session_doc_ids = spill(
        lookup_join(documents, doc_ids, content_key).select("session_id", "doc_id")
    )
    archived = join_document_facts(
        spread(warehouse.read(LAKE)), session_doc_ids, "doc_id", session_doc_ids.count()
    )
    return _summarize_contents(parse_documents(archived, _PLAY_PROJECTION))


def reload_incomplete_hands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill hands that have no actions or no results from the lake, and return one row per gap.

    The source is the first matching hand element, in shredding order, that has the missing part.
    Entries are appended if their player is seated in the hand's session and quarantined otherwise.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    core = read_core(warehouse)
    gaps = spill(_find_gaps(core))
    entries = spill(_extract_gap_entries(gaps, warehouse.read(LAKE), core.players))
    first_ids = first_unused_ids(
        [core.actions, core.results], ["action_id", "result_id"]
    )

    def build_backfill(part: str, table: Table) -> Change:
        (id_column,), order_by = table.key, ["order", "position"]
        matched = entries.filter(f"part = '{part}' AND player_id IS NOT NULL")
        if table is ACTIONS:
            matched = add_running_aggregates(
                matched, ["hand_id"], order_by, action_order=count()
            )
        rows = assign_keys(
            matched, ["hand_id", *order_by], id_column, first_ids[id_column]
        )
        return append(table, rows)

    backfill_tasks = [
        partial(build_backfill, "actions", ACTIONS),
        partial(build_backfill, "results", RESULTS),
    ]
    rejected = entries.filter("reason IS NOT NULL").select(*REJECTED_ELEMENTS.columns)
    quarantine = upsert(
        REJECTED_ELEMENTS, first_per_key(rejected, REJECTED_ELEMENTS.key, ["reason"])
    )
    warehouse.load(
        "reload hands", [*run_in_parallel(spark, backfill_tasks), quarantine]
    )

    added_amount = F.expr("IF(player_id IS NULL, 0, coalesce(amount, winnings))")
    summary = entries.groupBy(*_GAP_KEY, "doc_id").agg(
        F.count("player_id").alias("n_added"),
        F.count_if(F.isnull("player_id")).alias("n_dropped"),
        sum_money(added_amount).alias("total_money"),
    )
    metrics = (f"coalesce({name}, 0) AS {name}" for name in summary.columns[3:])
    return gaps.join(summary, _GAP_KEY, "left").selectExpr(
        *_GAP_KEY, "doc_id", *metrics
    )


def _find_unarchived_session_ids(lake: DataFrame, core: CoreTables) -> DataFrame:
    session_keys = core.sessions.select("session_id", session_key())
    hand_numbers = core.hands.select("session_id", "hand_number").dropna()
    stored_keys = union_by_name(
        [session_keys, lookup_join(hand_numbers, session_keys, ["session_id"], "inner")]
    )
    missing_keys = find_unarchived_hands(lake, core.sessions, core.hands)
    unarchived = lookup_join(
        stored_keys, missing_keys, HAND_KEY, "semi", match_nulls=True
    )
    return spill(unarchived.select("session_id").distinct())


def _summarize_contents(parsed: DataFrame) -> DataFrame:
    elements = {name: F.col(name) for name in ("players", "hands")}
    elements |= {name: F.flatten(f"hands.{name}") for name in ("actions", "results")}
    sums = [
        F.aggregate(
            F.array_compact(
                F.transform(elements[name][money_field], lambda t: read_value(t, MONEY))
            ),
            F.lit(0).cast(MONEY_TOTAL),
            lambda total, amount: (total + amount).cast(MONEY_TOTAL),
        ).alias(f"total_{money_field}")
        for name, money_field in {
            "hands": "pot",
            "actions": "amount",
            "results": "winnings",
        }.items()
    ]
    counts = [
        F.size(array_col).cast("bigint").alias(f"n_{name}")
        for name, array_col in elements.items()
    ]
    return parsed.select("session_id", "lake", "xml_content", *counts, *sums)


def _find_gaps(core: CoreTables) -> DataFrame:
    """Return one row per hand and missing ``part`` (actions or results), with its ``HAND_KEY``."""
    hands = core.hands.select("hand_id", "session_id", "hand_number")

    def find_hands_missing(part: str, rows: DataFrame) -> DataFrame:
        unmatched = hands.join(rows.select("hand_id").distinct(), "hand_id", "anti")
        return unmatched.withColumn("part", F.lit(part))

    gaps = union_by_name(
        [
            find_hands_missing("actions", core.actions),
            find_hands_missing("results", core.results),
        ]
    )
    return lookup_join(
        gaps, core.sessions.select("session_id", session_key()), ["session_id"]
    )


def _extract_gap_entries(
    gaps: DataFrame, lake: DataFrame, players: DataFrame
) -> DataFrame:
    """Extract typed entries for each gap, with their player id and any quarantine ``reason``."""

    def align_schema_sql(part: str, fields: dict[str, str]) -> str:
        field_exprs = (
            f"e.{n} AS {n}" if n in fields else f"string(NULL) AS {n}"
            for n in _ENTRY_FIELDS
        )
        return f"transform(hand.{part}, e -> struct({', '.join(field_exprs)}))"

    hands = (
        loadable_documents(lake, _PLAY_PROJECTION)
        .selectExpr("*", "posexplode(hands) AS (hand_position, hand)")
        .select("session_key", "doc_id", "doc_order", "hand_position", "hand")
        .withColumn("hand_number", hand_number(F.col("hand.id")))
        .selectExpr("*", "explode(array('actions', 'results')) AS part")
    )
    missing_keys = spill(gaps.select(*HAND_KEY, "part").distinct())
    entries_sql = f"IF(part = 'actions', {align_schema_sql('actions', ACTION_FIELDS)}, {align_schema_sql('results', RESULT_FIELDS)})"
    candidates = (
        lookup_join(hands, missing_keys, missing_keys.columns, "semi")
        .selectExpr("* EXCEPT (hand)", f"{entries_sql} AS entries")
        .filter("size(entries) > 0")
    )
    sources = first_per_key(
        candidates, missing_keys.columns, ["doc_order", "hand_position"]
    )
    entries = (
        lookup_join(gaps, sources, missing_keys.columns, "inner")
        .selectExpr("* EXCEPT (entries)", "posexplode(entries) AS (position, entry)")
        .withColumn("name_key", key("entry.player"))
    )
    seat_key = ["session_id", "name_key"]
    entry = F.col("entry")
    seats = (
        get_named_seats(players)
        .groupBy(seat_key)
        .agg(F.min("player_id").alias("player_id"))
    )
    is_invalid = reduce(
        or_,
        (is_invalid_value(entry[name], dtype) for name, dtype in _ENTRY_FIELDS.items()),
    )
    column_aliases = {
        "player": "player_name",
        "type": "action_type",
        "handrank": "hand_rank",
    }
    return lookup_join(entries, seats, seat_key).select(
        *_GAP_KEY,
        "doc_id",
        "hand_position",
        "position",
        "player_id",
        *(
            read_value(entry[n], dtype).alias(column_aliases.get(n, n))
            for n, dtype in _ENTRY_FIELDS.items()
        ),
        is_true(entry["winner"]).alias("is_winner"),
        F.expr("IF(part = 'actions', 'action', 'result') AS entity"),
        F.when(F.isnull("player_id"), "unknown_player")
        .when(is_invalid, "bad_value")
        .alias("reason"),
        F.to_json(entry).alias("detail"),
    )
