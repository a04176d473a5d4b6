"""Test repairs, rebuilds and backfills of a synthetic warehouse against hand-computed results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from feltlake import Warehouse, schemas
from feltlake.jobs.constraints import enforce_constraints, load_cash_tables
from feltlake.maintenance.overhaul import carry_over_extension_tables, repair_warehouse
from feltlake.maintenance.recovery import (
    archive_stored_sessions,
    reload_incomplete_hands,
)
from feltlake.operators.constraints import find_key_violations
from tests import by_hand
from tests.support import make_records, stored, write_tables

SPECIAL_CHARS_NAME = ' <Zoë> & "co"\t\r\n'
SESSION_XML = """<session sessioncode="a"><general><gametype>Holdem</gametype></general>
    <players><player name="ANN"/></players><hands>{}</hands></session>"""
LATER_HAND_XML = """<hand id="2"><actions>
    <action order="7" player="ann" type="call" amount="x"/>
    <action order="5" player="nobody" amount="9"/>
    <action order="3" player="BOB " type="bet" amount="1.005"/>
    </actions><results><result player="bob" winner="true" winnings="4"/></results></hand>"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a warehouse where sessions 1 and 2 share a session code and player 90 is orphaned."""
    blind_levels = [{"level_number": 1}]
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        lake_documents=make_records(
            "doc_id lake file_name processed xml_content",
            (
                1,
                "Tables",
                "a.xml",
                True,
                SESSION_XML.format('<hand id="1"/><hand id="2"/>'),
            ),
            (2, "Tables", "a.xml", True, SESSION_XML.format(LATER_HAND_XML)),
        ),
        global_players=make_records(
            "global_player_id player_name first_seen", (1, "ann", 0), (2, "Ann ", 0)
        ),
        game_sessions=make_records(
            "session_id session_code lake game_format tablename upload_time",
            (1, "A", "Tables", "Holdem", None, 0),
            (2, "a ", "Tables", "Holdem", None, 0),
            (3, "b", "Tables", "Omaha\x00", SPECIAL_CHARS_NAME, 0),
        ),
        session_players=make_records(
            "player_id session_id player_name global_player_id",
            (10, 1, "Ann", 2),
            (20, 2, "ann", None),
            (21, 2, "bob", 77),
            (30, 3, SPECIAL_CHARS_NAME, None),
            (90, 9, "stray", None),
        ),
        game_hands=make_records(
            "hand_id session_id hand_number winner_id",
            (1, 1, 1, 10),
            (2, 2, 1, None),
            (3, 2, 2, None),
            (4, 3, 1, 30),
        ),
        hand_actions=make_records(
            "action_id hand_id player_id player_name action_order amount",
            (1, 1, 10, "Ann", 4, 1),
            (2, 1, 99, "ANN", 4, 1),
            (3, 2, 20, "ann", 1, 1),
            (4, 4, 30, "other", 2, 3),
            (5, 4, 99, "ghost", None, 4),
        ),
        hand_results=make_records(
            "result_id hand_id player_id is_winner", (1, 1, 20, True), (2, 2, 20, True)
        ),
        session_terms=make_records(
            "terms_id session_id kind blind_levels",
            (1, 2, "Tournament", blind_levels * 2),
            (2, 1, "Tournament", blind_levels),
            (3, 2, "Cash", None),
            (4, 3, "Cash", None),
        ),
        tournament_results=make_records(
            "result_id session_id player_id", (1, 2, 20), (2, 1, 90)
        ),
        cash_rebuys=make_records(
            "rebuy_id session_id player_id", (1, 2, 20), (2, 2, 21), (3, 3, 30)
        ),
    )


def read(spark, warehouse_dir: str, table: schemas.Table, columns: str) -> list[tuple]:
    return sorted(
        Warehouse(spark, warehouse_dir).read(table).select(columns.split()).collect()
    )


def test_repair_warehouse_completes_in_one_run_and_is_idempotent(
    spark, folder, output_dir
):
    expected = [
        (1, 2, 1, 2, 1, 1, 1, 1, 2, 1, 1, 2),
        (3, 1, 0, 1, 1, 0, 0, 0, 1, 0, 0, 1),
    ]
    assert sorted(repair_warehouse(spark, folder, output_dir).collect()) == expected
    assert Warehouse(spark, output_dir).version == 2
    assert sorted(repair_warehouse(spark, folder, output_dir).collect()) == expected

    rebuys = read(
        spark, output_dir, schemas.SESSION_REBUYS, "rebuy_id session_id player_id"
    )
    assert rebuys == [(1, 1, 10), (2, 1, 21), (3, 3, 30)]
    quarantined = {
        schemas.TOURNAMENT_SESSIONS: [(2, "duplicate_key")],
        schemas.BLIND_LEVELS: [(2, "duplicate_key")] * 2,
        schemas.TOURNAMENT_FINISHES: [(1, "unknown_player")],
    }
    for table, rows in quarantined.items():
        assert read(spark, output_dir, table.quarantine, "session_id reason") == rows


def test_key_violations_are_reported_and_rejected_winner_is_set_to_null(
    spark, folder, output_dir
):
    warehouse = Warehouse(spark, folder)
    assert find_key_violations(
        {table: warehouse.read(table) for table in schemas.CORE_TABLES}
    ) == [
        "game_sessions.session_code",
        "global_players.player_name",
        "hand_actions.player_id.parent",
        "session_players.global_player_id.parent",
        "session_players.session_id.parent",
    ]
    enforce_constraints(spark, folder, output_dir)
    winners = read(spark, output_dir, schemas.HANDS, "hand_id winner_id")
    assert winners == [(1, None), (4, 30)]


def test_rebuild_preserves_session_and_player_name_of_extension_rows(
    spark, folder, output_dir
):
    assert sorted(carry_over_extension_tables(spark, folder, output_dir).collect()) == [
        ("cash", 3, "moved", "a", None),
        ("cash", 4, "no_session", None, None),
        ("rebuy", 1, "moved", "a", "ann"),
        ("rebuy", 2, "no_player", None, None),
        ("rebuy", 3, "no_session", None, None),
        ("result", 1, "moved", "a", "ann"),
        ("result", 2, "no_player", None, None),
        ("tournament", 1, "duplicate_key", None, None),
        ("tournament", 2, "moved", "a", None),
    ]
    rebuys = read(
        spark, output_dir, schemas.SESSION_REBUYS, "rebuy_id session_id player_id"
    )
    assert rebuys == [(1, 4, 91)]
    assert read(spark, output_dir, schemas.BLIND_LEVELS, "terms_id session_id") == [
        (2, 4)
    ]
    load_cash_tables(spark, folder, output_dir)
    assert (
        read(spark, output_dir, schemas.SESSION_REBUYS, "rebuy_id session_id player_id")
        == rebuys
    )


def test_incomplete_hands_are_backfilled_from_first_element_with_data(
    spark, folder, output_dir
):
    unfilled = (4, "results", None, 0, 0, 0)
    assert sorted(reload_incomplete_hands(spark, folder, output_dir).collect()) == [
        (3, "actions", 2, 2, 1, Decimal("1.01")),
        (3, "results", 2, 1, 0, 4),
        unfilled,
    ]
    assert reload_incomplete_hands(spark, folder, output_dir).collect() == [unfilled]
    columns = "action_id hand_id player_id action_order action_type amount"
    assert read(spark, output_dir, schemas.ACTIONS, columns)[5:] == [
        (6, 3, 21, 1, "bet", Decimal("1.01")),
        (7, 3, 20, 2, "call", None),
    ]
    results = read(
        spark, output_dir, schemas.RESULTS, "result_id hand_id player_id is_winner"
    )
    assert results[2:] == [(3, 3, 21, True)]
    rejected = read(
        spark, output_dir, schemas.REJECTED_ELEMENTS, "entity position reason"
    )
    assert rejected == [("action", 0, "bad_value"), ("action", 1, "unknown_player")]


def test_archive_handles_special_characters_and_is_idempotent(
    spark, folder, output_dir
):
    (row,) = archive_stored_sessions(spark, folder, output_dir).collect()
    assert (*row[:2], *row[3:]) == (3, "Tables", 1, 1, 2, 0, 0, 7, 0)
    document = by_hand.Document(row.asDict())
    assert (document.raw("gametype"), document.raw("tablename")) == (
        "Omaha\ufffd",
        SPECIAL_CHARS_NAME,
    )
    assert [action.attrib for action in document.root.iter("action")] == [
        {"player": "ghost", "amount": "4.00"},
        {"order": "2", "player": SPECIAL_CHARS_NAME, "amount": "3.00"},
    ]
    assert archive_stored_sessions(spark, folder, output_dir).isEmpty()
    lake_rows = read(
        spark, output_dir, schemas.LAKE, "doc_id processed session_code sha256_hash"
    )
    assert lake_rows[2:] == [(3, True, "b", by_hand.sha256(row.xml_content))]


def test_archive_preserves_sample_session_headers_and_hand_counts(spark, sample_dir):
    sessions = {row["session_id"]: row for row in stored(sample_dir, schemas.SESSIONS)}
    hand_counts = Counter(
        row["session_id"] for row in stored(sample_dir, schemas.HANDS)
    )
    archived = archive_stored_sessions(spark, sample_dir).collect()
    assert archived
    for row in archived:
        document, session = by_hand.Document(row.asDict()), sessions[row.session_id]
        details = {
            name: session[name]
            for name in schemas.SESSION_DETAILS
            if session[name] != ""
        }
        assert {
            **details,
            "gametype": session["game_format"],
        }.items() <= document.details().items()
        assert document.value("startdate") == session["start_time"]
        assert len(document.hands) == row.n_hands == hand_counts[row.session_id]
