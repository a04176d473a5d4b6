"""Test XML shredding dry runs against a reference loader that loads one document at a time."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime

import pytest

from feltlake import Warehouse, schemas
from feltlake.jobs import preview
from tests import by_hand
from tests.by_hand import as_bigint, as_int, as_money, key
from tests.support import assert_same_rows, stored, write_tables


def load_pending_documents(data_dir: str) -> by_hand.ReferenceLoader:
    return by_hand.ReferenceLoader(data_dir).load_all(
        by_hand.lake_documents(data_dir, processed=False)
    )


def get_min_ids_by_key(data_dir: str, table: schemas.Table) -> dict[str, int]:
    rows = sorted(stored(data_dir, table), key=lambda row: -row[table.key[0]])
    return {key(row[table.unique[0]]): row[table.key[0]] for row in rows}


@pytest.mark.parametrize("table", ["sessions", "hands", "actions", "results"])
def test_new_rows_match_reference(spark, data_dir, table):
    actual = getattr(preview, f"shred_{table}")(spark, data_dir)
    expected = load_pending_documents(data_dir).rows(table, *actual.columns)
    assert expected
    assert_same_rows(actual, expected)


def test_new_players_include_stored_global_id(spark, data_dir):
    actual = preview.shred_players(spark, data_dir)
    global_ids = get_min_ids_by_key(data_dir, schemas.GLOBAL_PLAYERS)
    expected = load_pending_documents(data_dir).rows("players", *actual.columns[:-1])
    assert_same_rows(
        actual,
        (
            {**row, "stored_global_id": global_ids.get(row["name_key"])}
            for row in expected
        ),
    )


def test_distinct_player_names_keep_first_spelling(spark, data_dir):
    loader = by_hand.ReferenceLoader().load_all(
        by_hand.lake_documents(data_dir, processed=False)
    )
    expected = loader.rows("global_players", "name_key", "player_name")
    assert_same_rows(preview.distinct_player_names(spark, data_dir), expected)


def test_session_details_cover_all_loadable_pending_documents(spark, data_dir):
    expected = [
        {
            "doc_id": document["doc_id"],
            "session_key": document.key,
            **document.details(),
        }
        for document in by_hand.lake_documents(data_dir, processed=False)
        if document.loadable
    ]
    assert_same_rows(preview.shred_session_details(spark, data_dir), expected)


def test_session_details_support_custom_field_map(spark, tmp_path):
    general = (
        "<gametype>Omaha</gametype><tableCurrency>SEK</tableCurrency><buy-in>5</buy-in>"
    )
    document = {
        "doc_id": 1,
        "lake": "Tables",
        "file_name": "1.xml",
        "processed": False,
        "upload_time": datetime(2025, 1, 1, tzinfo=UTC),
        "xml_content": f"<session><general>{general}</general></session>",
    }
    data_dir = write_tables(tmp_path, lake_documents=[document])
    field_map = {"currency": "tableCurrency", "buy_in": "buy-in"}
    row = preview.shred_session_details(spark, data_dir, field_map).first()
    assert (row.gametype, row.currency, row.buy_in) == ("Omaha", "SEK", 5)


def test_identity_keys_continue_from_max_stored_id_without_gaps(spark, data_dir):
    loader = load_pending_documents(data_dir)
    session_ids = get_min_ids_by_key(data_dir, schemas.SESSIONS)
    expected = []
    for entity, table in (("session", schemas.SESSIONS), ("hand", schemas.HANDS)):
        start_id = max(row[table.key[0]] for row in stored(data_dir, table)) + 1
        for new_id, row in enumerate(loader.added[f"{entity}s"], start_id):
            expected.append(
                {
                    "entity": entity,
                    "new_id": new_id,
                    "session_key": row["session_key"],
                    "hand_number": row.get("hand_number"),
                    "session_id": session_ids.setdefault(row["session_key"], new_id),
                }
            )
    assert_same_rows(preview.assign_identity_keys(spark, data_dir), expected)


def find_validation_errors(document: by_hand.Document):
    def has_invalid_value(get_field, **parsers):
        texts = {
            name: (get_field(name) or "").strip(by_hand.XML_WHITESPACE)
            for name in parsers
        }
        return any(text and parsers[name](text) is None for name, text in texts.items())

    if not document.loadable:
        yield "document", "incomplete" if document.is_session else "not_session"
        return
    if has_invalid_value(document.raw, **by_hand.GENERAL_FIELD_PARSERS):
        yield "session", "bad_value"
    for player in document.players:
        if not key(player.get("name")):
            yield "player", "no_name"
        elif has_invalid_value(player.get, seat=as_int, chips=as_money):
            yield "player", "bad_value"
    for hand in document.hands:
        if as_bigint(hand.get("id")) is None:
            yield "hand", "no_id"
            continue
        if has_invalid_value(hand.get, pot=as_money):
            yield "hand", "bad_value"
        for element in hand.findall("actions/action") + hand.findall("results/result"):
            if key(element.get("player")) not in document.names:
                yield element.tag, "unknown_player"
            elif has_invalid_value(
                element.get, order=as_int, amount=as_money, winnings=as_money
            ):
                yield element.tag, "bad_value"


def test_invalid_elements_are_counted_and_quarantined_once(spark, data_dir, output_dir):
    error_counts = Counter(
        (document["doc_id"], *error)
        for document in by_hand.lake_documents(data_dir, processed=False)
        for error in find_validation_errors(document)
    )
    expected = [
        dict(zip(("doc_id", "entity", "reason", "n"), (*error, count)))
        for error, count in error_counts.items()
    ]
    assert_same_rows(preview.shred_rejects(spark, data_dir, output_dir), expected)

    preview.shred_rejects(spark, data_dir, output_dir)
    rejected_df = Warehouse(spark, output_dir).read(schemas.REJECTED_ELEMENTS)
    assert rejected_df.filter("detail IS NOT NULL").count() == error_counts.total()
