"""Test that the repair and load jobs write the expected rows and are idempotent."""

from __future__ import annotations

from decimal import Decimal

from feltlake import Warehouse, repeatable, schemas
from feltlake.jobs import constraints, identity
from feltlake.maintenance import repair
from feltlake.operators.constraints import enforce_constraints
from tests import by_hand
from tests.by_hand import key
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    run_duckdb_sql,
    stored,
)


def table(spark, folder: str, table_def: schemas.Table) -> list[dict]:
    return collect_rows(Warehouse(spark, folder).read(table_def))


def collect_rows_by_id(df, id_column: str) -> dict[int, dict]:
    return {row[id_column]: row for row in collect_rows(df)}


def test_pending_player_names_are_upserted_into_global_players(
    spark, data_dir, output_dir
):
    loader = by_hand.ReferenceLoader().load_all(
        by_hand.lake_documents(data_dir, processed=False)
    )
    incoming_names = {
        row["name_key"]: row["player_name"] for row in loader.added["global_players"]
    }
    now = repeatable.RUN_TIME
    existing = stored(data_dir, schemas.GLOBAL_PLAYERS)
    new_keys = incoming_names.keys() - {key(row["player_name"]) for row in existing}
    inserted = [
        {"global_player_id": None, "player_name": incoming_names[k], "first_seen": now}
        for k in new_keys
    ]
    changes = dict.fromkeys(incoming_names, "updated") | dict.fromkeys(
        new_keys, "inserted"
    )
    assert_same_rows(
        identity.merge_global_players(spark, data_dir, output_dir, now),
        (
            {
                "name_key": (name_key := key(row["player_name"])),
                "stored_id": row["global_player_id"],
                "player_name": row["player_name"],
                "first_seen": row["first_seen"],
                "last_seen": now if name_key in incoming_names else row["last_seen"],
                "change": changes.get(name_key, "unchanged"),
            }
            for row in existing + inserted
        ),
    )
    merged = table(spark, output_dir, schemas.GLOBAL_PLAYERS)
    used_ids = {
        row["global_player_id"] for row in existing + stored(data_dir, schemas.PLAYERS)
    }
    assert len({row["global_player_id"] for row in merged} - used_ids) == len(new_keys)

    identity.merge_global_players(spark, data_dir, output_dir, now)
    assert_same_rows(table(spark, output_dir, schemas.GLOBAL_PLAYERS), merged)


def test_player_links_are_written_and_rerun_reports_only_unmatched(
    spark, odd_dir, output_dir
):
    changes = collect_rows_by_id(
        identity.link_global_players(spark, odd_dir, output_dir), "player_id"
    )
    assert_same_rows(
        table(spark, output_dir, schemas.PLAYERS),
        (
            (
                {**row, "global_player_id": change["new_global_id"]}
                if (change := changes.get(row["player_id"]))
                else row
            )
            for row in stored(odd_dir, schemas.PLAYERS)
        ),
    )
    rerun = collect_rows_by_id(
        identity.link_global_players(spark, odd_dir, output_dir), "player_id"
    )
    assert rerun.keys() == {
        seat for seat, row in changes.items() if row["outcome"] == "unmatched"
    }


def test_null_session_details_are_backfilled_from_oldest_document(
    spark, data_dir, output_dir
):
    newest_first = sorted(
        by_hand.lake_documents(data_dir), key=lambda doc: -doc["doc_id"]
    )
    sources = {document.key: document for document in newest_first if document.loadable}
    sessions = table(spark, data_dir, schemas.SESSIONS)
    expected = []
    for session in sessions:
        source = sources.get(key(session["session_code"]))
        parsed = source.details() if source else {}
        if updates := {
            k: v for k, v in parsed.items() if v is not None and session[k] is None
        }:
            session.update(updates)
            details = {
                name: session[name] for name in ("session_id", *schemas.SESSION_DETAILS)
            }
            expected.append(
                {**details, "doc_id": source["doc_id"], "n_filled": len(updates)}
            )
    assert expected
    assert_same_rows(
        repair.backfill_session_details(spark, data_dir, output_dir), expected
    )
    assert repair.backfill_session_details(spark, data_dir, output_dir).isEmpty()
    assert_same_rows(table(spark, output_dir, schemas.SESSIONS), sessions)


def test_hand_winners_are_backfilled(spark, odd_dir, output_dir):
    winners = collect_rows_by_id(
        repair.backfill_hand_winners(spark, odd_dir, output_dir), "hand_id"
    )
    assert_same_rows(
        table(spark, output_dir, schemas.HANDS),
        (
            {**row, "winner_id": winners[row["hand_id"]]["winner_id"]}
            for row in stored(odd_dir, schemas.HANDS)
        ),
    )


def test_orphan_actions_are_relinked_or_quarantined(spark, odd_dir, output_dir):
    orphans = collect_rows_by_id(
        repair.relink_orphan_actions(spark, odd_dir, output_dir), "action_id"
    )
    assert len({row["outcome"] for row in orphans.values()}) == 4
    valid, quarantined = [], []
    for action in stored(odd_dir, schemas.ACTIONS):
        orphan = orphans.get(action["action_id"])
        if orphan and orphan["outcome"] != "relinked":
            quarantined.append({**action, "reason": orphan["outcome"]})
        else:
            valid.append(
                {**action, "player_id": orphan["new_player_id"]} if orphan else action
            )
    assert repair.relink_orphan_actions(spark, odd_dir, output_dir).isEmpty()
    assert_same_rows(table(spark, output_dir, schemas.ACTIONS), valid)
    assert_same_rows(table(spark, output_dir, schemas.ACTIONS.quarantine), quarantined)


def test_resequenced_actions_are_numbered_without_gaps(spark, odd_dir, output_dir):
    changes = collect_rows_by_id(
        repair.resequence_actions(spark, odd_dir, output_dir), "action_id"
    )
    renumbered = (
        (
            {**row, "action_order": change["new_order"]}
            if (change := changes.get(row["action_id"]))
            else row
        )
        for row in stored(odd_dir, schemas.ACTIONS)
    )
    assert_same_rows(
        table(spark, output_dir, schemas.ACTIONS),
        (r for r in renumbered if r["action_order"]),
    )
    assert repair.resequence_actions(spark, odd_dir, output_dir).isEmpty()


def test_merging_duplicate_sessions_cascades_to_child_tables(
    spark, odd_dir, output_dir
):
    merges = collect_rows(repair.merge_duplicate_sessions(spark, odd_dir, output_dir))
    id_map = {(f"{row['entity']}_id", row["old_id"]): row["new_id"] for row in merges}
    for table_def in schemas.CORE_TABLES[1:]:
        dedup_column = "hand_id" if "hand_id" in table_def.columns else table_def.key[0]
        remapped_rows = (
            {
                column: id_map.get((column, value), value)
                for column, value in row.items()
            }
            for row in stored(odd_dir, table_def)
            if id_map.get((dedup_column, row[dedup_column]), row[dedup_column])
            == row[dedup_column]
        )
        assert_same_rows(table(spark, output_dir, table_def), remapped_rows)
    assert repair.merge_duplicate_sessions(spark, odd_dir, output_dir).isEmpty()


def test_every_row_is_kept_or_quarantined_once(spark, odd_dir, output_dir):
    constraints.enforce_constraints(spark, odd_dir, output_dir)
    assert constraints.enforce_constraints(spark, odd_dir, output_dir).isEmpty()
    warehouse = Warehouse(spark, output_dir)
    for table_def in schemas.CORE_TABLES:
        combined_df = warehouse.read(table_def).unionByName(
            warehouse.read(table_def.quarantine).drop("reason")
        )
        assert_same_rows(combined_df, stored(odd_dir, table_def))


def test_large_dangling_id_lists_reject_same_rows_as_reference(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("feltlake.operators.constraints.SHORT_LIST_BYTES", 0)
    job = constraints.enforce_constraints
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(job(spark, odd_dir), run_duckdb_sql(job, odd_dir).to_pylist())


def test_types_defaults_and_required_columns_follow_table_definition(spark):
    prices = schemas.Table(
        "prices",
        {"id": "bigint", "name": "string", "price": schemas.MONEY, "active": "boolean"},
        key=("id",),
        required=("name",),
        unique=("name",),
        defaults={"active": "true"},
    )
    rows = [
        ("1", "a", "cheap"),
        ("2", "A ", "1.005"),
        ("3", "a", None),
        ("4", None, "2"),
    ]
    validated_df = enforce_constraints(
        spark.createDataFrame(rows, "id string, name string, price string"), prices, {}
    )
    assert sorted(map(tuple, validated_df.collect())) == [
        (1, "a", None, True, "bad_type"),
        (2, "A ", Decimal("1.01"), True, None),
        (3, "a", None, True, "duplicate_key"),
        (4, None, Decimal("2.00"), True, "missing_key"),
    ]


def test_feed_loads_route_rows_to_target_or_quarantine_idempotently(
    spark, odd_dir, output_dir
):
    targets_by_job = {
        constraints.load_tournament_tables: {
            "header": schemas.TOURNAMENT_SESSIONS,
            "level": schemas.BLIND_LEVELS,
            "result": schemas.TOURNAMENT_FINISHES,
        },
        constraints.load_cash_tables: {
            "header": schemas.CASH_SESSIONS,
            "rebuy": schemas.SESSION_REBUYS,
        },
    }
    for job, tables in targets_by_job.items():
        job(spark, odd_dir, output_dir)
        outcomes = job(spark, odd_dir, output_dir).select(
            "entity", "source_id", "outcome"
        )
        assert_same_rows(
            outcomes,
            (
                {
                    "entity": entity,
                    "source_id": row[table_def.key[0]],
                    "outcome": row.get("reason", "loaded"),
                }
                for entity, table_def in tables.items()
                for target in (table_def, table_def.quarantine)
                for row in table(spark, output_dir, target)
            ),
        )
