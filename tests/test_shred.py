"""Tests for shredding into the warehouse: output rows, failure recovery and idempotency."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feltlake import Warehouse, repeatable, schemas
from feltlake.audit.integrity import anomaly_summary, log_validation
from feltlake.functions.text import key
from feltlake.jobs import shred
from feltlake.jobs.ingest import ingest_lake_text
from feltlake.operators.backlog import get_next_batch
from feltlake.sources.lake import (
    CORE_FIELDS,
    CoreTables,
    read_core,
    read_lake,
    read_pending,
)
from feltlake.sources.warehouse import append
from tests import by_hand
from tests.support import (
    assert_same_rows,
    count_spark_jobs,
    losing_executors,
    collect_rows,
    settings,
    stored,
    write_tables,
)


def assert_warehouse_matches_loader(
    spark, data_dir: str, output_dir: str, loader: by_hand.ReferenceLoader
) -> None:
    """Assert existing rows are preserved and new rows match the loader, with new, joinable IDs."""
    before = read_core(Warehouse(spark, data_dir))
    after = read_core(Warehouse(spark, output_dir))
    existing_rows = [row for table in before for row in collect_rows(table)]
    inserted = {}
    for name, existing_df, df in zip(CoreTables._fields, before, after):
        (id_column,) = CORE_FIELDS[name].key
        assert df.groupBy(id_column).count().filter("count > 1").isEmpty()
        assert_same_rows(
            df.join(existing_df, id_column, "semi").drop("last_seen"),
            existing_df.drop("last_seen"),
        )
        inserted[name] = df.join(existing_df, id_column, "anti")
        new_ids = {row[id_column] for row in collect_rows(inserted[name])}
        assert not new_ids & {row.get(id_column) for row in existing_rows}

    session_keys = after.sessions.select(
        "session_id", key("session_code").alias("session_key")
    )
    player_keys = after.players.join(session_keys, "session_id").select(
        "player_id", "session_key", key("player_name").alias("name_key")
    )
    hand_keys = after.hands.join(session_keys, "session_id").select(
        "hand_id", "session_key", "hand_number"
    )
    global_player_keys = after.global_players.select(
        "global_player_id", key("player_name").alias("name_key")
    )
    by_natural_keys = {
        "sessions": inserted["sessions"]
        .join(session_keys, "session_id")
        .drop("upload_time"),
        "players": inserted["players"]
        .join(session_keys, "session_id")
        .join(global_player_keys, "global_player_id"),
        "hands": inserted["hands"].join(session_keys, "session_id"),
        "global_players": inserted["global_players"].select("player_name"),
        **{
            name: inserted[name]
            .drop("player_name")
            .join(hand_keys, "hand_id")
            .join(player_keys, ["player_id", "session_key"])
            for name in ("actions", "results")
        },
    }
    for name, df in by_natural_keys.items():
        columns = [column for column in df.columns if not column.endswith("_id")]
        assert inserted[name].count() == len(loader.added[name])
        assert_same_rows(df.select(columns), loader.rows(name, *columns))
    assert read_lake(Warehouse(spark, output_dir)).filter("NOT processed").isEmpty()


def test_shred_matches_sequential_reference_loader(spark, data_dir, output_dir):
    pending = by_hand.lake_documents(data_dir, processed=False)
    loader = by_hand.ReferenceLoader(data_dir).load_all(pending)
    expected_counts = {
        f"new_{table}": loader.tally(table, "doc_id") for table in CORE_FIELDS
    }
    assert_same_rows(
        shred.shred_lake(spark, data_dir, output_dir),
        (
            {
                "doc_id": d["doc_id"],
                "loaded": d.loadable,
                **{k: v[d["doc_id"]] for k, v in expected_counts.items()},
            }
            for d in pending
        ),
    )
    assert shred.shred_lake(spark, data_dir, output_dir).isEmpty()
    assert_warehouse_matches_loader(spark, data_dir, output_dir, loader)

    quarantined = Warehouse(spark, output_dir).read(schemas.REJECTED_ELEMENTS)
    assert {
        row["doc_id"] for row in collect_rows(quarantined.filter("entity = 'document'"))
    } == {document["doc_id"] for document in pending if not document.loadable}
    assert {"bad_value", "unknown_player"} <= {
        row["reason"] for row in collect_rows(quarantined)
    }


def test_interrupted_shred_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, output_dir
):
    pending = by_hand.lake_documents(odd_dir, processed=False)
    Warehouse.branch(spark, odd_dir, output_dir)
    for run, table in enumerate([schemas.PLAYERS, schemas.RESULTS, schemas.LEDGER], 1):
        with pytest.raises(shred.ShredStopped):
            shred.shred_pending(
                Warehouse(spark, output_dir),
                batch_size=11,
                now=repeatable.RUN_TIME,
                should_stop=lambda batch, next_table: batch == 2
                and next_table is table,
            )
        backlog = read_lake(Warehouse(spark, output_dir)).filter("NOT processed")
        assert backlog.count() == len(pending) - 11 * run

    shred.shred_pending(
        Warehouse(spark, output_dir), batch_size=25, now=repeatable.RUN_TIME
    )
    assert_warehouse_matches_loader(
        spark, odd_dir, output_dir, by_hand.ReferenceLoader(odd_dir).load_all(pending)
    )

    seen_players = Warehouse(spark, output_dir).read(schemas.GLOBAL_PLAYERS)
    seen_players = seen_players.filter(F.col("last_seen") == repeatable.RUN_TIME)
    assert {by_hand.key(row["player_name"]) for row in collect_rows(seen_players)} == {
        name for document in pending if document.loadable for name in document.names
    }


def test_rows_and_ids_are_deterministic_under_executor_loss(
    spark, sample_dir, tmp_path
):
    def run_shred(dir_name: str) -> CoreTables:
        warehouse = Warehouse.branch(spark, sample_dir, str(tmp_path / dir_name))
        shred.shred_pending(warehouse, now=repeatable.RUN_TIME)
        return read_core(warehouse)

    with losing_executors(spark):
        recovered_tables = run_shred("disturbed")
    for actual, expected in zip(recovered_tables, run_shred("calm")):
        assert_same_rows(actual, expected)


def test_each_batch_commits_exactly_once_across_restart(spark, odd_dir, tmp_path):
    pending = by_hand.lake_documents(odd_dir, processed=False)[:32]
    warehouse_dir = write_tables(
        tmp_path, lake_documents=[document.row for document in pending]
    )
    with pytest.raises(shred.ShredStopped):
        shred.shred_pending(
            Warehouse(spark, warehouse_dir),
            batch_size=2,
            should_stop=lambda n, _: n == 9,
        )
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.version == 8

    resumed = shred.shred_pending(warehouse, batch_size=2).select(
        "doc_id", "batch_number"
    )
    assert warehouse.version == 16
    assert dict(resumed.collect()) == {
        d["doc_id"]: n // 2 + 1 for n, d in enumerate(pending[16:])
    }


def test_spark_job_count_does_not_scale_with_batch_count(spark, odd_dir, tmp_path):
    rows = [
        document.row
        for document in by_hand.lake_documents(odd_dir, processed=False)[:32]
    ]

    def count_shred_jobs(batch_size: int) -> int:
        warehouse = Warehouse(
            spark, write_tables(tmp_path / str(batch_size), lake_documents=rows)
        )
        n_jobs = count_spark_jobs(
            spark, lambda: shred.shred_pending(warehouse, batch_size=batch_size)
        )
        assert warehouse.version == len(rows) // batch_size
        return n_jobs

    # AQE varies the job count slightly. Allow for that, but not one job per extra batch (14).
    assert 0 < count_shred_jobs(batch_size=2) < count_shred_jobs(batch_size=16) + 14


def test_sessions_actions_and_results_are_written_without_shuffle(
    spark, sample_dir, monkeypatch
):
    plans = {}

    def capture_plans(warehouse, label, changes, *_):
        plans.update(
            {c.table: c.rows._jdf.queryExecution().executedPlan() for c in changes}
        )
        return []

    monkeypatch.setattr(Warehouse, "load", capture_plans)
    shred.shred_lake(spark, sample_dir)
    for table in (schemas.SESSIONS, schemas.ACTIONS, schemas.RESULTS):
        assert "Exchange hashpartitioning" not in plans[table].toString()


def test_next_batch_is_unchanged_above_window_group_limit_threshold(spark, odd_dir):
    lake = read_lake(Warehouse(spark, odd_dir))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        batch_above_threshold = collect_rows(get_next_batch(lake, 4))
    assert_same_rows(get_next_batch(lake, 4), batch_above_threshold)


def test_ids_and_incremental_counts_account_for_loads_by_other_jobs(
    spark, odd_dir, output_dir
):
    warehouse = Warehouse.branch(spark, odd_dir, output_dir)
    shred.shred_pending(warehouse, per_lake=2)
    log_validation(warehouse)

    next_ids = warehouse.notes[shred.SHRED_LABEL]["next_ids"]
    orphans = spark.range(500).selectExpr(
        *(f"id + {n} AS {name}" for name, n in next_ids.items())
    )
    warehouse.load("import", [append(schemas.ACTIONS, orphans)])
    shred.shred_pending(warehouse)

    core = read_core(warehouse)
    assert core.hands.join(orphans, "hand_id").isEmpty()
    assert core.players.join(orphans, "player_id").isEmpty()
    assert core.actions.groupBy("action_id").count().filter("count > 1").isEmpty()
    logged = log_validation(warehouse, only_new=True).select(
        "check_name", "anomaly_count"
    )
    assert_same_rows(logged, anomaly_summary(spark, output_dir))


def test_read_pending_scans_only_new_uploads_after_full_shred(
    spark, odd_dir, output_dir
):
    shred.shred_lake(spark, odd_dir, output_dir)
    ingest_lake_text(spark, odd_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    pending = read_pending(warehouse)
    assert pending.inputFiles() and all(
        "/lake_documents/" in url for url in pending.inputFiles()
    )
    assert_same_rows(
        pending, read_lake(warehouse).filter("NOT processed").drop("processed")
    )


def test_shred_restart_matches_uninterrupted_run(spark, data_dir):
    loader = by_hand.ReferenceLoader(data_dir).load_all(
        by_hand.lake_documents(data_dir, processed=False)
    )
    session_key_by_id = {
        r["session_id"]: by_hand.key(r["session_code"])
        for r in stored(data_dir, schemas.SESSIONS)
    }
    session_id_by_hand = {
        r["hand_id"]: r["session_id"] for r in stored(data_dir, schemas.HANDS)
    }
    counts = {
        f"n_{name}": loader.tally(name, "session_key")
        + Counter(
            session_key_by_id.get(
                r.get("session_id") or session_id_by_hand.get(r["hand_id"])
            )
            for r in stored(data_dir, table)
        )
        for name, table in CORE_FIELDS.items()
        if table is not schemas.GLOBAL_PLAYERS
    }
    assert_same_rows(
        shred.shred_restart(spark, data_dir, batch_size=50),
        (
            {
                "session_key": session_key,
                **{name: count[session_key] for name, count in counts.items()},
            }
            for session_key in counts["n_sessions"]
            if session_key
        ),
    )


def test_rebuild_uses_only_lake_documents(spark, data_dir, output_dir):
    loader = by_hand.ReferenceLoader().load_all(by_hand.lake_documents(data_dir))
    extra_columns = {
        "lake": {row["session_key"]: row["lake"] for row in loader.added["sessions"]},
        "total_pot": loader.tally("hands", "session_key", "pot_size"),
        "total_amount": loader.tally("actions", "session_key", "amount"),
        "total_winnings": loader.tally("results", "session_key", "winnings"),
    }
    counts = by_hand.counts_per_session(
        loader, "documents", "players", "hands", "actions", "results"
    )
    assert_same_rows(
        shred.rebuild_warehouse(spark, data_dir, output_dir),
        (
            {
                **row,
                **{
                    name: values[row["session_key"]]
                    for name, values in extra_columns.items()
                },
            }
            for row in counts
        ),
    )
    rebuilt = Warehouse(spark, output_dir)
    expected_row_counts = [len(loader.added[name]) for name in CORE_FIELDS]
    assert [df.count() for df in read_core(rebuilt)] == expected_row_counts
    assert_same_rows(
        rebuilt.read(schemas.LAKE), Warehouse(spark, data_dir).read(schemas.LAKE)
    )
