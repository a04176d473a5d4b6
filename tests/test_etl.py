"""End-to-end ETL tests, from landing files to a validated warehouse."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import groupby

import pytest

from feltlake import Warehouse, cli, repeatable, schemas
from feltlake.audit.integrity import validation_log_run
from feltlake.jobs import etl
from feltlake.jobs.landing import discover_lakes
from tests import by_hand
from tests.support import collect_rows, stored, write_file_tree

METRICS = {
    "Sessions": ("sessions", schemas.SESSIONS),
    "Players": ("players", schemas.PLAYERS),
    "Hands": ("hands", schemas.HANDS),
    "Actions": ("actions", schemas.ACTIONS),
    "Results": ("results", schemas.RESULTS),
    "GlobalPlayers": ("global_players", schemas.GLOBAL_PLAYERS),
}

# These sessions and their players are synthetic test data.
CASH_GAME_XML = """<session sessioncode="1001">
  <general><gametype>Holdem NL</gametype><tablename>Aspen 12345</tablename></general>
  <players>
    <player seat="1" name="ace" chips="100.00"/><player seat="2" name="O'Bluff" chips="80.505"/>
  </players>
  <hands>
    <hand id="1" pot="6.00">
      <actions>
        <action order="30" player="ace" street="flop" type="fold"/>
        <action order="15" player="ghost" street="preflop" type="call" amount="3.00"/>
        <action order="9" player="ace" street="preflop" type="raise" amount="3.00"/>
        <action order="20" player="O'Bluff" street="preflop" type="call" amount="3.00"/>
      </actions>
      <results>
        <result player="O'Bluff" handrank="Pair" winner="true" winnings="6.00"/>
        <result player="ace" winnings="0"/>
      </results>
    </hand>
    <hand id="2" pot="4.00">
      <results>
        <result player="ace" handrank="Straight" winner="true" winnings="2.00"/>
        <result player="O'Bluff" handrank="Straight" winner="TRUE" winnings="2.00"/>
      </results>
    </hand>
    <hand id="3" pot="1.00">
      <actions>
        <action order="1" player="ace" street="preflop" type="bet" amount="0.50"/>
        <action order="1" player="O'Bluff" street="preflop" type="fold"/>
        <action player="O'Bluff" street="preflop" type="blind" amount="0.50"/>
      </actions>
    </hand>
  </hands>
</session>"""
TOURNAMENT_XML = """<session sessioncode="2001">
  <general><gametype>Omaha PL</gametype><gametype>ignored</gametype></general>
  <players><player seat="1" name="ACE" chips="1500"/><player seat="2" name="Zoë"/></players>
  <hands>
    <hand id="1" pot="30">
      <actions><action order="1" player="ace" street="preflop" type="bet" amount="30"/></actions>
      <results><result player="ACE" winner="1" winnings="30"/></results>
    </hand>
  </hands>
</session>"""
HEADER_ONLY_XML = "<session><general><gametype>Holdem NL</gametype></general></session>"
FILES = {
    "Tables/1001.xml": f'<?xml version="1.0" encoding="utf-8"?>\n{CASH_GAME_XML}',
    "Tables/copy.xml": CASH_GAME_XML,
    "Tables/broken.xml": '<session sessioncode="1002"><general>',
    "Tournaments/2001.xml": TOURNAMENT_XML,
    "Tournaments/old/2002.xml": HEADER_ONLY_XML,
}


def write_landing_files(root, files: dict[str, str]) -> str:
    return write_file_tree(
        root,
        ({"rel_path": path, "content": text.encode()} for path, text in files.items()),
    )


def test_scheduled_runs_build_warehouse_from_landing_folder(
    spark, tmp_path, output_dir
):
    root = write_landing_files(tmp_path / "history", FILES)
    config = etl.EtlConfig(root, output_dir, hash_mode="text", unique_session=False)

    assert (
        dict(etl.run_scheduled(spark, config, batch_size=1).collect())["StagingPending"]
        == 1
    )
    assert dict(etl.run_scheduled(spark, config, batch_size=1).collect()) == {
        "FilesAdded": 0,
        "DocumentsClaimed": 1,
        "StagingPending": 0,
        "SessionsWithNoHands": 1,
        "HandsWithNoActions": 1,
        "HandsWithNoResults": 1,
        "MultipleWinners": 1,
        "ActionsMissingPlayer": 0,
        "ResultsMissingPlayer": 0,
        "PlayersWithoutGlobal": 0,
    }

    def query_values(query: str) -> list:
        return [row[0] for row in cli.sql(spark, output_dir, query).collect()]

    assert query_values("SELECT session_code FROM game_sessions ORDER BY 1") == [
        "1001",
        "2001",
        "2002",
    ]
    assert query_values("SELECT player_name FROM global_players ORDER BY 1") == [
        "O'Bluff",
        "Zoë",
        "ace",
    ]
    assert query_values("SELECT min(starting_chips) FROM session_players") == [
        Decimal("80.51")
    ]
    assert query_values(
        "SELECT action_type FROM hand_actions ORDER BY hand_id, action_order"
    ) == ("raise call fold blind bet fold bet".split())
    assert query_values(
        "SELECT count(DISTINCT log_id) FROM validation_log GROUP BY run_id"
    ) == [7, 7]
    assert query_values("SELECT rel_path FROM rejected_files") == ["Tables/broken.xml"]
    rejection_reasons = query_values(
        "SELECT reason FROM rejected_elements WHERE detail LIKE '%ghost%'"
    )
    assert rejection_reasons == ["unknown_player"]

    updated_xml = CASH_GAME_XML.replace("</hands>", '<hand id="4"/></hands>').replace(
        "Aspen", "Birch"
    )
    write_landing_files(tmp_path / "history", {"Tables/1001.xml": updated_xml})
    assert dict(
        etl.etl_full_run(spark, output_dir, output_dir, root).collect()
    ) == dict(zip(METRICS, [3, 4, 5, 7, 5, 3]))
    assert query_values("SELECT max(tablename) FROM game_sessions") == ["Aspen 12345"]


def test_discovered_only_skips_undiscovered_lakes(spark, tmp_path, output_dir):
    root = write_landing_files(tmp_path / "history", {"Tables/1001.xml": CASH_GAME_XML})
    discover_lakes(spark, output_dir, output_dir, root)
    write_landing_files(tmp_path / "history", {"Stray/2001.xml": TOURNAMENT_XML})
    etl.run_scheduled(spark, etl.EtlConfig(root, output_dir, discovered_only=True))
    lake_df = Warehouse(spark, output_dir).read(schemas.LAKE)
    assert [row["lake"] for row in lake_df.collect()] == ["Tables"]


def test_failed_step_aborts_run(spark, tmp_path, output_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        etl.run_scheduled(spark, etl.EtlConfig(str(tmp_path / "nowhere"), output_dir))
    assert not Warehouse(spark, output_dir).has(schemas.VALIDATION_LOG)


def test_cli_runs_config_file_and_named_job(spark, tmp_path, capsys):
    config_path = tmp_path / "etl.toml"
    root = write_landing_files(tmp_path / "history", FILES)
    warehouse = str(tmp_path / "warehouse")
    config_path.write_text(
        f'history_root = "{root}"\nwarehouse = "{warehouse}"\nlakes = ["Tables"]\n'
    )

    cli.main(["run", str(config_path), "--since", "2020-01-01"])
    assert "FilesAdded|    1|" in capsys.readouterr().out
    cli.main(
        [
            "recent_validation_log",
            warehouse,
            "--n",
            "3",
            "--save",
            str(tmp_path / "log"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "log")).count() == 3


def test_sql_can_query_quarantine_and_published_tables(spark, odd_dir, output_dir):
    orphans_df = cli.JOBS["relink_orphan_actions"](spark, odd_dir, output_dir)
    quarantined_df = cli.sql(spark, output_dir, "SELECT * FROM rejected_hand_actions")
    assert quarantined_df.count() == orphans_df.filter("outcome != 'relinked'").count()

    for _ in range(2):
        cli.JOBS["hand_archive_nested"](spark, odd_dir, output_dir)
    published_df = cli.sql(spark, output_dir, "SELECT * FROM hand_archive")
    assert published_df.count() == len(stored(odd_dir, schemas.HANDS))
    assert any(
        "/lake=Tables/start_month=2025-03-01/" in url
        for url in published_df.inputFiles()
    )


def build_document_queue(
    data_dir: str, files: list[by_hand.Document], by_bytes: bool
) -> list[by_hand.Document]:
    outcomes = by_hand.upload(files, data_dir, by_bytes)
    added = [file for file, _, outcome in outcomes if outcome == "added"]
    pending = by_hand.lake_documents(data_dir, processed=False)
    return sorted(pending + added, key=lambda document: document["lake"])


def test_full_run_counts_existing_and_new_rows(spark, data_dir):
    files = [file for file in by_hand.history_files(data_dir) if not file["nested"]]
    loader = by_hand.ReferenceLoader(data_dir).load_all(
        build_document_queue(data_dir, files, by_bytes=False)
    )
    assert dict(etl.etl_full_run(spark, data_dir).collect()) == {
        metric: len(stored(data_dir, table)) + len(loader.added[name])
        for metric, (name, table) in METRICS.items()
    }


def test_incremental_run_processes_one_batch_per_lake(spark, data_dir):
    files = [
        f
        for f in by_hand.history_files(data_dir)
        if f["last_write_time"] > repeatable.SINCE
    ]
    pending = build_document_queue(data_dir, files, by_bytes=True)
    claimed = [
        d
        for _, lake_docs in groupby(pending, lambda d: d["lake"])
        for d in list(lake_docs)[:12]
    ]
    loader = by_hand.ReferenceLoader(data_dir).load_all(claimed)

    def count_per_hand(table: str, winners_only: bool = False) -> Counter:
        rows = (
            row for row in loader.added[table] if not winners_only or row["is_winner"]
        )
        return Counter((row["session_key"], row["hand_number"]) for row in rows)

    sessions = sorted(
        stored(data_dir, schemas.SESSIONS), key=lambda row: -row["session_id"]
    )
    session_id_by_key = {
        by_hand.key(row["session_code"]): row["session_id"] for row in sessions
    }
    sessions_with_hands = {row["session_id"] for row in stored(data_dir, schemas.HANDS)}
    sessions_with_hands |= {
        session_id_by_key.get(key, key) for key, _ in count_per_hand("hands")
    }
    all_sessions = {row["session_id"] for row in sessions}
    all_sessions |= set(loader.tally("sessions", "session_key"))

    expected = Counter(dict(cli.JOBS["anomaly_summary"](spark, data_dir).collect()))
    expected.update(
        FilesAdded=sum("content" in document.row for document in pending),
        DocumentsClaimed=len(claimed),
        StagingPending=len(pending) - len(claimed),
        HandsWithNoActions=len(
            count_per_hand("hands").keys() - count_per_hand("actions")
        ),
        HandsWithNoResults=len(
            count_per_hand("hands").keys() - count_per_hand("results")
        ),
        MultipleWinners=sum(
            n > 1 for n in count_per_hand("results", winners_only=True).values()
        ),
    )
    expected["SessionsWithNoHands"] = len(all_sessions - sessions_with_hands)
    result_df = etl.etl_incremental_run(
        spark, data_dir, since=repeatable.SINCE, batch_size=12
    )
    assert {row["metric"]: row["value"] for row in collect_rows(result_df)} == dict(
        expected
    )


def test_each_validation_gets_unique_run_id(spark, tmp_path):
    for _ in range(2):
        log_df = validation_log_run(spark, str(tmp_path), str(tmp_path))
    assert log_df.select("run_id").distinct().count() == 2
