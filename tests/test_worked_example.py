"""Tests for audits and reports on a small synthetic dataset with hand-computed expected rows."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from math import sqrt

import pytest

from tests.support import (
    assert_same_rows,
    make_records,
    run_jobs_concurrently,
    write_tables,
)

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
BLIND_LEVELS = make_records(
    "level_number big_blind duration_min", (2, 8, 10), (1, 4, 20)
)
LOG_TIMESTAMPS = [datetime(2025, 4, day, tzinfo=UTC) for day in (1, 2, 3)]


def at(minutes: int, month: int = 1) -> datetime:
    return datetime(2025, month, 1, 10) + timedelta(minutes=minutes)


TABLES = {
    "lake_documents": make_records(
        "doc_id lake sha256_hash",
        (1, "Tables", "h"),
        (2, "Tables", "h"),
        (3, "Tournaments", "h"),
    ),
    "global_players": make_records(
        "global_player_id player_name", (1, "Ann"), (2, "Bob")
    ),
    "game_sessions": make_records(
        "session_id session_code lake game_format stakes currency max_players start_time end_time",
        (1, "A", "Tables", "Holdem", "1/2", "EUR", 6, at(0), at(60)),
        (2, "a ", "Tournaments", "Holdem", None, "EUR", 6, at(30), at(55)),
        (3, "b", "Tables", "Omaha", None, None, None, at(0, 3), at(60, 3)),
    ),
    "session_players": make_records(
        "player_id session_id player_name starting_chips global_player_id",
        (11, 1, "Ann", 100, 1),
        (12, 1, "Bob", 100, 2),
        (13, 1, "Cy", 100, None),
        (21, 2, "ann ", 50, 1),
        (22, 2, "Bob", 50, 2),
        (31, 3, "ANN", None, 9),
    ),
    "game_hands": make_records(
        "hand_id session_id hand_number pot_size",
        (1, 1, 1, 36),
        (2, 1, 2, 4),
        (3, 2, 2, 10),
        (4, 2, 3, None),
    ),
    "hand_actions": make_records(
        "action_id hand_id player_id player_name street action_type amount",
        (1, 1, 11, "Ann", "preflop", "small_blind", 1),
        (2, 1, 12, "Bob", "preflop", "big_blind", 2),
        (3, 1, 13, "Cy", "preflop", "raise", 6),
        (4, 1, 11, "Ann", "preflop", "raise", 11),
        (5, 1, 12, "Bob", "preflop", "fold", None),
        (6, 1, 13, "Cy", "preflop", "call", 6),
        (7, 1, 11, "Ann", "flop", "bet", 10),
        (8, 1, 13, "Cy", "flop", "fold", None),
        (9, 2, 12, "Bob", "preflop", "small_blind", 1),
        (10, 2, 11, "Ann", "preflop", "big_blind", 2),
        (11, 2, 12, "Bob", "preflop", "call", 1),
        (12, 2, 11, "Ann", "river", "check", None),
        (13, 3, 21, "ann ", "preflop", "big_blind", 4),
        (14, 3, 22, "Bob", "flop", "fold", None),
        (15, 3, 22, "Bob", "preflop", "call", 4),
        (16, 3, 99, None, "fifth", "bet", None),
    ),
    "hand_results": make_records(
        "result_id hand_id player_id hand_rank is_winner winnings",
        (1, 1, 11, None, True, 35),
        (2, 2, 12, "Pair", True, 4),
        (3, 2, 11, "High", False, 0),
        (4, 3, 21, None, True, 6),
        (5, 3, 99, None, True, 2),
    ),
    "session_terms": make_records(
        "terms_id session_id kind max_buy_in buy_in rake total_players blind_levels",
        (1, 1, "Cash", 100, None, None, None, None),
        (2, 2, "Tournament", None, 10, 1, 2, BLIND_LEVELS),
    ),
    "tournament_results": make_records(
        "result_id session_id player_id finishing_place payout",
        (1, 2, 21, 1, 25),
        (2, 2, 22, 3, None),
    ),
    "cash_rebuys": make_records(
        "rebuy_id session_id player_id rebuy_amount rebuy_time",
        (1, 1, 11, 100, at(0)),
        (2, 1, 21, 101, at(61)),
        (3, 1, 12, 0, at(-1)),
    ),
    "validation_log": make_records(
        "log_id run_id check_name anomaly_count log_time",
        (1, "r1", "c", 0, LOG_TIMESTAMPS[0]),
        (2, "r2", "c", 9, LOG_TIMESTAMPS[1]),
        (3, "r2", "c", 2, LOG_TIMESTAMPS[1]),
        (4, "r3", "c", 5, LOG_TIMESTAMPS[2]),
    ),
}

EXPECTED = {
    "sessions_without_hands": [(3, "b")],
    "hands_without_actions": [(4, 3)],
    "hands_without_results": [(4, 3)],
    "multiple_winners": [(3, 2)],
    "actions_missing_player": [(16, 3)],
    "results_missing_player": [(5, 3)],
    "players_without_global": [(13, "Cy"), (31, "ANN")],
    "duplicate_session_codes": [("a", 2)],
    "duplicate_file_hashes": [("Tables", "h", 2)],
    "pot_reconciliation": [
        (3, 10, 8, 8, "pot_mismatch"),
        (4, None, None, None, "no_pot"),
    ],
    "illegal_action_audit": [
        (15, "after_fold", 3, 22),
        (15, "street_backwards", 3, 22),
        (16, "bad_amount", 3, 99),
        (16, "unknown_street", 3, 99),
    ],
    "shared_hand_sessions": [(1, 2, 1, 2, 2, 0.5, True)],
    "prize_pool_audit": [(2, 2, 20, 25, True, 1)],
    "rebuy_limit_audit": [
        *((2, rule, 1) for rule in ("over_limit", "after_end", "not_seated")),
        *((3, rule, 1) for rule in ("no_amount", "before_start")),
    ],
    "anomaly_trend": [
        ("c", "r1", LOG_TIMESTAMPS[0], 0, None, 0, False),
        ("c", "r2", LOG_TIMESTAMPS[1], 2, 2, 1, True),
        ("c", "r3", LOG_TIMESTAMPS[2], 5, 3, 2, False),
    ],
    "hand_replay": [
        (1, 1, 1, 0, 1, 0, 3),
        (2, 1, 2, 1, 3, 1, 3),
        (3, 1, 3, 3, 9, 2, 3),
        (4, 1, 4, 9, 20, 5, 3),
        (5, 1, 5, 20, 20, 10, 2),
        (6, 1, 6, 20, 26, 6, 2),
        (7, 1, 7, 26, 36, 0, 2),
        (8, 1, 8, 36, 36, 10, 1),
        (9, 2, 1, 0, 1, 0, 2),
        (10, 2, 2, 1, 3, 1, 2),
        (11, 2, 3, 3, 4, 1, 2),
        (12, 2, 4, 4, 4, 0, 2),
        (13, 3, 1, 0, 4, 0, 3),
        (14, 3, 2, 4, 4, 0, 2),
        (15, 3, 3, 4, 8, 4, 2),
        (16, 3, 4, 8, 8, 0, 2),
    ],
    "tournament_stack_history": [
        (3, 21, 2, 1, 2, 52, 1),
        (3, 22, 2, 1, -4, 46, 2),
        (4, 21, 2, 2, 0, 52, 1),
        (4, 22, 2, 2, 0, 46, 2),
    ],
    "preflop_stats": [
        ("ann", 3, 1, 1, 1, 1, 1 / 3, 1 / 3, 1.0),
        ("bob", 3, 2, 0, 0, 0, 2 / 3, 0.0, None),
        ("cy", 1, 1, 1, 0, 0, 1.0, 1.0, None),
    ],
    "continuation_bets": [("ann", 1, 1, 1, 1.0)],
    "showdown_stats": [
        ("ann", 2, 1, 0, 0.5, 0.0),
        ("bob", 2, 1, 1, 0.5, 1.0),
        ("cy", 1, 0, 0, 0.0, None),
    ],
    "position_profit": [
        (2, 1, 1, 1, 1.0),
        (2, 2, 1, 0, -1.0),
        (3, 1, 2, 2, 3.5),
        (3, 2, 2, 0, -1.0),
        (3, 3, 2, 1, -2.75),
    ],
    "rolling_looseness": [
        ("ann", 1, 1, True, 1.0, 1.0),
        ("ann", 2, 2, False, 0.5, 0.5),
        ("ann", 3, 3, False, 1 / 3, 1 / 3),
        ("bob", 1, 1, False, 0.0, 0.0),
        ("bob", 2, 2, True, 0.5, 0.5),
        ("bob", 3, 3, True, 2 / 3, 2 / 3),
        ("cy", 1, 1, True, 1.0, 1.0),
    ],
    "betting_lines": [
        ("preflop:raise flop:bet", 1, 1, 1.0),
        ("preflop:raise-call flop:fold", 1, 0, 0.0),
        ("preflop:fold", 1, 0, 0.0),
        ("preflop:call", 1, 1, 1.0),
        ("preflop:call flop:fold", 1, 0, 0.0),
        ("river:check", 1, 0, 0.0),
    ],
    "street_funnel": [("holdem", 6, 4, 3, 1, 1, 1)],
    "cash_profit_leaderboard": [
        ("eur", "ann", 1, 2, 24, 35, 11, 1),
        ("eur", "bob", 1, 2, 4, 4, 0, 2),
        ("eur", "cy", 1, 1, 12, 0, -12, 3),
    ],
    "win_rate_by_stakes": [
        ("ann", 2, 2, 275.0, 75 / sqrt(2)),
        ("bob", 2, 2, 0.0, 20 / sqrt(2)),
        ("cy", 2, 1, -600.0, None),
    ],
    "bankroll_drawdown": [
        ("ann", "eur", 2, 11, 13, 2, 2),
        ("bob", "eur", 2, 0, 0, 2, 1),
        ("cy", "eur", 1, -12, 0, 12, 1),
    ],
    "head_to_head": [
        ("ann", "bob", 3, 2, 1, 0),
        ("ann", "cy", 1, 1, 0, 0),
        ("bob", "cy", 1, 0, 0, 0),
    ],
    "player_sittings": [
        ("ann", at(0), at(60), 2, 2),
        ("ann", at(0, 3), at(60, 3), 1, 1),
        ("bob", at(0), at(60), 2, 2),
        ("cy", at(0), at(60), 1, 1),
    ],
    "traffic_rollup": [
        (0, None, None, None, 3, 4, 6, 3),
        (1, "Tables", None, None, 2, 2, 4, 3),
        (1, "Tournaments", None, None, 1, 2, 2, 2),
        (2, "Tables", "holdem", None, 1, 2, 3, 3),
        (2, "Tables", "omaha", None, 1, 0, 1, 1),
        (2, "Tournaments", "holdem", None, 1, 2, 2, 2),
        (3, "Tables", "holdem", JANUARY, 1, 2, 3, 3),
        (3, "Tables", "omaha", MARCH, 1, 0, 1, 1),
        (3, "Tournaments", "holdem", JANUARY, 1, 2, 2, 2),
    ],
    "biggest_pots": [
        ("eur", JANUARY, 1, 1, 36, ["ann"]),
        ("eur", JANUARY, 2, 2, 4, ["bob"]),
    ],
    "tournament_roi": [
        ("ann", "eur", 1, 1, 1, 11, 25, 14 / 11),
        ("bob", "eur", 1, 0, 0, 11, 0, -1.0),
    ],
    "blind_level_reached": [(2, 2, 8, None, at(50), False)],
    "player_retention": [(JANUARY, 0, 3, 3, 1.0), (JANUARY, 2, 1, 3, 1 / 3)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("example"), **TABLES)
    return run_jobs_concurrently(spark, data_dir, [*EXPECTED, "hand_archive_nested"])


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    result = results[name].result()
    assert_same_rows(
        result.to_pylist(), make_records(" ".join(result.column_names), *EXPECTED[name])
    )


def test_nested_archive_preserves_action_and_result_order(results):
    archive = results["hand_archive_nested"].result()
    hands = {hand.pop("hand_id"): hand for hand in archive.to_pylist()}
    assert list(hands[4].values()) == [3, None, "a ", "Tournaments", JANUARY, [], []]
    assert [
        tuple(entry.values()) for entry in hands[3]["actions"] + hands[3]["results"]
    ] == [
        ("ann ", "preflop", "big_blind", 4),
        ("Bob", "flop", "fold", None),
        ("Bob", "preflop", "call", 4),
        (None, "fifth", "bet", None),
        ("ann ", None, True, 6),
        (None, None, True, 2),
    ]
