"""Tests that sketch estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from feltlake import Warehouse, schemas
from feltlake.analytics import sketches
from feltlake.operators.play import STREETS
from tests.by_hand import key
from tests.support import assert_same_rows, collect_rows, stored, write_tables


def assert_within_tolerance(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_players(spark, data_dir):
    date_by_session = {
        s["session_id"]: s["start_time"].date()
        for s in stored(data_dir, schemas.SESSIONS)
        if s["start_time"]
    }
    names_by_date = defaultdict(list)
    for player in stored(data_dir, schemas.PLAYERS):
        if player["session_id"] in date_by_session and key(player["player_name"]):
            names_by_date[date_by_session[player["session_id"]]].append(
                key(player["player_name"])
            )

    rows = collect_rows(sketches.approx_active_players(spark, data_dir))
    n_seats = {day: len(names) for day, names in names_by_date.items()}
    assert {row["play_date"]: row["n_seats"] for row in rows} == n_seats
    for row in rows:
        window_names = (
            names_by_date.get(row["play_date"] - timedelta(lag), [])
            for lag in range(30)
        )
        assert_within_tolerance(
            row["daily_players"], len(set(names_by_date[row["play_date"]]))
        )
        assert_within_tolerance(row["monthly_players"], len(set().union(*window_names)))


def test_high_cardinality_estimates_ignore_duplicates_and_support_date_ranges(
    spark, tmp_path, output_dir
):
    sessions = [
        {"session_id": day, "start_time": datetime(2025, 1, day)} for day in (1, 2, 3)
    ]
    players = [
        {"session_id": day, "player_name": f"p{day * 3000 + n}"}
        for day in (1, 2, 3)
        for n in range(6000)
    ]
    name_variants = [
        {**player, "player_name": f"{player['player_name'].upper()} "}
        for player in reversed(players)
    ]
    baseline_dir = write_tables(
        tmp_path / "once", game_sessions=sessions, session_players=players
    )
    duplicated_dir = write_tables(
        tmp_path / "twice",
        game_sessions=sessions,
        session_players=name_variants + players,
    )

    baseline = collect_rows(
        sketches.approx_active_players(spark, baseline_dir, output_dir)
    )
    expected = ({**row, "n_seats": 2 * row["n_seats"]} for row in baseline)
    assert_same_rows(sketches.approx_active_players(spark, duplicated_dir), expected)
    warehouse = Warehouse(spark, output_dir)
    assert_within_tolerance(
        sketches.estimate_active_players_between(
            warehouse, date(2025, 1, 2), date(2025, 1, 9)
        ),
        9000,
    )
    assert (
        sketches.estimate_active_players_between(
            warehouse, date(2024, 1, 1), date(2024, 1, 9)
        )
        == 0
    )


def test_bet_quantiles(spark, data_dir):
    def action_sort_key(action):
        return (
            action["action_order"] is not None,
            action["action_order"] or 0,
            action["action_id"],
        )

    pots, pot_fractions = Counter(), defaultdict(list)
    for action in sorted(stored(data_dir, schemas.ACTIONS), key=action_sort_key):
        amount = max(action["amount"] or 0, 0)
        pot = pots[action["hand_id"]]
        street = key(action["street"])
        action_type = key(action["action_type"])
        if amount and pot and street in STREETS and action_type in ("bet", "raise"):
            pot_fractions[street, action_type].append(float(amount) / float(pot))
        pots[action["hand_id"]] += amount

    rows = collect_rows(sketches.approx_bet_quantiles(spark, data_dir))
    actual = sorted(
        (r["street"], r["action_type"], r["percent"], r["n_actions"]) for r in rows
    )
    assert actual == sorted(
        (*group, percent, len(pot_fractions[group]))
        for group in pot_fractions
        for percent in (25, 50, 75, 90, 99)
    )
    for row in rows:
        exact = sorted(pot_fractions[row["street"], row["action_type"]])
        low, high = (
            exact[math.ceil(len(exact) * (row["percent"] + d) / 100) - 1]
            for d in (-1, 1)
        )
        assert low <= row["pot_fraction"] <= high


def assert_heavy_hitter_estimates(spark, data_dir: str) -> None:
    counts = Counter(
        filter(None, (key(a["player_name"]) for a in stored(data_dir, schemas.ACTIONS)))
    )
    total = counts.total()
    rows = collect_rows(sketches.approx_heavy_players(spark, data_dir))
    heavy_hitters = {name for name, n in counts.items() if n >= 0.005 * total}
    assert {row["name_key"] for row in rows} >= heavy_hitters
    for row in rows:
        assert row["total_actions"] == total
        assert counts[row["name_key"]] >= 0.004 * total
        assert abs(row["estimated_actions"] - counts[row["name_key"]]) <= 0.001 * total


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitter_estimates(spark, data_dir)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    names = (
        ["early"] * 1500
        + ["almost"] * 1190
        + [f"p{n}" for n in range(295_810)]
        + ["late"] * 1500
    )
    assert_heavy_hitter_estimates(
        spark, write_tables(tmp_path, hand_actions=[{"player_name": n} for n in names])
    )
