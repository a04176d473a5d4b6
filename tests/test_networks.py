"""Test player pools, chip flow and skill ratings against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations, product

from feltlake import schemas
from feltlake.analytics.chip_flow import chip_flow_rank
from feltlake.analytics.network import player_pools
from feltlake.analytics.tournaments import tournament_skill_rating
from tests.by_hand import key
from tests.support import assert_same_rows, stored, write_tables


def get_named_seats(data_dir: str) -> dict[int, tuple[int, str]]:
    seats = stored(data_dir, schemas.PLAYERS)
    return {
        seat["player_id"]: (seat["session_id"], name)
        for seat in seats
        if (name := key(seat["player_name"]))
    }


def reference_player_pools(data_dir: str) -> list[dict]:
    rosters = defaultdict(set)
    for session_id, name in get_named_seats(data_dir).values():
        rosters[session_id].add(name)
    adjacency = {name: set() for roster in rosters.values() for name in roster}
    pair_counts = Counter(
        pair for roster in rosters.values() for pair in permutations(roster, 2)
    )
    for (a, b), n_sessions in pair_counts.items():
        if n_sessions > 1:
            adjacency[a].add(b)
    rows = []
    for name in adjacency:
        pool, frontier = set(), {name}
        while frontier:
            pool |= frontier
            frontier = set().union(*(adjacency[member] for member in frontier)) - pool
        rows.append(
            {
                "name_key": name,
                "pool_key": min(pool),
                "pool_size": len(pool),
                "n_links": len(adjacency[name]),
            }
        )
    return rows


def reference_flow_ranks(data_dir: str) -> list[dict]:
    seats = get_named_seats(data_dir)
    sessions = stored(data_dir, schemas.SESSIONS)
    currencies = {
        s["session_id"]: key(s["currency"]) for s in sessions if s["lake"] == "Tables"
    }
    nets = defaultdict(Counter)
    for row in stored(data_dir, schemas.ACTIONS) + stored(data_dir, schemas.RESULTS):
        if seat := seats.get(row["player_id"]):
            nets[row["hand_id"]][seat[1]] += (row.get("winnings") or 0) - (
                row.get("amount") or 0
            )
    flows = defaultdict(lambda: defaultdict(Counter))
    for hand in stored(data_dir, schemas.HANDS):
        net, currency = nets[hand["hand_id"]], currencies.get(hand["session_id"])
        for (loser, loss), (winner, gain) in product((-net).items(), (+net).items()):
            flows[currency][loser][winner] += float(loss * gain) / float((+net).total())
    flows.pop(None, None)

    rows = []
    for currency, outflows in flows.items():
        names = set(outflows).union(*outflows.values())
        scores = dict.fromkeys(names, 1 / len(names))
        for _ in range(20):
            contributions = dict.fromkeys(
                names, sum(scores[name] for name in names - set(outflows)) / len(names)
            )
            for loser, amounts in outflows.items():
                for winner, amount in amounts.items():
                    contributions[winner] += scores[loser] * amount / amounts.total()
            scores = {
                name: 0.15 / len(names) + 0.85 * contributions[name] for name in names
            }
        rows += [
            {"currency_key": currency, "name_key": name, "score": scores[name]}
            for name in names
        ]
    return rows


def test_player_pools_match_reference(spark, data_dir):
    assert_same_rows(player_pools(spark, data_dir), reference_player_pools(data_dir))


def test_player_pools_with_all_players_in_one_session(spark, tmp_path):
    rng = random.Random(2)
    seats = [(0, name) for name in range(300)]
    seats += [(rng.randint(1, 150), rng.randrange(300)) for _ in range(280)]
    rows = [
        {"player_id": player_id, "session_id": session_id, "player_name": f"p{name}"}
        for player_id, (session_id, name) in enumerate(seats)
    ]
    data_dir = write_tables(tmp_path, session_players=rows)
    assert_same_rows(player_pools(spark, data_dir), reference_player_pools(data_dir))


def test_chip_flow_rank_matches_reference(spark, data_dir):
    expected = reference_flow_ranks(data_dir)
    assert expected
    assert_same_rows(chip_flow_rank(spark, data_dir), expected)


def test_chip_flow_rank_with_many_winners_in_one_hand(spark, tmp_path):
    rng = random.Random(4)
    hand_player_pairs = [(0, p) for p in range(80)]
    hand_player_pairs += [(rng.randint(1, 9), rng.randrange(30)) for _ in range(40)]

    def make_rows(amount_column: str) -> list[dict]:
        return [
            {
                "hand_id": hand_id,
                "player_id": player_id,
                amount_column: Decimal(rng.randint(0, 50)),
            }
            for hand_id, player_id in hand_player_pairs
        ]

    data_dir = write_tables(
        tmp_path,
        game_sessions=[{"session_id": 1, "lake": "Tables", "currency": "EUR"}],
        game_hands=[{"hand_id": hand_id, "session_id": 1} for hand_id in range(10)],
        session_players=[
            {"player_id": p, "session_id": 1, "player_name": f"p{p}"} for p in range(80)
        ],
        hand_actions=make_rows("amount"),
        hand_results=make_rows("winnings"),
    )
    assert_same_rows(chip_flow_rank(spark, data_dir), reference_flow_ranks(data_dir))


def reference_skill_ratings(data_dir: str) -> list[dict]:
    seats = get_named_seats(data_dir)
    places_by_session = defaultdict(dict)
    for row in sorted(
        stored(data_dir, schemas.FINISHES_FEED), key=lambda row: row["result_id"]
    ):
        seat = seats.get(row["player_id"])
        if seat and seat[0] == row["session_id"] and (row["finishing_place"] or 0) >= 1:
            places_by_session[seat[0]].setdefault(seat[1], row["finishing_place"])
    opponents, wins = defaultdict(list), Counter()
    for places in places_by_session.values():
        for a, b in permutations(places, 2):
            if places[a] != places[b]:
                opponents[a].append(b)
                wins[a] += places[a] < places[b]
    ratings = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        ratings = {
            name: (wins[name] + 1)
            / (
                2 / (rating + 1)
                + sum(1 / (rating + ratings[other]) for other in opponents[name])
            )
            for name, rating in ratings.items()
        }
    return [
        {
            "name_key": name,
            "n_games": len(opponents[name]),
            "n_wins": wins[name],
            "rating": rating,
        }
        for name, rating in ratings.items()
    ]


def test_skill_ratings_match_reference(spark, data_dir):
    assert_same_rows(
        tournament_skill_rating(spark, data_dir), reference_skill_ratings(data_dir)
    )


def test_chip_flow_rank_ignores_hand_with_many_winners_and_no_losers(spark, tmp_path):
    wins = [(1, 2), *((2, seat) for seat in range(3, 14))]
    data_dir = write_tables(
        tmp_path,
        game_sessions=[{"session_id": 1, "lake": "Tables", "currency": "EUR"}],
        game_hands=[{"hand_id": hand_id, "session_id": 1} for hand_id in (1, 2)],
        session_players=[
            {"player_id": seat, "session_id": 1, "player_name": f"p{seat}"}
            for seat in range(1, 14)
        ],
        hand_actions=[
            {"action_id": 1, "hand_id": 1, "player_id": 1, "amount": Decimal(5)}
        ],
        hand_results=[
            {
                "result_id": seat,
                "hand_id": hand_id,
                "player_id": seat,
                "winnings": Decimal(5),
            }
            for hand_id, seat in wins
        ],
    )
    scores = {
        r.name_key: round(r.score, 4) for r in chip_flow_rank(spark, data_dir).collect()
    }
    assert scores == {"p1": 0.3509, "p2": 0.6491}
