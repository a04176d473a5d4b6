"""Model tests for holdout performance, data leakage and detection of injected cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from feltlake import Warehouse, schemas
from feltlake.models import predictions, renames, screening, styles
from feltlake.models.classifier import MODELS, train_and_score
from feltlake.models.renames import nickname_change_matching
from feltlake.operators.play import DECISION_TYPES, STREETS
from feltlake.plans.pairs import MAX_TILE_MEMBERS
from tests.by_hand import key
from tests.support import assert_same_rows, collect_rows, settings, stored, write_tables


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def count_decisions(data_dir: str) -> dict[str, np.ndarray]:
    """Count the five decision types per player name, preflop (row 0) and postflop (row 1)."""
    counts = defaultdict(lambda: np.zeros((2, 5)))
    for action in stored(data_dir, schemas.ACTIONS):
        name, street, action_type = (
            key(action[c]) for c in ("player_name", "street", "action_type")
        )
        if name and street in STREETS and action_type in DECISION_TYPES:
            counts[name][
                int(street != "preflop"), DECISION_TYPES.index(action_type)
            ] += 1
    return counts


def test_similar_players_match_exact_nearest_neighbors(spark, sample_dir):
    profiles = {
        name: counts.ravel() / counts.sum()
        for name, counts in count_decisions(sample_dir).items()
        if counts.sum() >= 50
    }
    expected = [
        {
            "name_key": name,
            "position": position,
            "neighbor_key": neighbor,
            "distance": float(distance),
        }
        for name, profile in profiles.items()
        for position, (distance, neighbor) in enumerate(
            sorted(
                (np.linalg.norm(profile - p), o)
                for o, p in profiles.items()
                if o != name
            )[:5],
            1,
        )
    ]
    assert_same_rows(styles.approx_similar_players(spark, sample_dir), expected)


def test_style_clusters_are_compact_deterministic_and_persisted(
    spark, large_dir, output_dir
):
    result_df = styles.player_style_clusters(spark, large_dir, output_dir)
    assert_same_rows(
        result_df.drop("cluster"),
        (
            {
                "name_key": name,
                "looseness": counts[0, 2:].sum() / counts[0].sum(),
                "aggression": counts[:, 3:].sum() / max(counts[:, 2:].sum(), 1),
            }
            for name, counts in count_decisions(large_dir).items()
            if counts[0].sum() >= 30
        ),
    )
    players_pdf = result_df.toPandas()
    points = players_pdf[["looseness", "aggression"]].to_numpy()

    def compute_squared_distances(clusters):
        centroids = np.array(
            [points[clusters == c].mean(axis=0) for c in np.unique(clusters)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 4)
        clusters = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(50):
            clusters = compute_squared_distances(clusters).argmin(axis=1)
        return compute_squared_distances(clusters).min(axis=1).sum()

    distances = compute_squared_distances(players_pdf["cluster"].to_numpy())
    assert set(players_pdf["cluster"]) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == players_pdf["cluster"]).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 1.02 * min(
        map(compute_kmeans_cost, range(30))
    )

    assert_same_rows(styles.player_style_clusters(spark, large_dir), result_df)
    assert_same_rows(
        styles.assign_styles(Warehouse(spark, output_dir), result_df.drop("cluster")),
        result_df,
    )


def test_classifier_converges_with_millions_of_duplicate_examples(spark, output_dir):
    examples_df = spark.range(6_000_000).selectExpr(
        "id % 5 = 0 AS held_out",
        "id % 3 AS x",
        "rand(1) < 1 / (1 + exp(9 - 8 * x)) AS label",
    )
    scored_df = train_and_score(
        Warehouse.at(spark, output_dir), "steep", examples_df, ["x"]
    )
    probabilities = [
        prob for _, prob in sorted(scored_df.select("x", "chance").distinct().collect())
    ]
    assert probabilities == pytest.approx(1 / (1 + np.exp([9, 1, -7])), abs=0.002)


def test_fold_model_beats_per_street_baseline(spark, large_dir, output_dir):
    scored_pdf = predictions.fold_prediction(spark, large_dir, output_dir).toPandas()
    actions_pdf = pd.DataFrame(stored(large_dir, schemas.ACTIONS))
    actions_pdf = actions_pdf[
        actions_pdf["action_type"].map(key).isin(["fold", "call", "raise"])
    ]
    joined_pdf = scored_pdf.merge(actions_pdf, on="action_id", validate="1:1")
    assert len(joined_pdf) == len(scored_pdf) == len(actions_pdf)
    assert (joined_pdf["held_out"] == (joined_pdf["hand_id"] % 5 == 0)).all()
    assert (
        joined_pdf["folded"] == (joined_pdf["action_type"].map(key) == "fold")
    ).all()

    joined_pdf["street"] = joined_pdf["street"].map(key).fillna("")
    test_pdf = joined_pdf[joined_pdf["held_out"]]
    baseline = test_pdf["street"].map(
        joined_pdf[~joined_pdf["held_out"]].groupby("street")["folded"].mean()
    )
    loss = log_loss(test_pdf["folded"], test_pdf["p_fold"])
    assert loss <= 0.97 * log_loss(test_pdf["folded"], baseline)
    assert Warehouse(spark, output_dir).read(MODELS).first()[
        "log_loss"
    ] == pytest.approx(loss)


def test_fold_prediction_has_no_leakage_from_current_or_later_actions(
    spark, odd_dir, tmp_path
):
    actions = stored(odd_dir, schemas.ACTIONS)

    def sort_key(action):
        return (
            action["action_order"] is not None,
            action["action_order"] or 0,
            action["action_id"],
        )

    held_out_folds = {
        a["hand_id"]: a
        for a in actions
        if a["hand_id"] % 5 == 0 and key(a["action_type"]) == "fold"
    }
    modified_actions = [
        (
            {**a, "action_type": "raise", "amount": Decimal(77)}
            if a is held_out_folds.get(a["hand_id"])
            else a
        )
        for a in actions
        if sort_key(a) <= sort_key(held_out_folds.get(a["hand_id"], a))
    ]
    action_ids = [action["action_id"] for action in held_out_folds.values()]
    before, after = (
        predictions.fold_prediction(spark, input_dir)
        .toPandas()
        .set_index("action_id")["p_fold"]
        for input_dir in (
            odd_dir,
            write_tables(tmp_path, hand_actions=modified_actions),
        )
    )
    assert action_ids and before.between(0, 1, inclusive="neither").all()
    assert list(before[action_ids]) == list(after[action_ids])


def test_persisted_fold_model_reproduces_held_out_scores(spark, odd_dir, output_dir):
    with pytest.raises(LookupError):
        warehouse = Warehouse(spark, odd_dir)
        predictions.predict_folds(warehouse, warehouse.read(schemas.ACTIONS))
    held_out_df = predictions.fold_prediction(spark, odd_dir, output_dir).where(
        "held_out"
    )
    warehouse = Warehouse(spark, output_dir)
    new_actions_df = warehouse.read(schemas.ACTIONS).where("hand_id % 5 = 0")
    scored_df = predictions.predict_folds(warehouse, new_actions_df)
    assert_same_rows(scored_df, held_out_df.select("action_id", "p_fold"))


def test_showdown_model_meets_auc_threshold_and_beats_base_rate(
    spark, large_dir, output_dir
):
    scored_pdf = predictions.showdown_win_prediction(
        spark, large_dir, output_dir
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf["held_out"]]
    auc = area_under_roc(test_pdf["won"], test_pdf["p_win"])
    assert auc >= 0.60
    train_win_rate = scored_pdf[~scored_pdf["held_out"]]["won"].mean()
    assert log_loss(test_pdf["won"], test_pdf["p_win"]) < log_loss(
        test_pdf["won"], train_win_rate
    )
    model_row = Warehouse(spark, output_dir).read(MODELS).first()
    assert model_row["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_showdown_prediction_has_no_label_leakage(spark, odd_dir, tmp_path):
    results = stored(odd_dir, schemas.RESULTS)
    original_df = predictions.showdown_win_prediction(spark, odd_dir)
    winner_keys = {(r["hand_id"], r["player_id"]) for r in results if r["is_winner"]}
    showdown_keys = {
        (r["hand_id"], r["player_id"]) for r in results if key(r["hand_rank"])
    }
    assert_same_rows(
        original_df.where("p_win > 0 AND p_win < 1").drop("p_win"),
        (
            {
                "hand_id": h,
                "player_id": p,
                "held_out": h % 5 == 0,
                "won": (h, p) in winner_keys,
            }
            for h, p in showdown_keys
        ),
    )
    flipped_results = [
        (
            {**r, "is_winner": not r["is_winner"], "winnings": Decimal(9)}
            if r["hand_id"] % 5 == 0
            else r
        )
        for r in results
    ]
    modified_dir = write_tables(
        tmp_path,
        hand_results=flipped_results,
        hand_actions=stored(odd_dir, schemas.ACTIONS),
    )
    assert_same_rows(
        predictions.showdown_win_prediction(spark, modified_dir).drop("won"),
        original_df.drop("won"),
    )


def test_return_prediction_uses_only_data_before_cutoff(spark, large_dir, tmp_path):
    cutoff = datetime(2025, 7, 30)
    horizon_end = datetime(2025, 9, 28)
    sessions = [s for s in stored(large_dir, schemas.SESSIONS) if s["start_time"]]
    seats = stored(large_dir, schemas.PLAYERS)
    start_times = {s["session_id"]: s["start_time"] for s in sessions}
    starts_by_player = defaultdict(dict)
    for seat in seats:
        if key(seat["player_name"]) and seat["session_id"] in start_times:
            starts_by_player[key(seat["player_name"])][seat["session_id"]] = (
                start_times[seat["session_id"]]
            )

    result_df = predictions.player_return_prediction(spark, large_dir)
    assert_same_rows(
        result_df.drop("p_return"),
        (
            {
                "name_key": name,
                "n_sessions": len(past_starts),
                "days_idle": (cutoff.date() - max(past_starts).date()).days,
                "returned": any(
                    cutoff <= start < horizon_end for start in player_starts.values()
                ),
            }
            for name, player_starts in starts_by_player.items()
            if (
                past_starts := [
                    start for start in player_starts.values() if start < cutoff
                ]
            )
        ),
    )
    result_pdf = result_df.toPandas()
    assert area_under_roc(result_pdf["returned"], result_pdf["p_return"]) >= 0.65

    past_sessions = [session for session in sessions if session["start_time"] < cutoff]
    past_only_dir = write_tables(
        tmp_path, game_sessions=past_sessions, session_players=seats
    )
    assert_same_rows(
        predictions.player_return_prediction(spark, past_only_dir).drop("returned"),
        result_df.drop("returned"),
    )


def generate_tables_with_bots_and_cheaters(seed: int) -> dict[str, list[dict]]:
    """Generate synthetic heads-up games for 40 normal players, two bots and five colluders."""
    rng = random.Random(seed)
    tables = defaultdict(list)
    players = [f"p{n}" for n in range(40)]
    players += ["rigid", "sleepless", "soft a", "soft b", "soft c", "giver", "taker"]
    pairings = [rng.sample(players, 2) for _ in range(500)]
    pairings += [
        ["soft a", "soft b"],
        ["soft b", "soft c"],
        ["giver", "taker"],
        ["p1", "p2"],
    ] * 12
    pairings += [["sleepless", rng.choice(players[:40])] for _ in range(40)]

    def add_row(table: str, id_column: str, **row) -> int:
        tables[table].append({id_column: len(tables[table]), **row})
        return len(tables[table]) - 1

    def generate_action(order: int, names: list[str]) -> dict:
        """Generate one action: both post blinds, then the first may bet the flop and the second checks."""
        street, action_type, amount = (
            ("preflop", "big_blind", 50) if order < 2 else ("flop", "check", 0)
        )
        if (
            order == 2
            and rng.random() < 0.7
            and not all("soft" in name for name in names)
        ):
            action_type = "bet"
            amount = 66 if names[0] == "rigid" else rng.randint(30, 100)
        return {"street": street, "action_type": action_type, "amount": Decimal(amount)}

    for names in pairings:
        hour = rng.randrange(24) if names[0] == "sleepless" else rng.randint(17, 23)
        start = datetime(2025, rng.randint(1, 9), rng.randint(1, 28), hour)
        session_id = add_row(
            "game_sessions",
            "session_id",
            start_time=start,
            end_time=start.replace(minute=30),
        )
        player_ids = {
            name: add_row(
                "session_players", "player_id", session_id=session_id, player_name=name
            )
            for name in names
        }
        for _ in range(6):
            hand_id = add_row("game_hands", "hand_id", session_id=session_id)
            for order, name in enumerate(names * 2):
                actor = {
                    "hand_id": hand_id,
                    "player_id": player_ids[name],
                    "player_name": name,
                }
                add_row(
                    "hand_actions",
                    "action_id",
                    action_order=order,
                    **actor,
                    **generate_action(order, names),
                )
            winner = "taker" if set(names) == {"giver", "taker"} else rng.choice(names)
            pot = sum(action["amount"] for action in tables["hand_actions"][-4:])
            add_row(
                "hand_results",
                "result_id",
                hand_id=hand_id,
                player_id=player_ids[winner],
                winnings=pot,
            )
    return tables


def test_bot_detection_flags_only_injected_bots(spark, tmp_path):
    rows = collect_rows(
        screening.bot_detection(
            spark, write_tables(tmp_path, **generate_tables_with_bots_and_cheaters(1))
        )
    )
    assert {row["name_key"] for row in rows if row["flagged"]} == {"rigid", "sleepless"}


def test_collusion_detection_flags_colluders_but_not_frequent_opponents(
    spark, tmp_path
):
    rows = collect_rows(
        screening.collusion_detection(
            spark, write_tables(tmp_path, **generate_tables_with_bots_and_cheaters(1))
        )
    )
    ring_by_pair = {(row["name_a"], row["name_b"]): row["ring_key"] for row in rows}
    assert ring_by_pair["p1", "p2"] is None
    assert {pair: ring for pair, ring in ring_by_pair.items() if ring} == {
        ("soft a", "soft b"): "soft a",
        ("soft b", "soft c"): "soft a",
        ("giver", "taker"): "giver",
    }


@pytest.mark.parametrize(
    "job",
    [screening.bot_detection, screening.collusion_detection, nickname_change_matching],
)
def test_screening_handles_edge_cases_and_is_deterministic(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), job(spark, data_dir))


def test_nickname_matching_links_renamed_regulars_to_original_names(
    spark, large_dir, tmp_path
):
    tables = {table.name: stored(large_dir, table) for table in schemas.CORE_TABLES}
    start_dates = {
        s["session_id"]: s["start_time"].date()
        for s in tables["game_sessions"]
        if s["start_time"]
    }
    seats = [
        seat for seat in tables["session_players"] if seat["session_id"] in start_dates
    ]
    seat_counts = Counter(filter(None, (key(seat["player_name"]) for seat in seats)))
    regulars = [name for name, _ in seat_counts.most_common(200)[5::5]]

    new_name_by_id = {}
    for n, name in enumerate(regulars):
        player_seats = [seat for seat in seats if key(seat["player_name"]) == name]
        median_date = sorted(start_dates[seat["session_id"]] for seat in player_seats)[
            len(player_seats) // 2
        ]
        new_name_by_id |= {
            seat["player_id"]: f"{name} again"
            for seat in player_seats
            if start_dates[seat["session_id"]] > median_date
        }
        tables["global_players"].append(
            {
                "global_player_id": -n,
                "player_name": f"{name} again",
                "first_seen": datetime(2025, 1, 1, tzinfo=UTC),
            }
        )
    for row in tables["session_players"] + tables["hand_actions"]:
        row["player_name"] = new_name_by_id.get(row["player_id"], row["player_name"])

    matches = collect_rows(
        nickname_change_matching(spark, write_tables(tmp_path, **tables))
    )
    is_correct = [
        f"{key(r['old_name'])} again" == r["new_name"]
        for r in matches
        if r["new_global_id"] <= 0
    ]
    assert sum(is_correct) >= 0.7 * len(regulars)
    assert sum(is_correct) >= 0.9 * len(is_correct)


@pytest.mark.parametrize("tile", ["1000", "5"])
def test_find_opponents_returns_all_pairs_in_large_session(spark, tile):
    seats_df = spark.range(46).selectExpr("1L AS session_id", "string(id) AS name_key")
    with settings(spark, {MAX_TILE_MEMBERS: tile}):
        opponent_pairs = renames._find_opponents(seats_df).collect()
    assert len(opponent_pairs) == len(set(opponent_pairs)) == 46 * 45
