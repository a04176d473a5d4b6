"""Generate small random tables in which nearly every row is an edge case.

All names, documents and corrupted files are synthetic. Values are sampled from small pools so that
duplicates, ties, spelling variants, nulls and orphaned foreign keys frequently occur together.
"""

from __future__ import annotations

import hashlib
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

PLAYER_NAMES = [
    *["Owner"] * 4,
    *[
        "OWNER ",
        "ann",
        "Ann",
        " ann",
        "Zoë",
        "ZOË  ",
        "zoe",
        "Тихий",
        "тихий",
        "🂡 ace",
        "ｚ",
    ],
    *["o'b & <c>", "bob", "cy", "dee", "eve", "", "  ", None],
]
SESSION_CODES = [
    "1001",
    "1002",
    "1003",
    "Rg7",
    "RG7 ",
    "rg7",
    " rg7",
    "x.y",
    "Ünï",
    "üNÏ",
    "",
    " ",
]
LAKES = [
    "Tables",
    "Tables",
    "Tournaments",
    "Tournaments",
    "tables",
    "Speed Tables 2",
    "007",
    "é=%",
]
STREETS = [*["preflop"] * 5, *["flop"] * 3, "turn", "river"]
STREETS += ["Flop ", "PREFLOP", "showdown", "", None]
ACTION_TYPES = [
    *[
        "fold",
        "check",
        "call",
        "call",
        "bet",
        "bet",
        "raise",
        "raise",
        "ante",
        "small_blind",
    ],
    *["big_blind", "BIG_BLIND", "Fold ", "RAISE", "muck", "", None],
]
HAND_RANKS = ["Pair", "pair ", "Flush", "", " ", None, None]
STAKES = ["0.05/0.10", "0.05/0.1", "1/2", "1/2"]
STAKES += ["0/0", "1/2\n", "€1/€2", "1/2.555", "1/2/3", "", None]
AMOUNTS = [*(Decimal(text) for text in "0 0.05 0.10 1 1 2 2.50 7 40 -3".split()), None]

INTEGER_TEXTS = ["1", "2", "2", "3", "007", "7", " 4\t", "+5", "-1", "10", "", " "]
INTEGER_TEXTS += ["1.0", "1e1", "٣", "2147483648", "9223372036854775808", None]
MONEY_TEXTS = ["1", "2.5", "10.005", "-0.005", " 3.10\n", "+4", ""]
MONEY_TEXTS += ["1,500", "1e3", ".5", "5.", "NaN", "99999999999999999", None]
TIMESTAMP_TEXTS = [
    *[
        "2025-03-09T02:30:00",
        "2025-10-15 10:00:00.1234567",
        " 2025-10-15T10:00:00+02:00\n",
    ],
    *[
        "2025-10-15T10:00:00.5Z",
        "2025-02-30T00:00:00",
        "2025-10-15",
        "15-10-2025 12:00:00",
    ],
    *["2025-10-15T24:00:00", "2025-10-15T10:00:007", "0000-01-01T00:00:00", "", None],
]
BOOLEAN_TEXTS = ["true", "true", "TRUE ", " true", "1", "false", "", None]

# Just before the spring-forward DST transition in New York.
CLOCK_START = datetime(2025, 3, 9, 1)
UPLOAD_START = datetime(2025, 10, 14, 22, tzinfo=UTC)

XML_CORRUPTIONS = [
    lambda text: text[: len(text) // 2],
    lambda text: text + "trailing",
    lambda text: text + text,
    lambda text: text + "<other/>",
    lambda text: text.replace("<general>", "<general>&", 1),
    lambda text: "<!DOCTYPE session>" + text,
    lambda text: text.replace("session", "Session"),
    lambda text: f"<settings>{text}</settings>",
]
ENCODERS = [
    *[lambda text: text.encode()] * 3,
    lambda text: f'<?xml version="1.0" encoding="utf-8"?>\n{text}'.encode(),
    lambda text: f'\ufeff<?XML version="1.0"?> \r\n{text}'.encode(),
    lambda text: f'<?xml version="1.0"\n?>{text}'.encode(),
    lambda text: f'\ufeff<?xml version="1.0" encoding="utf-16"?>{text}'.encode(
        "utf-16-le"
    ),
    lambda text: f"\ufeff{text}".encode("utf-16-be"),
    lambda text: f"\ufeff{text}".encode("utf-16-le")[:-1],
    lambda text: text.encode() + b"\xc3",
]


def generate_session_xml(rng: random.Random) -> str:
    """Generate session XML with repeated containers, invalid values and irrelevant nodes."""
    player_names = rng.sample(PLAYER_NAMES, 6)

    def repeat_with_noise(factory, max_count: int) -> str:
        noise = [
            "",
            "",
            "",
            "\r\n ",
            "<!-- <hand id='9'/> -->",
            "<note><player name='no'/></note>",
        ]
        return "".join(
            factory() + rng.choice(noise) for _ in range(rng.randint(0, max_count))
        )

    def make_element(tag: str, inner: str = "", **pools: list) -> str:
        values = {name: rng.choice(pool) for name, pool in pools.items()}
        attributes = "".join(
            f" {k}={quoteattr(v)}" for k, v in values.items() if v is not None
        )
        return (
            f"<{tag}{attributes}>{inner}</{tag}>" if inner else f"<{tag}{attributes}/>"
        )

    def make_containers(tag: str, factory, max_count: int) -> str:
        return "".join(
            make_element(tag, repeat_with_noise(factory, max_count))
            for _ in range(rng.choice([0, 1, 1, 1, 2, 2]))
        )

    def make_text_element(tag: str, pool: list) -> str:
        text = rng.choice(pool)
        if text is None:
            return ""
        return make_element(tag, rng.choice([escape(text), f"<![CDATA[{text}]]>"]))

    def make_general() -> str:
        pools = {
            "gametype": [*["Holdem NL"] * 8, " Omaha ", "", " ", None],
            "tablename": [
                " Elm, 9000000001 ",
                "12345 0012345678",
                "x19000000001",
                "Oak",
                " ",
                None,
            ],
            **dict.fromkeys(
                ["limit_type", "currency"], ["EUR", " Name='x'> ", "", None]
            ),
            "stakes": STAKES,
            **dict.fromkeys(["max_players", "seats"], INTEGER_TEXTS),
            **dict.fromkeys(["buy_in", "rake", "starting_stack"], MONEY_TEXTS),
            **dict.fromkeys(["startdate", "enddate"], TIMESTAMP_TEXTS),
        }
        return f"<general>{''.join(make_text_element(tag, pool) for tag, pool in pools.items())}</general>"

    def make_player() -> str:
        tag = rng.choice([*["player"] * 15, "Player"])
        return make_element(
            tag,
            seat=INTEGER_TEXTS,
            name=player_names,
            chips=MONEY_TEXTS,
            Seat=[*[None] * 15, "9"],
        )

    def make_action() -> str:
        return make_element(
            "action",
            order=INTEGER_TEXTS,
            player=player_names,
            street=STREETS,
            type=ACTION_TYPES,
            amount=MONEY_TEXTS,
        )

    def make_result() -> str:
        return make_element(
            "result",
            player=player_names,
            handrank=HAND_RANKS,
            winner=BOOLEAN_TEXTS,
            winnings=MONEY_TEXTS,
        )

    def make_hand() -> str:
        inner = make_containers("actions", make_action, 6) + make_containers(
            "results", make_result, 6
        )
        return make_element("hand", inner, id=INTEGER_TEXTS, pot=MONEY_TEXTS)

    header = make_general() + repeat_with_noise(make_general, 1)
    body = (
        header
        + make_containers("players", make_player, 7)
        + make_containers("hands", make_hand, 4)
    )
    return make_element(
        "session",
        body,
        sessioncode=[*SESSION_CODES, *map(str, range(2001, 2009)), None, None],
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)

    def make_rows(n: int, id_column: str, **pools) -> list[dict]:
        ids = rng.sample(range(1, n + n // 8 + 2), n)
        return [
            {id_column: i, **{k: rng.choice(pool) for k, pool in pools.items()}}
            for i in ids
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 5)

    xml_texts = [generate_session_xml(rng) for _ in range(50)]
    xml_texts += [corrupt(rng.choice(xml_texts)) for corrupt in XML_CORRUPTIONS]
    local_times = [CLOCK_START + timedelta(minutes=10 * step) for step in range(24)]
    local_times += [
        CLOCK_START + timedelta(days=days) for days in (-9, 23, 60, 130, 150, 300)
    ]
    local_times += [None] * 2
    utc_times = [
        UPLOAD_START + timedelta(hours=h, microseconds=h % 2)
        for h in (-999, -30, 0, 1, 2, 3, 41)
    ]
    file_names = [
        f"{stem}{extension}"
        for stem in ("1001", "rg7", "x.y", "2001")
        for extension in (".xml", ".XML")
    ]
    small_ints = [*range(-1, 7), None]
    session_ids = range(1, 36)
    player_ids = range(1, 190)
    hand_ids = range(1, 115)

    def make_file_content() -> bytes:
        return (
            rng.choice(ENCODERS)(rng.choice(xml_texts[20:]))
            if rng.random() < 0.97
            else b""
        )

    folders = [
        "",
        *(f"{lake}/{sub}" for lake in LAKES for sub in ("", "", "", "old/", "a b/c/")),
    ]
    basenames = [
        *file_names,
        *(f"f{i}.xml" for i in range(12)),
        "notes.txt",
        "a.xml.bak",
    ]
    files = [
        {
            "rel_path": path,
            "content": make_file_content(),
            "creation_time": rng.choice([*utc_times, None]),
            "last_write_time": rng.choice(utc_times).replace(microsecond=0),
        }
        for path in sorted(
            {rng.choice(folders) + rng.choice(basenames) for _ in range(130)}
        )
    ]

    documents = make_rows(
        90,
        "doc_id",
        lake=[*LAKES, *LAKES, "", ".."],
        file_name=[*file_names, ".xml", "..", "a/b.xml", "a\\b.xml"],
        xml_content=xml_texts[:35] + xml_texts[50:],
        upload_time=utc_times,
        file_size=range(1, 999),
        original_last_write_time=[*utc_times, None],
        processed=[True, False, False],
        session_code=[*SESSION_CODES, *[None] * 20],
    )
    for document in documents:
        hash_input = (
            document["xml_content"] if rng.random() < 0.85 else rng.choice(xml_texts)
        )
        document["sha256_hash"] = hashlib.sha256(hash_input.encode()).hexdigest()

    players = make_rows(
        160,
        "player_id",
        session_id=session_ids,
        seat_number=small_ints,
        player_name=PLAYER_NAMES,
        starting_chips=AMOUNTS,
        global_player_id=[*range(1, 14), None],
    )

    def assign_mostly_valid_keys(rows: list[dict]) -> list[dict]:
        for row in rng.sample(rows, len(rows) * 3 // 4):
            player = rng.choice(players)
            row.update(session_id=player["session_id"], player_id=player["player_id"])
        return rows

    def make_blind_levels() -> list:
        levels = make_rows(
            6,
            "level_number",
            big_blind=AMOUNTS,
            ante=AMOUNTS,
            duration_min=[10, 10, 30, 0, None],
        )
        return [
            {**level, "level_number": rng.choice(small_ints)} for level in levels
        ] + [None]

    feed_keys = {
        "session_id": [*session_ids, None],
        "player_id": [*player_ids, *[None] * 20],
    }
    return {
        "history_files": files,
        "lake_documents": documents,
        "global_players": make_rows(
            10,
            "global_player_id",
            player_name=PLAYER_NAMES[:-1],
            first_seen=utc_times,
            last_seen=[*utc_times, None],
        ),
        "game_sessions": make_rows(
            30,
            "session_id",
            session_code=[*SESSION_CODES, *map(str, range(3001, 3012))],
            lake=[*LAKES, "Tables", "Tables", ""],
            game_format=["Holdem NL", "holdem nl ", "Omaha", ""],
            gametype=["Holdem NL", None],
            stakes=STAKES,
            currency=["EUR", "eur ", "EUR", "USD", "", None],
            max_players=[2, 6, None],
            buy_in=AMOUNTS,
            start_time=local_times,
            end_time=local_times,
            upload_time=utc_times,
        ),
        "session_players": players,
        "game_hands": make_rows(
            100,
            "hand_id",
            session_id=session_ids,
            hand_number=small_ints,
            pot_size=AMOUNTS,
        ),
        "hand_actions": _with_duplicate_actions(
            rng,
            make_rows(
                700,
                "action_id",
                hand_id=[*hand_ids[5:], *[7] * 50],
                player_id=[*player_ids[:14], 900],
                player_name=PLAYER_NAMES,
                street=STREETS,
                action_type=ACTION_TYPES,
                amount=AMOUNTS,
                action_order=small_ints,
            ),
        ),
        "hand_results": make_rows(
            260,
            "result_id",
            hand_id=[*hand_ids, *[7] * 30],
            player_id=[*player_ids[:16], 901],
            hand_rank=HAND_RANKS,
            is_winner=[True, True, False, None],
            winnings=AMOUNTS,
        ),
        "session_terms": with_duplicates(
            make_rows(
                70,
                "terms_id",
                session_id=[*session_ids, None, None],
                kind=["Tournament", "tournament ", "Cash", "CASH", "other", None],
                buy_in=AMOUNTS,
                rake=AMOUNTS,
                total_players=small_ints,
                blind_levels=[None, [], *(make_blind_levels() for _ in range(12))],
                max_buy_in=AMOUNTS,
            )
        ),
        "tournament_results": with_duplicates(
            assign_mostly_valid_keys(
                make_rows(
                    170,
                    "result_id",
                    **feed_keys,
                    finishing_place=small_ints,
                    payout=AMOUNTS,
                )
            )
        ),
        "cash_rebuys": with_duplicates(
            assign_mostly_valid_keys(
                make_rows(
                    150,
                    "rebuy_id",
                    **feed_keys,
                    rebuy_amount=AMOUNTS,
                    rebuy_time=[
                        *local_times,
                        *(
                            t + timedelta(seconds=s)
                            for t in local_times[:24:3]
                            for s in (1e-6, 590)
                        ),
                    ],
                )
            )
        ),
        "validation_log": make_rows(
            60,
            "log_id",
            run_id=[f"run-{n}" for n in range(14)],
            check_name=["MultipleWinners", "HandsWithNoActions", "multiplewinners"],
            anomaly_count=[0, 0, 1, 5, 9],
            sample_data=["1,2", None],
            log_time=[*utc_times, datetime(2025, 11, 1, tzinfo=UTC)],
        ),
    }


def _with_duplicate_actions(rng: random.Random, actions: list[dict]) -> list[dict]:
    duplicates = rng.choices(actions, k=len(actions) // 10)
    return actions + [
        {**row, "action_id": 1000 + n} for n, row in enumerate(duplicates)
    ]
