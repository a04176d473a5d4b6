"""Lake and warehouse table definitions: columns, keys and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class ForeignKey:
    """Non-null values of ``column`` must exist in the column of the same name in ``parent``."""

    column: str
    parent: Table
    reason: str


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, constraints and storage layout of a table.

    Parquet does not enforce constraints, so :mod:`feltlake.operators.constraints` applies
    ``required``, ``unique``, ``foreign_keys``, ``defaults`` (SQL expressions) and ``links``.
    ``links`` are soft foreign keys: a dangling reference is set to null and the row is kept.
    ``folders`` maps each partition column to the SQL expression that computes it.
    ``split_bytes`` caps the input split size for tables whose rows are very small on disk.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    links: Mapping[str, Table] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    split_bytes: int | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def quarantine(self) -> Table:
        """The table that stores rejected rows with all their columns and a rejection reason."""
        return Table(
            f"rejected_{self.name}", {**self.columns, "reason": "string"}, self.key
        )


# Landing directory and lake

HISTORY_FILES = Table(
    "history_files",
    {
        "rel_path": "string",
        "content": "binary",
        "creation_time": "timestamp",
        "last_write_time": "timestamp",
    },
    key=("rel_path",),
)

HISTORY_PACK = Table(
    "history_pack",
    {**HISTORY_FILES.columns, "file_size": "bigint", "pack_run": "int"},
    key=HISTORY_FILES.key,
)

_UTC_UPLOAD_DATE = "date_from_unix_date(floor(unix_seconds(upload_time) / 86400))"

LAKE = Table(
    "lake_documents",
    {
        "doc_id": "bigint",
        "lake": "string",
        "file_name": "string",
        "xml_content": "string",
        "upload_time": "timestamp",
        "file_size": "bigint",
        "sha256_hash": "string",
        "original_creation_time": "timestamp",
        "original_last_write_time": "timestamp",
        "processed": "boolean",
        "session_code": "string",
        "rel_path": "string",
        # Always hashes the text, whereas sha256_hash may hash the raw bytes. Null in older rows.
        "text_sha256": "string",
    },
    key=("doc_id",),
    required=(
        "lake",
        "file_name",
        "xml_content",
        "upload_time",
        "file_size",
        "sha256_hash",
    ),
    defaults={"upload_time": "current_timestamp()", "processed": "false"},
    folders={"lake": "lake", "upload_month": f"trunc({_UTC_UPLOAD_DATE}, 'month')"},
)

LAKES = Table(
    "lakes",
    {
        "lake": "string",
        "n_files": "bigint",
        "n_nested": "bigint",
        "total_bytes": "bigint",
        "last_write_time": "timestamp",
    },
    key=("lake",),
)

# Overrides the lake's processed flag, so updating a document's status never rewrites its XML.
LEDGER = Table(
    "shred_ledger",
    {
        "doc_id": "bigint",
        "processed": "boolean",
        "change_time": "timestamp",
        "batch_number": "bigint",
        "session_key": "string",
        "loaded": "boolean",
        "new_sessions": "bigint",
        "new_players": "bigint",
        "new_hands": "bigint",
        "new_actions": "bigint",
        "new_results": "bigint",
        "new_global_players": "bigint",
    },
    key=("doc_id",),
)

REJECTED_FILES = Table(
    "rejected_files",
    {
        "rel_path": "string",
        "byte_hash": "string",
        "lake": "string",
        "reason": "string",
        "content": "binary",
        "last_write_time": "timestamp",
        "upload_time": "timestamp",
    },
    key=("rel_path", "byte_hash"),
)

REJECTED_ELEMENTS = Table(
    "rejected_elements",
    {
        "doc_id": "bigint",
        "entity": "string",
        "hand_position": "int",
        "position": "int",
        "reason": "string",
        "detail": "string",
    },
    key=("doc_id", "entity", "hand_position", "position"),
)

# Core tables

GLOBAL_PLAYERS = Table(
    "global_players",
    {
        "global_player_id": "bigint",
        "player_name": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    key=("global_player_id",),
    required=("player_name", "first_seen"),
    unique=("player_name",),
    defaults={"first_seen": "current_timestamp()"},
)

SESSION_DETAILS = {
    "gametype": "string",
    "limit_type": "string",
    "stakes": "string",
    "currency": "string",
    "tablename": "string",
    "max_players": "int",
    "seats": "int",
    "buy_in": MONEY,
    "rake": MONEY,
    "starting_stack": MONEY,
}

SESSIONS = Table(
    "game_sessions",
    {
        "session_id": "bigint",
        "session_code": "string",
        "lake": "string",
        "game_format": "string",
        **SESSION_DETAILS,
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "upload_time": "timestamp",
        "xml_content": "string",
    },
    key=("session_id",),
    required=("session_code", "lake", "game_format", "upload_time"),
    unique=("session_code",),
    defaults={"upload_time": "current_timestamp()"},
)

PLAYERS = Table(
    "session_players",
    {
        "player_id": "bigint",
        "session_id": "bigint",
        "seat_number": "int",
        "player_name": "string",
        "starting_chips": MONEY,
        "global_player_id": "bigint",
    },
    key=("player_id",),
    required=("session_id",),
    foreign_keys=(
        ForeignKey("session_id", SESSIONS, "no_session"),
        ForeignKey("global_player_id", GLOBAL_PLAYERS, "no_global_player"),
    ),
)

HANDS = Table(
    "game_hands",
    {
        "hand_id": "bigint",
        "session_id": "bigint",
        "hand_number": "bigint",
        "pot_size": MONEY,
        "winner_id": "bigint",
    },
    key=("hand_id",),
    required=("session_id",),
    foreign_keys=(ForeignKey("session_id", SESSIONS, "no_session"),),
    links={"winner_id": PLAYERS},
)

_HAND_AND_PLAYER_FKS = (
    ForeignKey("hand_id", HANDS, "no_hand"),
    ForeignKey("player_id", PLAYERS, "no_player"),
)

ACTIONS = Table(
    "hand_actions",
    {
        "action_id": "bigint",
        "hand_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "street": "string",
        "action_type": "string",
        "amount": MONEY,
        "action_order": "int",
    },
    key=("action_id",),
    required=("hand_id", "player_id"),
    foreign_keys=_HAND_AND_PLAYER_FKS,
    split_bytes=16 << 20,
)

RESULTS = Table(
    "hand_results",
    {
        "result_id": "bigint",
        "hand_id": "bigint",
        "player_id": "bigint",
        "hand_rank": "string",
        "is_winner": "boolean",
        "winnings": MONEY,
    },
    key=("result_id",),
    required=("hand_id", "player_id"),
    foreign_keys=_HAND_AND_PLAYER_FKS,
)

# In dependency order: parent tables come before their children.
CORE_TABLES = (GLOBAL_PLAYERS, SESSIONS, PLAYERS, HANDS, ACTIONS, RESULTS)

VALIDATION_LOG = Table(
    "validation_log",
    {
        "log_id": "bigint",
        "run_id": "string",
        "check_name": "string",
        "anomaly_count": "bigint",
        "sample_data": "string",
        "log_time": "timestamp",
    },
    key=("log_id",),
    required=("run_id", "check_name", "anomaly_count", "log_time"),
    defaults={"log_time": "current_timestamp()"},
)

# Unvalidated source feeds

_TOURNAMENT_TERMS_COLUMNS = {
    "buy_in": MONEY,
    "rake": MONEY,
    "starting_stack": MONEY,
    "total_players": "int",
}
_CASH_TERMS_COLUMNS = {
    "stake_level": "string",
    "min_buy_in": MONEY,
    "max_buy_in": MONEY,
}
_BLIND_LEVEL_COLUMNS = {
    "level_number": "int",
    "small_blind": MONEY,
    "big_blind": MONEY,
    "ante": MONEY,
    "duration_min": "int",
}

TERMS_FEED = Table(
    "session_terms",
    {
        "terms_id": "bigint",
        "session_id": "bigint",
        "kind": "string",
        **_TOURNAMENT_TERMS_COLUMNS,
        "blind_levels": f"array<struct<{','.join(map(':'.join, _BLIND_LEVEL_COLUMNS.items()))}>>",
        **_CASH_TERMS_COLUMNS,
    },
    key=("terms_id",),
)

FINISHES_FEED = Table(
    "tournament_results",
    {
        "result_id": "bigint",
        "session_id": "bigint",
        "player_id": "bigint",
        "finishing_place": "int",
        "payout": MONEY,
    },
    key=("result_id",),
)

REBUYS_FEED = Table(
    "cash_rebuys",
    {
        "rebuy_id": "bigint",
        "session_id": "bigint",
        "player_id": "bigint",
        "rebuy_amount": MONEY,
        "rebuy_time": "timestamp_ntz",
    },
    key=("rebuy_id",),
)

# Tournament and cash tables, loaded from the feeds

TOURNAMENT_SESSIONS = Table(
    "tournament_sessions",
    {"terms_id": "bigint", "session_id": "bigint", **_TOURNAMENT_TERMS_COLUMNS},
    key=("terms_id",),
    required=("session_id",),
    unique=("session_id",),
    foreign_keys=(ForeignKey("session_id", SESSIONS, "unknown_session"),),
)

BLIND_LEVELS = Table(
    "blind_levels",
    {
        "terms_id": "bigint",
        "position": "int",
        "session_id": "bigint",
        **_BLIND_LEVEL_COLUMNS,
    },
    key=("terms_id", "position"),
    foreign_keys=(ForeignKey("terms_id", TOURNAMENT_SESSIONS, "no_header"),),
)

TOURNAMENT_FINISHES = Table(
    "tournament_finishes",
    FINISHES_FEED.columns,
    key=("result_id",),
    required=("session_id", "player_id"),
    foreign_keys=(
        ForeignKey("session_id", TOURNAMENT_SESSIONS, "no_header"),
        ForeignKey("player_id", PLAYERS, "unknown_player"),
    ),
)

CASH_SESSIONS = Table(
    "cash_sessions",
    {"terms_id": "bigint", "session_id": "bigint", **_CASH_TERMS_COLUMNS},
    key=("terms_id",),
    required=("session_id",),
    unique=("session_id",),
    foreign_keys=(ForeignKey("session_id", SESSIONS, "unknown_session"),),
)

SESSION_REBUYS = Table(
    "session_rebuys",
    REBUYS_FEED.columns,
    key=("rebuy_id",),
    required=("session_id", "player_id"),
    foreign_keys=(
        ForeignKey("session_id", CASH_SESSIONS, "no_header"),
        ForeignKey("player_id", PLAYERS, "unknown_player"),
    ),
)

EXTENSION_TABLES = (
    TOURNAMENT_SESSIONS,
    BLIND_LEVELS,
    TOURNAMENT_FINISHES,
    CASH_SESSIONS,
    SESSION_REBUYS,
)

ALL_TABLES = (
    LAKE,
    LAKES,
    LEDGER,
    REJECTED_FILES,
    REJECTED_ELEMENTS,
    *CORE_TABLES,
    VALIDATION_LOG,
    TERMS_FEED,
    FINISHES_FEED,
    REBUYS_FEED,
    *EXTENSION_TABLES,
)
