"""Plain-Python reference loader that processes files, documents and elements sequentially."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.etree import ElementTree
from xml.parsers import expat

from feltlake import schemas
from tests.support import stored

XML_WHITESPACE = " \t\r\n"


def key(text: str | None) -> str | None:
    return (text or "").rstrip(" ").lower() or None


def sha256(data: str | bytes | None) -> str | None:
    if data is None:
        return None
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def stem(path: str) -> str:
    return path.rsplit(".", 1)[0]


def as_text(text: str | None) -> str | None:
    return text or None


def as_int(text: str | None, bits: int = 32) -> int | None:
    text = (text or "").strip(XML_WHITESPACE)
    if re.fullmatch("[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    ):
        return int(text)
    return None


def as_bigint(text: str | None) -> int | None:
    return as_int(text, 64)


def as_money(text: str | None) -> Decimal | None:
    text = (text or "").strip(XML_WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=99))
    return value if abs(value) < 10**16 else None


def as_time(text: str | None) -> datetime | None:
    pattern = (
        r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|[+-]\d\d:\d\d)?"
    )
    if not (
        match := re.fullmatch(pattern, (text or "").strip(XML_WHITESPACE), re.ASCII)
    ):
        return None
    *fields, fraction = match.groups("0")
    try:
        return datetime(*map(int, fields), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


GENERAL_FIELD_PARSERS = {
    **dict.fromkeys(
        ["gametype", "limit_type", "stakes", "currency", "tablename"], as_text
    ),
    **dict.fromkeys(["max_players", "seats"], as_int),
    **dict.fromkeys(["buy_in", "rake", "starting_stack"], as_money),
    **dict.fromkeys(["startdate", "enddate"], as_time),
}


def text_of(content: bytes) -> str | None:
    encoding = "utf-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-8-sig"
    try:
        text = content.decode(encoding)
    except UnicodeDecodeError:
        return None
    if text[:5].lower() == "<?xml" and "?>" in text.split("\n")[0][5:]:
        return text[text.index("?>", 5) + 2 :].lstrip(XML_WHITESPACE)
    return text


def parse_xml(text: str | None) -> ElementTree.Element | None:
    """Return the root element without expanding namespaces, or None for bad XML or a DOCTYPE."""
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    doctypes = []
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.StartDoctypeDeclHandler = lambda *doctype: doctypes.append(doctype)
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return None
    return None if doctypes else builder.close()


class Document:
    """A parsed lake row or history file."""

    def __init__(self, row: dict):
        self.row = row
        root = parse_xml(row["xml_content"])
        self.is_session = root is not None and root.tag == "session"
        self.root = root if self.is_session else ElementTree.Element("nothing")
        self.attribute = self.root.get("sessioncode") or None
        self.code = (
            (self.attribute or stem(row["file_name"])) if self.is_session else None
        )
        self.key = key(self.code)
        self.loadable = bool(self.key and key(self.raw("gametype")))
        self.players = self.root.findall("players/player")
        self.hands = self.root.findall("hands/hand")
        self.names = {key(player.get("name")) for player in self.players} - {None}
        self.numbers = {as_bigint(hand.get("id")) for hand in self.hands} - {None}

    def __getitem__(self, column: str):
        return self.row[column]

    def raw(self, name: str) -> str | None:
        return self.root.findtext(f"general/{name}")

    def value(self, name: str):
        return GENERAL_FIELD_PARSERS[name](self.raw(name))

    def details(self) -> dict:
        return {name: self.value(name) for name in schemas.SESSION_DETAILS}


def history_files(data_dir: str) -> list[Document]:
    """Return the non-empty XML history files in lake directories, sorted by path."""
    return [
        Document(
            {
                **row,
                "lake": segments[0],
                "file_name": segments[-1],
                "nested": len(segments) > 2,
                "xml_content": text_of(row["content"]),
            }
        )
        for row in sorted(
            stored(data_dir, schemas.HISTORY_FILES), key=lambda row: row["rel_path"]
        )
        if len(segments := row["rel_path"].split("/")) > 1
        and row["content"]
        and row["rel_path"].lower().endswith(".xml")
    ]


def lake_documents(data_dir: str, processed: bool | None = None) -> list[Document]:
    """Return staged documents sorted by lake and ID, optionally filtered by ``processed``."""
    rows = sorted(
        stored(data_dir, schemas.LAKE), key=lambda row: (row["lake"], row["doc_id"])
    )
    return [Document(row) for row in rows if processed in (None, row["processed"])]


def read_documents_in_upload_order(data_dir: str) -> list[Document]:
    """Return staged documents sorted by upload time and ID."""
    return sorted(
        lake_documents(data_dir), key=lambda d: (d["upload_time"], d["doc_id"])
    )


def upload(
    files: Iterable[Document], data_dir: str, by_bytes: bool
) -> list[tuple[Document, str, str]]:
    """Simulate an upload and return each file with its hash and outcome.

    Files are deduplicated by hash within each lake. With ``by_bytes``, hash the raw bytes
    instead of the decoded XML and also deduplicate by session code.
    """
    lake_rows = stored(data_dir, schemas.LAKE)
    seen_hashes = {(row["lake"], row["sha256_hash"]) for row in lake_rows}
    seen_session_keys = {(row["lake"], key(row["session_code"])) for row in lake_rows}
    outcomes = []
    for file in files:
        digest = sha256(file["content" if by_bytes else "xml_content"])
        if not file.is_session:
            outcome = "rejected"
        elif (file["lake"], digest) in seen_hashes:
            outcome = "duplicate_hash"
        elif by_bytes and file.key and (file["lake"], file.key) in seen_session_keys:
            outcome = "duplicate_session"
        else:
            outcome = "added"
            seen_session_keys.add((file["lake"], file.key))
        seen_hashes.add((file["lake"], digest))
        outcomes.append((file, digest, outcome))
    return outcomes


class ReferenceLoader:
    """Loads documents sequentially and records the rows inserted for each one."""

    def __init__(self, data_dir: str | None = None):
        def read_rows(table: schemas.Table) -> list[dict]:
            return stored(data_dir, table) if data_dir else []

        session_keys = {
            row["session_id"]: key(row["session_code"])
            for row in read_rows(schemas.SESSIONS)
        }
        self.seen = {
            *(("sessions", session_key) for session_key in session_keys.values()),
            *(
                ("players", session_keys.get(r["session_id"]), key(r["player_name"]))
                for r in read_rows(schemas.PLAYERS)
            ),
            *(
                ("hands", session_keys.get(r["session_id"]), r["hand_number"])
                for r in read_rows(schemas.HANDS)
            ),
            *(
                ("global_players", key(r["player_name"]))
                for r in read_rows(schemas.GLOBAL_PLAYERS)
            ),
        }
        self.added: dict[str, list[dict]] = defaultdict(list)

    def load_all(self, documents: Iterable[Document]) -> ReferenceLoader:
        for document in documents:
            if document.loadable:
                self._load(document)
        return self

    def rows(self, table: str, *columns: str) -> list[dict]:
        return [{name: row[name] for name in columns} for row in self.added[table]]

    def tally(
        self, table: str, group_column: str, sum_column: str | None = None
    ) -> Counter:
        totals = Counter()
        for row in self.added[table]:
            totals[row[group_column]] += (row[sum_column] or 0) if sum_column else 1
        return totals

    def _load(self, document: Document) -> None:
        def insert(table: str, *unique_key, **values) -> bool:
            if unique_key and (table, *unique_key) in self.seen:
                return False
            self.seen.add((table, *unique_key))
            lineage = {
                "doc_id": document.row.get("doc_id"),
                "session_key": document.key,
            }
            self.added[table].append({**lineage, **values})
            return True

        def has_session_player(element: ElementTree.Element) -> bool:
            name = key(element.get("player"))
            return name is not None and ("players", document.key, name) in self.seen

        insert("documents")
        insert(
            "sessions",
            document.key,
            session_code=document.code,
            lake=document["lake"],
            game_format=document.value("gametype"),
            start_time=document.value("startdate"),
            end_time=document.value("enddate"),
            xml_content=document["xml_content"],
            **document.details(),
        )
        for player in document.players:
            if name := key(player.get("name")):
                name_fields = {"name_key": name, "player_name": player.get("name")}
                seat = as_int(player.get("seat"))
                chips = as_money(player.get("chips"))
                insert(
                    "players",
                    document.key,
                    name,
                    seat_number=seat,
                    starting_chips=chips,
                    **name_fields,
                )
                insert("global_players", name, **name_fields)
        for hand in document.hands:
            number = as_bigint(hand.get("id"))
            pot = as_money(hand.get("pot"))
            if number is None:
                continue
            if not insert(
                "hands", document.key, number, hand_number=number, pot_size=pot
            ):
                continue
            actions = sorted(
                filter(has_session_player, hand.findall("actions/action")),
                key=_action_sort_key,
            )
            for order, action in enumerate(actions, 1):
                insert(
                    "actions",
                    hand_number=number,
                    action_order=order,
                    name_key=key(action.get("player")),
                    street=as_text(action.get("street")),
                    action_type=as_text(action.get("type")),
                    amount=as_money(action.get("amount")),
                )
            for position, result in enumerate(hand.findall("results/result"), 1):
                if has_session_player(result):
                    insert(
                        "results",
                        hand_number=number,
                        position=position,
                        name_key=key(result.get("player")),
                        hand_rank=as_text(result.get("handrank")),
                        is_winner=key(result.get("winner")) == "true",
                        winnings=as_money(result.get("winnings")),
                    )


def counts_per_session(loader: ReferenceLoader, *tables: str) -> list[dict]:
    """Return one record per session key with an ``n_<table>`` row count for each table."""
    counts_by_column = {
        f"n_{table}": loader.tally(table, "session_key") for table in tables
    }
    return [
        {
            "session_key": session_key,
            **{name: counts[session_key] for name, counts in counts_by_column.items()},
        }
        for session_key in loader.tally("documents", "session_key")
    ]


def _action_sort_key(action: ElementTree.Element) -> float:
    order = as_int(action.get("order"))
    return float("-inf") if order is None else order
