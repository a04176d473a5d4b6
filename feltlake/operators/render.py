"""Serialize stored sessions back to XML session documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.operators.play import PLAY_ORDER
from feltlake.plans.skew import lookup_join
from feltlake.schemas import SESSION_DETAILS
from feltlake.sources.lake import CoreTables

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
# Whitespace is escaped too, because an XML parser would otherwise normalize it.
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def render_sessions(core: CoreTables) -> DataFrame:
    """Render ``core.sessions`` as rows of ``session_id``, ``session_code``, ``lake`` and ``xml_content``.

    Every seat, hand, action and result becomes an element, and null values are omitted. All values
    round-trip unchanged, except that characters not allowed in XML are replaced with U+FFFD.
    """
    session_ids = core.sessions.select("session_id")
    seats, hands = (
        lookup_join(df, session_ids, ["session_id"], "semi")
        for df in (core.players, core.hands)
    )
    names = core.players.selectExpr("player_id", "player_name AS seat_name")
    actions, results = (
        lookup_join(
            lookup_join(df, hands.select("hand_id"), ["hand_id"], "semi"),
            names,
            ["player_id"],
        )
        for df in (core.actions, core.results)
    )
    action = _render_element(
        "action",
        order="action_order",
        player="coalesce(seat_name, player_name)",
        street="street",
        type="action_type",
        amount="amount",
    )
    result = _render_element(
        "result",
        player="seat_name",
        handrank="hand_rank",
        winner="is_winner",
        winnings="winnings",
    )
    hands = _with_children(hands, "hand_id", "actions", actions, action, PLAY_ORDER)
    hands = _with_children(hands, "hand_id", "results", results, result, ["result_id"])

    seat = _render_element(
        "player", seat="seat_number", name="player_name", chips="starting_chips"
    )
    hand = _render_element(
        "hand", F.col("actions"), F.col("results"), id="hand_number", pot="pot_size"
    )
    sessions = _with_children(
        core.sessions, "session_id", "players", seats, seat, ["player_id"]
    )
    sessions = _with_children(sessions, "session_id", "hands", hands, hand, ["hand_id"])

    tag_columns = {name: name for name in SESSION_DETAILS}
    tag_columns |= {
        "gametype": "game_format",
        "startdate": "start_time",
        "enddate": "end_time",
    }
    details = (
        F.when(F.isnotnull(c), _render_element(tag, _escape_xml(c)))
        for tag, c in tag_columns.items()
    )
    content = _render_element("general", *details), F.col("players"), F.col("hands")
    document = _render_element("session", *content, sessioncode="session_code")
    return sessions.select(
        "session_id", "session_code", "lake", document.alias("xml_content")
    )


def _with_children(
    parents: DataFrame,
    join_key: str,
    container: str,
    children: DataFrame,
    element: Column,
    order: list[str],
) -> DataFrame:
    """Add a ``container`` column that wraps each parent's sorted ``children`` in a tag of that name."""
    sorted_children = F.sort_array(
        F.collect_list(F.struct(*order, element.alias("xml")))
    )
    xml = _render_element(container, F.array_join(sorted_children["xml"], "\n"))
    # Force a sort-merge join: the XML is many times larger than Spark's file-based size estimate.
    return parents.join(
        children.groupBy(join_key).agg(xml.alias(container)).hint("merge"),
        join_key,
        "left",
    )


def _render_element(tag: str, /, *content: Column, **attributes: str) -> Column:
    """Render an XML element whose attribute values are given as SQL expressions."""
    pairs = (
        F.concat(F.lit(f' {n}="'), _escape_xml(sql), F.lit('"'))
        for n, sql in attributes.items()
    )
    suffix = [F.lit(">"), *content, F.lit(f"</{tag}>")] if content else [F.lit("/>")]
    return F.concat_ws("", F.lit(f"<{tag}"), *pairs, *suffix)


def _escape_xml(sql: str) -> Column:
    text = F.regexp_replace(F.expr(sql).cast("string"), _INVALID_XML_CHARS, "\ufffd")
    for character, replacement in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text
