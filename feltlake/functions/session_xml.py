"""Session XML schema and strict parsing on top of ``from_xml``.

This module works around four ``from_xml`` behaviours. It ignores the root element's name and any
trailing content, so the text is wrapped in an envelope element that exposes both. It keeps only the
last of any repeated elements, so every element is declared as an array. It marks a whole document
corrupt for one invalid number, so every leaf is read as a string. It matches names
case-insensitively, so names containing uppercase letters are escaped to prevent false matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from feltlake.schemas import MONEY, SESSION_DETAILS

# The children of <general> and the attributes of the other elements, with their types.
GENERAL_FIELDS = {
    **SESSION_DETAILS,
    "startdate": "timestamp_ntz",
    "enddate": "timestamp_ntz",
}
PLAYER_FIELDS = {"seat": "int", "name": "string", "chips": MONEY}
HAND_FIELDS = {"id": "bigint", "pot": MONEY}
ACTION_FIELDS = {
    "order": "int",
    "player": "string",
    "street": "string",
    "type": "string",
    "amount": MONEY,
}
RESULT_FIELDS = {
    "player": "string",
    "handrank": "string",
    "winner": "string",
    "winnings": MONEY,
}

# XML names cannot start with "@" or "#", so these fields never collide with element names.
_XML_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "wildcardColName": "#other",
    "columnNameOfCorruptRecord": "#corrupt",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
}
_ENVELOPE_START = "<feltlake_envelope>"
_ENVELOPE_END = "<feltlake_seal>1</feltlake_seal></feltlake_envelope>"

# The two characters that XML forbids but the parser accepts.
_FORBIDDEN_CHARS = ("\ufffe", "\uffff")
# Appended to the text of each <general> child while parsing, to preserve whitespace-only values.
_END_SENTINEL = _FORBIDDEN_CHARS[1]

# The parser's nesting limit, minus one level for the envelope.
MAX_DEPTH = 999

_COMMENT_OR_PI_PATTERN = r"<!--.*?-->|<\?.*?\?>"
# Content allowed around the root. The envelope alone would also allow CDATA and character entities.
_XML_MISC_PATTERN = rf"(?>[ \t\r\n]+|{_COMMENT_OR_PI_PATTERN})*+"
_ROOT_START_PATTERN = rf"(?s)\A\uFEFF?{_XML_MISC_PATTERN}<session"
_ROOT_END_PATTERN = (
    rf"(?s)(?:</session\s*>|<session(?:\s[^<]*)?/>){_XML_MISC_PATTERN}\z"
)
_COMMON_SUFFIXES = ("</session>", "</session>\n", "</session>\r\n")
# The text may still start with a BOM or XML declaration; neither is valid inside the envelope.
_PROLOG_PATTERN = r"\A\uFEFF?(?:<\?xml\s+version\s*=[^<>?]*\?>)?"

# An uppercase letter in a value is followed by a quote or tag before > or =, so few documents match.
_CAPITALISED_NAME_PREFILTER = r"""[A-Z][^A-Z<>="']*+[>=]"""
_TAG_NAME_PATTERN = (
    rf"(?s)({_COMMENT_OR_PI_PATTERN}|<!\[CDATA\[.*?]]>)"  # 1: sections that contain no markup
    r"""|(</?|\G(?<!>)(?:\s*=\s*(?:"[^"]*"|'[^']*'))?\s+)"""  # 2: text preceding a name
    r"([^\s<>/=A-Z]*+([A-Z])?[^\s<>/=]*)"  # 3: the name; 4: its first uppercase letter
)
_CASE_ESCAPE_REPLACEMENT = "$1$2$4$4$3"


@dataclass(frozen=True)
class Projection:
    """The fields to extract. The whole document is always validated, but fewer fields are faster."""

    general: tuple[str, ...] = ("gametype",)
    players: bool = False
    hands: bool = False
    actions: bool = False
    results: bool = False

    @property
    def hand_children(self) -> dict[str, tuple[str, dict[str, str]]]:
        """The selected containers under a hand, mapped to their element name and attributes."""
        children = {
            "actions": ("action", ACTION_FIELDS),
            "results": ("result", RESULT_FIELDS),
        }
        return {name: child for name, child in children.items() if getattr(self, name)}


FULL_PROJECTION = Projection(
    tuple(GENERAL_FIELDS), players=True, hands=True, actions=True, results=True
)


def parse_envelope(text: Column, projection: Projection) -> Column:
    """Parse a document. Pass the result to :func:`is_session` and :func:`extract_session_fields`."""
    starts_with_root = text.startswith("<session")
    body = F.when(starts_with_root, text).otherwise(
        F.regexp_replace(text, _PROLOG_PATTERN, "")
    )
    closing_tag_pattern = (
        rf"</(?=(?:{'|'.join(map(re.escape, projection.general))})\s*>)"
    )
    with_sentinels = F.regexp_replace(body, closing_tag_pattern, f"{_END_SENTINEL}</")
    wrapped = F.concat(F.lit(_ENVELOPE_START), with_sentinels, F.lit(_ENVELOPE_END))
    escaped = F.when(
        text.rlike(_CAPITALISED_NAME_PREFILTER),
        F.regexp_replace(wrapped, _TAG_NAME_PATTERN, _CASE_ESCAPE_REPLACEMENT),
    ).otherwise(wrapped)
    has_valid_end = reduce(
        or_, [*map(text.endswith, _COMMON_SUFFIXES), text.rlike(_ROOT_END_PATTERN)]
    )
    has_forbidden_chars = reduce(or_, map(text.contains, _FORBIDDEN_CHARS))
    candidate = F.when(
        text.rlike(_ROOT_START_PATTERN) & has_valid_end & ~has_forbidden_chars, escaped
    )
    return F.from_xml(candidate, _build_envelope_schema(projection), _XML_OPTIONS)


def is_session(envelope: Column) -> Column:
    """Check that the document is well-formed, has no DOCTYPE and consists of one ``session``."""
    is_well_formed = (
        envelope["feltlake_seal"].isNotNull() & envelope["#corrupt"].isNull()
    )
    has_no_extra_content = envelope["#text"].isNull() & envelope["#other"].isNull()
    return (
        is_well_formed
        & has_no_extra_content
        & F.array_size(envelope["session"]).eqNullSafe(1)
    )


def refusal(text: Column) -> Column:
    """Return the rejection reason: ``too_deep`` if nested past the limit, else ``not_session``."""

    def track_depth(acc: Column, tag: Column) -> Column:
        depth = acc[0] + F.when(tag.contains("/"), -1).otherwise(1)
        return F.array(depth, F.greatest(depth, acc[1]))

    tags = F.regexp_extract_all(text, F.lit("<[^!?]|/>"), 0)
    max_depth = F.aggregate(tags, F.lit([0, 0]), track_depth)[1]
    return F.when(max_depth > MAX_DEPTH, "too_deep").otherwise("not_session")


def extract_session_fields(
    envelope: Column, projection: Projection
) -> dict[str, Column]:
    """Extract the projected fields as raw strings, merging repeated containers.

    ``sessioncode`` is the root attribute. ``general`` is a struct with the text of each child's
    first occurrence, excluding nested elements. ``players`` and ``hands`` are arrays that are empty
    rather than null.
    """
    session = F.get(envelope["session"], 0)

    def extract_direct_text(name: str) -> Column:
        children = _flatten_children(session["general"], _escape_element_name(name))
        texts = F.transform(children, lambda child: F.concat_ws("", child["#text"]))
        return F.replace(F.get(texts, 0), F.lit(_END_SENTINEL)).alias(name)

    general = F.struct(*map(extract_direct_text, projection.general))
    fields = {"sessioncode": session["@sessioncode"], "general": general}
    if projection.players:
        fields["players"] = _extract_leaves(session["players"], "player", PLAYER_FIELDS)
    if projection.hands:
        fields["hands"] = F.transform(
            _flatten_children(session["hands"], "hand"),
            lambda hand: F.struct(
                *(hand[f"@{name}"].alias(name) for name in HAND_FIELDS),
                *(
                    _extract_leaves(hand[container], element, attributes).alias(
                        container
                    )
                    for container, (
                        element,
                        attributes,
                    ) in projection.hand_children.items()
                ),
            ),
        )
    return fields


def _escape_element_name(name: str) -> str:
    """Return the escaped element name that the parser sees; see ``_CASE_ESCAPE_REPLACEMENT``."""
    return next((2 * char for char in name if "A" <= char <= "Z"), "") + name


def _flatten_children(containers: Column, element: str) -> Column:
    return F.coalesce(
        F.flatten(F.array_compact(containers.getField(element))), F.array()
    )


def _extract_leaves(
    containers: Column, element: str, attributes: Iterable[str]
) -> Column:
    fields_ddl = ",".join(f"`{name}`:string" for name in attributes)
    return _flatten_children(containers, element).cast(f"array<struct<{fields_ddl}>>")


def _build_envelope_schema(projection: Projection) -> str:
    def array_field(element: str, *fields: str) -> str:
        return f"`{element}`:array<struct<{','.join(fields)}>>"

    def attribute_fields(names: Iterable[str]) -> list[str]:
        return [f"`@{name}`:string" for name in names]

    general_fields = (
        array_field(_escape_element_name(name), "`#text`:array<string>")
        for name in projection.general
    )
    session_fields = [
        *attribute_fields(["sessioncode"]),
        array_field("general", *general_fields),
    ]
    if projection.players:
        session_fields.append(
            array_field(
                "players", array_field("player", *attribute_fields(PLAYER_FIELDS))
            )
        )
    if projection.hands:
        children = (
            array_field(container, array_field(element, *attribute_fields(names)))
            for container, (element, names) in projection.hand_children.items()
        )
        session_fields.append(
            array_field(
                "hands", array_field("hand", *attribute_fields(HAND_FIELDS), *children)
            )
        )
    return (
        f"struct<{array_field('session', *session_fields)},feltlake_seal:string,"
        "`#text`:array<string>,`#other`:array<string>,`#corrupt`:string>"
    )
