"""Build quarantine records for documents and elements that fail validation.

Each element gets at most one reason. Players with ``no_name``, hands with ``no_id`` and actions
or results with an ``unknown_player`` are dropped. Elements with a ``bad_value`` are still loaded,
with the invalid value set to null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feltlake.functions.session_xml import (
    FULL_PROJECTION,
    GENERAL_FIELDS,
    HAND_FIELDS,
    PLAYER_FIELDS,
    refusal,
)
from feltlake.functions.text import key
from feltlake.functions.values import is_invalid_value
from feltlake.operators.elements import hand_number, is_listed_player, player_name_keys
from feltlake.schemas import REJECTED_ELEMENTS

Test = Callable[[Column], Column]


class _RequiredAttribute(NamedTuple):
    """A validation rule for a required attribute. Elements that fail it are dropped."""

    attribute: str
    is_lacking: Test
    reason: str


_REQUIRED_NAME = _RequiredAttribute("name", lambda name: key(name).isNull(), "no_name")
_REQUIRED_HAND_NUMBER = _RequiredAttribute(
    "id", lambda text: hand_number(text).isNull(), "no_id"
)
_REQUIRED_PLAYER = _RequiredAttribute(
    "player", lambda name: ~is_listed_player(name), "unknown_player"
)


def add_validation_errors(documents: DataFrame) -> DataFrame:
    """Validate each fully parsed document independently and add its errors as ``faults``.

    A document that is not loadable has one error: ``not_session``, ``too_deep`` or ``incomplete``.
    """
    return documents.withColumn("listed", player_name_keys()).withColumn(
        "faults", _document_errors()
    )


def build_standalone_rejects(documents: DataFrame) -> DataFrame:
    """Build one quarantine record per error found by :func:`add_validation_errors`."""
    return documents.select("doc_id", F.inline_outer("faults")).filter(
        "reason IS NOT NULL"
    )


def build_load_rejects(documents: DataFrame, load_plan: DataFrame) -> DataFrame:
    """Build the quarantine records for an actual load, given its ``novelty.build_load_plan`` rows.

    Action and result errors are reported only for new hands. A player not listed in the document
    may still resolve to a seat from the warehouse or from an earlier version of the session.
    """
    invalid = documents.select("doc_id", "faults").filter("size(faults) > 0")
    new_hand_filter = (
        "hand_position IS NULL OR array_contains(added.position, hand_position)"
    )
    reason_sql = """CASE WHEN try_element_at(player_ids, player) IS NULL THEN reason
                     WHEN has_bad_value THEN 'bad_value' END"""
    return (
        invalid.join(load_plan, "doc_id", "left")
        .select("doc_id", "added", "player_ids", F.inline("faults"))
        .filter(new_hand_filter)
        .withColumn("reason", F.expr(reason_sql))
        .filter("reason IS NOT NULL")
        .select(*REJECTED_ELEMENTS.columns)
    )


@cache
def _document_errors() -> Column:
    element_errors = F.concat(
        _element_errors("session", F.array("general"), GENERAL_FIELDS),
        _element_errors("player", F.col("players"), PLAYER_FIELDS, _REQUIRED_NAME),
        _element_errors("hand", F.col("hands"), HAND_FIELDS, _REQUIRED_HAND_NUMBER),
        *(
            _entry_errors(name, *child)
            for name, child in FULL_PROJECTION.hand_children.items()
        ),
    )
    text = F.col("xml_content")
    reason = F.when(F.col("is_session"), "incomplete").otherwise(refusal(text))
    document_error = _error_struct("document", reason=reason, detail=text)
    return F.when(F.col("loadable"), element_errors).otherwise(F.array(document_error))


def _entry_errors(container: str, entity: str, fields: Mapping[str, str]) -> Column:
    """Return the validation errors for actions or results in hands that have a valid number.

    These make up most of the elements and have low cardinality. A document's distinct values are
    therefore checked first, and its entries are validated individually only if one of those fails.
    """
    entries = F.flatten(f"hands.{container}")
    checks = {
        _REQUIRED_PLAYER.attribute: _REQUIRED_PLAYER.is_lacking,
        **_value_validators(fields),
    }
    error_flags = (
        F.exists(F.array_distinct(entries[name]), check)
        for name, check in checks.items()
    )

    def validate_hand_entries(hand: Column, position: Column) -> Column:
        errors = _element_errors(
            entity, hand[container], fields, _REQUIRED_PLAYER, hand_position=position
        )
        return F.when(hand_number(hand["id"]).isNotNull(), errors)

    all_errors = F.flatten(F.array_compact(F.transform("hands", validate_hand_entries)))
    return F.when(reduce(or_, error_flags), all_errors).otherwise(F.array())


def _element_errors(
    entity: str,
    elements: Column,
    fields: Mapping[str, str],
    required: _RequiredAttribute | None = None,
    **context: Column,
) -> Column:
    def validate_element(element: Column, position: Column) -> Column:
        has_bad_value = reduce(
            or_,
            (check(element[name]) for name, check in _value_validators(fields).items()),
        )
        reason = F.when(has_bad_value, "bad_value")
        if required:
            reason = F.when(
                required.is_lacking(element[required.attribute]), required.reason
            ).otherwise(reason)
        error = _error_struct(
            entity,
            position=position,
            reason=reason,
            detail=F.to_json(F.struct(*(element[name].alias(name) for name in fields))),
            player=element["player"] if required is _REQUIRED_PLAYER else None,
            has_bad_value=has_bad_value,
            **context,
        )
        return F.when(reason.isNotNull(), error)

    return F.array_compact(F.transform(elements, validate_element))


def _error_struct(entity: str, **values: Column | None) -> Column:
    names = ("hand_position", "position", "reason", "detail", "player", "has_bad_value")
    return F.struct(
        F.lit(entity).alias("entity"), *(F.lit(values.get(n)).alias(n) for n in names)
    )


def _value_validators(fields: Mapping[str, str]) -> dict[str, Test]:
    def is_invalid(field_type: str, text: Column) -> Column:
        return is_invalid_value(text, field_type)

    return {
        name: partial(is_invalid, field_type)
        for name, field_type in fields.items()
        if field_type != "string"
    }
