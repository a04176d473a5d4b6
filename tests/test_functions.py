"""Test decoding, XML validation and value parsing against Python's codecs and XML parser."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feltlake.functions.encoding import file_text
from feltlake.functions.session_xml import FULL_PROJECTION, MAX_DEPTH, refusal
from feltlake.functions.text import key
from feltlake.functions.values import read_value
from feltlake.operators.documents import parse_documents
from feltlake.schemas import MONEY
from tests import by_hand
from tests.odd_tables import INTEGER_TEXTS, MONEY_TEXTS, PLAYER_NAMES, TIMESTAMP_TEXTS

batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)

# Synthetic edge cases covering both valid and invalid session documents.
EDGE_CASE_XML = [
    "",
    "<session/>",
    " <!-- a --> <?pi b?>\n<session/> <!-- c --><?pi d?>\n",
    '<?xml version="1.0"\n encoding="utf-8"?><session/>',
    ' <?xml version="1.0"?><session/>',
    "<session/><session/>",
    "<session/><other/>",
    "<other/><session/>",
    "<sessions/>",
    "<sessions/><session/>",
    "<Session/>",
    "<session></Session>",
    "<session/>text",
    "<session/> ",
    "<session/>&#32;",
    "<session/><![CDATA[]]>",
    "<session/><![CDATA[ ]]><!-- a -->",
    "<session/>&#10;<?pi a?>",
    "<session><![CDATA[</session>]]></session>",
    "<session/></feltlake_envelope>",
    "<session/><feltlake_seal/>",
    "<session/><!--",
    "<session><a></session></a>",
    "<session><note>&</note></session>",
    "<session>&undefined;</session>",
    "<session>\x01</session>",
    "<session>\uffff</session>",
    "\ufeff<session/>",
    '\ufeff<?xml version="1.0"?><session/>',
    " \ufeff<session/>",
    '<session a="1" a="2"/>',
    '<session a="<"/>',
    '<session a="1" A="2" x:y="3"><x:z/></session>',
    "<!DOCTYPE session><session/>",
    '<!DOCTYPE session [<!ENTITY a "b">]><session>&a;</session>',
    "<!-- <!DOCTYPE session> --><session/>",
]


def evaluate_expression(spark, values, kind, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def parse_xml_texts(spark, texts):
    documents_df = spark.createDataFrame(
        [(t, "a.xml") for t in texts], "xml_content string, file_name string"
    )
    return parse_documents(documents_df, FULL_PROJECTION).collect()


def test_keys_ignore_case_and_trailing_spaces_only(spark):
    names = [*PLAYER_NAMES, "tab\t", "İSTANBUL", "ΟΔΟΣ "]
    assert evaluate_expression(spark, names, "string", key) == [
        by_hand.key(name) for name in names
    ]


def test_value_parsing_matches_reference_parsers(spark):
    texts = [
        *INTEGER_TEXTS,
        *MONEY_TEXTS,
        *TIMESTAMP_TEXTS,
        "0" * 60 + "1",
        "1." + "9" * 60,
        "9" * 16 + ".995",
    ]
    reference_parsers = {
        "int": by_hand.as_int,
        "bigint": by_hand.as_bigint,
        MONEY: by_hand.as_money,
        "timestamp_ntz": by_hand.as_time,
    }
    for data_type, parser in reference_parsers.items():
        values = evaluate_expression(
            spark, texts, "string", partial(read_value, kind=data_type)
        )
        assert values == list(map(parser, texts))


def test_money_rounds_half_away_from_zero_and_timestamps_drop_offset(spark):
    amounts = evaluate_expression(
        spark, ["80.505", "-80.505"], "string", lambda c: read_value(c, MONEY)
    )
    assert amounts == [Decimal("80.51"), Decimal("-80.51")]
    raw_timestamps = ["2025-10-15T10:00:00.9999999-05:00"]
    assert evaluate_expression(
        spark, raw_timestamps, "string", lambda c: read_value(c, "timestamp_ntz")
    ) == [datetime(2025, 10, 15, 10, 0, 0, 999999)]


file_prefixes = st.sampled_from(
    [b"", b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff", b"<?xml ?>", b"<?XmL"]
)
edge_case_bytes = st.lists(
    st.sampled_from(b"\x00a\n ?>\xd8\xdc\xc3\xa9\xed\xa0\xff\xfe"), max_size=6
)
short_file_contents = st.tuples(file_prefixes, edge_case_bytes.map(bytes)).map(b"".join)


@batch_settings
@given(st.lists(short_file_contents, min_size=150, max_size=150))
def test_decoding_is_strict_and_never_raises(spark, contents):
    assert evaluate_expression(spark, contents, "binary", file_text) == list(
        map(by_hand.text_of, contents)
    )


def test_large_utf16_file_is_fully_decoded(spark):
    text = "ab🂡\r\n" * 300_000
    assert evaluate_expression(spark, [text.encode("utf-16")], "binary", file_text) == [
        text
    ]


def test_accepts_only_well_formed_single_session_documents(spark):
    is_session_by_xml = {
        row.xml_content: row.is_session for row in parse_xml_texts(spark, EDGE_CASE_XML)
    }
    assert is_session_by_xml == {
        text: by_hand.Document({"xml_content": text, "file_name": "a.xml"}).is_session
        for text in EDGE_CASE_XML
    }


def test_uses_first_value_per_general_field_and_reads_all_containers(spark):
    (row,) = parse_xml_texts(
        spark,
        ["""<session SessionCode="no">
                 <General><gametype>no</gametype></General>
                 <general>
                   <stakes/><gametype> A<!-- -->b<![CDATA[ <C D="e"> ]]>&amp;</gametype>
                 </general>
                 <general><stakes>1/2</stakes><currency>EUR</currency></general>
                 <players><player Name="no" name="A b='c'"/><Player name="no"/></players>
                 <players/><players><player name="second"/></players>
               </session>"""],
    )
    assert (row.session_code, row.loadable) == ("a", True)
    assert row.general.gametype == ' Ab <C D="e"> &'
    assert (row.general.stakes, row.general.currency) == ("", "EUR")
    assert [player.name for player in row.players] == ["A b='c'", "second"]
    assert row.hands == []


def test_element_and_attribute_names_are_case_sensitive(spark):
    elements = [
        '<Player name="no"/>',
        '<playeR\n name="no"></playeR>',
        "<plaYer/>",
        '<player seat="1" namE = "no"/>',
        "<player seat='>' Name='no'/>",
        '<player nAME="no"/>',
    ]
    rows = parse_xml_texts(
        spark, [f"<session><players>{text}</players></session>" for text in elements]
    )
    assert all(row.is_session for row in rows)
    assert [[player.name for player in row.players] for row in rows] == [[]] * 3 + [
        [None]
    ] * 3


def test_ignores_elements_nested_in_values(spark):
    children = [
        "<gametype>a &lt;b&gt;</gametype><seats>6<note/></seats><stakes> </stakes>",
        "<gametype><x/></gametype><seats unit='n'><note>1</note>2</seats><stakes/>",
    ]
    first, second = parse_xml_texts(
        spark, [f"<session><general>{c}</general></session>" for c in children]
    )
    assert [first.general[name] for name in ("gametype", "seats", "stakes")] == [
        "a <b>",
        "6",
        " ",
    ]
    assert (first.loadable, second.loadable, second.general.seats) == (True, False, "2")


def test_document_exceeding_max_depth_is_rejected_as_too_deep(spark):
    texts = [
        f"<session>{'<a>' * n}{'</a>' * n}</session>"
        for n in (MAX_DEPTH - 1, MAX_DEPTH)
    ]
    assert [row.is_session for row in parse_xml_texts(spark, texts)] == [True, False]
    assert evaluate_expression(spark, texts, "string", refusal) == [
        "not_session",
        "too_deep",
    ]
