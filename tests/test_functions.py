"""Tests for column expressions. The malformed JSON and HTML below are synthetic."""

import html
from datetime import datetime
from html.entities import html5

import pytest

from rungwise.functions import clock, pgn
from rungwise.functions.json_values import (
    json_number,
    json_text,
    json_time,
    parse_object,
)
from rungwise.functions.markup import decode_references, extract_element_attribute
from rungwise.functions.text import casefold, player_in_url
from tests.support import evaluate, make_df


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, *cases))) == cases


@pytest.mark.parametrize(
    "polled, shown",
    [
        (datetime(2022, 7, 1, 12, 7, 43), datetime(2022, 7, 1, 13, 7)),
        (datetime(2024, 3, 31, 2, 30, 59, 999999), datetime(2024, 3, 31, 3, 30)),
        (datetime(1969, 12, 31, 22, 59, 59, 500000), datetime(1969, 12, 31, 23, 59)),
    ],
)
def test_dashboard_time_floors_to_minute_and_ignores_dst(spark, polled, shown):
    df = make_df(spark, "ts timestamp_ntz", [(polled,)])
    assert (
        df.select(
            clock.epoch_minute_to_dashboard_time(clock.epoch_minute("ts"))
        ).first()[0]
        == shown
    )


def test_casefold_matches_python_for_all_cased_letters(spark):
    cased_chars = [
        c for c in map(chr, range(0x20000)) if c.casefold() != c or c.upper() != c
    ]
    words = ["".join(cased_chars), "Straße", "ΟΔΟΣ", "İı", "plain_ASCII", ""]
    assert evaluate(spark, casefold, *words, None) == [
        *(word.casefold() for word in words),
        None,
    ]


def test_player_in_url_extracts_segment_after_last_marker(spark):
    assert_evaluates_to(
        spark,
        player_in_url,
        {
            "x/player/a/player/B c/games/2024/04": "B c",
            "x/player/ann": "ann",
            "x/players/": None,
        },
    )


def test_parse_object_requires_single_complete_json_object(spark):
    valid = ["{}", ' {"a": [1]}\n', '{"other": null}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{'a': 1}",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}]",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_evaluates_to(
        spark, lambda text: parse_object(text, "struct<a: variant>").isNotNull(), cases
    )


@pytest.mark.parametrize(
    "reader, accepted, absent",
    [
        (json_text, {'"\\u00e9\\n"': "é\n", '""': ""}, ["1", "true", "null", '["x"]']),
        (
            json_number,
            {"-5": -5, '"007"': 7, "2147483647": 2**31 - 1},
            [
                "2147483648",
                '"2147483648"',
                "1.0",
                "1e2",
                '"-5"',
                '" 5"',
                '"5\\n"',
                '"٣"',
                '""',
                "true",
            ],
        ),
        (
            json_time,
            {"60": datetime(1970, 1, 1, 0, 1)},
            ['"60"', "60.5", str(2**62), str(2**70)],
        ),
    ],
)
def test_json_type_mismatch_returns_null(spark, reader, accepted, absent):
    cases = {
        f'{{"a": {text}}}': value
        for text, value in (accepted | dict.fromkeys(absent)).items()
    }
    assert_evaluates_to(
        spark, lambda text: reader(parse_object(text, "struct<a: variant>")["a"]), cases
    )


def test_extracts_attribute_from_first_element_with_exact_id(spark):
    long_value = "x" * 2_000_000
    assert_evaluates_to(
        spark,
        lambda text: extract_element_attribute(text, "board", "data-json"),
        {
            '<p id="board-ad" data-json="no"><p id="board" data-json="1"><p id="board">': "1",
            "<SECTION DATA-JSON='a > \"b\"'\n  ID = board/ id=x><i id=board data-json=2>": "2",
            "<b data-json='a > \"b\"'\n  id='board' />": 'a > "b"',
            '<p data-id="board" data-json="no"><p title=\' id="board"\' data-json="no">': None,
            '<!-- <p id="board" data-json="no"> -->': None,
            '<p id="board" x-data-json="no" data-json="">': "",
            """<script>w('<p id="board" data-json="no">')</script><p id=board data-json=3>""": "3",
            '<p id="board"><p id="board" data-json="no">': None,
            '<p hidden id="board" data-json="cut off > here': None,
            f'<p id="board" data-json="{long_value}">': long_value,
            None: None,
        },
    )


def test_ignores_script_and_style_content_regardless_of_tag_length(spark):
    ignored_tag = '<p id="board" data-json="no">'
    target_tag = '<p id="board" data-json="1">'
    long_tag = f'<script nonce="{"n" * 5000}" title="a > b">'
    assert_evaluates_to(
        spark,
        lambda text: extract_element_attribute(text, "board", "data-json"),
        {
            f"{long_tag}{ignored_tag}</scripts>{ignored_tag}</SCRIPT >{target_tag}": "1",
            f"<Style>/* {ignored_tag} </script> {ignored_tag} */</style>{target_tag}": "1",
            f"<scripted>{target_tag}": "1",
            '<script id="board" data-json="2"></script>': "2",
            f"<script>{ignored_tag}": None,
            "<p " + "a " * 200_000 + target_tag[3:]: "1",
        },
    )


def test_character_references_are_decoded_once(spark):
    texts = [
        "&quot;&#34;&#x22;&#X22;&#0034;",
        "&amp;quot; &amp;amp;",
        "&apos;&#39;&eacute;&#x1F600;",
        "a & b",
        "a&lowbar;b &QUOT; &notit; &ampx &unknown; &; &# &#x; &&lt",
        "&#0; &#13; &#128; &#x9F &#xD800; &#xFEFF; &#x110000; &#99999999999; &#xFFFFFFFFFFFFFFFFF;",
        " ".join(f"&{name}" for name in html5),
        "",
    ]
    assert evaluate(spark, decode_references, *texts) == [
        html.unescape(text) for text in texts
    ]


def test_opening_tags_distinguish_empty_from_missing_values(spark):
    assert_evaluates_to(
        spark,
        pgn.opening_code,
        {
            '[ECO ""]': "",
            "1. e4": None,
            None: None,
            '[ECO "A1"]\r[X "y"]\n[ECO "B2"]': 'A1"]\r[X "y',
        },
    )
    assert_evaluates_to(
        spark,
        pgn.opening_name,
        {
            f'[ECOUrl "{pgn.OPENINGS_URL}Odd-Gambit"]': "Odd Gambit",
            '[ECOUrl "https://x/A-B"]': None,
        },
    )


def test_moves_exclude_move_numbers_comments_and_results(spark):
    assert_evaluates_to(
        spark,
        pgn.moves,
        {
            '[A "b"]\r\n\r\n1. e4{x}1... c5 2.Nf3 0-0 1/2-1/2': [
                "e4",
                "c5",
                "2.Nf3",
                "0-0",
            ],
            "1. e4": None,
        },
    )
