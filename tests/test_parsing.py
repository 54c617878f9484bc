"""Test parsing of strict JSON, file lines and stream records. The malformed lines and payloads are synthetic."""

import json
import random

from pyspark.sql import functions as F

from chatterlake.functions import strict_json
from chatterlake.plans.parsing import (
    CHAT_FIELDS,
    decode_records,
    parse_lines,
    payload_to_json,
)
from chatterlake.schemas import STREAM_RECORD
from tests.support import create_df, make_stream_record, collect_tuples


def parse_chat_lines(spark, lines):
    return parse_lines(
        create_df(spark, "line_text string", [(line,) for line in lines]), CHAT_FIELDS
    ).collect()


def evaluate_column(spark, column, texts):
    return dict(
        create_df(spark, "doc string", [(text,) for text in texts])
        .select("doc", column)
        .collect()
    )


def test_line_statuses(spark):
    cases = {
        "good": [
            "{}",
            ' {"ts": 1, "other": [1]} ',
            '{"bits": null}',
            '{"TS": "x"}',
            '{"user_id": 12}',
            '{"ts": 1e3}',
        ],
        "blank": ["", " \t", " "],
        "mistyped": [
            *(
                '{"ts": "1"}',
                '{"ts": "NaN"}',
                '{"ts": true}',
                '{"text": 5}',
                '{"text": {}}',
                '{"user_id": 1.0}',
            ),
            *(
                '{"bits": 1.0}',
                '{"bits": 1e2}',
                '{"bits": 2147483648}',
                '{"is_sub": "true"}',
                '{"is_sub": 1}',
            ),
        ],
        "malformed": [
            *('{"text":"x"},null],"end":true} junk', '{},null],"end":""}'),
            *(
                "null",
                "7",
                '"x"',
                "[{}]",
                "{} x",
                "{}{}",
                "{},{}",
                "{}]",
                "{}]}",
                "{},null",
                "{},null]}",
                "{'ts': 1}",
            ),
            *(
                '{"ts": NaN}',
                '{"ts": 01}',
                '{"ts": 1,}',
                '{"ts": 1',
                '{"text": "a\tb"}',
                '{"other": "\\x"}',
            ),
        ],
    }
    expected = {line: status for status, lines in cases.items() for line in lines}
    assert {
        row.line_text: row.status for row in parse_chat_lines(spark, expected)
    } == expected


def test_parsing_corrupted_lines_matches_strict_parser(spark):
    rng = random.Random(5)
    doc = json.dumps(
        {
            "text": 'a "b" \\ ~é',
            "x": [1.5, {"y": None}],
            "event_info": {"k": ["~", True]},
            "bits": 3,
        }
    )
    lines = []
    for _ in range(4000):
        pos = rng.randrange(len(doc) + 1)
        lines.append(
            doc[:pos]
            + rng.choice(["", *'"\\{}[],:~ 0n'])
            + doc[pos + rng.choice([0, 1, 1, 4, 200]) :]
        )

    for row in parse_chat_lines(spark, lines):
        try:
            parsed = json.loads(row.line_text)
        except ValueError:
            parsed = None
        assert (row.status in ("good", "mistyped")) == isinstance(
            parsed, dict
        ), row.line_text
        if row.status == "good":
            assert (row.text, json.loads(row.event_info or "null")) == (
                parsed.get("text"),
                parsed.get("event_info"),
            )


def test_parsing_preserves_values(spark):
    long_text = '~"\\ 😀\n' * 40_000
    payloads = [{"z": 1, "a": {"é": ['~"', None]}}, "[quoted]", "", [], 5, False]
    fields = {"ts": 1766076043.165, "user_id": 10**25, "text": long_text}
    lines = [json.dumps({**fields, "event_info": payload}) for payload in payloads]
    rows = parse_chat_lines(spark, lines)
    assert {(row.ts, row.user_id, row.text) for row in rows} == {
        (1766076043.165, str(10**25), long_text)
    }
    assert [row.event_info for row in rows] == [
        json.dumps(p, separators=",:", ensure_ascii=False) for p in payloads
    ]


def test_raid_sizes_must_be_plain_digits(spark):
    sizes = {
        '"36"': 36,
        "36": 36,
        '"007"': 7,
        "0": 0,
        '"2147483647"': 2**31 - 1,
        f'"{"0" * 30}1"': 1,
    }
    sizes |= dict.fromkeys(
        [
            '"-3"',
            "-0",
            '"+3"',
            "3.0",
            "1e2",
            '" 3"',
            '"3\\n"',
            '""',
            '"~3"',
            "2147483648",
            "[3]",
        ]
    )
    expected = {f'{{"viewerCount": {size}}}': value for size, value in sizes.items()}
    expected |= dict.fromkeys(
        [
            '{"viewerCount": 3',
            '{"viewerCount": 3} x',
            '{"a": {"viewerCount": 3}}',
            "{}",
            None,
        ]
    )
    assert (
        evaluate_column(spark, strict_json.json_uint("doc", "viewerCount"), expected)
        == expected
    )


def test_object_entries_keep_last_value_for_duplicate_key(spark):
    doc = '{"a": 1, "a.b": "2", "a": null, "": [], "o": {"x": 1, "x": 2}, "t": false, "n": -1e999}'
    entries_df = create_df(spark, "doc string", [(doc,), ("[1]",)]).select(
        F.inline(strict_json.object_entries("doc"))
    )
    types = [
        ("a.b", "string"),
        ("a", "null"),
        ("", "array"),
        ("o", "object"),
        ("t", "boolean"),
        ("n", "number"),
    ]
    assert (
        collect_tuples(entries_df.select("key", strict_json.type_name("value")))
        == types
    )


def test_json_value_serializes_to_one_line_with_unescaped_unicode(spark):
    expected = {'{\n "a": "\\u00e9\\n" }': '{"a":"é\\n"}', '"x"': '"x"', "{}": "{}"}
    expected |= dict.fromkeys(['{"a":', "", "1 2"])
    assert (
        evaluate_column(spark, F.to_json(strict_json.json_value("doc")), expected)
        == expected
    )


def test_records_are_routed_by_content(spark):
    cases = [
        ({}, "chat", "unknown"),
        ({"channel": " A ", "msg_type": "raid", "viewer_count": 5}, "chat", " A "),
        ({"channel": "", "viewer_count": 0, "msg_type": ""}, "heartbeat", "unknown"),
        ({"channel": 5, "viewer_count": 1, "msg_type": 5}, "heartbeat", "unknown"),
        ({"channel": "a", "event_info": {"viewer_count": 1}}, "chat", "a"),
        ({"channel": "a", "viewer_count": None}, "rejected", None),
        ({"channel": "a", "viewer_count": "n/a"}, "rejected", None),
        (b'{"channel": "\xff"}', "rejected", None),
        ("[]", "rejected", None),
        ("", "rejected", None),
    ]
    df = create_df(
        spark,
        STREAM_RECORD,
        [make_stream_record(seq, case[0]) for seq, case in enumerate(cases)],
    )
    assert collect_tuples(decode_records(df).select("kind", "channel")) == [
        case[1:] for case in cases
    ]


def test_only_standard_padded_base64_is_decoded(spark):
    payloads = ["e30=", "e30", "e3\n0=", "e30=e30=", "====", "e30-"]
    df = create_df(
        spark,
        STREAM_RECORD,
        [{**make_stream_record(1, {}), "payload": payload} for payload in payloads],
    )
    assert [row.kind for row in decode_records(df).collect()] == ["chat"] + [
        "rejected"
    ] * 5


def test_nested_payloads_are_serialized_to_json(spark):
    nested_df = spark.sql("SELECT named_struct('viewerCount', '3') AS event_info")
    assert collect_tuples(payload_to_json(payload_to_json(nested_df))) == [
        ('{"viewerCount":"3"}',)
    ]
    assert payload_to_json(spark.range(1)).columns == ["id"]
