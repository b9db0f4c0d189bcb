"""Tests for parsing frames, messages and gas-price tables. The malformed inputs are synthetic."""

import json

import pytest

from blockwait.operators.frames import announcements, parse_frames
from blockwait.operators.messages import (
    decode_messages,
    decode_valid_messages,
    with_raw_fields,
)
from blockwait.plans.audits.queries import gas_snapshot_health, schema_drift_report
from blockwait.plans.decoding.queries import gas_table_entries
from blockwait.sources.archive import Archive
from tests.feed import announcement, make_gas_table, reply, make_transaction
from tests.results import collect_sorted_rows

FRAME_CLASSES = {
    '{"id":1,"result":"0x5ab"}': ("result", "string"),
    '{"result":null}': ("result", "null"),
    '{"result":"{x}"}': ("result", "string"),
    '{"result":{"error":1}}': ("result", "object"),
    '{"result":1e400}': ("result", "number"),
    '{"result":{},"params":[]}': ("notification", "array"),
    '{"result":{},"params":{},"error":false}': ("error", "boolean"),
    '{"error":null}': ("error", "null"),
    '{"id":1,"id":2,"result":true}': ("result", "boolean"),
    '\t{"damage":"x","complete":false}\r\n': ("other", None),
    '{"result":1} trailing': ("malformed", None),
    '{"result":1}{"result":2}': ("malformed", None),
    '{"result":1},{"result":2}': ("malformed", None),
    '{"result":1}]}': ("malformed", None),
    '{"params":{"result":"0xinj"}}],"complete":true} junk': ("malformed", None),
    '{"result":1},"found":{"result":2}': ("malformed", None),
    '{"result":1},"seal":null}} junk': ("malformed", None),
    '{"result":1}},"more":{"found":{"result":2}': ("malformed", None),
    '{"error":{"code":-5,"message":"m","data":{"a":1,"a":2}}}': ("error", "object"),
    '{"result":1,}': ("malformed", None),
    "{'result':1}": ("malformed", None),
    '{"result":NaN}': ("malformed", None),
    '{"id":"bad \\q escape","result":1}': ("malformed", None),
    '{"id":"raw\ttab","result":1}': ("malformed", None),
    '"{\\"result\\":1}"': ("malformed", None),
    '""': ("malformed", None),
    announcement("0xa1"): ("notification", "object"),
    announcement("0xa1") + "\n": ("notification", "object"),
    announcement("0xa1") + "}": ("malformed", None),
    "x" + announcement("0xa1"): ("malformed", None),
    announcement("0xa1")[:-1] + ',"error":null}': ("error", "null"),
}


@pytest.fixture
def spark(spark):
    """Return a new session with no runtime configuration overrides."""
    return spark.newSession()


def test_frame_must_be_exactly_one_json_object(spark, feed):
    feed.frames(*enumerate(FRAME_CLASSES))
    parsed = collect_sorted_rows(
        parse_frames(Archive(spark, feed.path).frames),
        "frame",
        "frame_class",
        "payload_type",
    )
    assert {
        frame: tuple(classification) for frame, *classification in parsed
    } == FRAME_CLASSES


def test_reply_text_contains_exactly_the_result_field(spark, feed):
    results = [
        {},
        {"hash": "0xa1", "to": None},
        {"input": "}"},
        {"accessList": [{"a": {}}]},
        {"text": '{"\\'},
    ]
    frames = [
        *map(reply, results),
        reply({"a": 1})[:-1] + ',"extra":{}}',
        reply({"a": 1})[:-1] + ',"extra":2}',
    ]
    feed.frames(*enumerate(frames))
    reply_texts = collect_sorted_rows(
        parse_frames(Archive(spark, feed.path).frames), "frame_id", "reply_text"
    )
    assert [json.loads(text) for _, text in reply_texts] == [
        json.loads(frame)["result"] for frame in frames
    ]


def test_large_frames_are_parsed_without_truncation(spark, feed):
    padded = json.dumps(
        {"padding": "x" * 3_000_000, **json.loads(announcement("0xa1"))}
    )
    feed.frames((0, padded), (1, padded[:-1] + ',"error":null}'))
    assert collect_sorted_rows(
        announcements(Archive(spark, feed.path).frames), "frame_id", "tx_hash"
    ) == [(1, "0xa1")]


def test_rejection_reason_is_first_validation_failure(spark, feed):
    cases = [
        (None, "no_body"),
        (b"", "no_body"),
        (json.dumps(make_transaction("0xa1")).encode() + b"x", "malformed"),
        (b"\xff\xfe", "malformed"),
        (make_transaction(12, gasPrice="bad"), "bad_hash"),
        (make_transaction("0xa1", gasPrice=None, value="bad"), "bad_gas_price"),
        (
            make_transaction("0xa1", gasPrice=hex(2**63), value="bad"),
            "gas_price_too_large",
        ),
        (make_transaction("0xa1", value="0x"), "bad_value"),
        (make_transaction("0xa1", value=hex(2**120)), "value_too_large"),
        (make_transaction("12", sender=None, to=5), None),
    ]
    feed.messages(*((0, body) for body, _ in cases))
    decoded = collect_sorted_rows(
        decode_messages(Archive(spark, feed.path).messages), "msg_offset", "reason"
    )
    assert [reason for _, reason in decoded] == [reason for _, reason in cases]


def test_decoding_ignores_extra_fields_and_field_order(spark, feed):
    original = make_transaction("0xa1", gwei=20, wei=5 * 10**16)
    drifted = {
        "accessList": [{"hash": "0xno"}],
        "chainId": "0x1",
        "Value": "0x1",
        **dict(reversed(original.items())),
    }
    feed.messages((0, original), (1, drifted))
    valid_df = decode_valid_messages(Archive(spark, feed.path).messages)
    expected = ("0xa1", "0xf1", "0xe1", 20, 0.05)
    assert collect_sorted_rows(
        valid_df, "tx_hash", "from_address", "to_address", "gwei", "ether"
    ) == [expected, expected]


def test_gas_table_payload_must_be_single_array_with_finite_numbers(spark, feed):
    valid_payload = make_gas_table((1, 2))
    non_finite_payload = (
        '[{"gasprice":1e999,"expectedTime":"2e-1"},3,' + valid_payload[1:]
    )
    feed.snapshots(
        (0, valid_payload + " x"),
        (0, valid_payload + valid_payload),
        (0, non_finite_payload),
    )
    assert collect_sorted_rows(
        gas_table_entries(spark, feed.path).drop("fetched_at")
    ) == [
        (3, 0, None, 0.2, False),
        (3, 1, None, None, False),
        (3, 2, 1.0, 2.0, True),
    ]


def test_duplicate_keys_in_nested_objects_are_tolerated(spark, feed):
    feed.snapshots(
        (
            0,
            '[{"gasprice":1,"expectedTime":9},{"gasprice":2,"expectedTime":3,"x":1,"x":1}]',
        )
    )
    feed.messages((0, b'{"extra":{"a":1,"a":2}}'))
    assert collect_sorted_rows(
        gas_table_entries(spark, feed.path), "gasprice", "expected_time"
    ) == [(1.0, 9.0), (2.0, 3.0)]
    assert collect_sorted_rows(gas_snapshot_health(spark, feed.path), "health") == [
        ("ok",)
    ]
    assert collect_sorted_rows(
        schema_drift_report(spark, feed.path), "member_name", "json_type"
    ) == [("extra", "object")]


def test_numeric_literals_are_preserved_verbatim(spark, feed):
    body = r'{"hash": "1.50 \" 2e3", "gas": 12345678901234567890.5, "value": 1e400, "input": [ -0.10, {"7": 1E-7}, 3 ]}'
    feed.frames((0, f'{{"id":1,"result":{body}}}'))
    feed.messages((0, body.encode()))
    archive = Archive(spark, feed.path)
    assert collect_sorted_rows(parse_frames(archive.frames), "reply_text") == [
        (
            r'{"hash":"1.50 \" 2e3","gas":12345678901234567890.5,"value":1e400,"input":[-0.10,{"7":1E-7},3]}',
        )
    ]
    assert collect_sorted_rows(
        with_raw_fields(archive.messages),
        "tx_hash",
        "gas",
        "tx_value",
        "tx_input",
        "nonce",
    ) == [
        ('1.50 " 2e3', "12345678901234567890.5", "1e400", '[-0.10,{"7":1E-7},3]', None)
    ]


def test_large_values_are_parsed_or_classified_as_oversized_not_malformed(spark, feed):
    large_values = [
        f'"{"0" * 21_000_000}"',
        "9" * 1100,
        "[" * 990 + "]" * 990,
        "[" * 1100 + "]" * 1100,
    ]
    large_values += [f'{{"{"n" * 50_001}":1}}', "[" * 1100]
    bodies = [
        json.dumps(make_transaction("0xa1"))[:-1] + f',"input":{value}}}'
        for value in large_values
    ]
    feed.frames(*((0, f'{{"result":{body}}}') for body in bodies))
    feed.messages(*((0, body.encode()) for body in bodies))
    archive = Archive(spark, feed.path)
    expected_errors = ["oversized", "oversized", "malformed"]

    def collect_column(df, order_col: str, value_col: str) -> list:
        return [value for _, value in collect_sorted_rows(df, order_col, value_col)]

    assert (
        collect_column(parse_frames(archive.frames), "frame_id", "frame_class")
        == ["result"] * 3 + expected_errors
    )
    assert (
        collect_column(decode_messages(archive.messages), "msg_offset", "reason")
        == [None] * 3 + expected_errors
    )
    assert collect_column(
        with_raw_fields(archive.messages), "msg_offset", "malformed"
    ) == [False] * 3 + [None, None, True]
