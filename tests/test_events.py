"""Test event parsing, validation and serialisation. The malformed lines are synthetic."""

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest

from marketgraph.operators.events import check_lines, encode_events, parse_events
from marketgraph.plans.ingest import export_event_lines
from marketgraph.schemas import WIRE_FIELDS
from marketgraph.sources.quarantine import publish_validated_lines
from marketgraph.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, at, event, history, to_json_line, table


def make_lines_df(spark, texts):
    return table(spark, enumerate(texts), "line_id bigint, line_text string")


def test_fields_are_parsed_without_normalisation(spark):
    text = (
        ' {"price": 7, "user_id": 42, "user_city": " S\\u00e8te ", "Seller_Id": "sel_1",'
        ' "product_id": "", "action_type": null, "extra": {"price": 1}} '
    )
    expected = (None, "42", " Sète ", "", None, None, None, 7.0, None)
    assert_rows_equal(parse_events(make_lines_df(spark, [text])), [expected])


@pytest.mark.parametrize(
    "price", ['"12.5"', '"NaN"', '"cheap"', '""', "true", "[1]", '{"a": 1}']
)
def test_non_numeric_price_becomes_null_and_preserves_other_fields(spark, price):
    text = f'{{"user_id": "usr_1", "price": {price}, "seller_id": "sel_1"}}'
    events = parse_events(make_lines_df(spark, [text]))
    assert_rows_equal(
        events.select("user_id", "price", "seller_id"), [("usr_1", None, "sel_1")]
    )


def test_event_time_parsing(spark):
    cases = {
        "2024-01-01T00:00:05Z": at(5),
        "2024-01-01T00:00:05": at(5),
        "2024-01-01T02:00:05+02:00": at(5),
        "2024-01-01T02:00:05+0200": at(5),
        "2023-12-31T20:30:05.250-03:30": at(5.25),
        "2024-01-01T00:01Z": at(60),
        "20240101T000005Z": at(5),
        "20240101T0101+0100": at(60),
        "2024-01-01T00:00:05,5Z": at(5.5),
        **dict.fromkeys(
            ["2024-02-30T00:00:00Z", "01/02/2024 10:00", "2024", "10:00:00", "", None]
        ),
    }
    lines = make_lines_df(
        spark, (to_json_line(event(timestamp_text=text)) for text in cases)
    )
    assert_rows_equal(
        parse_events(lines).select("timestamp_text", "event_time"), cases.items()
    )


def test_json_object_detection_matches_stdlib_parser(spark):
    rng = random.Random(0)
    valid = '{"user_id": {"x": [1, {"y": 2}]}, "user_city": "S\\u00e8te", "price": "3", "z": []}'
    texts = {
        valid,
        f"{valid}{valid}",
        f'{valid},{{"_seal":0}}]}}',
        f"{valid}]}}",
        "{'a': 1}",
    }
    while len(texts) < 3000:
        chars = list(valid)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 2)] = rng.choice('{}[],:"\\ 1a\t')
        texts.add("".join(chars))

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    object_lines = check_lines(make_lines_df(spark, texts)).filter(
        "reason <> 'not_object'"
    )
    assert {row.line_text for row in object_lines.collect()} == set(
        filter(is_json_object, texts)
    )


def test_filter_does_not_duplicate_json_parsing(spark, small, capsys):
    events = parse_events(read_table(spark, small, "event_lines"))
    events.explain()
    baseline_count = capsys.readouterr().out.count("from_json(StructField(items")
    events.dropna().explain()
    assert (
        capsys.readouterr().out.count("from_json(StructField(items")
        == baseline_count
        == 1
    )


def test_lines_are_accepted_or_quarantined_with_first_failure_reason(spark, tmp_path):
    invalid_lines = {
        "not_object": "PING",
        "bad_time": to_json_line(event(None, user="")),
        "missing_id": to_json_line(event(user="", product="x")),
        "bad_prefix": to_json_line(event(seller="usr_1", action=None)),
        "bad_action": to_json_line(event(action="aime", price=0)),
        "bad_price": to_json_line(event(price=0)),
    }
    validated = check_lines(
        make_lines_df(spark, [to_json_line(event(5)), *invalid_lines.values()])
    )
    accepted, quarantine = publish_validated_lines(validated, str(tmp_path))
    assert_rows_equal(accepted, [(0, *list(event(5).values())[:-1])])
    assert_rows_equal(quarantine.drop("line_id"), invalid_lines.items())


def test_exported_lines_match_event_history(spark, awkward):
    def to_wire_format(row):
        time, price = row["event_time"], row["price"]
        payload = {
            **row,
            "timestamp": time and time.strftime("%Y-%m-%dT%H:%M:%SZ"),
            "price": price if price is not None and math.isfinite(price) else None,
        }
        return tuple(payload[key] for key in WIRE_FIELDS)

    exported = export_event_lines(spark, awkward)
    assert_rows_equal(
        exported.drop("line_text"),
        map(to_wire_format, generate_edge_case_tables()["event_history"]),
    )
    for text, *fields in exported.collect():
        payload = json.loads(text)
        assert payload.keys() <= WIRE_FIELDS.keys()
        assert [payload.get(key) for key in WIRE_FIELDS] == fields


def test_timestamps_round_trip_across_dst_fall_back(spark):
    instants = [datetime(2024, 11, 3, hour, 45, tzinfo=UTC) for hour in range(2, 7)]
    events = history(spark, [event(event_time=instant) for instant in instants])
    assert_rows_equal(
        parse_events(encode_events(events)).select("event_time"), zip(instants)
    )


@pytest.mark.parametrize("decode", [parse_events, check_lines])
def test_decoding_codegen_fits_jit_method_size_limit(spark, small, capsys, decode):
    decode(read_table(spark, small, "event_lines")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
