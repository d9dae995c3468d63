"""Test timestamp, unit and text format functions against Python equivalents. Corrupt inputs are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.functions import logblocks, times, units
from fleetgauge.operators.shaping import resolve_metrics, decode, shape
from fleetgauge.schemas import METRIC_FIELDS_DDL, METRICS
from fleetgauge.sources.textlog import parse_logs
from tests.awkward import BAD_MESSAGES, BAD_TIMES
from tests.support import START, ts_at, make_df, collect_sorted

SAMPLE_SCHEMA = f"ts TIMESTAMP_NTZ, {METRIC_FIELDS_DDL}"


def evaluate(spark, data_type, inputs, column_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return df.select(column_fn("value")).toArrow().column(0).to_pylist()


def test_parse_time_accepts_t_and_space_separators(spark):
    texts = [
        "2024-03-31T02:30:00",
        "2024-03-31 02:30:00.5",
        "2024-02-29T23:59:59.000001",
        "0001-01-01 00:00:00",
    ]
    assert evaluate(spark, "STRING", texts, times.parse_time) == [
        datetime.fromisoformat(text) for text in texts
    ]


def test_parse_time_returns_null_for_malformed_input(spark):
    texts = BAD_TIMES + [
        "2024-03-31",
        "2024-03-31T02:30:00Z",
        "2024-03-31T02:30:00\n",
        "2024-03-31T 2:30:00",
    ]
    assert evaluate(spark, "STRING", texts, times.parse_time) == [None] * len(texts)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_timezone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [
        ts_at(1800.92635),
        ts_at(0),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]

    def floor_to_hour(ts):
        return times.from_micros(times.floor_to(times.to_micros(ts), times.HOUR))

    assert evaluate(spark, "TIMESTAMP_NTZ", timestamps, floor_to_hour) == [
        START,
        START,
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate(spark, "TIMESTAMP_NTZ", timestamps, times.time_text) == [
        ts.isoformat() for ts in timestamps
    ]


def test_rejects_timezone_aware_timestamps_and_zero_durations():
    with pytest.raises(ValueError, match="zone"):
        times.time_literal(datetime.now(timezone.utc))
    with pytest.raises(ValueError, match="positive"):
        times.duration_to_micros(timedelta(0))


@pytest.mark.parametrize(
    "convert, unit", [(units.bytes_to_mb, 2**20), (units.bytes_to_gb, 2**30)]
)
def test_byte_conversion_rounds_half_even(spark, convert, unit):
    rng = random.Random(1)
    boundary_values = [
        eighths * unit // 8 + offset
        for eighths in range(-20, 200)
        for offset in (-1, 0, 1)
    ]
    byte_counts = boundary_values + [
        rng.randrange(2 ** rng.randrange(1, 54)) for _ in range(20_000)
    ]
    assert evaluate(spark, "BIGINT", byte_counts, convert) == [
        round(count / unit, 2) for count in byte_counts
    ]


def test_number_text_uses_shortest_plain_decimal_notation(spark):
    rng = random.Random(2)
    numbers = [
        rng.randrange(-(10**digits), 10**digits) / 100
        for digits in range(1, 16)
        for _ in range(2000)
    ]
    assert evaluate(spark, "DOUBLE", numbers, units.number_text) == [
        repr(number) for number in numbers
    ]
    edge_cases = {
        1e7: "10000000.0",
        1e20: "100000000000000000000.0",
        0.00025: "0.00025",
        None: None,
    }
    assert evaluate(spark, "DOUBLE", edge_cases, units.number_text) == list(
        edge_cases.values()
    )


metric_values = st.none() | st.integers(-(10**14), 10**14).map(
    lambda hundredths: hundredths / 100
)
samples = st.lists(
    st.tuples(st.datetimes(datetime(1700, 1, 1)), *[metric_values] * len(METRICS)),
    min_size=20,
)


def reasons(spark, messages):
    return [
        row.reason
        for row in decode(
            make_df(spark, "message BINARY", [(m,) for m in messages]), "message"
        ).collect()
    ]


def test_decode_rejects_malformed_and_empty_messages(spark):
    malformed = [text.encode() for text in BAD_MESSAGES if text.strip()] + [
        b'{"cpu_load_percent": NaN}',
        b'{"cpu_load_percent": "NaN"}',
        b'{"cpu_load_percent": 01}',
        b'{"cpu_load_percent": 1,}',
        b'{"note": "a\tb"}',
        b'{"note": "\xff"}',
        b'{"timestamp": {}}',
        b"\xef\xbb\xbf{}",
        b"{}]}",
        b"{} , {}",
        b"{},null",
        b'{},{"cpu_load_percent":0}]}',
        b"\x0c",
        b'],"items":[{"timestamp":"2030-01-01T00:00:00","net_in_total_mb":9.0}',
        b'{}],"items":[{}',
        b'{"x": 0%s}' % (b"1" * 1200),
        b'{"%s\t": 1}' % (b"k" * 60_000),
    ]
    assert reasons(spark, malformed) == ["malformed"] * len(malformed)
    assert reasons(spark, [None, b"", b" \t\r\n"]) == ["empty"] * 3


def reference_reject_reason(message):
    def reject_constant(constant):
        raise ValueError(constant)

    if not message.strip(b" \t\r\n"):
        return "empty"
    try:
        fields = json.loads(message.decode(), parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    schema = {"timestamp": (str,), **dict.fromkeys(METRICS, (int, float))}
    is_valid = type(fields) is dict and all(
        type(fields.get(n)) in (*types, type(None)) for n, types in schema.items()
    )
    return None if is_valid else "malformed"


@pytest.mark.parametrize(
    "nested", ['[true, {"y": null}]', '{"z": true, "y": {}}'], ids=["a list", "no list"]
)
def test_decode_matches_python_json_parser_on_fuzzed_messages(spark, nested):
    rng = random.Random(8)
    original = f'{{"timestamp": "é\\n", "cpu_load_percent": -1.5e2, "x": {nested}, "ram_used_gb": 10}}'.encode()
    fragments = [
        b"",
        b"null",
        b"\xe2",
        b"\xed\xa0\x80",
        *[bytes([b]) for b in b" \t\n\x00\"',:{}[]\\/#.-+0e"],
    ]
    messages = []
    for _ in range(10_000):
        message = original
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(message) + 1)
            message = (
                message[:start]
                + rng.choice(fragments)
                + message[start + rng.choice([0, 0, 1, 6, 99]) :]
            )
        messages.append(message)
    results = zip(messages, reasons(spark, messages), strict=True)
    assert [
        message
        for message, reason in results
        if reason != reference_reject_reason(message)
    ] == []


def test_decode_accepts_missing_and_unknown_fields(spark):
    messages = [
        b" {}\r\n",
        b'{"timestamp": null}',
        b'{"Timestamp": 1}',
        b'{"x": {"k": 1, "k": 2}, "ram_used_gb": 1e2}',
    ]
    messages += [
        b'{"%s": 1}' % (b"k" * 60_000),
        b'{"x": %s, "ram_used_gb": 0.%s}' % (b"1" * 1200, b"5" * 1200),
    ]
    assert reasons(spark, messages) == [None] * len(messages)


def test_log_block_pads_short_names_and_keeps_long_ones(spark):
    row = {
        "ts": ts_at(7.9),
        "cpu_load_percent": 7.5,
        "ram_used_gb": 8.0,
        "net_in_total_mb": 23456789.1,
    }
    assert make_df(spark, SAMPLE_SCHEMA, [row]).select(
        logblocks.format_block()
    ).first()[0].split("\n") == [
        "[2024-03-31 02:00:07]",
        "  cpu_load_percent = 7.5",
        "  ram_used_gb     = 8.0",
        "  net_in_total_mb = 23456789.1",
    ]


def test_log_headers_require_valid_calendar_dates(spark):
    years = (0, 4, 1900, 1996, 2000, 2023, 2024, 2100, 2400)
    texts = [
        f"{year:04}-{month:02}-{day:02} 23:59:59"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    header_counts = evaluate(
        spark,
        "STRING",
        [f"[{text}]" for text in texts],
        lambda log: F.size(logblocks.extract_header_times(log)),
    )
    assert header_counts == [
        ts is not None for ts in evaluate(spark, "STRING", texts, times.parse_time)
    ]


def test_invalid_header_does_not_end_log_block(spark):
    log = (
        "  ram_free_gb = 9.0\n[2024-03-31 02:00:00]\r\n  ram_used_gb = x\n[2024-02-30 02:00:00]\n"
        "  ram_used_gb = 1.5\r\n  ram_used_gb = 2.5\n[2024-03-31 02:00:01]"
    )
    parsed_df = parse_logs(make_df(spark, "log_files", [("f", "a", log)]))
    blocks = collect_sorted(parsed_df, "block_no", "ts", "ram_used_gb", "ram_free_gb")
    assert blocks == [(1, ts_at(0), 1.5, None), (2, ts_at(1), None, None)]


def test_resolve_metrics_uses_canonical_group_order():
    assert resolve_metrics(" NET, cpu,,gpu,cpu") == [
        "cpu_load_percent",
        "net_in_total_mb",
        "net_out_total_mb",
    ]
    assert resolve_metrics(None) == resolve_metrics("") == list(METRICS)
    assert resolve_metrics("gpu") == []


def test_missing_timestamp_defaults_to_current_time(spark):
    shaped_df = shape(
        make_df(spark, "host STRING, cpu_percent DOUBLE", [("a", 1.5)]), "cpu"
    )
    assert abs(shaped_df.first().ts - datetime.now()) < timedelta(days=1)
