"""Generate a small random fleet dataset with frequent ties, boundary values and malformed records.

All hosts, messages and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from fleetgauge.schemas import METRIC_GROUPS, METRICS
from tests.support import START, ts_at, write_tables

# The last two sort differently by code point than by UTF-16 code unit.
HOSTS = [
    "busy",
    None,
    "",
    "a",
    "A",
    "a ",
    "узел",
    "x/y=%+\\N\x01\n",
    "～",
    "\U0001f5a5",
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "\\N",
    "a\x01b\r\n",
    "2024-02-30T10:00:00",
    "2024-03-31T24:00:00",
    "2024-03-31T10:00:60",
    "0000-01-01T00:00:00",
    "2024-3-31T2:00:00",
    "2024-03-31T02:00:00.",
    "2024-03-31T02:00:00.1234567",
    "2024-03-31t02:00:00",
    "1711850400",
]
BAD_MESSAGES = [
    "",
    " \t\r",
    "null",
    "[]",
    "[{}]",
    "7",
    "{oops",
    "{}{}",
    "{} x",
    "{},{}",
    "{'cpu_load_percent': 1}",
    '{"timestamp": 5}',
    '{"cpu_load_percent": "5"}',
    '{"ram_used_gb": true}',
    '{"ram_used_gb": [1]}',
]
BAD_LOG_LINES = [
    "",
    "stray",
    "[2024-02-30 10:00:00]",
    "[2024-03-31 02",
    " [2024-03-31 02:00:00]",
    "[2024-03-31 02:00:00] ",
    "  ram_used_gb     = None",
    "  ram_used_gb = 1e3",
    "   ram_free_gb = 1.0",
    "  RAM_USED_GB = 2.0",
    "  ram_free_gb = -7",
]


def _generate_times(rng, count):
    """Generate timestamps, mostly on whole minutes or one microsecond off, to test window and slot boundaries."""
    timestamps = set()
    for _ in range(count):
        base = rng.choice(
            [
                START,
                START,
                START,
                datetime(2024, 3, 31, 23),
                datetime(2024, 3, 28, 23, 30),
            ]
        )
        jitter_us = rng.choice([0, 0, 0, 1, -1, rng.randrange(60_000_000)])
        timestamps.add(
            base + timedelta(minutes=rng.randrange(130), microseconds=jitter_us)
        )
    return sorted(
        timestamps
        | {datetime(1969, 12, 31, 23, 59, 30), datetime(1970, 1, 1, 0, 0, 30)}
    )


def _generate_samples(rng):
    rows = []
    for host_index, host in enumerate(HOSTS):
        received = sent = 0.0
        ram = 16.0
        for ts in _generate_times(rng, 700 if host == "busy" else 130):
            if rng.random() < 0.03:
                received = rng.choice([0.0, received])
                sent = 0.0
                ram = rng.choice([8.0, 16.0])
            received = round(
                received
                + rng.choice(
                    [0, 0.25, 3.5, 40, 23456789.1 if rng.random() < 0.02 else 1]
                ),
                2,
            )
            sent = round(sent + rng.choice([0, 0.25, 7]), 2)
            base_cpu = (
                85 * ((ts.minute // 20 + host_index % 2) % 2)
                if host_index % 3
                else rng.choice([20] * 30 + [90])
            )
            cpu = base_cpu + rng.choice([0.0, 5.0, 5.0, 7.5])
            memory = [ram, rng.choice([1.0, 1.1, 4.25, 7.99]), rng.choice([0.5, 3.0])]
            disk = [
                100.0,
                rng.choice([50.0, 50.5, 91.0]),
                round(400 - ts.hour * host_index - rng.random(), 2),
            ]
            values = [cpu, *memory, *disk, received, sent]
            rows += _generate_sample_versions(rng, host, ts, dict(zip(METRICS, values)))
    rows += [
        {"host": "untimed", "ts_text": ts_text, "landed_at": ts_at(0)}
        for ts_text in BAD_TIMES
    ]
    rng.shuffle(rows)
    return rows


def _generate_sample_versions(rng, host, ts, metrics):
    rows = []
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        version = dict(metrics)
        if rng.random() < 0.2:
            version[rng.choice(METRICS)] = rng.choice(
                [None, None, None, 0.0, -1.0, 150.0]
            )
        if rng.random() < 0.05:
            version.update(dict.fromkeys(rng.choice(list(METRIC_GROUPS.values()))))
        ts_text = rng.choice([ts.isoformat(), ts.isoformat(" ", "microseconds")])
        delay = timedelta(minutes=rng.choice([0, 0, 0, 0, 1, 1, -2, 10, 11, 200]))
        landed_at = (
            max(ts, datetime(2024, 3, 28)).replace(second=0, microsecond=0) + delay
        )
        row = {
            "host": host,
            "ts_text": ts_text if rng.random() < 0.98 else rng.choice(BAD_TIMES),
            **version,
        }
        rows += [{**row, "landed_at": landed_at}] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _generate_readings(rng):
    rows = []
    for host in HOSTS:
        received = sent = 0
        for ts in _generate_times(rng, 150 if host == "busy" else 30):
            if rng.random() < 0.1:
                received, sent = rng.choice([0, received]), 0
            received += rng.choice([0, 2**17, rng.randrange(2**45)])
            sent += rng.choice([0, 2**17, rng.randrange(2**22)])
            gauges = [
                rng.choice([0, 10, 10, 10]) * 2**30,
                rng.choice([72, 73, 77]) * 2**27,
                rng.randrange(2**33),
            ] * 2
            for _ in range(rng.choice([1, 1, 2])):
                values = [rng.choice([0.0, 90.0, 90.1, 99.5]), *gauges, received, sent]
                null_rate = rng.choice([0, 0, 0.2, 1])
                rows.append(
                    (
                        host,
                        ts,
                        *[
                            None if rng.random() < null_rate else value
                            for value in values
                        ],
                    )
                )
    return rows


def _message(rng, row):
    if rng.random() < 0.15:
        return rng.choice(BAD_MESSAGES)
    fields = {name: row.get(name) for name in METRICS if rng.random() < 0.9}
    if rng.random() < 0.1:
        fields.update(
            {"CPU_LOAD_PERCENT": "high", "extra": {"timestamp": 1, "note": 'é "\n'}}
        )
    ts_text = (
        row["ts_text"] if rng.random() < 0.8 else ts_at(rng.randrange(9000)).isoformat()
    )
    return json.dumps({**fields, "timestamp": ts_text}, ensure_ascii=False)


def _generate_messages(rng, samples):
    rows, offset = [], 2**33 - 200
    for row in rng.sample(samples, 300):
        payload = rng.choice(
            [_message(rng, row).encode()] * 20 + [None, b'{"note": "\xff"}']
        )
        topic = rng.choice(["system-metrics"] * 8 + ["System-Metrics"])
        for _ in range(rng.choice([1, 1, 2])):
            offset += rng.choice([1, 1, 1, 2, 1_500_000])
            clock_skew = timedelta(
                minutes=rng.choice([0, 10, -10]), microseconds=rng.choice([0, 0, 1])
            )
            broker_ts = row["landed_at"] + clock_skew
            rows += [
                (
                    topic,
                    rng.choice([0, 0, 0, 1]),
                    offset,
                    broker_ts,
                    row["host"],
                    payload,
                )
            ] * rng.choice([1, 1, 2])
    return rows


def _generate_log_lines(rng, row):
    lines = [f"[{(row['ts_text'] or '')[:19].replace('T', ' ')}]"]
    lines += [
        f"  {name.ljust(15)} = {row[name]}"
        for name in METRICS
        if row.get(name) is not None
    ]
    lines.insert(rng.randrange(len(lines) + 1), rng.choice(BAD_LOG_LINES))
    return lines


def _generate_warehouse_lines(rng, row):
    fields = [
        "\\N" if row.get(name) is None else str(row[name])
        for name in ("ts_text", *METRICS)
    ]
    fields[rng.randrange(1, 10)] = rng.choice(
        ["", "n/a", "1,5", '"2.5', "1d", "2.34567891E7", "-3"]
    )
    return ["\x01".join([*fields, "spare"][: rng.choice([0, 4, 10, 10, 10, 11])])]


def _files(rng, samples, to_lines, suffixes=("",)):
    files = []
    for file_index in range(40):
        host = rng.choice(HOSTS)
        rows = rng.choices(
            [row for row in samples if row["host"] == host], k=rng.choice([0, 1, 8, 15])
        )
        lines = [line for row in rows for line in to_lines(rng, row)]
        text = rng.choice(["\n", "\r\n"]).join(lines + rng.choice([[], [""]]))
        path = f"files/{file_index}{rng.choice(suffixes)}"
        files.append(
            {
                "file_path": path,
                "host": host,
                "modified_at": ts_at(file_index),
                "file_text": text,
            }
        )
    return files


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    samples = _generate_samples(rng)
    registered_hosts = [host for host in HOSTS if host not in (None, "A")] + ["absent"]

    def random_ts():
        return ts_at(60 * rng.randrange(-5, 140))

    return write_tables(
        folder,
        raw_metrics=samples,
        readings=_generate_readings(rng),
        metric_messages=_generate_messages(rng, samples),
        staged_files=_files(
            rng,
            samples,
            lambda r, row: [_message(r, row)],
            [".json"] * 4 + [".json.tmp", ".JSON"],
        ),
        log_files=_files(rng, samples, _generate_log_lines),
        warehouse_files=_files(rng, samples, _generate_warehouse_lines),
        samplers=[
            {
                "host": host,
                "service_name": rng.choice(["shop"] * 8 + ["Shop", None]),
                "site": rng.choice(["north", "north", "Øst", None]),
                "host_role": rng.choice(["web", "web", "db", None]),
                "metric_groups": rng.choice(
                    [None, "", " ", ",", "cpu", " Net ,RAM,,fan,net", "cpus;disk"]
                ),
                "interval_s": rng.choice([None, 0, -5, 20, 60]),
                "log_output": rng.choice(
                    [None, "", "stdout", "/var/log/../métriques.log"]
                ),
                "kafka_enabled": rng.choice([None, False, True, True]),
                "kafka_topic": rng.choice([None, "trial"]),
            }
            for host in registered_hosts
        ],
        job_runs=[
            (
                run_id,
                rng.choice(HOSTS + ["busy"] * 8 + ["absent", "untimed"]),
                rng.choice([random_ts()] * 9 + [ts_at(-1e6)]),
            )
            for run_id in range(250)
        ],
        incidents=[
            (
                incident_id,
                rng.choice(registered_hosts + ["busy"] * 8),
                random_ts(),
                rng.choice([random_ts(), random_ts(), None]),
                "disk_fill",
            )
            for incident_id in range(60)
        ],
        alert_rules=[
            (1, None, "cpu_load_percent", True, 85.0, 120),
            (2, None, "cpu_load_percent", True, 85.0, 120),
            (3, "web", "cpu_load_percent", False, 25.0, 0),
            (4, "db", "ram_free_gb", False, 3.5, 600),
            (5, "mail", "disk_used_gb", True, 0.0, 0),
            (6, None, "CPU_LOAD_PERCENT", True, 0.0, 0),
        ],
    )
