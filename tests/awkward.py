"""Small tables covering the edge cases their schemas allow. All values, including corrupted text, are synthetic.

Each key type has a hot key with over a third of the rows. Timestamps fall on and next to boundaries, values come
from small pools to produce ties, and every nullable column contains some nulls.
"""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

from linepulse.schemas import TIME_FIELDS, WIRE_FIELDS
from tests.rows import timestamp_at, millis_at

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = ["", " pad\t", 'quo"te\\', "Ünï", "a/b", "～", "\U0001f600"]
_EDGE_CASE_NUMBERS = [
    "",
    "+7",
    "-4096",
    "007",
    " 5\t",
    "1.5",
    "1e3",
    "5\x7f",
    "\u0665",
    "\xa05",
    str(2**63),
    str(-(2**63)),
]
_MALFORMED_TIMESTAMPS = [
    "",
    "2024-02-30 10:00:00",
    "2024-1-1 1:00:00",
    "2024/01-01 10:00:00",
    "2024-01-01 24:00:00",
]
_EXTREME_TIMESTAMPS = [
    datetime(1582, 10, 10, 1, 2, 3),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(9999, 12, 31),
]
_SERVERS = ["10.0.0.2", "10.0.0.10", "10.0.0.3"]
_BUSY_HOURS = [0, 0, 0, 1, 2, 24, 24, 25]
_DELAYS = [0, 0, 0, 1, 20, 20, 120, 600, 600.000001, -600, -600.000001, 3600, 90_000]


class _RandomDataGenerator(random.Random):
    def skewed(self, hot_value, other_values):
        return hot_value if self.random() < 0.4 else self.choice(other_values)

    def rarely(self, rare_values, default, probability=0.05):
        return self.choice(rare_values) if self.random() < probability else default

    def second(self) -> float:
        jitter = self.rarely([-0.000001, 0.000001, 0.0015], 0, 0.2)
        return self.choice(_BUSY_HOURS) * 3600 + self.randrange(45) * 20 + jitter

    def server(self) -> str:
        return self.rarely(
            [*_EDGE_CASE_STRINGS, "x" * 21], self.skewed("10.0.0.1", _SERVERS), 0.03
        )

    def element(self) -> tuple[str, str]:
        bras = self.server()
        return bras, self.rarely(
            ["shared", "10.0.0.1/2"], f"{bras}/{self.skewed(2, [1, 2, 10])}", 0.02
        )

    def measure(self, default: float) -> float | None:
        return self.rarely([None, math.nan, math.inf, -math.inf], default)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    feed_records = _generate_records(rng, 1800)
    archive_records = _generate_records(rng, 700)
    activity_rows = [
        (seq, rng.rarely([None], rng.skewed(1, range(40))), _generate_timestamp(rng))
        for seq in range(400)
    ]
    return {
        "cdr_records": _add_extreme_timestamps(_generate_records(rng, 2400)),
        "cdr_lines": [
            (
                i,
                f"a+b\t{row['arrived_at']}%.txt",
                row["arrived_at"],
                _generate_line(rng, row),
            )
            for i, row in enumerate(feed_records)
        ],
        "cdr_archive": [
            (-i, rng.skewed("big", _EDGE_CASE_STRINGS), _generate_line(rng, row))
            for i, row in enumerate(archive_records)
        ],
        "saved_sessions": [
            (f"s{i}", "p1", None, *rng.element(), rng.choice(["aaa-1", None]))
            for i in range(300, 500)
        ],
        "stats_history": _add_duplicates(
            rng, [_generate_statistics_row(rng) for _ in range(3000)]
        ),
        "session_counts": _add_duplicates(
            rng, [_generate_session_count_row(rng) for _ in range(200)]
        ),
        "fault_tickets": [_generate_ticket(rng, i) for i in range(120)],
        "line_activity": _add_duplicates(rng, activity_rows),
        "ip_lookups": [
            (i, rng.rarely([None], _generate_ip_address(rng)), _generate_timestamp(rng))
            for i in range(300)
        ],
        "element_masks": [_generate_mask(rng, i) for i in range(40)],
        "delayed_feed": [
            _generate_relayed_line(rng, i, row)
            for i, row in enumerate(_generate_records(rng, 900))
        ],
    }


def _generate_relayed_line(rng: _RandomDataGenerator, line_id: int, row: dict) -> tuple:
    modified_at = row["arrived_at"] - timedelta(
        seconds=rng.choice([0, 0, 0.000001, 20, 120, -600, 30 * 86_400])
    )
    return (
        line_id,
        f"{modified_at} {row['arrived_at']}",
        modified_at,
        row["arrived_at"],
        _generate_line(rng, row),
    )


def _add_duplicates(rng: _RandomDataGenerator, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _add_extreme_timestamps(records: list[dict]) -> list[dict]:
    for row, timestamp in zip(records[50::100], itertools.cycle(_EXTREME_TIMESTAMPS)):
        row["last_update"] = timestamp
    return records


def _generate_timestamp(rng: _RandomDataGenerator):
    return rng.rarely([None], timestamp_at(rng.second()))


def _generate_ip_address(rng: _RandomDataGenerator) -> str:
    return rng.rarely(
        ["", "0.0.0.0", " 172.16.0.1"],
        rng.skewed("172.16.0.1", [f"172.16.1.{i}" for i in range(9)]),
    )


def _generate_records(rng: _RandomDataGenerator, count: int) -> list[dict]:
    rows: list[dict] = []
    for record_id in rng.sample(range(-count, count), count):
        if rows and rng.random() < 0.15:
            row = dict(rng.skewed(rows[0], rows))
            row["arrived_at"] += timedelta(
                seconds=rng.choice([0, 20, 300, 3600, 3600.000001])
            )
        else:
            row = _generate_record(rng)
        rows.append(row | {"record_id": record_id})
    return rows


def _generate_record(rng: _RandomDataGenerator) -> dict:
    arrival_seconds = rng.second()
    update_seconds = arrival_seconds - rng.choice(_DELAYS)
    session_index = rng.randrange(400)
    fields = {
        "last_update": timestamp_at(update_seconds),
        "start_time": timestamp_at(update_seconds - rng.choice([0, 20, 3600])),
        "session_id": rng.rarely(
            [*_EDGE_CASE_STRINGS, "x-atm", "x-ATM"],
            rng.skewed("reused", [f"s{session_index}"]),
        ),
        "state": rng.rarely(["X", "a", "c", ""], rng.choice("AAC")),
        "phone": rng.rarely(
            _EDGE_CASE_STRINGS, rng.skewed("000", [f"p{session_index // 3}"]), 0.01
        ),
        "login": rng.rarely(
            [
                f" U{session_index + 1}\t",
                f"ü{session_index}",
                f"Ü{session_index + 3}",
                f"{session_index},\n",
            ],
            f"u{session_index}",
        ),
        "nas_port": (rng.skewed(2, [1, 2, 10]) << 12)
        + rng.choice([0, 5, 1 << 31, -(1 << 24)]),
        "bras": rng.server(),
        "bytes_down": rng.choice([-1, 0, 0, 10, 500, 500, 2**40]),
        "bytes_up": rng.choice([0, 0, 3, 70]),
        "duration": rng.choice([-1, 0, 0, 0, 4, 5, session_index]),
        "user_ip": _generate_ip_address(rng),
        "last_server": rng.skewed("aaa-1", ["aaa-2", "aaa-3", ""]),
        "termination_cause": rng.choice(
            ["", " ", "none", "Lost-Carrier", "User-Request"]
        ),
    }
    if fields["phone"] == "000":
        fields["login"] = "factory"
    return {name: rng.rarely([None], value, 0.02) for name, value in fields.items()} | {
        "arrived_at": timestamp_at(arrival_seconds)
    }


def _generate_line(rng: _RandomDataGenerator, row: dict) -> str:
    def format_field(name: str) -> str:
        value = row[name]
        if value is None:
            return ""
        if name in TIME_FIELDS:
            return rng.rarely(
                _MALFORMED_TIMESTAMPS,
                value.strftime(rng.rarely(["%Y/%m/%d %H:%M:%S"], "%Y-%m-%d %H:%M:%S")),
            )
        return (
            rng.rarely(_EDGE_CASE_NUMBERS, str(value), 0.02)
            if isinstance(value, int)
            else value.replace("\n", "")
        )

    def generate_padding() -> str:
        return rng.rarely([" ", "\t \x01", "\x00"], "", 0.01)

    line = ",".join(
        generate_padding() + format_field(name) + generate_padding()
        for name in WIRE_FIELDS
    )
    return rng.rarely(
        ["", " \t", "," * 13, line[:19], line[:50], f"{line},more", f"﻿{line}"], line
    )


def _generate_interval_offset(rng: _RandomDataGenerator) -> int:
    return (
        rng.choice([0, 1, 2, 7, 8]) * 86_400
        + rng.choice([0, 7, 13, 20]) * 3600
        + rng.randrange(-3, 7) * 120
    )


def _generate_statistics_row(rng: _RandomDataGenerator) -> tuple:
    element = rng.element()
    rate = (
        0.1
        if element[1].endswith("3/1")
        else rng.rarely([0.09, 0.0000005, 0, 3, 900], rng.randrange(1, 40) / 120)
    )
    change = rng.rarely([-1, -0.9, -0.75, -0.5, -0.25, 0.25, 0.5, 1, 1.5, 4], 0.1, 0.4)
    starts, short_stops = (
        rng.rarely([0.1, 0.2, 0.3, 0.4], default, 0.15) for default in (0.7, 0)
    )
    return (
        millis_at(_generate_interval_offset(rng)),
        *element,
        *map(rng.measure, (rate, change, starts, short_stops)),
    )


def _generate_session_count_row(rng: _RandomDataGenerator) -> tuple:
    return (
        millis_at(rng.choice([0, 120, 240, 3600, 3720])),
        *rng.element(),
        rng.choice([None, 5, 6, 10, 11, 12, 40]),
    )


def _generate_ticket(rng: _RandomDataGenerator, ticket_id: int) -> tuple:
    opened_seconds = _generate_interval_offset(rng) + rng.rarely(
        [-0.000001, 0.000001], 0, 0.3
    )
    return (
        ticket_id,
        *rng.element(),
        timestamp_at(opened_seconds),
        rng.rarely(
            [None], timestamp_at(opened_seconds + rng.choice([-120, 0, 120, 600]))
        ),
        None,
    )


def _generate_mask(rng: _RandomDataGenerator, mask_id: int) -> tuple:
    entries = [
        None,
        "",
        "010",
        "+1",
        " 1\t",
        "9" * 30,
        "10.0.0.2 ",
        "10.0.0.1/2",
        "10.0.0.3/02",
    ]
    start_seconds = rng.second()
    expires_at = rng.rarely(
        [None], timestamp_at(start_seconds + rng.choice([0, 120, 3600])), 0.1
    )
    return (
        mask_id,
        rng.choice(["bras", "dslam", "vlan", "VLAN"]),
        rng.choice(entries),
        timestamp_at(start_seconds),
        expires_at,
    )
