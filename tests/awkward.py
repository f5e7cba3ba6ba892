"""Small edge-case tables. All data is synthetic and includes deliberately malformed values."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from junctura.plans.social_network import START_NAME
from tests.build import reading

MAX_INT, MAX_BIGINT = 2**31 - 1, 2**63 - 1

TIME_CELLS = [
    *(
        "2025-02-03T13:15:00",
        " 2025-02-03 13:15:00\t",
        "2025-02-03",
        "2025-03-09 02:30:00",
    ),
    *("02/03/2025 12:15:00 AM", "02/03/2025 12:15:00 PM", "03/09/2025 02:15:00 AM"),
    *("02/03/2025 00:15:00 AM", "02/03/2025 13:15:00 PM", "02/03/2025 01:15:00 pm"),
    *("02/30/2025 01:15:00 PM", "2/3/2025 01:15:00 PM", "01/01/0000 01:00:00 AM"),
    *(
        "2025-02-29",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
    ),
    *("2025-02-03T24:00:00", "2025-02-03T13:15:60", "2025-02-03T13:15:00Z", "2025-2-3"),
    *(
        "2025-2-3 9:05",
        "2025-03-09T2:15:00.5",
        "2025-02-03 13:15:00.1234567",
        "2025-2-3 1:15 PM",
    ),
    *(
        "3/9/2025 12:00 AM",
        "3/9/2025 2:15:00.123456 PM",
        "2/3/2025 1:15",
        "2025-02-03 13:5",
    ),
    *("2025-02-03\n", "2025-02-03\xa0", "２０２５-02-03", "pending", "  ", "", None),
]
DIGIT_CELLS = [
    "7",
    "10,007",
    "CAM-7",
    "-1,024",
    "?",
    " ",
    "",
    None,
    "9" * 25,
    "0" * 25 + "7",
    "٣7",
]
FLAG_CELLS = ["true", " TRUE ", "1", "Yes", "t", "y", "1.0", "false", "", None]
TEXT_CELLS = [
    "A / B",
    "  pad\t",
    " ",
    "",
    None,
    'say "hi", ok',
    "a\\b\\",
    "é 節\xa0",
    "x" * 600,
]
TEXT_CELLS += ["a\rb", "a\r\nb", "a\x00b", "\x01a\x1f", '"', '\\"', "#"]
NUMBER_CELLS = [
    "3",
    " 3\r",
    "+3",
    "03",
    "-1",
    "3.0",
    "1,200",
    "offline",
    "",
    None,
    "9" * 25,
]


def edge_lines(rng: Random) -> list[tuple]:
    irregular_lines = [
        *(
            "",
            " \t ",
            "x",
            "# a b",
            "  # a b",
            "\x01#a b",
            "a #b",
            "a a",
            "a b c",
            "1 01",
            "n1 N1",
        ),
        *(
            "\x00a b\x01",
            "a b\x01 c",
            "a \x01",
            "a \x01 \x02b",
            "a\x0bb",
            "a\rb\r",
            "a\xa0b",
        ),
        *("a b\xa0", "a b\u2028", "a \U0001f600", "a \uffee", "a " + "z" * 2000),
    ]
    weeks = [date(2025, 2, 3) + timedelta(weeks=n) for n in range(4)]
    rows = [("a/b=c %41", rng.choice(weeks), line) for line in irregular_lines * 2]
    for _ in range(400):
        target = 7 if rng.random() < 0.35 else int(rng.paretovariate(0.5))
        source = 8 if rng.random() < 0.35 else rng.randrange(200)
        rows.append(("007", rng.choice(weeks), f"{source}\t{target}"))
    rows += [
        ("", weeks[0], "a b"),
        ("", weeks[1], "# only a comment"),
        ("none", weeks[0], "#"),
    ]
    return rows


def run_lines() -> list[tuple]:
    irregular_lines = [
        *(
            "1\t5",
            " 2  3\r",
            "(3, 2)",
            "( 4 ,1 , x)",
            "5 1 extra",
            "+6 01",
            "0 4",
            "7 0",
            "-1 -2",
        ),
        *(
            "1\t5",
            "1 6",
            "3.5 2",
            "7,3",
            "(12,",
            "(1, 2) x",
            "(1\t,2)",
            "# 1 2",
            "",
            "8 9x",
        ),
        f"{MAX_BIGINT + 1} 1",
    ]
    runs = {
        ("odd", "baseline", "20250102_000000", "part-r-00000"): irregular_lines,
        ("odd", "baseline", "20250101_000000", "part-r-00000"): ["9 9"],
        ("odd", "baseline", "20250103_000000", "console.log"): ["9 9"],
        ("odd", "candidate", "20250102_000000", "part-00000"): irregular_lines[:4],
        ("odd", "candidate", "20250102_000000", "part-00001"): ["(9, 9)", "(5, 4)"],
        ("odd", "third", "20250102_000000", "part-00000"): ["1 1", "2 2"],
        ("same/ü", "baseline", "20250101_000000", "part-0"): [
            "1 8",
            "2 2",
            f"4 {2**62}",
        ],
        ("same/ü", "candidate", "20250105_000000", "part-0"): [
            f"(4,{2**62})",
            "(2,2)",
            "(1,8)",
        ],
        ("blank", "baseline", "20250101_000000", "part-0"): ["1 1", "2 2"],
        ("blank", "baseline", "20250102_000000", "part-0"): ["# nothing"],
        ("blank", "candidate", "20250101_000000", "part-0"): ["1 9", "3 1"],
        ("flat", "baseline", "20250101_000000", "part-0"): ["3 1", "3 7", "3 9", "0 2"],
        ("zeros", "baseline", "20250101_000000", "part-0"): ["1 0", "2 0"],
        ("zeros", "candidate", "20250101_000000", "part-0"): ["1 9", "3 1"],
    }
    return [(*run, line) for run, lines in runs.items() for line in lines]


def export_rows(rng: Random) -> list[tuple]:
    def sample_number_cell() -> str | None:
        return rng.choice(NUMBER_CELLS if rng.random() < 0.3 else ["2", "3", "9"])

    row_numbers = [-MAX_BIGINT - 1, MAX_BIGINT]
    row_numbers += rng.sample(range(-500, 5000), 4 * len(TIME_CELLS))
    return [
        (
            row_no,
            rng.choice(TEXT_CELLS),
            rng.choice(DIGIT_CELLS),
            TIME_CELLS[n % len(TIME_CELLS)],
            *rng.choices(TEXT_CELLS, k=3),
            rng.choice(FLAG_CELLS),
            sample_number_cell(),
            rng.choice(["2025", "FY2025", "2,025", "0", "10000", None]),
            *(sample_number_cell() for _ in range(3)),
        )
        for n, row_no in enumerate(row_numbers)
    ]


def csv_line(cells) -> str:
    def quote_cell(cell: str) -> str:
        return '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"') else cell

    return ",".join(quote_cell(cell or "") for cell in cells)


def traffic_messages(rng: Random) -> list[tuple]:
    values_by_field = {
        "ATD Device ID": (
            [1, 1, 2, 0, -5, MAX_BIGINT],
            [None, "1", 1.0, MAX_BIGINT + 1, True],
        ),
        "Intersection Name": (["A", "B", ' é "x" '], [None, 5, "", ["A"]]),
        "Volume": (
            [0, 3, -1, MAX_INT],
            [None, 12.75, -0.5, "12", " 12", float("nan"), 3e9, True],
        ),
        "Year": ([2025], [None, 0, 1, 9999, 10000, 2025.0, "2025"]),
        "Month": ([3], [None, 2, 13]),
        "Day": ([8, 9], [None, 0, 29]),
        "Hour": ([0, 1, 2, 23], [None, -1, 24, "noon", 2.0]),
    }
    payloads = [None, "", "null", "[]", "7", "{}", '{"Year": 20', '[{"Year": 2025}]']
    for _ in range(250):
        body = {
            key: rng.choice(edge_cases if rng.random() < 0.12 else typical_values)
            for key, (typical_values, edge_cases) in values_by_field.items()
            if rng.random() > 0.04
        }
        payloads.append(json.dumps(body | {"year": 1, "nested": {"Volume": 99}}))
    start = datetime(2025, 3, 9)
    return [
        (7 * n - 100, start + timedelta(minutes=n), rng.choice(["1", None]), payload)
        for n, payload in enumerate(payloads)
    ]


def sensor_readings(rng: Random) -> list[tuple]:
    days = [(2025, 3, day) for day in (1, 2, 8, 9, 10)]
    edge_case_days = [
        (2025, 2, 29),
        (0, 1, 1),
        (1, 1, 1),
        (9999, 12, 31),
        (None, 1, 1),
        (2025, 13, 1),
    ]
    shared_ids = ["busy", "UNKNOWN", "unknown", None]
    rows = [
        reading(
            seq,
            device=rng.choice([1, 1, 1, 2, 0, -3, MAX_BIGINT, -MAX_BIGINT - 1, None]),
            hour=rng.choice([0, 0, 1, 2, 3, 4, 7, 23, 24, -1, None]),
            volume=rng.choice([0, 0, 1, 3, 5, -1, -9, 999, None]),
            day=rng.choice(edge_case_days if rng.random() < 0.1 else days),
            sent_at=datetime(2025, 3, 9) + timedelta(hours=rng.randrange(72)),
            record_id=rng.choice([f"r{seq}", f"r{seq % 40}", *shared_ids]),
            intersection_name=rng.choice(["A", "a", "", None, "é" * 500, "é" * 501]),
            direction=rng.choice(["N", "UNKNOWN", None]),
            heavy_vehicle=rng.choice([True, False, None]),
        )
        for seq in [-MAX_BIGINT - 1, MAX_BIGINT, *rng.sample(range(-1000, 9000), 500)]
    ]
    rows += [
        reading(10_000 + n, hour=5, volume=MAX_INT, day=(2025, 3, 4)) for n in range(3)
    ]
    rows += [
        reading(11_000 + n, n % 2, hour=9 - n, volume=0, day=(2025, 3, 5))
        for n in range(4)
    ]
    rows += [
        reading(12_000 + n, hour=n, volume=int(n == 0), day=(2025, 3, 6))
        for n in range(8)
    ]
    return rows + [reading(13_000, day=(2025, 3, 7), record_id="r12000")]


def stored_tables() -> dict[str, list[tuple]]:
    stored_at = datetime(2025, 1, 1)
    early_date = date(2025, 1, 10)
    overlap_date = date(2025, 3, 9)
    hours = [
        (early_date, 5),
        (early_date, 6),
        (date(2025, 1, 9), 31),
        (date(2025, 2, 4), 18),
    ]
    hours += [
        (date(2025, 2, 4), 19),
        (date(2025, 2, 5), -7),
        (overlap_date, 2),
        (overlap_date, 12),
    ]
    return {
        "stored_hourly": [
            *(
                (day, hour, 1, "old", 9, 2, Decimal("4.50"), stored_at)
                for day, hour in hours
            ),
            *((day, hour, 2, None, None, None, None, None) for day, hour in hours),
        ],
        "stored_daily_peaks": [
            (overlap_date, 3, 10, 1, 10, 3, 2, None),
            (
                overlap_date - timedelta(1),
                None,
                None,
                None,
                None,
                None,
                None,
                stored_at,
            ),
            (overlap_date - timedelta(2), 1, 1, None, None, 10**17 + 3, 1, stored_at),
            (overlap_date - timedelta(30), 24, 10, None, None, -3, 2, stored_at),
            (overlap_date - timedelta(31), 0, 10, None, None, 48, 2, stored_at),
        ],
        "stored_availability": [
            (early_date, 1, "old", 7, 2, Decimal("28.57"), "CRITICAL", 5, 6, stored_at),
            (early_date, 2, "old", 7, 2, Decimal("28.57"), "good", 5, 24, stored_at),
            (overlap_date, 1, "old", 24, 3, Decimal("12.50"), "UNKNOWN", 2, 12, None),
            (overlap_date, 2, None, None, None, None, None, None, None, stored_at),
            (overlap_date, 77, None, 24, 0, Decimal(0), "UNKNOWN", -1, None, stored_at),
        ],
    }


def social_tables(rng: Random) -> dict[str, list[tuple]]:
    """Build a graph where users 1, 2 and 3 have high in- and out-degree and 100-111 form a chain."""
    user_ids = [-MAX_BIGINT - 1, MAX_BIGINT, *range(40)]
    names = ["Ana", "ana", f"{START_NAME} ", None]
    cities = ["X", "Y", "UNKNOWN", None]
    users = [
        (
            user_id,
            START_NAME if user_id in (1, 5, 6, 200) else rng.choice(names),
            rng.choice(cities),
            None,
            None,
            rng.choice(cities),
            None,
        )
        for user_id in [*user_ids, *range(100, 112), 200]
    ]
    endpoints = [*user_ids, *[1] * 25, *[2] * 12, None, 999]
    link_types = [
        *["FOLLOWS"] * 6,
        "FRIENDS_WITH",
        "MESSAGED",
        "LIKED",
        "follows",
        None,
    ]
    links = [(*rng.choices(endpoints, k=2), rng.choice(link_types)) for _ in range(380)]
    links += [
        (src, dst, "FOLLOWS")
        for src, dst in [(5, 5), (5, 7), (7, 7), (7, 5), (6, 6), (5, 100)]
    ]
    links += [
        (n, n + 1, link_type)
        for n in range(100, 111)
        for link_type in ("FOLLOWS", "FRIENDS_WITH")
    ]
    for hub in (1, 2, 3):
        links += [(hub, dst, "FOLLOWS") for dst in rng.sample(user_ids, 25)]
        links += [(src, hub, "FOLLOWS") for src in rng.sample(user_ids, 10)]
    rng.shuffle(links)
    return {
        "social_users": users,
        "social_links": [(3 * n, *link) for n, link in enumerate(links)],
    }
