"""A small test dataset made up mostly of edge cases.

All data is synthetic, including the malformed lines. Values are drawn from short lists, so ties,
duplicates and boundary cases are common. The data is skewed: one aircraft has a third of the flights.
"""

import random

from tests.helpers import (
    HEADER,
    make_amendment,
    to_csv_line,
    make_flight,
    make_message,
    write_dataset,
)

NAN, INFINITY = float("nan"), float("inf")
HOT_AIRCRAFT = {"airline_id": 1, "tail_num": "N1", "fl_num": 1, "day_of_week": 1}

DATES = [
    "2023-11-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-08",
    "2024-03-01",
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "3/7/2024",
    "2024-1-1",
    "0000-00-00",
    "2024-01-01 ",
    "",
    "1969-12-31",
]
TIMES = [
    0,
    5,
    59,
    100,
    101,
    130,
    600,
    630,
    700,
    729,
    730,
    900,
    1030,
    1200,
    2330,
    2359,
    2400,
]
EDGE_CASE_TIMES = [None, None, -1, 99, 975, 2401, 9999, -(2**31), 2**31 - 1]
TAIL_NUMBERS = [
    "N1",
    "N2",
    "N3",
    "n1",
    "N1 ",
    ' N4, "lé" lease',
    "",
    None,
    "N\\5",
    "😀",
    "～",
]
EDGE_CASE_MINUTES = [None, 0.0, -4.0, 0.25, 30.5, 300.0, 300.5, 1440.0, NAN, INFINITY]
EDGE_CASE_CELLS = [
    "",
    "12O5",
    "+5",
    " 5",
    "1e3",
    "5.",
    ".5",
    "1.5",
    "-0",
    "٣",
    "2147483648",
    "9" * 19,
    "007",
]


def write_edge_case_dataset(output_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    flights = _with_duplicates(rng, [_random_flight(rng) for _ in range(1_500)])
    lookup = [
        {"code": code, "description": f' "Name", {code}: ü\n'} for code in (1, 2, 9, 77)
    ]
    utc_offsets = [-300, -300, -360, -570, 60, None, 0]
    return write_dataset(
        output_dir,
        flights=flights,
        flight_lines=_random_lines(rng),
        flight_feed=_with_duplicates(
            rng, [_random_message(rng, index) for index in range(900)]
        ),
        flight_amendments=_with_duplicates(
            rng, [_random_amendment(rng, index) for index in range(150)]
        ),
        weekday_codes=[*lookup, {"code": 3, "description": ""}],
        month_codes=lookup,
        quarter_codes=lookup,
        airline_codes=lookup,
        airport_codes=[
            {
                "code": code,
                "description": f"Airport {code}",
                "utc_offset_minutes": offset,
            }
            for code, offset in enumerate(utc_offsets, 1)
        ],
    )


def _with_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _shift_clock_time(rng, hhmm, offset_minutes: list[int]):
    if hhmm not in TIMES:
        return rng.choice(TIMES)
    minute_of_day = (hhmm // 100 * 60 + hhmm % 100 + rng.choice(offset_minutes)) % 1440
    return _maybe_edge_case(
        rng, minute_of_day // 60 * 100 + minute_of_day % 60, EDGE_CASE_TIMES
    )


def _random_flight(rng) -> dict:
    delays = [-181, -180, -5, 0, 0, 1, 14, 15, 15, 30, 59, 60, 151, 200]
    scheduled_departure = _maybe_edge_case(rng, rng.choice(TIMES), EDGE_CASE_TIMES)
    scheduled_arrival = _shift_clock_time(
        rng, scheduled_departure, [-20, 0, 30, 60, 90, 500]
    )
    record = make_flight(
        quarter=rng.choice([1, 1, 4, 5, None]),
        month=rng.choice([1, 1, 12, 13, None]),
        day_of_week=rng.choice([1, 2, 3, 8, 9, None]),
        fl_date=_maybe_edge_case(rng, rng.choice(DATES), EDGE_CASE_DATES),
        airline_id=rng.choice([1, 1, 2, 3, -(2**63)]),
        carrier=rng.choice(["AA", "BB", None]),
        tail_num=rng.choice(TAIL_NUMBERS),
        fl_num=rng.choice([1, 2, 3, 2**63 - 1]),
        origin_airport_id=_maybe_edge_case(
            rng, rng.choice([1, 1, 2, 3]), [4, 5, 6, 8, 9]
        ),
        dest_airport_id=_maybe_edge_case(
            rng, rng.choice([1, 2, 2, 3]), [4, 5, 6, 8, 10]
        ),
        crs_dep_time=scheduled_departure,
        dep_time=_shift_clock_time(rng, scheduled_departure, delays),
        taxi_out=_maybe_edge_case(
            rng, rng.choice([1.0, 5.0, 30.0, 45.0]), EDGE_CASE_MINUTES
        ),
        wheels_off=_shift_clock_time(rng, scheduled_departure, [10, 20]),
        wheels_on=_shift_clock_time(rng, scheduled_arrival, [-5, 10]),
        taxi_in=_maybe_edge_case(rng, 5.0, EDGE_CASE_MINUTES),
        crs_arr_time=scheduled_arrival,
        arr_time=_shift_clock_time(rng, scheduled_arrival, delays),
        distance=_maybe_edge_case(
            rng, rng.choice([100.0, 250.5, 900.0]), EDGE_CASE_MINUTES
        ),
    )
    return record | HOT_AIRCRAFT if rng.random() < 1 / 3 else record


def _random_message(rng, index: int) -> dict:
    kind = rng.choice(
        ["departed"] * 4 + ["arrived"] * 2 + ["cancelled", "diverted", "Arrived"]
    )
    minute = rng.randrange(0, 5 * 1440, 30) + rng.choice([0, 0, 0, 0.001, 14.999])
    lag = _maybe_edge_case(
        rng, rng.choice([0, 1, 119, 120]), [120.001, 600, 3_000, -30, -900]
    )
    return make_message(
        index * 7 % 900, kind, minute, minute + lag, **_random_flight(rng)
    )


def _random_amendment(rng, amendment_id: int) -> dict:
    change_type = rng.choice(["upsert", "upsert", "delete", "Upsert"])
    return make_amendment(
        amendment_id, change_type, rng.randrange(5), **_random_flight(rng)
    )


def _random_lines(rng) -> list[dict]:
    file_names = [
        "2024-04_0001.csv",
        "2024-04 [b]+%20é.csv",
        "2024-05_0001.csv",
        "_2024-06.csv",
    ]
    rows = []
    for file_name in file_names:
        line_ending = "\r" if "05" in file_name or "[" in file_name else ""
        lines = [HEADER] * file_name.startswith("2024-04") + [
            _random_line(rng) for _ in range(150)
        ]
        rows += [
            {
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text + line_ending,
            }
            for line_no, text in enumerate(lines, 1)
        ]
    well_formed_lines = [
        HEADER.replace('"CARRIER"', ""),
        to_csv_line(make_flight(fl_num=2**40, carrier=None)),
    ]
    rows += [
        {"file_name": "2024-04_0003.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(well_formed_lines, 1)
    ]
    rng.shuffle(rows)
    return rows


def _random_line(rng) -> str:
    record = _random_flight(rng)
    if rng.random() < 0.15:
        record[rng.choice(list(record))] = rng.choice(EDGE_CASE_CELLS)
    line = to_csv_line(record, quote_all=rng.random() < 0.3)
    truncated = line[: rng.randrange(len(line))]
    malformed = [
        "",
        HEADER,
        "QUARTER",
        truncated,
        truncated,
        line + line,
        line + '"',
        line + "x",
        line + "\r",
    ]
    return _maybe_edge_case(rng, line, [*malformed, 'a""' * 20_000])
