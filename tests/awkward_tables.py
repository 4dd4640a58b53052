"""Small tables sampled from a few edge-case values, so nulls, duplicates, ties and boundaries occur together.

All names and the deliberately corrupted text are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from fleetwright.functions import statuses
from fleetwright.operators.packages.snapshots import LOCAL_TIME_COLUMNS
from tests.support import write_tables

WAREHOUSES = [
    "North 1",
    "north_1",
    "Söuth 2",
    "East 3",
    "West 4",
    "Quay 5",
    "Dock 6",
    "Pier 7",
    "",
    None,
]
DATES = [date(2024, 1, day) for day in (15, 16, 17, 18, 21, 22, 23, 26)] + [None]

UTILIZATION = [
    ("North 1", "Alba", 2.5),
    ("Söuth 2", "Alba", 1.1),
    ("Söuth 2", "ALBA", 1.1),
    ("East 3", None, 3.0),
    ("East 3", "Brix", 0.0),
    ("West 4", "Brix", 0.7),
    ("West 4", None, 4.2),
    ("Quay 5", "Cove", nan),
    ("Quay 5", "Cove", inf),
    ("Quay 5", "Cove", -1.0),
    ("Quay 5", "Cove", None),
    ("Dock 6", "Alba", 1.3),
    ("Pier 7", "Dune", 2.0),
    ("", "Cove", 2.0),
    ("Unused 8", "Cove", 2.0),
    (None, "Alba", 2.0),
]

SKELETONS = {
    "pair": ["8,15", " 12 , 20 "],
    "a/b=c 100%": ["0,0", "23,23"],
    "chain": ["16,21", "4,9", "8,13", "12,17", "23,23"],
    "007": ["08,20", "8,13", "14,20"],
    "twice": ["8,15", "08,15", "8,15"],
    "night": ["22,6", "22,6", "24,3"],
    "garbled": ["8,15\n", "8;15", "", "8,12,16", "٨,١٥", "123,4", "8,\t15"],
}
CITY_SKELETONS = [
    ("Alba", "chain"),
    ("ALBA", "007"),
    ("Brix", "pair"),
    ("Cove", "night"),
    ("Dune", None),
]

QUOTED_TEXTS = ['say "hi", then go', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf\r"]
TEXTS = ["plain", "", " padded ", *QUOTED_TEXTS, "#1", "ঢাকা 🛍", None]
ADDRESSES = [
    "Lalitpur-Colombo",
    "X-Kathmandu",
    "Landikotal",
    "A-B-C",
    "-A",
    "A–B",
    None,
]
VENTURES = ["BD", "LK", "LK", "MM", "NP", "PK", "PK", "pk", "LK ", "", None]
STATUSES = [
    *statuses.ALL,
    *statuses.CLOSING,
    *["delivered", "shipped"] * 3,
    "Delivered",
    "package_lost ",
    "",
    None,
]
PACKAGES = [f"P{number}" for number in range(400)]
DUMPS = [
    ("20240108", "03"),
    ("20240115", "03"),
    ("20240122", "02"),
    *[("20240122", "03")] * 3,
]

# Business rule cutoffs at local midnight, the Unix epoch, and a daylight saving time gap.
BOUNDARIES = [
    *(datetime(2024, 1, day) for day in (1, 8, 15, 15, 18, 18, 22, 22)),
    datetime(2021, 4, 1),
    datetime(2022, 1, 1),
    datetime(1970, 1, 1),
    datetime(2023, 3, 12),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    choice = rng.choice
    trade_lines = [
        (
            choice([*PACKAGES, None]),
            choice(["Local", "Crossborder", "crossborder", None]),
            choice(["20240114", "20240121"]),
        )
        for _ in range(1500)
    ]
    return write_tables(
        data_dir,
        order_forecast=_with_duplicates(
            rng, [_random_forecast_row(rng) for _ in range(1500)]
        ),
        warehouse_utilization=UTILIZATION,
        forecast_revisions=_with_duplicates(
            rng,
            [
                (
                    revision_id,
                    *_random_forecast_row(rng),
                    datetime(2024, 1, choice([19, 20])),
                )
                for revision_id in range(900)
            ],
        ),
        input_sheets=[_random_sheet_row(rng, sheet_id) for sheet_id in range(60)],
        shift_skeletons=[
            (name, 2 * index + 1, hours)
            for name, shifts in SKELETONS.items()
            for index, hours in enumerate(shifts)
        ],
        city_skeletons=CITY_SKELETONS,
        package_snapshots=_with_duplicates(
            rng, [_random_snapshot_row(rng) for _ in range(3000)]
        ),
        trade_lines=trade_lines,
        status_history=_with_duplicates(
            rng, [_random_event_row(rng) for _ in range(5000)]
        ),
        legacy_status_history=_with_duplicates(
            rng, [_random_event_row(rng) for _ in range(2500)]
        ),
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_forecast_row(rng: Random) -> tuple:
    choice = rng.choice
    return (
        choice(WAREHOUSES),
        choice(DATES),
        choice([*range(-1, 25), None]),
        choice([*range(-1, 12), None]),
    )


def _random_boundary_timestamp(rng: Random) -> datetime | None:
    """Return a server timestamp at or near a boundary in a venture's local time, or occasionally None."""
    if rng.random() < 0.2:
        return None
    offset = timedelta(minutes=rng.choice([0, 90, 120, 135, 150, 180, 240]))
    return (
        rng.choice(BOUNDARIES)
        + offset
        + timedelta(seconds=rng.choice([-0.000001, 0, 0, 0.999999, 1]))
    )


def _random_event_row(rng: Random) -> tuple:
    unit_code = (
        "TEST-LABEL" if rng.random() < 0.3 else rng.choice([*PACKAGES, "", None, None])
    )
    return (
        unit_code,
        rng.choice(VENTURES),
        rng.choice(STATUSES),
        _random_boundary_timestamp(rng),
        *rng.choice(DUMPS),
    )


def _random_snapshot_row(rng: Random) -> dict:
    values_by_column = {
        "package_id": PACKAGES,
        "ds": ["20240107", "20240114", "20240121", "20240121", "20240122"],
        "venture": VENTURES,
        "lvl1_current_status": STATUSES,
        "is_pre_apollo": [0] * 10 + [1, None],
        "package_type": ["Sales_order"] * 10 + ["sales_order", None],
        "seller_name": ["Acme", "sourceco", None] * 8
        + ["Sourceco", "A SourceCo", "DFresh", "Laughs Supermarket"],
        "origin_type": ["Local", "Crossborder", "crossborder", None],
        "shipping_type": ["Express", "", None],
        "payment_type": ["COD", "CARD_ON_COD", "cod", None],
        "lm_3pl_name": [
            "X-DEX",
            "DEX-LMP",
            "MM-ShopEX",
            "Forree-LMP",
            "For-WH DEX",
            "LMP",
            "dex",
            None,
        ],
        "lm_node_name": ["APR", "LK-LMP-KES", "apr", None],
        "current_lm_node_name": ["Hub", "", None],
        "lvl3_destination_address_name": ADDRESSES,
        "courier_name": TEXTS,
        "tracking_number": TEXTS,
        "fm_3pl_name": TEXTS,
    }
    row = {column: rng.choice(values) for column, values in values_by_column.items()}
    return row | {
        column: _random_boundary_timestamp(rng)
        for column in LOCAL_TIME_COLUMNS.values()
    }


def _random_sheet_row(rng: Random, sheet_id: int) -> tuple:
    warehouses = ["North 1", "Söuth 2", " East 3 ", '"West 4"'] * 3 + [
        "",
        "  ",
        "\N{NO-BREAK SPACE}",
    ]
    order_counts = [
        *map(str, range(30)),
        " 7 ",
        "007",
        "-1",
        "2,5",
        "1e1",
        "1234567890",
        "#REF!",
        "4\r",
        "٣",
    ]
    productivity_targets = ["2.5", " 3 ", "0.5", "1.25"] * 2 + [
        "0",
        "0.0",
        "2,5",
        ".5",
        "5.",
        "NaN",
        "",
    ]
    values_by_column = {
        "Warehouse": warehouses,
        "warehouse": warehouses,
        "Date": ["2024-01-29", " 2024-02-29 "] * 9
        + ["2024-02-30", "2024-1-29", "0000-01-01", "2024-01-29T0"],
        "Hour": [*map(str, range(25)), "08", "008", "+8"],
        "ForecastedOrders": order_counts,
        "forecasted_orders": order_counts,
        "City": ["Alba", " ", ""],
        "PotentialUtilization": productivity_targets,
        "potenial_utilization": productivity_targets,
        "Note": ["x"],
    }
    sheet_kind, header = rng.choice(
        [
            ("forecast", ["Date", "Hour", "Warehouse", "ForecastedOrders"]),
            (
                "forecast",
                [
                    "Hour",
                    "Warehouse",
                    "forecasted_orders",
                    "Date",
                    "ForecastedOrders",
                    "Note",
                ],
            ),
            ("forecast", ["Date", "Hour", "warehouse", "ForecastedOrders"]),
            ("utilization", ["Warehouse", "City", "PotentialUtilization"]),
            ("utilization", ["warehouse", "Warehouse", "potenial_utilization"]),
            ("Forecast", ["Date", "Hour", "Warehouse", "ForecastedOrders"]),
        ]
    )
    rng.shuffle(header)
    lines = [header]
    for _ in range(rng.choice([0, 5, 40])):
        line = [rng.choice(values_by_column[column]) for column in header]
        lines.append(
            rng.choice([line] * 12 + [line[:2], [*line, "extra"], [], [" "], header])
        )
    text = "".join("\t".join(line) + rng.choice(["\n", "\r\n"]) for line in lines)
    return (
        sheet_id,
        sheet_kind,
        rng.choice([text] * 6 + [text[:-1]] * 4 + ["\n" + text, "", None]),
    )
