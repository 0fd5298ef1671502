"""Small synthetic test tables with deliberately dirty data: ties, missing values, duplicates and boundary values."""

import random
from typing import Any

from tests.helpers import (
    HEADER,
    INF,
    NAN,
    make_change,
    csv_line,
    listing,
    make_numbered_lines,
)

# IDs with a pipe cause key collisions between different listings. The last two IDs sort differently in UTF-16.
ITEM_IDS = [
    *(f"I{number}" for number in range(24)),
    "i1",
    "I1 ",
    "",
    "NaN",
    "A|B",
    "A",
    None,
    "\uffee",
    "\U0001f6d2",
]
OUTLET_IDS = ["O0"] * 6 + [*(f"O{number}" for number in range(1, 9)), "B|C", "C", None]
COLUMN_VALUE_CHOICES = {
    "item_weight": [
        1.25,
        2.5,
        2.5,
        7.0625,
        1.0005,
        9.0,
        14800.0,
        0.0,
        -3.0,
        None,
        None,
        NAN,
        INF,
    ],
    "item_fat_content": [
        "Low Fat",
        "Regular",
        "Regular",
        "LF",
        "low fat",
        "reg",
        "LOW FAT",
        "",
        " ",
        None,
    ],
    "item_visibility": [
        0.0018,
        0.0019,
        0.00005,
        0.125,
        0.125,
        0.25,
        0.5,
        1.0,
        3.5,
        -0.03125,
        0.0,
        -0.0,
        None,
        NAN,
        -INF,
    ],
    "item_type": [
        *"ABCDEFGHIJKL",
        "Tea",
        "tea",
        "Téa",
        'Tins, 9"',
        "it's \\ odd",
        "x" * 2000,
        " ",
        "NaN",
        None,
    ],
    "outlet_establishment_year": [1985, 1999, 1999, 2030, None],
    "outlet_size": ["Small", "Medium", "High", "N/A", "", "  ", "NaN", None],
    "outlet_location_type": ["Tier 1", "Tier 2", "Tier 3", "tier 3", None],
    "outlet_type": [
        "Grocery Store",
        "Supermarket Type1",
        "Supermarket Type3",
        "Kiosk",
        "NaN",
        None,
    ],
}
PRICE_LEVELS = [
    [1.005, 0.0, -2.675, 12.5, 69.994, 69.995, 70.0],
    [69.995, 70.0, 99.99, 139.994, 139.995],
    [139.995, 140.0, 250.125, 2500.0, 1e12],
]
SALES_VALUES = [
    0.0,
    -1.0,
    -0.5,
    -250.0,
    10.0,
    10.0,
    99.5,
    480.25,
    1200.0,
    9000.0,
    None,
    NAN,
    INF,
]

MALFORMED_LINES = [
    "   ",
    HEADER,
    "I1,5.0,Low Fat",
    csv_line() + ",",
    csv_line(item_type='"Teas, Le'),
    csv_line(outlet_type='"Grocery Store'),
    csv_line(outlet_type='"Grocery ""Store'),
    *(
        csv_line(item_mrp=text)
        for text in (
            "7%",
            "1e999",
            "Infinity",
            "0x1p3",
            "5d",
            " ",
            " NA",
            "1_000",
            "\t5",
        )
    ),
    *(
        csv_line(outlet_establishment_year=text)
        for text in ("1999.0", "2e3", "2147483648")
    ),
]
VALID_EDGE_CASE_LINES = [
    "",
    ",,,,,,,,,,",
    'NA,"N/A",NaN,null,NULL,None,"",NA,N/A,none,n/a',
    csv_line(
        item=" I1 ",
        item_type='"Tins, 9"""',
        item_mrp=" +1.5E2 ",
        item_visibility='".5"',
        item_weight="5.",
    ),
    csv_line(item_type='Tins 9" \\', outlet_establishment_year=" -2147483648"),
    csv_line(item_type='"Tea, ""loose""" bags'),
    csv_line(item_type='"' + 'x""' * 3000 + '"'),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    rng = random.Random(seed)
    # Fix a price level per item and (mostly) attributes per outlet; otherwise every group's minimum row would look alike.
    item_price_levels = {item: rng.choice(PRICE_LEVELS) for item in ITEM_IDS}
    outlet_attributes = {
        outlet: {
            column: rng.choice(choices)
            for column, choices in COLUMN_VALUE_CHOICES.items()
            if column.startswith("outlet")
        }
        for outlet in OUTLET_IDS
    }
    item_types = {
        item: rng.choice(COLUMN_VALUE_CHOICES["item_type"]) for item in ITEM_IDS
    }

    def generate_row() -> dict[str, Any]:
        item = rng.choice(ITEM_IDS)
        outlet = rng.choice(OUTLET_IDS)
        values = {
            column: rng.choice(choices)
            for column, choices in COLUMN_VALUE_CHOICES.items()
        }
        if rng.random() < 0.95:
            values |= {**outlet_attributes[outlet], "item_type": item_types[item]}
        return listing(
            item,
            outlet,
            **values,
            item_mrp=rng.choice([*item_price_levels[item], None, NAN, -INF]),
        )

    def generate_change(change_id: int) -> dict[str, Any]:
        minute = rng.randrange(-2, 12) * 480
        delay = rng.choice([0, -5, 60, 61, 1440, 1441])
        values = generate_row() | rng.choice(
            [{}, {}, {"item_identifier": "I1"}, {"item_identifier": "new"}]
        )
        change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        return (
            make_change(change_id, minute, delay=delay)
            | values
            | {"change_type": change_type}
        )

    def generate_csv_line() -> str:
        fields = (
            "" if value is None else str(value).replace("nan", "NaN")
            for value in generate_row().values()
        )
        return ",".join(
            '"' + field.replace('"', '""') + '"' if "," in field else field
            for field in fields
        )

    def shuffle_with_duplicates(rows: list) -> list:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), k=len(rows) + len(rows) // 8
        )

    files = {
        "good.csv": [HEADER.upper(), *VALID_EDGE_CASE_LINES],
        "mixed+ é%.csv": [
            "\ufeff" + HEADER,
            *shuffle_with_duplicates(
                [generate_csv_line() for _ in range(25)] + MALFORMED_LINES
            ),
        ],
        "header_only.csv": [HEADER + ",Item_Type"],
        "no_header.csv": ["", csv_line(outlet="O9")],
        "reordered.csv": [
            ",".join(f'"{name}"' for name in reversed(HEADER.split(",")))
        ],
        "strange_header.csv": ['É,"a,""b""", item_mrp,,"open, still'],
    }
    return {
        "raw_sales": shuffle_with_duplicates([generate_row() for _ in range(420)]),
        "sales_history": shuffle_with_duplicates(
            [
                generate_row() | {"item_outlet_sales": rng.choice(SALES_VALUES)}
                for _ in range(300)
            ]
        ),
        "listing_changes": shuffle_with_duplicates(
            [generate_change(change_id) for change_id in rng.sample(range(1000), 260)]
        ),
        "catalog_lines": [
            *make_numbered_lines(files),
            {"file_name": "gaps.csv", "line_no": 7, "line_text": csv_line()},
        ],
    }
