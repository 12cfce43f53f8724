"""Edge-case rows for the input tables. All of them, including the garbled texts, are synthetic test data."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sluicebox.sources.schemas import SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "3",
    "null",
    '""',
    " outer blanks ",
    'say "hi", twice',
    "it's {in} braces', 'too",
    "back\\slash\\",
    "\\n is no break, \\x41 no letter",
    "two\nlines\r\nand\ra return",
    "#hash\tand tab",
    "${name}",
    "é é   \U0001f381 ￮",
]

_BASE_TIMESTAMP = datetime(2020, 6, 1, 12, tzinfo=timezone.utc)
_BASE_ID = 9_000_000_000
_BASE_PERSON_VALUES = (
    40,
    "Private firm",
    12,
    "Single",
    "Teaching",
    40,
    "Male",
    math.nan,
    "",
)

EDGE_CASE_ROWS = {
    "products": [
        (_BASE_ID + index, name, None, -1)
        for index, name in enumerate([*EDGE_CASE_TEXTS, None])
    ],
    "shop_orders": [
        (-order, 7, None, 3 if order % 2 else None, None, None)
        for order in range(1, 61)
    ]
    * 2,
    "order_products": [
        (-order, product, None, None)
        for order in range(1, 71)
        for product in (
            _BASE_ID + order % 16,
            _BASE_ID + 3,
            _BASE_ID + 3,
            _BASE_ID,
            None,
        )
    ],
    "movies": [
        (_BASE_ID, "", "Rating|rating|a.b|`tick`| Farce|Farce|Farce|"),
        (_BASE_ID + 1, None, None),
        (_BASE_ID + 2, "Never rated", "Unseen genre"),
    ],
    "movie_ratings": [
        (-1, _BASE_ID, 5.0, None),
        (-1, _BASE_ID, 4.0, _BASE_TIMESTAMP),
        (-1, _BASE_ID, 4.5, _BASE_TIMESTAMP),
        (-1, _BASE_ID + 1, 0.0, datetime(1960, 1, 1, tzinfo=timezone.utc)),
        (-1, 10, None, _BASE_TIMESTAMP),
        (-2, _BASE_ID, math.nan, _BASE_TIMESTAMP),
        (-2, _BASE_ID + 3, math.inf, _BASE_TIMESTAMP),
        (-3, _BASE_ID, -2.0, _BASE_TIMESTAMP),
        (-3, _BASE_ID + 1, 0.0, _BASE_TIMESTAMP),
        (-4, _BASE_ID + 1, 7.5, _BASE_TIMESTAMP),
    ],
    "target_users": [(-1,), (-2,), (-3,)],
    "articles": [
        (f"ODD_{index}", text)
        for index, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                None,
                "DON'T don’t 'don't' dont_ gonná is",
                "same text",
                "same text",
                "a b\u0085c",
            ]
        )
    ],
    "word_lists": [
        ("gonna", "contraction", None, "gonna don't"),
        ("twice", "contraction", None, None),
        ("text", "lemma", None, "the"),
        ("lines", "lemma", "n", None),
    ],
    "documents": [
        (-1, None, "en"),
        (-2, "the the and", ""),
        (-3, "the and of", None),
        (-4, "of the", "a/b=c %"),
    ],
    "embeddings": [
        (-1, None, 1),
        (-2, [0.5] * 63, 1),
        (-3, [math.nan] * 64, 1),
        (-4, [None, *[0.5] * 63], 1),
        (-5, [0.5] * 64, None),
        (-6, [0.25] * 64, -7),
        (-7, [1.0] * 64, 50),
        (-8, [1.0] * 64, 50),
        (-9, [1.0] * 64, 51),
    ],
    "income_train": [
        *(
            (-index, *_BASE_PERSON_VALUES, "high" if index % 2 else "low")
            for index in range(1, 20)
        ),
        (-20, *_BASE_PERSON_VALUES, "High"),
        (
            -21,
            40,
            "private, firm",
            12,
            "Single",
            "a.b `c`",
            40,
            "Male",
            None,
            None,
            "low",
        ),
        (-22, *[None] * 10),
    ],
    "income_test": [
        (-1, *_BASE_PERSON_VALUES),
        (-2, 200, "", -5, "Single", "Teaching", 40, "male", None, None),
        (-3, *[None] * 9),
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_rows = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
