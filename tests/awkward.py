"""Edge cases for every registry table. All names, keys and malformed lines are synthetic."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import day, enterprise_line, make_investment_line

# Low-cardinality ids and shares, so random sampling yields ties, cycles, self-loops and duplicates.
IDS = [-(2**63), -7, *range(36), 2**63 - 1]
SHARES = [0.1, 0.2, 0.25, 0.3, 0.5, 0.5, 0.6, 1.0]
BAD_SHARES = [None, 0.0, -0.5, 51.0, 105.0, float("nan"), float("inf")]
NAMES = [
    "Acme Ltd",
    " ACME \t ltd",
    "Acne Ltd",
    "Acme Lt𠮷d",
    "𠮷野 Café",
    "𠮷野 CAFÉ",
    "ab",
    "b",
    "",
]
DATES = [
    "2024-03-01",
    "2024-03-01",
    "2024-02-29",
    "2023-02-29",
    "2024-3-1",
    "2024-03-01 ",
    "",
]
NUMBERS = [
    "0.5",
    "0.50",
    "1",
    "0.25",
    "0.3",
    "007.5",
    "0",
    ".5",
    "1.",
    "5e-1",
    "0,5",
    "\\N",
    "٣",
]
ADDRESSES = [
    "1 Allée  Road",
    " 1 ALLÉE\troad ",
    "1 allée road",
    "2 Lane",
    "3 Way",
    " ",
    None,
]
GRAPH_LINES = [
    *[
        "",
        " ",
        "1",
        " 1 2 100",
        "1  2 100",
        "1\t2\t100",
        "+1 2 100",
        "1 2 x",
        "1 2 1.",
        "1 2 NaN",
    ],
    *[
        "1 2 100 extra",
        "-0 007 100",
        "3 4 5.0E-4",
        "3 4 1e999",
        "3 4 -0.5",
        "5 2147483648",
    ],
    *[
        "9223372036854775808 1 100",
        "-9223372036854775808 100 100",
        "1 2 100\r",
        "２ 1 100",
    ],
]


def _entity_key(name: str, number: str) -> str:
    return hashlib.md5(name.encode()).hexdigest() + number


def _edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    keys = [
        *(_entity_key(name, "7") for name in NAMES),
        "",
        " E1",
        "e1",
        "E1",
        "E11",
        "x𠮷",
        "Ϩ" * 9,
    ]

    def random_id():
        return pick([*IDS, None])

    def random_share():
        return pick(SHARES * 3 + BAD_SHARES)

    def add_row_ids(rows):
        return [(10**7 + index, *row) for index, row in enumerate(rows)]

    def make_feed_rows(lines):
        return add_row_ids(
            (day(pick([3, 100, 400])), line)
            for line in [*lines, *lines[:15], "", "a,b"]
        )

    enterprises = [
        enterprise_line(
            pick(keys),
            pick(NAMES),
            pick(["7", "8", ""]),
            pick(NUMBERS),
            pick(DATES),
            width=pick([13] * 8 + [1, 2, 14]),
        )
        for _ in range(40)
    ]
    investments = [
        make_investment_line(
            pick(keys),
            pick(NUMBERS[:5] * 2 + NUMBERS),
            pick(NAMES),
            pick(["7", "7", "8", "9", ""]),
            person=pick(["P1", "P𠮷", "E1", ""]),
            dated=pick(DATES),
            kind=pick(["10", "10", "20", "77", " 20", ""]),
            width=pick([35] * 12 + [33, 34, 36]),
        )
        for _ in range(150)
    ]
    filings = add_row_ids(
        (
            pick([*IDS[:6], random_id()]),
            pick([*IDS[2:8], random_id()]),
            pick(["set"] * 8 + ["remove"] * 3 + ["SET", None]),
            random_share(),
            pick([*(day(7 * week) for week in range(-2, 18)), day(-20000.5), None]),
            day(rng.randrange(130)),
        )
        for _ in range(260)
    )
    files = ["holder_vertices", "holder_edges", "holder_targets", "notes"]
    files += ["group_vertices", "group_edges", "group_targets"]
    relations = [100, 100, 101, 102, 103, 104, 104, 7, None]
    return {
        "enterprise_feed": make_feed_rows(enterprises),
        "investment_feed": make_feed_rows(investments),
        "graph_lines": add_row_ids(
            (file, line) for file in files for line in GRAPH_LINES
        ),
        "holding_vertices": [
            (random_id(), pick([100] * 5 + [101, 101, 102, 7, None])) for _ in range(80)
        ],
        "holding_edges": [
            (random_id(), random_id(), random_share()) for _ in range(130)
        ]
        * 2,
        "relation_vertices": [
            (random_id(), pick([1, 1, 2, 2, 2, 3, 0, None])) for _ in range(60)
        ],
        "relation_edges": [
            (random_id(), random_id(), pick(relations)) for _ in range(90)
        ]
        * 2,
        "person_addresses": [(random_id(), pick(ADDRESSES)) for _ in range(40)],
        "group_parents": [(random_id(), "desk") for _ in range(12)],
        "holder_requests": add_row_ids(
            (random_id(), day(rng.randrange(126))) for _ in range(300)
        ),
        "holding_changes": filings + filings[:30],
        "company_reviews": add_row_ids(
            (pick(IDS), pick([0, 0, 1, 2, None]), day(pick([1, 300])))
            for _ in range(40)
        ),
    }


def write_edge_case_registry(base_dir: Path, out_dir: Path, seed: int = 0) -> None:
    """Copy the tables in ``base_dir`` to ``out_dir`` with edge-case rows appended."""
    for name, rows in _edge_case_rows(seed).items():
        base_table = pq.read_table(base_dir / f"{name}.parquet")
        records = [dict(zip(base_table.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), out_dir / f"{name}.parquet"
        )
