"""Input datasets for the analysis tests. All rows generated here are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from farfield.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}
BAD_VALUES = [None, math.nan, math.inf, -math.inf, 3.4e38, 1.0000001e9]
# The day before daylight saving time starts in New York.
START = datetime(2025, 3, 8)
HOUR = timedelta(hours=1)

# Synthetic input lines: unusual formats first, then deliberately malformed records.
POINT_LINES = [
    *(
        " 1.5 ,\t2. \r",
        "+.5,-0",
        "1e2,1E-2",
        "007,0." + "3" * 60,
        "\v1\f,2",
        "1e9,-1e9",
        "1e-999,0",
        "1\r,2",
    ),
    *(
        None,
        "",
        " \t ",
        "x,y",
        "1",
        "1,",
        ",",
        "1,2,",
        "1;2",
        '"1","2"',
        "1d,2f",
        "−1,2",
        "١,2",
        "0x1p3,1",
    ),
    *(
        "NaN,1",
        "-nan,1",
        "1,+INF",
        "1,infinity",
        "1e999,0",
        "1000000001,0",
        "nan,x",
        ".,1",
        "1e,2",
        "1 2,3",
        "1_0,2",
    ),
    *("1,2 ", "1,2 ", "1,2\x00", "9" * 5000 + "x,1", "1,2" * 2000),
]
ITEM_LINES = [
    *(
        " 7\r",
        "+07",
        "0" * 80 + "7",
        "-0",
        "\t-3 ",
        "\v7\f",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**53 + 1),
    ),
    *(
        None,
        "",
        " ",
        "-",
        "12.0",
        "1e3",
        "0x1f",
        "7 7",
        "7L",
        "1_0",
        "٧",
        "7\x00",
        str(2**63),
        "9" * 3000,
    ),
]
PROPS = [
    *(
        '{"k": 1.5e1}',
        '{"a": {"k": 1}, "k": -2}',
        ' {"k":3} ',
        '{"k": 4, "a": 1, "a": 2}',
    ),
    *(
        None,
        "",
        "{",
        "7",
        '{"K": 1}',
        '{"k": "1"}',
        '{"k": true}',
        '{"k": null}',
        '{"k": [1]}',
        '{"a": {"k": 1}}',
    ),
    *(
        "{'k': 1}",
        '{"k": 1} x',
        '{"k": 1}, {"k": 2}',
        '[{"k": 1}]',
        '{"k": 1e10}',
        '{"k": 1, "a":',
        '{"k": "NaN"}',
    ),
]


class Dataset:
    """A directory of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._connection = duckdb.connect()
        for table_name in SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )

    def table(self, sql: str) -> pa.Table:
        return self._connection.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return self._connection.sql(sql).fetchall()


def write_table(folder: Path, table_name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
    )


def write_empty_tables(folder: Path) -> None:
    for table_name in SCHEMAS:
        write_table(folder, table_name, [])


def write_awkward_tables(folder: Path) -> None:
    """Write edge-case tables: ties, skew, negative and extreme IDs, bad values, duplicates, late and early events."""
    rng = random.Random(7)

    def random_ids(count):
        return [
            -(2**63),
            *sorted(rng.sample(range(-5 * count, 5 * count), count - 2)),
            2**63 - 1,
        ]

    def random_point():
        candidates = [
            (rng.gauss(0, 6), rng.gauss(0, 6)),
            (rng.uniform(100, 400), rng.uniform(-1, 1)),
            (rng.randrange(-8, 8) * 5.005, 200 + rng.randrange(8) * 4.0),
            (rng.randrange(-9, 9) * 1000.0, rng.randrange(-9, 9) * 1000.0),
            (rng.choice([0.0, -0.0]), rng.choice([0.0, -0.0])),
            (rng.choice([1e9, -1e9]), rng.choice([1e9, -1e9])),
            tuple(rng.sample([rng.choice(BAD_VALUES), 1.0], 2)),
        ]
        return rng.choices(candidates, [20, 30, 20, 15, 12, 1, 2])[0]

    def random_timestamps():
        received_at = START + rng.randrange(6 * 24 * 4) * HOUR / 4
        received_at += timedelta(days=3) * (received_at.day == 11)
        delays = [
            HOUR / 4,
            HOUR,
            HOUR + timedelta(microseconds=1),
            20 * HOUR,
            -HOUR / 4,
            -900 * HOUR,
        ]
        return (
            None
            if rng.random() < 0.02
            else received_at - rng.choices(delays, [80, 5, 5, 4, 5, 1])[0]
        ), received_at

    def random_item():
        frequent_item = rng.choices(
            [7, 0, -3, 2**53, 2**53 + 1, 11, 12], [33, 8, 4, 2, 2, 1.5, 0.6]
        )[0]
        return frequent_item if rng.random() < 0.5 else rng.randrange(100, 2000)

    def random_vector(dims, stddev, separation):
        cluster = rng.randrange(12)
        values = [
            rng.gauss(separation * (cluster * (axis + 1) % 7), stddev)
            for axis in range(dims)
        ]
        edge_cases = [
            [0.0] * dims,
            None,
            [],
            values[1:],
            [*values, 1.0],
            [*values[1:], rng.choice(BAD_VALUES)],
        ]
        return rng.choices([values, *edge_cases], [88, 6, 1, 1, 1, 1, 2])[0]

    def add_duplicates(rows):
        rows = (
            rows + rng.choices(rows, k=len(rows) // 20) + [rows[5]] * (len(rows) // 3)
        )
        return rng.sample(rows, len(rows))

    def random_group():
        return rng.choices([1, 2, 3, 4, None], [60, 25, 10, 0.3, 4])[0]

    point_ids = random_ids(1500)
    changes = [
        (rng.choice([*point_ids[:150], *range(10**6, 10**6 + 40)]), random_point())
        for _ in range(400)
    ]
    point_lines = POINT_LINES + ["{},{}".format(*random_point()) for _ in range(900)]
    item_lines = ITEM_LINES * 3 + [str(random_item()) for _ in range(4300)]
    rng.shuffle(item_lines)
    tables = {
        "plane_points": add_duplicates(
            [
                (key, random_group(), *random_point(), *random_timestamps())
                for key in point_ids
            ]
        ),
        "point_changes": add_duplicates(
            [
                (
                    key,
                    point_id,
                    START + rng.randrange(3) * HOUR,
                    rng.random() < 0.3,
                    *coords,
                )
                for key, (point_id, coords) in zip(
                    random_ids(400), changes, strict=True
                )
            ]
        ),
        "probe_points": add_duplicates(
            [
                (key, *random_point(), rng.choice([True, False, None]))
                for key in random_ids(400)
            ]
        ),
        "center_sites": [
            (key, rng.randrange(4), *random_point()) for key in random_ids(60)
        ]
        + [(1000, 9, None, 0.0)],
        "vector_points": [(key, random_vector(8, 1.4, 30)) for key in random_ids(600)],
        "embeddings": [(key, random_vector(64, 0.11, 0.02)) for key in random_ids(300)],
        "events": add_duplicates(
            [(1, random_point()[0], rng.choice(PROPS)) for _ in range(600)]
        ),
        "point_lines": [
            (key, f"file {key % 3}", line) for key, line in enumerate(point_lines, -20)
        ],
        "item_lines": list(zip(random_ids(len(item_lines)), item_lines, strict=True)),
        "item_arrivals": add_duplicates(
            [
                (
                    key,
                    random_group(),
                    random_item() if key % 50 else None,
                    *random_timestamps(),
                )
                for key in random_ids(5000)
            ]
        ),
        "outlier_runs": [
            *[
                (1, 1, 5.005, 10, 5, 2),
                (2, 1, 5.005, 3, 2000, 1),
                (3, 2, 1e-6, 1, 0, 1),
                (4, 2, 1e9, 2**31 - 1, 3, 1),
            ],
            *[
                (5, 99, 1.0, 1, 1, 1),
                (6, 3, 20.0, 0, 1, 1),
                (7, None, 1.0, 1, 1, 1),
                (8, 1, math.nan, 1, 1, 1),
            ],
            *[
                (9, 1, 1e-7, 1, 1, 1),
                (10, 1, 1.0, -1, 1, 1),
                (11, 1, 1.0, 1, None, 1),
                (12, 1, 0.0, 1, 1, 0),
            ],
        ],
        "frequent_runs": [
            *[
                (1, 1, 100, 0.07, 0.03, 0.1),
                (2, 1, 2**62, 0.02, 0.01, 0.5),
                (3, 2, 1, 1.0, 0.5, 0.5),
            ],
            *[
                (4, 99, 5, 0.5, 0.1, 0.1),
                (5, 1, 100, 1e-30, 1e-31, 0.1),
                (6, None, 5, 0.5, 0.1, 0.1),
            ],
            *[
                (7, 1, 0, 0.5, 0.1, 0.1),
                (8, 1, 5, math.nan, 0.1, 0.1),
                (9, 1, 5, 0.0, 0.0, 0.0),
            ],
            *[
                (10, 1, 5, 0.5, math.nan, 0.1),
                (11, 1, 5, 0.5, 0.1, None),
                (12, 1, 5, 0.5, 0.5, 0.1),
            ],
        ],
    }
    tables["island_points"] = add_duplicates(
        [
            (key, random_group(), *random_point(), *random_timestamps())
            for key in random_ids(900)
        ]
    )
    for table_name, rows in tables.items():
        write_table(folder, table_name, rows)
