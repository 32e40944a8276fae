"""Builders for small test input tables. All ids, names and malformed lines are synthetic."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roamrank.sources.tables import SCHEMAS

START = datetime(2024, 12, 27, tzinfo=timezone.utc)
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<float>": pa.list_(pa.float32()),
}

_USER_IDS = [*range(-3, 48), 2**31, 4_300_000_000_001, 2**63 - 1, -(2**63)]
_DEST_IDS = [*range(-2, 24), 2**40, 2**63 - 1, -(2**63)]
_HOT_USER, _HUB = 7, 3

_NAMES = [
    None,
    "",
    " Padded ",
    'The "Old" Port, North',
    "Line\nbreak",
    "Back\\slash\\",
    "Tromsø ⛵",
]
_CATEGORIES = [
    "alpine",
    " Alpine",
    "COASTAL ",
    "coastal",
    "heritage",
    "Émigré",
    "",
    "  ",
    None,
]

_EDGE_CASE_LINES = [
    None,
    "",
    ' "\r',
    "userId,destId,rating",
    '\N{BYTE ORDER MARK}"userId", destId ,rating\r',
    "userid,destid,rating",
    "userId,destId,rating,",
    ",",
    ",,",
    "1;2;3.5",
    "1,2,3,5",
    "1,2,",
    ",2,3",
    "-1,2,3",
    "+1,2,3",
    "1.0,2,3",
    "1 1,2,3",
    "1,\N{FULLWIDTH DIGIT FOUR},3",
    "999999999999999999,000000000000000007,05.00",
    "1000000000000000000,2,3",
    "1,2,NaN",
    "1,2,5.01",
    "1,2,0.9",
    "1,2,4.",
    "1,2,.5",
    "1,2,1e0",
    "1,2,3\n",
    "1,2,\t3",
    "1,2," + "9" * 400,
]


def write_tables(data_dir: Path, parts: int = 1, **tables: list[tuple]) -> str:
    """Write each input table as a directory of Parquet files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(parts):
            add_file(data_dir, table_name, tables.get(table_name, [])[part::parts])
    return str(data_dir)


def add_file(
    data_dir: Path, table_name: str, rows: list[tuple], days_old: int = 0
) -> None:
    """Append a Parquet file to a table, backdating its modification time by ``days_old`` days."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(table, table_dir / ".unfinished")
    os.utime(table_dir / ".unfinished", (time.time() - 86_400 * days_old,) * 2)
    (table_dir / ".unfinished").rename(part_path)


def valid_rows(ratings: list[tuple]) -> list[tuple[int, int, float]]:
    """Return ``(user_id, dest_id, rating)`` for rows with non-null ids and a rating from 1 to 5."""
    return [row[:3] for row in ratings if None not in row[:3] and 1 <= row[2] <= 5]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, extreme ids and hot keys."""
    rng = random.Random(seed)
    return {
        "ratings": _make_ratings(rng),
        "rating_lines": _make_rating_lines(rng),
        "travelers": [
            (user_id, *rng.choices(_CATEGORIES, k=2))
            for user_id in [*_sample_ids(_USER_IDS, rng), 900, 901]
        ],
        "plan_requests": _make_requests(rng),
        "destinations": [
            (dest_id, rng.choice(_NAMES))
            for dest_id in [*_sample_ids(_DEST_IDS, rng), 800]
        ],
        "destination_categories": [
            (rng.choice([*_DEST_IDS, 801]), rng.choice(_CATEGORIES)) for _ in range(55)
        ],
        "user_factors": _make_vectors(
            sorted({*_sample_ids(_USER_IDS, rng), _HOT_USER, 902}), rng
        ),
        "dest_factors": _make_vectors([*_sample_ids(_DEST_IDS, rng), 802], rng),
    }


def make_clustered_ratings(seed: int = 2) -> list[tuple]:
    """Generate ratings where each user prefers one of five destination clusters, plus edge cases."""
    rng = random.Random(seed)
    dest_ids, rows = [*range(59), 2**40], []
    for i, user_id in enumerate([*_USER_IDS, *range(100, 250)]):
        preferred_ids = dest_ids[i % 5 :: 5]
        for dest_id in [
            *rng.sample(preferred_ids, 9),
            *rng.sample(dest_ids, 14),
            *[_HUB] * 3,
        ]:
            base_rating = 4.5 if dest_id in preferred_ids else 2.0
            rows.append(
                (user_id, dest_id, round(base_rating + rng.uniform(-0.5, 0.5), 1))
            )
    rows += rng.sample(rows, 100)
    rows += [(500 + offset, 500 + offset, 3.0) for offset in range(20)]
    rows += [(1, 2, rating) for rating in (None, NAN, INFINITY, 0.0, 10.0)] * 10
    rows += [(None, 4, 3.0), (5, None, 4.0), (None, None, None)] * 10
    return [(*row, START, START) for row in rng.sample(rows, len(rows))]


def _sample_ids(ids: list[int], rng: random.Random) -> list[int]:
    return rng.sample(ids, len(ids) * 5 // 6)


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(hours=6 * rng.randrange(80))


def _make_ratings(rng: random.Random) -> list[tuple]:
    def make_row(
        user_id: int | None, dest_id: int | None, rating: float | None
    ) -> tuple:
        rated_at = _random_timestamp(rng)
        delay = rng.choice(
            [-3600, 0, 60, 60, 60, 7 * 86400, 7 * 86400 + 1e-6, 30 * 86400]
        )
        received_at = rated_at + timedelta(seconds=delay)
        return (
            user_id,
            dest_id,
            rating,
            None if rng.random() < 0.1 else rated_at,
            received_at,
        )

    pairs = [
        (user_id, dest_id)
        for user_id in _USER_IDS
        for dest_id in rng.sample(_DEST_IDS, rng.randint(1, 14))
    ]
    pairs += [(_HOT_USER, dest_id) for dest_id in _DEST_IDS[2:]] * 2
    pairs += [(user_id, _HUB) for user_id in _USER_IDS] * 2
    pairs += [(600, 700), (601, 700), (601, 701), (700, 600)]
    rows = [
        make_row(user_id, dest_id, rng.randint(10, 50) / 10)
        for user_id, dest_id in pairs
    ]
    for rating in (
        None,
        NAN,
        INFINITY,
        -INFINITY,
        -0.0,
        0.0,
        -1.0,
        0.99,
        5.01,
        10.0,
        -123.455,
    ):
        rows += [
            make_row(rng.choice(_USER_IDS), rng.choice(_DEST_IDS), rating)
            for _ in range(3)
        ]
    rows += [
        make_row(None, 4, 3.0),
        make_row(5, None, 4.0),
        make_row(None, None, None),
        make_row(602, 702, None),
    ] * 5
    rows += [(*row[:4], row[4] + timedelta(hours=1)) for row in rng.sample(rows, 40)]
    rows += [(_HOT_USER, _HUB, 4.5, START, START)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    def make_valid_line() -> str:
        template = rng.choice(["{},{},{}", '"{}","{}","{}"\r', " {} , {} , {} "])
        return template.format(
            rng.randrange(12), rng.randrange(6), rng.choice([1, 4.5, 5.0, "02.50"])
        )

    files = {
        "a.csv": ["userId,destId,rating", *[make_valid_line() for _ in range(60)]],
        "B.csv": [make_valid_line() for _ in range(60)],
        "damaged.csv": _EDGE_CASE_LINES,
        "header_only.csv": ["userId,destId,rating\r"],
        "types.csv": ["2147483647,2147483648,9223372036854775808", "-2147483648,-5,"],
        "é.csv": ["1,1,2.0", "1,1,3.0"],
    }
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _make_requests(rng: random.Random) -> list[tuple]:
    user_ids = [*rng.choices(_USER_IDS, k=40), *[_HOT_USER] * 20, None, 902, 903]
    lengths = [None, -1, 0, 1, 3, 5, 15, 2**31 - 1]
    rows = [
        (request_id, user_id, rng.choice(lengths), _random_timestamp(rng))
        for request_id, user_id in enumerate(user_ids)
    ]
    return rows + rng.choices(rows, k=25)


def _make_vectors(ids: list[int], rng: random.Random) -> list[tuple]:
    vectors = [[rng.randint(-2, 6) / 4 for _ in range(8)] for _ in ids]
    vectors[:2] = [[0.0] * 8] * 2
    vectors[2 : len(ids) // 3] = [vectors[2]] * (len(ids) // 3 - 2)
    return list(zip(ids, rng.sample(vectors, len(vectors))))
