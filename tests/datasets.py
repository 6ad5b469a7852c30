"""Small test datasets. All ids and plays, including the malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
PLAY_COUNTS_SCHEMA = pa.schema(
    {"user_id": pa.string(), "track_id": pa.string(), "count": pa.int64()}
)
SCHEMAS = {
    "plays_train": PLAY_COUNTS_SCHEMA,
    "plays_validation": PLAY_COUNTS_SCHEMA,
    "plays_test": PLAY_COUNTS_SCHEMA,
    "play_log": pa.schema(
        {
            "play_id": pa.int64(),
            "user_id": pa.string(),
            "track_id": pa.string(),
            "played_at": TIMESTAMP_TYPE,
            "received_at": TIMESTAMP_TYPE,
        }
    ),
    "served_lists": pa.schema(
        {
            "list_id": pa.int64(),
            "user_id": pa.string(),
            "recommender": pa.string(),
            "served_at": TIMESTAMP_TYPE,
            "recommendations": pa.list_(
                pa.struct({"track_id": pa.string(), "rating": pa.float32()})
            ),
        }
    ),
    "user_factors": pa.schema(
        {
            "user_id": pa.string(),
            "user_id_index": pa.int64(),
            "features": pa.list_(pa.float32()),
        }
    ),
    "track_factors": pa.schema(
        {
            "track_id": pa.string(),
            "track_id_index": pa.int64(),
            "features": pa.list_(pa.float32()),
        }
    ),
}

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "\ufeffa",
    "\xe9",
    "e\u0301",
    "x" * 2000,
    "\uff5e",
    "\U0001f3b5",
]


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a Parquet dataset to ``folder``. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with hot keys, nulls, duplicates, malformed ids and vectors, ties and boundary timestamps."""
    rng = random.Random(seed)
    users = [*EDGE_CASE_IDS, *(f"u{i}" for i in range(40))]
    tracks = [*EDGE_CASE_IDS, *(f"t{i}" for i in range(130))]
    train = _generate_play_counts(rng, users[:-6], tracks[:-10], 700)
    train += [("guest", track, 1) for track in tracks[:-10]]
    train += [
        ("grump", "t1", 0),
        ("grump", "t2", -3),
        ("u1", "flop", -1),
        ("loner", "t129", 4),
    ]
    return {
        "plays_train": train,
        "plays_validation": [
            *_generate_play_counts(rng, users[4:], tracks, 200),
            ("grump", "t3", 2),
        ],
        "plays_test": _generate_play_counts(rng, users, tracks, 200),
        "play_log": _generate_play_log(rng, users, tracks),
        "served_lists": _generate_served_lists(rng, users, tracks),
        "user_factors": _factors(
            rng, ["guest", "grump", *users[::2], *users[1:20:2], "gone"]
        ),
        "track_factors": _factors(rng, [*tracks[:-20], "retired"]),
    }


def _random_skewed_id(rng: random.Random, ids: list[str], hot_key: str) -> str | None:
    return rng.choices([None, hot_key, rng.choice(ids)], [3, 30, 67])[0]


def _generate_play_counts(
    rng: random.Random, users: list[str], tracks: list[str], n_rows: int
) -> list[tuple]:
    counts = [None, -2, 0, 1, 1, 1, 1, 1, 1, 2, 2, 3, 7, 40]
    rows = [
        (
            _random_skewed_id(rng, users, "guest"),
            _random_skewed_id(rng, tracks, "t0"),
            rng.choice(counts),
        )
        for _ in range(n_rows)
    ]
    return rows + rng.sample(rows, n_rows // 10)


def _random_timestamp(rng: random.Random) -> datetime:
    time_offset = rng.choice(
        [
            timedelta(),
            timedelta(microseconds=-1),
            timedelta(minutes=rng.randrange(1440)),
        ]
    )
    return START_TIME + timedelta(days=rng.randrange(20)) + time_offset


def _generate_play_log(
    rng: random.Random, users: list[str], tracks: list[str]
) -> list[tuple]:
    rows = []
    for i in range(400):
        played_at = rng.choices(
            [None, datetime(1969, 12, 31, 12, tzinfo=UTC), _random_timestamp(rng)],
            [5, 1, 94],
        )[0]
        rows.append(
            (
                2**40 + i,
                _random_skewed_id(rng, users, "guest"),
                _random_skewed_id(rng, tracks, "t0"),
                played_at,
                _random_timestamp(rng),
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_served_lists(
    rng: random.Random, users: list[str], tracks: list[str]
) -> list[tuple]:
    def generate_entry(pos: int) -> dict | None:
        rating = rng.choices(
            [None, float("nan"), 0.0, -float(pos // 2)], [3, 3, 1, 93]
        )[0]
        track = rng.choices(
            [None, "t0", "unheard-of", rng.choice(tracks)], [3, 5, 2, 90]
        )[0]
        return None if rng.random() < 0.03 else {"track_id": track, "rating": rating}

    rows = [
        (
            2**41,
            "nobody",
            "unused",
            START_TIME,
            [{"track_id": "unheard-of", "rating": 1.0}],
        )
    ]
    for i in range(150):
        length = rng.choice([None, 0, 1, 5, 10, 10, 30, 30, 120, 520])
        entries = (
            None if length is None else [generate_entry(pos) for pos in range(length)]
        )
        served_at = START_TIME + timedelta(days=rng.randrange(0, 15, 3))
        rows.append(
            (
                2**40 + i,
                _random_skewed_id(rng, users, "guest"),
                rng.choice(["a", "B", "é"]),
                served_at,
                entries,
            )
        )
    rng.shuffle(rows)
    return rows


def _factors(rng: random.Random, ids: list[str]) -> list[tuple]:
    def generate_vector() -> list[float]:
        scale = rng.lognormvariate(-1, 0.7)
        return [rng.gauss(0, scale) for _ in range(8)]

    duplicate = generate_vector()
    edge_cases = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 9,
        [0.0] * 8,
        [0.0] * 8,
        duplicate,
        duplicate,
        duplicate,
        [2 * value for value in duplicate],
    ]
    edge_cases += [
        [*generate_vector()[:7], value] for value in (None, float("nan"), float("inf"))
    ]
    vectors = [generate_vector() for _ in ids]
    for index, edge_case in zip(
        rng.sample(range(12, len(ids)), len(edge_cases)), edge_cases, strict=True
    ):
        vectors[index] = edge_case
    return [
        (entity_id, 3 * i, features)
        for i, (entity_id, features) in enumerate(zip(ids, vectors, strict=True))
    ]
