"""Test user-supplied tables with custom paths and columns, integer IDs and fractional ratings. All data is synthetic."""

import math
import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tastemill.plans.own_tables import recommend_from_own_table
from tastemill.sources.schemas import SchemaError
from tastemill.sources.tables import read_plays
from tests import brute_force
from tests.support import collect_rows

COLUMNS = {"user": "shop.id", "item": "part", "rating": "stars"}
SCHEMA = pa.schema({"shop.id": pa.int64(), "part": pa.int32(), "stars": pa.float64()})
INVALID_ROWS = [
    (None, 1, 1.0),
    (1, None, 1.0),
    (1, 1, None),
    (1, 1, math.nan),
    (1, 1, -math.inf),
]


def generate_ratings(seed, size):
    rng = random.Random(seed)
    return [
        (
            2**40 + rng.randrange(25),
            rng.randrange(-3, 30),
            rng.choice([-0.5, 0, 0.25, 4.5]),
        )
        for _ in range(size)
    ]


def write(path, rows):
    """Write ``rows`` and ``INVALID_ROWS`` as two Parquet files under ``path``."""
    path.mkdir(parents=True)
    for index, file_rows in enumerate((rows, INVALID_ROWS)):
        pq.write_table(
            pa.table(list(zip(*file_rows, strict=True)), schema=SCHEMA),
            path / f"{index}.parquet",
        )
    return str(path)


def test_fits_integer_ids_and_fractional_ratings_and_preserves_types(spark, tmp_path):
    rows = generate_ratings(1, 500)
    write(tmp_path / "sales", rows)

    result_df = recommend_from_own_table(
        spark, str(tmp_path), path="sales", k=7, output=f"{tmp_path}/out", **COLUMNS
    )

    actual = collect_rows(result_df)
    users, items = (
        {row[1]: np.array(row[2]) for row in actual if row[0] == side}
        for side in ("user", "item")
    )
    assert (
        result_df.schema.simpleString()
        == "struct<side:string,id:bigint,features:array<float>,item_ids:array<bigint>>"
    )
    assert (users.keys(), items.keys()) == (
        {row[0] for row in rows},
        {row[1] for row in rows},
    )
    for user, (lhs, rhs) in brute_force.build_normal_equations(rows, items).items():
        assert np.linalg.norm(lhs @ users[user] - rhs) <= 1e-4 * np.linalg.norm(rhs)
    assert dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/lists"))
    ) == brute_force.top_k_lists(users, items, 7)
    assert {row[1]: row[3] for row in actual} == brute_force.top_k_lists(
        users, items, 7
    ) | dict.fromkeys(items)


def test_accepts_decimal_ratings_and_rejects_invalid_columns(spark, tmp_path):
    for index in range(2):
        table = pa.table(
            {"who": ["a"], "what": [1], "price": [Decimal("0.05")], "weight": [1.5]}
        )
        pq.write_table(table, tmp_path / f"{index}.parquet")

    assert (
        collect_rows(read_plays(spark, str(tmp_path), "who", "what", "price"))
        == [("a", 1, 0.05)] * 2
    )
    with pytest.raises(
        SchemaError,
        match="weight is double.*column which is missing; column who is string",
    ):
        read_plays(spark, str(tmp_path), "weight", "which", "who")
