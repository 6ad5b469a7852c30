"""Check that ID encoding is dense, reversible and consistent with Spark ML's StringIndexer."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastemill.operators.dictionaries import fit_dictionaries, cast_code_to_int
from tastemill.operators.ordering import add_row_number
from tastemill.plans import coding
from tastemill.sides import SIDES, TRACK, USER
from tests import brute_force, datasets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    create_plays_df,
    collect_rows,
)


def test_codes_match_string_indexer(spark, small_dir):
    rows = [
        row
        for row in brute_force.plays(small_dir, "train")
        if (row[0] + row[1]).isascii()
    ]
    plays_df = create_plays_df(spark, rows)
    dictionaries = fit_dictionaries(plays_df)
    for side in SIDES:
        labels = (
            StringIndexer(inputCol=side.id, outputCol=side.code).fit(plays_df).labels
        )
        assert dict(collect_rows(dictionaries.of(side))) == {
            label: code for code, label in enumerate(labels)
        }


def test_encode_decode_round_trip(spark, odd_dir):
    plays_df = create_plays_df(spark, brute_force.plays(odd_dir, "train"))
    dictionaries = fit_dictionaries(plays_df)

    decoded_df = dictionaries.decode(
        dictionaries.decode(dictionaries.encode(plays_df), USER), TRACK
    )

    assert_same_rows(
        collect_rows(decoded_df.select(plays_df.columns)), collect_rows(plays_df)
    )


def test_encode_applies_unknown_id_policy(spark):
    dictionaries = fit_dictionaries(create_plays_df(spark, [("u", "t", 1)]))
    plays_df = create_plays_df(spark, [("u", "t", 2), ("stranger", "t", 3)])

    assert_same_rows(
        collect_rows(dictionaries.encode(plays_df)), [(0, 0, 2), (None, 0, 3)]
    )
    assert collect_rows(dictionaries.encode(plays_df, "drop")) == [(0, 0, 2)]
    with pytest.raises(PySparkException, match="Unknown user_id stranger"):
        dictionaries.encode(plays_df, "error").collect()
    with pytest.raises(ValueError):
        dictionaries.encode(plays_df, "guess")


@pytest.mark.parametrize("within", [[], ["group"]])
def test_row_numbers_across_range_partitions_match_window_function(spark, within):
    df = spark.range(5000).selectExpr(
        "id", "int(log10(id + 1)) as group", "if(id % 3 = 0, 1, id % 50) as score"
    )
    order_by = [F.desc("score"), "id"]

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_number(df, order_by, "place", within)

    assert numbered_df.rdd.getNumPartitions() == 8
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)) - 1
    )
    assert_same_rows(collect_rows(numbered_df), collect_rows(expected_df))


def test_code_cast_raises_on_int32_overflow(spark):
    with configured(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        PySparkException, match="32 bits"
    ):
        spark.range(2**31 - 1, 2**31 + 1).select(cast_code_to_int("id")).collect()


def test_decode_accepts_dataframe_of_codes(spark, odd_dir):
    codes_df = spark.range(-5, 100_000).toDF("track_id_index")

    decoded_df = coding.decode_track_codes(spark, odd_dir, codes=codes_df)

    assert_same_rows(
        collect_rows(decoded_df),
        collect_rows(
            coding.track_dictionary(spark, odd_dir).select(decoded_df.columns)
        ),
    )


def test_extending_dictionaries_preserves_existing_codes(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "dictionaries")
    initial_rows = set(
        collect_rows(coding.extend_dictionaries(spark, odd_dir, output=output_dir))
    )
    assert_matches_sql(
        coding.extend_dictionaries(spark, odd_dir, output=output_dir),
        "extend_dictionaries",
        odd_dir,
    )

    new_data_dir = datasets.write(
        tmp_path, {"plays_train": [("newcomer", "t0", 1)] * 999}
    )
    extended_rows = set(
        collect_rows(coding.extend_dictionaries(spark, new_data_dir, output=output_dir))
    )

    max_user_code = max(code for side, _, code, _ in initial_rows if side == "user")
    assert extended_rows == initial_rows | {
        ("user", "newcomer", max_user_code + 1, True)
    }
