"""Jobs that dictionary-encode ids as integer codes and decode them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import LONG_LIST_K
from tastemill.operators.dictionaries import (
    encode_new_ids,
    compare_codings,
    fit_dictionaries,
    cast_code_to_int,
)
from tastemill.runtime import resolve_output_folder, create_local_dataframe
from tastemill.sides import SIDES, TRACK, USER, Side
from tastemill.sources.tables import Tables
from tastemill.sources.versioned import VersionedTable


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training user a dense, zero-based code in descending order of row count."""
    return _build_dictionary(Tables(spark, data_dir), USER)


def track_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training track a dense, zero-based code in descending order of row count."""
    return _build_dictionary(Tables(spark, data_dir), TRACK)


def encode_splits(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Encode all three splits with dictionaries fitted on the training set; unseen ids become null.

    Writes the encoded rows to ``coded`` and both code-to-id mappings to ``dictionaries``.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "coded-splits")
    dictionaries = fit_dictionaries(tables.plays("train"))
    entries = dictionaries.entries.select("side", "code", "id")
    version = VersionedTable(spark, f"{output_dir}/dictionaries").replace(
        entries, partition_by=["side"]
    )
    encoded = dictionaries.encode(tables.splits()).select(
        "split", cast_code_to_int(USER.code), cast_code_to_int(TRACK.code), "count"
    )
    encoded_table = VersionedTable(spark, f"{output_dir}/coded")
    encoded_table.replace(encoded, {"dictionaries_version": version})
    return encoded_table.read()


def decode_track_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Sequence[int] | DataFrame = range(LONG_LIST_K),
) -> DataFrame:
    """Decode track codes to track ids, dropping unknown codes.

    ``codes`` is a list, or a DataFrame of any size with a ``track_id_index`` column. It defaults
    to the codes of the 500 most played tracks.
    """
    if not isinstance(codes, DataFrame):
        codes = create_local_dataframe(
            spark, [(code,) for code in codes], f"{TRACK.code} bigint"
        )
    dictionaries = fit_dictionaries(Tables(spark, data_dir).plays("train"), (TRACK,))
    return dictionaries.decode(codes.select(TRACK.code).distinct(), TRACK).select(
        cast_code_to_int(TRACK.code), TRACK.id
    )


def split_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which training id each validation code maps to when the two splits are encoded independently.

    Metrics computed on such encodings compare unrelated users and tracks wherever ``agrees`` is false.
    """
    tables = Tables(spark, data_dir)
    return compare_codings(tables.plays("train"), tables.plays("validation"))


def extend_dictionaries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add new training users and tracks to the stored model's dictionaries, preserving existing codes.

    The first run initializes the table with the model's codes; every run then inserts any missing ids.
    """
    tables = Tables(spark, data_dir)
    dictionaries = VersionedTable(
        spark, resolve_output_folder(spark, output, "dictionaries")
    )
    if dictionaries.version().number == 0:
        users, tracks = (
            tables.factors(side).select(F.lit(side.name), side.id, side.code)
            for side in SIDES
        )
        dictionaries.replace(
            users.union(tracks)
            .toDF("side", "id", "code")
            .withColumn("is_new", F.lit(False))
        )
    new_ids = encode_new_ids(dictionaries.read(), tables.plays("train"))
    if not new_ids.isEmpty():
        dictionaries.upsert(new_ids.withColumn("is_new", F.lit(True)))
    return dictionaries.read()


def _build_dictionary(tables: Tables, side: Side) -> DataFrame:
    entries = fit_dictionaries(tables.plays("train"), (side,)).of(side, "n_rows")
    return entries.select(side.id, cast_code_to_int(side.code), "n_rows")
