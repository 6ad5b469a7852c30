"""Input table schemas and the readers that enforce them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tastemill.runtime import resolve_hadoop_path
from tastemill.sides import Side
from tastemill.sources.schemas import (
    enforce_schema,
    read_validated,
    fail_on_missing_columns,
    with_sentinel_defaults,
)

SPLITS = ("train", "validation", "test")
HELD_OUT_SPLITS = ("validation", "test")

PLAY_COUNTS_SCHEMA = "user_id string, track_id string, count bigint"
SCHEMAS = {
    "plays_train": PLAY_COUNTS_SCHEMA,
    "plays_validation": PLAY_COUNTS_SCHEMA,
    "plays_test": PLAY_COUNTS_SCHEMA,
    "play_log": (
        "play_id bigint, user_id string, track_id string, played_at timestamp, received_at timestamp"
    ),
    "served_lists": (
        "list_id bigint, user_id string, recommender string, served_at timestamp,"
        " recommendations array<struct<track_id: string, rating: float>>"
    ),
    "user_factors": "user_id string, user_id_index bigint, features array<float>",
    "track_factors": "track_id string, track_id_index bigint, features array<float>",
}

# Explicit null checks can be pushed down to Parquet, unlike ``dropna``.
VALID_ROW_CONDITION = (
    "user_id is not null and track_id is not null and count is not null"
)


def read_plays(
    spark: SparkSession, path: str, user_col: str, item_col: str, rating_col: str
) -> DataFrame:
    """Read any Parquet table of interactions as play counts, given its user, item and rating columns.

    Ids may be strings or integers and keep their type. Ratings may be any numeric type and are not rounded.
    Rows with a null or a non-finite rating are dropped.
    """
    actual_types = {
        field.name: field.dataType for field in spark.read.parquet(path).schema
    }

    def resolve_field(
        name: str, accepted_type: type, default_type: DataType
    ) -> StructField:
        return StructField(
            name,
            (
                actual_types[name]
                if isinstance(actual_types.get(name), accepted_type)
                else default_type
            ),
        )

    id_fields = [
        resolve_field(name, IntegralType, StringType()) for name in (user_col, item_col)
    ]
    schema = StructType(
        [*id_fields, resolve_field(rating_col, NumericType, DoubleType())]
    )
    plays = (
        read_validated(spark, path, schema)
        .toDF("user_id", "track_id", "count")
        .filter(VALID_ROW_CONDITION)
    )
    if isinstance(actual_types[rating_col], IntegralType):
        return plays
    # Spark orders NaN above infinity, so one comparison filters out both.
    return plays.withColumn("count", F.col("count").cast("double")).filter(
        F.abs("count") < float("inf")
    )


class Tables:
    """A data folder that holds each table as ``<name>.parquet``, either a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Return all rows of a table, validating the schema of every file on first access."""
        if name not in self._opened:
            self._opened[name] = read_validated(
                self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name]
            )
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        Its folder may be empty but must exist. One file is validated up front, and every file as it is read.
        """
        path = f"{self.folder}/{name}.parquet"
        schema = StructType.fromDDL(SCHEMAS[name])
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"There is no feed at {path}")
        if len(self.spark.read.schema(schema).parquet(path)._jdf.inputFiles()):
            enforce_schema(self.spark.read.parquet(path), schema, path)
        # By default Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.schema(with_sentinel_defaults(schema)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a folder or a glob; this glob matches either a file or a folder.
        return fail_on_missing_columns(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        )

    def plays(self, split: str) -> DataFrame:
        """Return the valid rows of a split, dropping rows with nulls, which models cannot use."""
        return self.read(f"plays_{split}").filter(VALID_ROW_CONDITION)

    def delivered_splits(self, splits: tuple[str, ...] = SPLITS) -> DataFrame:
        """Return the unfiltered union of the given splits, labelled by a leading ``split`` column."""
        split_dfs = (
            self.read(f"plays_{split}").select(F.lit(split).alias("split"), "*")
            for split in splits
        )
        return reduce(DataFrame.unionByName, split_dfs)

    def splits(self, splits: tuple[str, ...] = SPLITS) -> DataFrame:
        """Return the valid rows of the given splits, labelled by a leading ``split`` column."""
        return self.delivered_splits(splits).filter(VALID_ROW_CONDITION)

    def factors(self, side: Side) -> DataFrame:
        """Return the stored user or track factors, including invalid vectors."""
        return self.read(f"{side.name}_factors")
