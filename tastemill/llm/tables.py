"""Reads the corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.runtime import resolve_hadoop_path
from tastemill.sources.schemas import read_with_schema_guard

# Columns with enforced types. A document's source and a benchmark's item_id may be of any type.
SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "text string",
    "labels": "doc_id bigint, quality int",
}

# A single file no larger than one row group would be processed on one core, so its texts are repartitioned first.
TEXT_TABLES = ("documents", "pages")
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``, a file or directory. Every file must have the declared columns."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = read_with_schema_guard(spark, path, SCHEMAS[name])
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if (
        name in TEXT_TABLES
        and fs.isFile(hadoop_path)
        and fs.getFileStatus(hadoop_path).getLen() <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
