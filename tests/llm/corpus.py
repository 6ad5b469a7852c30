"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.runtime import create_local_dataframe

TEXT, NUMBER = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": NUMBER,
            "text": TEXT,
            "lang": TEXT,
            "source": TEXT,
            "n_chars": NUMBER,
        }
    ),
    "pages": pa.schema({"page_id": NUMBER, "url": TEXT, "html": TEXT}),
    "benchmark": pa.schema({"item_id": NUMBER, "text": TEXT}),
    "labels": pa.schema({"doc_id": NUMBER, "quality": pa.int32(), "toxic": pa.int32()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "word",
    "Two Words",
    "\x00 nul \x00",
    "no\xa0break\u2003space\x85next\x1cline \u2028",
    "ÉCOLE École école İstanbul ΟΔΟΣ Straße e\u0301 \u0301x",
    "漢字だけの文章には空白がない。 🎵🎵 🎵",
    "it's we'll <|endoftext|> a<|startoftext|>b 12345 ...!",
    "x" * 20_000,
]

# Column names used internally by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key_hash _range _serial at clean_text contamination document figures fingerprint host identity ids KEPT key"
    " length line n_words offset path piece place rank removed root row rule score spans start verdict a.b"
).split()


def prose(rng: random.Random, n_words: int, words_per_line: int = 25) -> str:
    """Generate sentences of random words that are unlikely to contain a repeated trigram."""
    words = [
        "".join(rng.choices("aeioubdgklmnrstü", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def generate_edge_case_documents(seed: int = 3) -> list[tuple[int, str | None]]:
    """Generate (id, text) rows: edge cases, regular texts, exact and near duplicates, and a 60,000-word text."""
    rng = random.Random(seed)
    regular_texts = [
        prose(rng, rng.choice([3, 12, 13, 49, 50, 80, 400, 1500])) for _ in range(40)
    ]
    duplicates = [
        *rng.choices(regular_texts, k=8),
        *(f"{text} more" for text in regular_texts[:10]),
        regular_texts[0].upper(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *regular_texts,
        *duplicates,
        "la " * 300,
        prose(rng, 60_000),
    ]
    return list(
        zip(
            rng.sample([-(2**62), *range(-5, 200), 2**62], len(texts)),
            texts,
            strict=True,
        )
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def assert_columns_preserved(result: DataFrame, replaced: Iterable[str] = ()) -> None:
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    assert {
        name for name in CONFLICTING_COLUMN_NAMES if row.get(name) != "mine"
    } == set(replaced)


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a Parquet dataset to ``folder``. Tables missing from ``tables`` are written empty."""
    for table_name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet",
        columns=list(columns or SCHEMAS[table_name].names),
    )
    return [tuple(row.values()) for row in table.to_pylist()]
