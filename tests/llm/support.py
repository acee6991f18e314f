"""Helpers for small test corpora. All texts are synthetic, either randomly generated or handwritten."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.specifications import load_specification

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One ONE one",
    "123 456",
    "?!",
    "a\0b",
    "été ÉTÉ \U0001d419",
    "x" * 70_000,
    "same same " * 4000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "row",
    "size",
    "group",
    "key",
    "range",
    "content",
    "document",
    "text_hash",
    "identity",
    "a.b",
]


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghij"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def string_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def make_corpus(
    spark: SparkSession, documents: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_schema`` columns, in at most three partitions."""
    return spark.createDataFrame(
        list(documents),
        f"doc_id bigint, text string{extra_schema and ','} {extra_schema}",
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with internal columns and, in upper case, with the operator's ``output_cols``.

    Also add a map column, which Spark can neither hash nor sort.
    """
    conflicting_cols = {
        name: F.lit("mine")
        for name in [*INTERNAL_COLUMN_NAMES, *map(str.upper, output_cols)]
    }
    return df.withColumns(
        conflicting_cols | {"headers": F.create_map(F.lit("owner"), F.lit("me"))}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    table = result_df.toArrow()
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def query_corpus(corpus_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_specification(
    result_df: DataFrame,
    corpus_dir: str,
    spec_name: str,
    key_cols: Iterable[str] = ("doc_id",),
) -> None:
    sort_keys = [(column, "ascending") for column in key_cols]
    actual, expected = (
        table.sort_by(sort_keys)
        for table in (
            result_df.toArrow(),
            query_corpus(corpus_dir, load_specification(spec_name)),
        )
    )
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()
