"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes the previous stage's output and the directory of the other tables. Its result is checkpointed to the
cluster's shared storage before the next stage starts, so losing an executor never recomputes more than one stage.

:func:`run` returns the packing plan. :func:`write_training_set`, the command-line entry point, also persists the
documents after each stage and the sequences' token ids, and resumes an interrupted run.
"""

import argparse
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.decontamination import remove_benchmark_spans
from spendloom.llm.language import identify_languages, train_language_model
from spendloom.llm.queries import packing_plan, read_table, training_sequences
from spendloom.llm.simhash import drop_near_duplicates
from spendloom.llm.substrings import remove_repeated_passages
from spendloom.session import build_session
from spendloom.sources.readers import source_state
from spendloom.sources.tables import Table
from spendloom.sources.workspace import scratch_path, short_lived_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language model: those whose text is null, has no letters or can't be classified.

    The model is trained on ``docs``. Documents with a null ``lang`` are excluded from training but still classified.
    """
    classified_df = identify_languages(docs, train_language_model(docs))
    return classified_df.filter(~F.col("lang_rejected")).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the smallest id, even if that row is repeated.

    Null ids sort last, and null and blank texts form one group.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id, and drop documents that lose all words.

    Null and short texts, and documents with a null id, pass through unchanged.
    """
    return _remains(remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS)))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 10-word passages that also occur in the benchmark, and drop documents that lose all words.

    Null texts pass through unchanged, as do all documents if the benchmark is empty.
    """
    return _remains(
        remove_benchmark_spans(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all document chunks to sequences of 4,096 tokens. A null text contributes only its end token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Columns not in ``DOCUMENT_COLUMNS`` are dropped; empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _run_stage(stage, docs, sf_dir, Table(spark, scratch_path(spark, name)))
    return docs


def write_training_set(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each cleaning stage's result to the table ``output/<stage>``, and the token ids to ``output/sequences``.

    A table is rewritten only if its upstream table or the input files have changed, so a rerun resumes after the last
    completed stage. Changing the settings or the tokenizer requires a new ``output``.
    """
    input_paths = {
        name: f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")
    }
    upstream_state = " ".join(
        source_state(spark, input_paths, name) for name in input_paths
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in [*STAGES[:-1], ("sequences", _pack_training_sequences)]:
        table = Table(spark, f"{output}/{name}")
        fingerprint = sha256(upstream_state.encode()).hexdigest()[:16]
        docs = _run_stage(stage, docs, sf_dir, table, fingerprint)
        upstream_state = table.latest().name
    return docs


def _run_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, table: Table, fingerprint: str = "once"
) -> DataFrame:
    """Write a stage's result and delete its temporary files, unless the table is up to date for ``fingerprint``."""
    latest = table.latest()
    if latest is None or not latest.name.endswith(fingerprint):
        with short_lived_steps(table.spark):
            # Prefix the version number: writes are idempotent per label, and inputs may revert to an earlier state.
            table.replace(
                stage(table.spark, docs, sf_dir),
                f"{latest.number if latest else 0}.{fingerprint}",
            )
    return table.read()


def _pack_training_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return training_sequences(docs)


def _remains(cut: DataFrame) -> DataFrame:
    """Drop documents with all words removed, and recompute ``n_chars`` for those with some words removed."""
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.char_length("text"))
    remaining_df = cut.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return remaining_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the cleaned documents and the sequences; reuse it to resume",
    )
    arguments = parser.parse_args()
    with build_session("corpus pipeline") as session:
        write_training_set(session, arguments.tables, arguments.output)
