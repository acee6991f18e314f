import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from spendloom.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from spendloom.llm.tokenizer import Tokenizer
from spendloom.sources.tables import Table
from spendloom.sources.workspace import materialize
from tests.llm.support import (
    make_corpus,
    generate_text,
    string_array,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_contiguous_sequences, expected_pieces
from tests.support import make_df, sort_rows, rows

METADATA_SCHEMA = "lang string, source string, n_chars bigint"


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(documents, benchmark_items):
        documents_df = make_corpus(
            spark,
            [(*row, "en", None, len(row[1] or "")) for row in documents],
            METADATA_SCHEMA,
        )
        with_conflicting_columns(
            documents_df, "n_removed", "lang_rejected"
        ).write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, tables):
    rng = random.Random(0)
    long_text = generate_text(rng, 9000)
    passage = generate_text(rng, 60)
    question = generate_text(rng, 15)
    text_a, text_b, text_c, null_id_text = (generate_text(rng, 200) for _ in range(4))
    texts_by_id = {
        None: null_id_text,
        1: long_text,
        2: f"{text_a} {passage}",
        3: f"{passage}\n{text_b}",
        4: f"{text_c} {question}",
    }
    texts_by_id |= {
        5: passage,
        6: question,
        7: long_text,
        8: f"{long_text} more",
        9: None,
        10: "12 34",
    }
    input_dir = tables(
        [*texts_by_id.items(), (1, long_text)], [(1, question), (2, None)]
    )
    expected_changes = [
        ((9, 10), {}),
        ((7, 8), {}),
        ((5,), {3: f"\n{text_b}"}),
        ((6,), {4: f"{text_c} "}),
    ]

    documents_df = read_table(spark, input_dir, "documents")
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        documents_df = materialize(stage(spark, documents_df, input_dir))
        texts_by_id = {
            doc_id: text
            for doc_id, text in texts_by_id.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert documents_df.dtypes == make_corpus(spark, [], METADATA_SCHEMA).dtypes
        assert set(rows(documents_df)) == {
            (doc_id, text, "en", None, len(text))
            for doc_id, text in texts_by_id.items()
        }

    packed = corpus_pipeline.pack_sequences(spark, documents_df, input_dir).toArrow()
    expected = sort_rows(
        piece[:4] for piece in expected_pieces(texts_by_id.items(), 4096)
    )
    assert rows(packed, "doc_id", "piece", "start", "length") == expected
    assert count_contiguous_sequences(
        rows(packed, "sequence_id", "offset", "length"), 4096
    ) < len(expected)


def test_decontamination_uses_one_python_worker_per_task(spark, tables, capsys):
    input_dir = tables([(1, "a b")], [(1, "a")])
    corpus_pipeline.cut_benchmark_passages(
        spark, read_table(spark, input_dir, "documents"), input_dir
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_tables_pass_through_all_stages(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).collect() == []


def test_write_training_set_resumes_after_failure_and_recomputes_on_input_change(
    spark, tables, monkeypatch
):
    input_dir = tables([(1, "kept words, secret question")], [(1, "secret question")])
    attempt_dfs = []

    def fail_on_first_attempt(spark, docs, sf_dir):
        attempt_dfs.append(materialize(docs))
        if len(attempt_dfs) == 1:
            raise InterruptedError
        return attempt_dfs[-1]

    def assert_training_set_encodes(text):
        (sequence,) = corpus_pipeline.write_training_set(
            spark, input_dir, f"{input_dir}/out"
        ).collect()
        (ids,) = Tokenizer(PACKING_TOKENIZER).encode(string_array([text])).to_pylist()
        assert np.frombuffer(sequence["token_ids"], "<u4").tolist() == [
            *ids,
            END_OF_DOCUMENT,
        ]

    *_, decontamination_stage, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [decontamination_stage, ("unreliable", fail_on_first_attempt), packing_stage],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.write_training_set(spark, input_dir, f"{input_dir}/out")
    assert_training_set_encodes("kept words,")
    assert_training_set_encodes("kept words,")
    assert (
        len(attempt_dfs) == 2
        and Table(spark, f"{input_dir}/out/{decontamination_stage[0]}").latest().number
        == 1
    )
    assert not any(
        Path(urlparse(file).path).exists()
        for df in attempt_dfs
        for file in df.inputFiles()
    )

    make_df(spark, "item_id bigint, text string", [(2, "words")]).write.parquet(
        f"{input_dir}/benchmark.parquet", "append"
    )
    assert_training_set_encodes("kept")
