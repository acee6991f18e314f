import json
import os
import random
from functools import cache
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendloom.llm import tokenizer as tokenizer_module
from spendloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from spendloom.llm.token_counts import count_tokens
from spendloom.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, Tokenizer, is_split_safe
from spendloom.sources.tables import Table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_text,
    string_array,
    with_conflicting_columns,
)
from tests.support import rows

UNICODE_WHITESPACE = [
    character for character in map(chr, range(0x80, 0x3001)) if character.isspace()
]
EDGE_CASE_FRAGMENTS = [
    *"aZ1 \n\t\r\x1c.,'!éßΣİ中́᠎​",
    *UNICODE_WHITESPACE,
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
    "\U0001f600",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, *"a \n." * 6])).map("".join),
    max_size=30,
)


@cache
def both_encoders(name):
    path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / name)
    if name.endswith(".model"):
        return (
            Tokenizer(name),
            sentencepiece.SentencePieceProcessor(model_file=path).encode,
        )
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    return (
        Tokenizer(name),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "piece_bpe_32k.model"]
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
@example(
    texts=[
        f"a{first}{second}{third}b"
        for first in EDGE_CASE_FRAGMENTS
        for second in EDGE_CASE_FRAGMENTS
        for third in ("", *" \n.")
    ]
)
def test_token_ids_match_reference_tokenizer_on_full_text(name, texts):
    tokenizer, reference_encode = both_encoders(name)
    expected = [reference_encode(text or "") for text in texts]
    assert tokenizer.encode(string_array(texts)).to_pylist() == expected
    assert tokenizer.count(string_array(texts)).tolist() == list(map(len, expected))


def test_token_ids_are_correct_when_fragment_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer(COUNTING_TOKENIZER)
    rng = random.Random(0)
    for text in (generate_text(rng, 200, "abc") for _ in range(4)):
        assert tokenizer.encode(string_array([text])).to_pylist() == [
            both_encoders(COUNTING_TOKENIZER)[1](text)
        ]


def test_tokenizer_that_may_merge_across_words_is_not_split_safe():
    config = json.loads(
        (Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / COUNTING_TOKENIZER).read_bytes()
    )
    assert is_split_safe(config)
    assert not is_split_safe(config | {"pre_tokenizer": None})
    assert not is_split_safe(config | {"normalizer": {"type": "Strip"}})
    assert not is_split_safe(
        config
        | {"added_tokens": [{"content": "a b", "lstrip": False, "rstrip": False}]}
    )


def test_token_counts_match_reference_tokenizer(spark, as_if_large, warehouse):
    reference_encode = both_encoders(COUNTING_TOKENIZER)[1]
    documents = rows(query_corpus(warehouse, "SELECT doc_id, text FROM documents"))
    expected = [
        (doc_id, len(text.encode()), count := len(reference_encode(text)), count > 1024)
        for doc_id, text in documents
    ]
    assert rows(token_counts(spark, warehouse)) == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache_table = Table(spark, tmp_path)
    tokenizer = Tokenizer(COUNTING_TOKENIZER)
    assert count_tokens(make_corpus(spark, []), tokenizer, cache_table).collect() == []
    first_df = with_conflicting_columns(
        make_corpus(spark, [(1, "a b"), (1, "a b"), (None, None), (2, "")]), "n_tokens"
    )
    counts_df = count_tokens(first_df, tokenizer, cache_table)
    assert_conflicting_columns_preserved(counts_df)
    assert rows(counts_df, "doc_id", "n_tokens") == [(None, 0), (1, 2), (1, 2), (2, 0)]

    # Deliberately alter the cached counts to verify that cache hits bypass the tokenizer.
    cache_table.replace(
        cache_table.read().withColumn("n_tokens", F.col("n_tokens") + 100)
    )
    second_df = make_corpus(spark, [(1, "A B"), (2, "c"), (3, "c")])
    assert rows(
        count_tokens(second_df, tokenizer, cache_table, F.lower), "doc_id", "n_tokens"
    ) == [(1, 102), (2, 1), (3, 1)]
    version_before = cache_table.latest()
    count_tokens(second_df, tokenizer, cache_table, F.lower)
    assert (cache_table.latest(), cache_table.read().count()) == (version_before, 3)
    assert rows(
        count_tokens(first_df, Tokenizer(PACKING_TOKENIZER), cache_table), "n_tokens"
    ) == [(0,), (0,), (2,), (2,)]
