"""Token counting backed by a persistent cache, so each text is encoded only once per tokenizer.

The cache is a table of ``tokenizer_digest, content_digest, n_tokens``. Each run deduplicates and encodes the cache
misses, appends their counts, and then looks up every row in the cache.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import nest_columns, unnest_columns
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.tokenizer import ENCODE_SLICE_BYTES, Tokenizer
from spendloom.operators.joins import lookup
from spendloom.sources.tables import Table
from spendloom.sources.workspace import materialize

DIGEST = "content_digest"


def null_as_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache: Table,
    normalize: Callable[[Column], Column] = null_as_empty,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full normalized ``text``. The cache is updated eagerly.

    The output of ``normalize`` is both hashed and encoded, so one cache can serve any normalizer and tokenizer.
    Null and empty texts have 0 tokens, and all rows are preserved. A failed run leaves the cache unchanged. Each text
    is encoded whole, so its token ids must fit in task memory. Empty input gives empty output.
    """
    content = null_as_empty(normalize(F.col("text")))
    hashed = nest_columns(
        documents, content=content, content_digest=F.unhex(F.sha2(content, 256))
    )

    def read_cached_counts() -> DataFrame:
        return (
            cache.read()
            .filter(F.col("tokenizer_digest") == tokenizer.digest)
            .select(DIGEST, "n_tokens")
        )

    # Duplicates are combined map-side before the shuffle, however many there are.
    deduplicated = hashed.select(DIGEST, "content").dropDuplicates([DIGEST])
    if not cache.exists():
        cache.append(_encode(deduplicated, tokenizer))
    else:
        # Materialize the misses so Spark knows their size and, if they are few, avoids shuffling already cached texts.
        misses = materialize(
            hashed.select(DIGEST)
            .distinct()
            .join(read_cached_counts(), DIGEST, "left_anti")
        )
        if not misses.isEmpty():
            cache.append(
                _encode(deduplicated.join(misses, DIGEST, "left_semi"), tokenizer)
            )
    return unnest_columns(
        lookup(hashed.drop("content"), read_cached_counts(), [DIGEST]),
        n_tokens=F.col("n_tokens"),
    )


def _encode(contents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = contents.sparkSession.sparkContext.broadcast(tokenizer)
    token_counts = with_text_columns(
        contents,
        ["content"],
        "n_tokens bigint",
        lambda texts: [broadcast_tokenizer.value.count(texts)],
        ENCODE_SLICE_BYTES,
    )
    return token_counts.select(
        F.lit(tokenizer.digest).alias("tokenizer_digest"), DIGEST, "n_tokens"
    )
