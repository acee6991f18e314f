"""Token alignment between two tokenizers, for transferring labels, logits or embeddings across vocabularies.

Each tokenizer yields its tokens' end byte offsets. For each text, galloping search locates the shorter offset list in
the longer one. Shared offsets split the tokens into *groups* that cover the same bytes, and the pair of tokens that
ends a group is a *link*. The ranks of successive offsets determine which tokens overlap each token on the other side.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from spendloom.llm.frames import nest_columns, unnest_columns
from spendloom.llm.galloping import galloping_ranks
from spendloom.llm.tasks import ship_package
from spendloom.llm.tokenizer import ByteMappedTokenizer, single_space_mask
from spendloom.llm.words import binary_array, flat_bytes, batch_slices
from spendloom.operators.joins import with_join_hint
from spendloom.sources.workspace import materialize, materialize_with_metrics

# Aligning a slice of texts uses about 100 times its size in memory.
SLICE_BYTES = 1 << 18
# Spark reads thousands of rows per batch, so a text's links are split across rows of bounded size.
LINKS_PER_ROW = 128

PAIR_KEY = ["id_a", "id_b"]

# Available output columns and their types. See the `Alignment` methods of the same names.
COLUMNS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "group_sizes": "array<struct<n_a: int, n_b: int>>",
    "overlaps": "array<struct<start: int, stop: int>>",
    "links": "array<struct<id_a: int, id_b: int>>",
    "groups": "string",
}


def align_tokens(
    documents: DataFrame,
    a: ByteMappedTokenizer,
    b: ByteMappedTokenizer,
    columns: Sequence[str] = tuple(COLUMNS),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the selected ``COLUMNS`` for every input row, including duplicates, without a shuffle.

    Both tokenizers encode the full ``text`` with a leading space. A text yields zero counts and empty values if it is
    null or empty, or if either tokenizer fails to round-trip it. Long texts are split at spaces and aligned in chunks
    of about ``slice_bytes``. Other columns are dropped, and empty input yields no rows.
    """
    broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast((a, b))
    selected_fields = StructType.fromDDL(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    schema = StructType([*documents.select("doc_id").schema, *selected_fields])
    arrow_schema = to_arrow_schema(schema)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _get_cached_tokenizers(broadcast_tokenizers.value)
        for batch in batches:
            for row_slice in batch_slices(batch["text"], slice_bytes):
                results = align_slice(
                    batch["text"][row_slice], *tokenizers, columns, slice_bytes
                )
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], *results], arrow_schema.names
                ).cast(arrow_schema)
            pa.default_memory_pool().release_unused()

    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(align_batches, schema)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count token pairs in ``links`` as ``id_a, id_b, count, is_best``, flagging the most frequent per ``id_b``.

    One token of a link is a suffix of the other, so the vocabularies bound the number of pairs for any corpus size.
    """
    counts_df = aligned_df.select(F.inline("links")).groupBy(*PAIR_KEY).count()
    return counts_df.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def add_link_stats(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with ``n_links``, plus ``n_best`` and ``count_sum`` based on :func:`count_links`."""
    nested_df = nest_columns(
        aligned_df, links=F.col("links"), number=F.monotonically_increasing_id()
    )
    start = F.col("first")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("links"), F.lit(1)), F.lit(LINKS_PER_ROW)
    )
    row = F.when(start == 1, F.col("row").dropFields("links"))
    links = F.slice("links", start, LINKS_PER_ROW)
    chunks_df = materialize(
        nested_df.withColumn("first", F.explode(starts)).withColumns(
            {"row": row, "links": links}
        )
    )
    counts_df, metrics = materialize_with_metrics(
        count_links(chunks_df), pairs=F.count("*")
    )
    aggregations = {
        "n_links": F.count("*"),
        "n_best": F.count_if("is_best"),
        "count_sum": F.sum("count"),
    }
    links_df = chunks_df.select("number", F.inline("links")).join(
        with_join_hint(counts_df, metrics.pairs), PAIR_KEY
    )
    stats_df = links_df.groupBy("number").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    joined_df = chunks_df.where(start == 1).join(stats_df, "number", "left")
    return unnest_columns(
        joined_df, **{name: F.zeroifnull(name) for name in aggregations}
    )


class Alignment:
    """Token alignment for a batch of space-prefixed texts. All A tokens are stored first, followed by all B tokens."""

    def __init__(
        self,
        texts: pa.Array,
        a: ByteMappedTokenizer,
        b: ByteMappedTokenizer,
        b_offset: int = 0,
    ):
        encoded = [
            (tokenizer.encode(texts), tokenizer.spellings) for tokenizer in (a, b)
        ]
        is_lossless = pc.and_(
            *(pc.equal(_concat_token_bytes(*side), texts) for side in encoded)
        )
        sides = [(pc.if_else(is_lossless, ids, None), vocab) for ids, vocab in encoded]
        self._b_before = b_offset
        self._ids = np.concatenate(
            [ids.flatten().to_numpy() for ids, _ in sides]
        ).astype(np.int32)
        self._counts = np.array(
            [ids.value_lengths().fill_null(0).to_numpy() for ids, _ in sides], np.int64
        )
        self._starts = lengths_to_offsets(self._counts.ravel())[:-1].reshape(2, -1)
        token_lengths = [
            pc.binary_length(vocab).take(ids.flatten()).to_numpy()
            for ids, vocab in sides
        ]
        self._intersect(np.concatenate([lengths.cumsum() for lengths in token_lengths]))

    def _intersect(self, ends: np.ndarray) -> None:
        """Find the opposite-side token containing each token's end (``_partner``) and the group ends (``_closers``)."""
        rows = np.arange(self._counts.shape[1])
        shorter = self._counts.argmin(axis=0)
        counts = self._counts[shorter, rows], self._counts[1 - shorter, rows]
        short_idx, long_idx = (
            concat_ranges(self._starts[side, rows], n)
            for side, n in zip((shorter, 1 - shorter), counts)
        )
        ranks = galloping_ranks(
            ends[short_idx],
            ends[long_idx],
            np.repeat(lengths_to_offsets(counts[1])[:-1], counts[0]),
        )
        self._partner = np.empty(len(ends), np.int64)
        self._partner[short_idx] = long_idx[ranks]
        # The reverse ranks need no search: they are a cumulative count of the shorter side's preceding end offsets.
        right_ranks = ranks + (ends[self._partner[short_idx]] == ends[short_idx])
        self._partner[long_idx] = short_idx[
            np.bincount(right_ranks, minlength=len(long_idx) + 1).cumsum()[:-1]
        ]
        self._closers = np.flatnonzero(ends[self._partner] == ends).reshape(2, -1)
        self._group_bounds = np.searchsorted(
            self._closers[0], lengths_to_offsets(self.n_a())
        )

    def n_a(self) -> np.ndarray:
        return self._counts[0]

    def n_b(self) -> np.ndarray:
        return self._counts[1]

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_bounds)

    def ids_a(self) -> pa.ListArray:
        return to_list_array(
            self._ids[: self.n_a().sum()], lengths_to_offsets(self.n_a())
        )

    def ids_b(self) -> pa.ListArray:
        return to_list_array(
            self._ids[self.n_a().sum() :], lengths_to_offsets(self.n_b())
        )

    def group_sizes(self) -> pa.ListArray:
        """Return the number of A and B tokens in each group."""
        return to_list_array(
            pa.StructArray.from_arrays(self._group_sizes(), ["n_a", "n_b"]),
            self._group_bounds,
        )

    def overlaps(self) -> pa.ListArray:
        """Return, for each A token, the index range of the text's B tokens whose bytes overlap it."""
        starts = np.append(
            0, last_idx := self._partner[: self.n_a().sum()] - self.n_a().sum()
        )
        starts[self._closers[0] + 1] += 1
        text_offsets = (
            np.repeat(lengths_to_offsets(self.n_b())[:-1], self.n_a()) - self._b_before
        )
        spans = pa.StructArray.from_arrays(
            [starts[:-1] - text_offsets, last_idx + 1 - text_offsets], ["start", "stop"]
        )
        return to_list_array(spans, lengths_to_offsets(self.n_a()))

    def links(self) -> pa.ListArray:
        """Return the ids of the last A and B tokens in each group."""
        return to_list_array(
            pa.StructArray.from_arrays(self._ids[self._closers], PAIR_KEY),
            self._group_bounds,
        )

    def groups(self) -> pa.Array:
        """Serialize the token ids by group and side: ``a1,a2|b1;a3|b2,b3``."""
        sep_codes = np.zeros(len(self._ids), np.int8)
        sep_codes[self._closers[0]], sep_codes[self._closers[1]] = 1, 2
        sep_codes[(self._starts[1] + self.n_b() - 1)[self.n_b() > 0]] = 3
        sizes = self._group_sizes()
        order = concat_ranges((self._closers - sizes + 1).T.ravel(), sizes.T.ravel())
        encoded = pa.array((self._ids * 4 + sep_codes)[order]).dictionary_encode()
        ids, sep_codes = np.divmod(encoded.dictionary.to_numpy(), 4)
        strings = pc.binary_join_element_wise(
            pc.cast(ids, pa.string()), pa.array([",", "|", ";", ""]).take(sep_codes), ""
        )
        return _concat_token_bytes(
            to_list_array(
                encoded.indices, lengths_to_offsets(self._counts.sum(axis=0))
            ),
            strings,
        ).view(pa.large_string())

    def _group_sizes(self) -> np.ndarray:
        return np.diff(self._closers.ravel(), prepend=-1).reshape(2, -1)


def align_slice(
    texts: pa.Array,
    a: ByteMappedTokenizer,
    b: ByteMappedTokenizer,
    columns: Sequence[str],
    part_bytes: int = SLICE_BYTES,
) -> list[pa.Array]:
    """Compute ``columns`` for several short texts, or for one long text chunked at shared token boundaries."""
    prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    prefixed = pc.if_else(pc.equal(prefixed, b" "), None, prefixed).cast(
        pa.large_binary()
    )
    is_splittable = (
        len(texts) == 1 and a.splits_at_lone_spaces and b.splits_at_lone_spaces
    )
    results, b_offset = [], 0
    for chunk in _split_text(prefixed, part_bytes) if is_splittable else [prefixed]:
        alignment = Alignment(chunk, a, b, b_offset)
        results.append([pa.array(getattr(alignment, name)()) for name in columns])
        if not alignment.n_b().any():
            return results[-1]
        b_offset += alignment.n_b().sum()
    return (
        results[0]
        if len(results) == 1
        else [_merge_chunk_values(pa.concat_arrays(column)) for column in zip(*results)]
    )


@lru_cache(maxsize=1)
def _get_cached_tokenizers(
    tokenizers: tuple[ByteMappedTokenizer, ...],
) -> tuple[ByteMappedTokenizer, ...]:
    """Return the worker's cached tokenizer pair, so later jobs don't load duplicate copies of the vocabularies."""
    return tokenizers


def _split_text(text: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    data, split_points = flat_bytes(text)[0], [0]
    for start in range(chunk_bytes, len(data), chunk_bytes):
        # Detecting a single space requires two bytes of lookbehind and one of lookahead.
        split_points.extend(
            start
            + np.flatnonzero(
                single_space_mask(data[start - 2 : start + chunk_bytes])[2:-1]
            )[:1]
        )
    return (
        binary_array(data, np.array(offsets))
        for offsets in pairwise([*split_points, len(data)])
    )


def _merge_chunk_values(values: pa.Array) -> pa.Array:
    """Merge per-chunk values into a single value for the whole text."""
    if pa.types.is_integer(values.type):
        return pa.array([pc.sum(values)])
    if pa.types.is_list(values.type):
        return to_list_array(values.flatten(), np.array([0, len(values.flatten())]))
    return pc.binary_join(
        to_list_array(values.cast(pa.string()), np.array([0, len(values)])), ";"
    )


def _concat_token_bytes(ids: pa.ListArray, vocab: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(vocab.take(ids.flatten()))
    return binary_array(data, offsets[ids.offsets.to_numpy()])
