"""Substring deduplication across documents, using relative Lempel-Ziv (RLZ) factorization.

Each document is split into overlapping reference blocks. A later document is factorized greedily against a block. Its
long factors, together with the matching windows that cross factor boundaries, are the duplicate spans.

Comparing every document with every block would be quadratic, and almost no pairs would match. Instead, an anchor (a
short phrase) routes each text segment to one candidate block: the first that contains the anchor. Factorization then
finds the actual overlap. Other documents with the same anchor may still share windows that this block lacks, so those
windows become the anchors of a second and final pass. No span is missed, and the cost per document stays the same even
for a passage that appears in a third of the corpus.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import anchors
from spendloom.llm.frames import nest_columns, unnest_columns
from spendloom.llm.relative_lz import ReferenceBlock, uncovered_windows
from spendloom.llm.spans import remove_spans
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import NOT_SPACE, SPANS_TYPE
from spendloom.operators.bloom import BloomFilter
from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.sources.workspace import materialize, materialize_with_metrics

BLOCK_WORDS = 256
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The key includes the text hash to distinguish different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEGMENT_KEY = [*_DOCUMENT_KEY, "start", "length"]
_SPAN_LISTS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and must match exactly. Matches are computed on the original input, so the first
    document with a passage keeps it, and repeats within a document or under the same id are kept. Null texts and texts
    shorter than the window are unchanged. Documents with a null id are excluded from matching. All rows and columns are
    preserved, along with the columns that :func:`remove_spans` adds. Empty input gives empty output.

    Texts that share no anchor with another are never shuffled. Long texts are factorized segment by segment, but a
    single task extracts all the anchors of a text.
    """
    nested = nest_columns(
        documents,
        doc_id=F.col("doc_id"),
        text_hash=F.xxhash64("text"),
        text=F.col("text"),
    )
    texts = nested.drop("row").filter(F.col("doc_id").isNotNull())
    schema = f"segments {anchors.SEGMENTS_TYPE}"
    anchored = with_text_columns(
        texts, ["text"], schema, lambda batch: [anchors.segments(batch, window)]
    )
    first_pass = _factorize_segments(
        texts,
        _assign_references(anchored.withColumn("offset", F.lit(0))),
        window,
        block_words,
    )
    second_pass = _factorize_segments(
        texts,
        _assign_references(first_pass).withColumn("has_rivals", F.lit(False)),
        window,
        block_words,
    )

    duplicate_spans = union_by_name([first_pass, second_pass]).select(
        *_DOCUMENT_KEY, "offset", F.inline("spans")
    )
    span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop"))
    )
    rows = nested.withColumn("row", F.col("row").withField("text", F.lit("")))
    joined = _collect_per_document(
        rows, duplicate_spans, F.collect_set(span).alias("spans"), "left"
    )
    with_spans = unnest_columns(
        joined, text=F.col("text"), removed_spans=F.col("spans")
    )
    return remove_spans(with_spans, "removed_spans", NOT_SPACE)


def _assign_references(anchored: DataFrame) -> DataFrame:
    """Return segments whose anchor occurs in multiple documents, with its first occurrence as their ``reference``."""
    exploded = anchored.select(
        *_DOCUMENT_KEY, "offset", F.inline_outer("segments")
    ).filter(F.col("anchor").isNotNull())
    segments = materialize(
        exploded.withColumn("start", F.col("offset") + F.col("start")).drop("offset")
    )
    anchor_stats = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_segments = materialize(
        _prefiltered_lookup(
            segments,
            anchor_stats.filter("is_shared").select("anchor"),
            ["anchor"],
            "left_semi",
        )
    )
    references = shared_segments.groupBy("anchor").agg(
        F.min(F.struct(*_SEGMENT_KEY)).alias("reference"),
        (F.count("*") > 2).alias("has_rivals"),
    )
    return lookup(shared_segments, references, ["anchor"], "inner").filter(
        F.struct(*_SEGMENT_KEY) != F.col("reference")
    )


def _factorize_segments(
    texts: DataFrame, segments: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Factorize segments against their reference blocks, returning duplicate ``spans`` and ``segments`` to reassign.

    Positions in both are word indices relative to the ``offset`` of the merged segment.
    """

    def block_start(start_col: str) -> Column:
        return F.col(start_col) - F.col(start_col) % block_words

    # Blocks overlap enough that each segment is fully contained in the block where it starts.
    reference = F.col("reference").withField("start", block_start("reference.start"))
    block = reference.withField("length", F.lit(block_words + 2 * window)).alias(
        "block"
    )
    length = F.max(F.col("start") + F.col("length")) - F.min("start")
    merged_segments = materialize(
        segments.groupBy(*_DOCUMENT_KEY, block, block_start("start").alias("own_block"))
        .agg(
            F.min("start").alias("start"),
            length.alias("length"),
            F.bool_or("has_rivals").alias("has_rivals"),
        )
        .drop("own_block")
    )
    word_ranges = union_by_name(
        [
            merged_segments,
            merged_segments.select("block").distinct().select("block", "block.*"),
        ]
    )
    with_words = materialize(_with_segment_words(texts, word_ranges))
    is_block = F.col("has_rivals").isNull()
    # Deduplicate blocks, since duplicate input rows each emit a copy.
    blocks = (
        with_words.filter(is_block)
        .groupBy("block")
        .agg(F.any_value("words").alias("block_text"))
    )
    pairs = lookup(with_words.filter(~is_block), blocks, ["block"], "inner")

    def factorize_batch(
        block_texts: pa.Array, passages: pa.Array, has_other_candidates: pa.Array
    ) -> list[pa.Array]:
        get_reference_block = lru_cache(maxsize=64)(
            lambda text: ReferenceBlock(text.split(" "))
        )
        shared_spans, uncovered_spans = [], []
        for text, passage, needs_second_pass in zip(
            block_texts.to_pylist(),
            passages.to_pylist(),
            has_other_candidates.to_pylist(),
        ):
            words = passage.split(" ")
            shared_spans.append(get_reference_block(text).shared_spans(words, window))
            uncovered_spans.append(
                uncovered_windows(shared_spans[-1], len(words), window)
                if needs_second_pass
                else []
            )
        return [
            pa.array(shared_spans, _SPAN_LISTS),
            anchors.windows_in_spans(
                passages, pa.array(uncovered_spans, _SPAN_LISTS), window
            ),
        ]

    schema = f"spans {SPANS_TYPE}, segments {anchors.SEGMENTS_TYPE}"
    factorized = with_text_columns(
        pairs, ["block_text", "words", "has_rivals"], schema, factorize_batch
    )
    spans = F.when(F.col("block.doc_id") < F.col("doc_id"), F.col("spans")).alias(
        "spans"
    )
    return materialize(
        factorized.select(
            *_DOCUMENT_KEY, F.col("start").alias("offset"), spans, "segments"
        )
    )


def _with_segment_words(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each segment's space-joined ``words``. Each document is split once, regardless of its segment count."""
    with_segments = _collect_per_document(
        texts, segments, F.collect_list(F.struct("*")).alias("places"), "inner"
    )
    words = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(WORD_PATTERN), 0)
    tokenized = with_segments.select("places", words.alias("all_words"))

    def with_words(segment: Column) -> Column:
        return segment.withField(
            "words",
            F.concat_ws(
                " ", F.slice("all_words", segment["start"] + 1, segment["length"])
            ),
        )

    return tokenized.select(F.inline(F.transform("places", with_words)))


def _collect_per_document(
    texts: DataFrame, word_ranges: DataFrame, agg_expr: Column, how: str
) -> DataFrame:
    """Collect word ranges per document and join them to the texts. A list can't be much larger than its text."""
    return _prefiltered_lookup(
        texts, word_ranges.groupBy(*_DOCUMENT_KEY).agg(agg_expr), _DOCUMENT_KEY, how
    )


def _prefiltered_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run :func:`lookup` with a Bloom filter that keeps the many unmatched rows out of the shuffle."""
    lookup_df, metrics = materialize_with_metrics(lookup_df, rows=F.count("*"))
    candidates, unmatched = BloomFilter(lookup_df, keys, metrics.rows).split(df)
    joined = lookup(candidates, lookup_df, keys, how)
    return union_by_name([joined, unmatched]) if how == "left" else joined
