"""Detect and redact PII using fixed rules and a semi-Markov conditional random field.

The rules match the standard formats of four PII kinds and always take precedence. The model scores each candidate span
as a whole and selects the best set of non-overlapping labelled spans. It adds what the rules miss: obfuscated
addresses, local phone numbers, and any other kinds in its training data.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.pii_features import (
    CONTEXT,
    CUE_PATTERN,
    MAX_CHARACTERS,
    find_candidates,
)
from spendloom.llm.pii_rules import RULE_KINDS, Span, ruled_spans
from spendloom.llm.samples import SampleSize, draw_sample
from spendloom.llm.semi_crf import Segments, SemiCrf, fit_semi_crf
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import batch_slices

ANNOTATIONS_TYPE = "array<struct<kind: string, start: bigint, stop: bigint>>"
PII_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, stop: bigint, by_rule: boolean>>"
)

TRAINING_SAMPLE = SampleSize(rows=20_000, text_bytes=4 << 20)
EPOCHS, BATCH_BYTES = 3, 2500

# Tile size in characters, and tiles per batch. Candidates are scored one batch at a time to bound feature memory.
TILE, TILES_AT_ONCE = 512, 48

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "stop": pa.int64(),
    "by_rule": pa.bool_(),
}


def train_pii_model(
    annotated: DataFrame, sample: SampleSize = TRAINING_SAMPLE, epochs: int = EPOCHS
) -> SemiCrf:
    """Fit a model on a bounded ``sample`` of rows with ``text`` and disjoint ``pii_spans`` (``ANNOTATIONS_TYPE``).

    The model's labels are the annotated kinds. Spans that match no candidate can't be learned and are ignored. Rows
    with null spans are skipped and duplicate rows count once. A model trained without any spans predicts nothing.
    """
    examples = annotated.select(
        "text", F.to_json(F.array_compact("pii_spans")).alias("label")
    )
    texts, labels = draw_sample(examples, sample, F.lit(examples.count()))
    annotations = [
        {
            (span.get("start"), span.get("stop")): span.get("kind")
            for span in json.loads(row)
        }
        for row in labels
    ]
    kinds = sorted({kind for spans in annotations for kind in spans.values()} - {None})
    label_ids = {kind: i for i, kind in enumerate(kinds)}
    batches = list(batch_slices(texts, BATCH_BYTES))

    def label_candidates(batch: slice) -> tuple[Segments, np.ndarray]:
        candidates = find_candidates(texts[batch].to_pylist())
        spans = annotations[batch]
        positions = zip(
            candidates.text.tolist(),
            zip(candidates.start.tolist(), candidates.stop.tolist()),
        )
        return candidates.segments, np.array(
            [
                label_ids.get(spans[text_idx].get(bounds), -1)
                for text_idx, bounds in positions
            ]
        )

    return fit_semi_crf(
        np.array(kinds, str), map(label_candidates, batches * epochs if kinds else [])
    )


def find_pii(documents: DataFrame, model: SemiCrf, redact: bool = False) -> DataFrame:
    """Add or replace ``pii_spans`` with the PII detected in the full ``text``, without a shuffle.

    Spans use code point offsets and are sorted by start and kind. All rule matches are included and flagged with
    ``by_rule``. Predicted spans are added unless a rule match contains them. With ``redact``, each group of overlapping
    spans is also replaced in ``text`` by a placeholder for its first kind, such as ``<email>``.

    Every row is kept and processed independently, so empty input returns no rows. Null and empty texts have no spans
    and are left unchanged. Invalid UTF-8 bytes are treated as U+FFFD. There is no limit on text length.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        has_cue = pc.match_substring_regex(texts, CUE_PATTERN.pattern).fill_null(False)
        cue_texts = texts.filter(has_cue).to_pylist()
        spans = list(
            map(
                _merge_spans,
                map(ruled_spans, cue_texts),
                predict_spans(cue_texts, broadcast_model.value),
            )
        )
        span_lists = pa.array([[], *spans], pa.list_(pa.struct(_SPAN_FIELDS)))
        cue_mask = has_cue.to_numpy(zero_copy_only=False)
        results = [span_lists.take(np.cumsum(cue_mask) * cue_mask)]
        if redact:
            results.append(
                pc.replace_with_mask(
                    texts,
                    has_cue,
                    pa.array(map(_redact_spans, cue_texts, spans), texts.type),
                )
            )
        return results

    schema = f"pii_spans {PII_SPANS_TYPE}{', text string' * redact}"
    return with_text_columns(
        documents, [F.make_valid_utf8("text")], schema, detect_batch
    )


def predict_spans(
    texts: Sequence[str], model: SemiCrf, tile_size: int = TILE
) -> list[list[Span]]:
    """Return the highest-scoring labelling of each full text. The result is independent of ``tile_size``."""
    scored_spans = defaultdict(list)
    stops = defaultdict(list)
    tiles = _iter_tiles(texts, tile_size)
    while batch := list(islice(tiles, TILES_AT_ONCE)):
        candidates = find_candidates([excerpt for *_, excerpt in batch])
        scores = model.scores(candidates.segments.features)
        for segment, label in zip(*model.viable(scores)):
            text_idx, excerpt_start, tile_start, _ = batch[candidates.text[segment]]
            start, stop, next_start = (
                excerpt_start + int(offsets[segment])
                for offsets in (candidates.start, candidates.stop, candidates.until)
            )
            if 0 <= start - tile_start < tile_size:
                scored_spans[text_idx].append(
                    (start, next_start, label, float(scores[segment, label]))
                )
                stops[text_idx].append(stop)

    def decode_spans(text_idx: int) -> list[Span]:
        selected = (
            (*scored_spans[text_idx][i], stops[text_idx][i])
            for i in model.best_labelling(scored_spans[text_idx])
        )
        return [
            (str(model.labels[label]), start, stop)
            for start, _, label, _, stop in selected
        ]

    return [decode_spans(text_idx) for text_idx in range(len(texts))]


def _iter_tiles(texts: Sequence[str], size: int) -> Iterator[tuple[int, int, int, str]]:
    """Yield ``(text index, excerpt start, tile start, excerpt)`` for each tile in which a candidate may start.

    The excerpt includes all the context needed to compute those candidates' features.
    """
    for text_idx, text in enumerate(texts):
        next_start = 0
        for cue in CUE_PATTERN.finditer(text):
            for start in range(
                max(next_start, (cue.start() - MAX_CHARACTERS) // size * size),
                cue.start() + 1,
                size,
            ):
                excerpt_start = max(start - CONTEXT - 2, 0)
                next_start = start + size
                yield text_idx, excerpt_start, start, text[
                    excerpt_start : next_start + MAX_CHARACTERS + CONTEXT + 2
                ]


def _merge_spans(
    ruled: list[Span], learned: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans, max_rule_stop = [], 0
    tagged = [*((*span, True) for span in ruled), *((*span, False) for span in learned)]
    for kind, start, stop, by_rule in sorted(tagged, key=lambda span: span[1]):
        if by_rule or stop > max_rule_stop:
            spans.append((kind, start, stop, by_rule))
        max_rule_stop = max(max_rule_stop, stop * by_rule)
    return sorted(
        spans, key=lambda span: (span[1], (*RULE_KINDS, span[0]).index(span[0]))
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, stop, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, stop)
    return "".join([*parts, text[cursor:]])
