"""Pack tokenized documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces are sorted by length and assigned round-robin to pools of bounded size, so every pool has the same length
distribution as the corpus. The pools are packed in parallel, then their least-filled sequences are repacked together.
Packing uses only the lengths; the token ids are joined back at the end.
"""

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from spendloom.llm.frames import row_hash, nest_columns, unnest_columns
from spendloom.llm.prefix_sums import with_prefix_sums
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.tokenizer import ENCODE_SLICE_BYTES, Tokenizer
from spendloom.llm.words import binary_array
from spendloom.sources.workspace import materialize

POOL_SIZE = 8192
POOLS_PER_MERGE = 64
_PLACEMENT_SCHEMA = "number bigint, sequence_id bigint, offset bigint"
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id, piece, start, length, token_ids`` (little-endian uint32).

    ``eos_id`` is appended to each document's token ids, so a null or empty text yields one piece of length 1. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. Duplicate rows yield duplicate
    pieces. Each text is encoded whole, so its ids must fit in a task's memory. Empty input returns no rows.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(texts: pa.Array) -> list[pa.Array]:
        encoded = broadcast_tokenizer.value.encode(texts)
        ids = np.insert(
            encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
        ).astype("<u4", copy=False)
        lengths = encoded.value_lengths().to_numpy() + 1
        piece_counts = -(-lengths // capacity)
        piece_idx = concat_ranges(0, piece_counts)
        offsets = np.append(
            lengths_to_offsets(lengths)[parent_indices(piece_counts)]
            + piece_idx * capacity,
            len(ids),
        )
        fields = [
            piece_idx,
            piece_idx * capacity,
            np.diff(offsets),
            binary_array(ids.view(np.uint8), offsets * ids.itemsize),
        ]
        pieces = pa.StructArray.from_arrays(
            fields, ["piece", "start", "length", "token_ids"]
        )
        return [to_list_array(pieces, lengths_to_offsets(piece_counts))]

    tokenized = with_text_columns(
        documents.select("doc_id", "text"),
        ["text"],
        _PIECES_SCHEMA,
        tokenize_and_split,
        ENCODE_SLICE_BYTES,
    )
    return tokenized.select("doc_id", F.inline_outer("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, packing pieces contiguously up to ``capacity`` per sequence.

    Every row is assigned, including duplicates, and the result is independent of input partitioning. A null ``length``
    is treated as 0; a length that is negative or above ``capacity`` raises an error. Empty input returns no rows.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    content_hash = row_hash(pieces)
    numbered = materialize(
        nest_columns(
            pieces,
            length=length,
            content=content_hash,
            number=F.monotonically_increasing_id(),
        )
    )
    n_pools = numbered.count() // pool_size + 1
    ranked = with_prefix_sums(
        numbered.drop("row"), ["length", "content", "number"], "length"
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rows_before")
        bins, offsets = best_two_fit(pool["length"].to_numpy(), capacity)
        sequence_ids = bins * n_pools + pool["pool"].to_numpy()
        least_filled_bin = np.bincount(bins, pool["length"].to_numpy()).argmin()
        placement_columns = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "is_rest": bins == least_filled_bin,
        }
        return pa.table(dict(zip(pool.column_names, pool.columns)) | placement_columns)

    def repack_remainders(remainders: pa.Table) -> pa.Table:
        remainders = remainders.sort_by("rows_before")
        bins, offsets = best_two_fit(remainders["length"].to_numpy(), capacity)
        reusable_ids = np.unique(remainders["sequence_id"].to_numpy())
        if bins.max() >= len(reusable_ids):
            return remainders.select(["number", "sequence_id", "offset"])
        return pa.table(
            {
                "number": remainders["number"],
                "sequence_id": reusable_ids[bins],
                "offset": offsets,
            }
        )

    pooled = ranked.select(
        "number",
        "length",
        "rows_before",
        (F.col("rows_before") % n_pools).alias("pool"),
    )
    schema = f"{_PLACEMENT_SCHEMA}, length bigint, rows_before bigint, pool bigint, is_rest boolean"
    packed = materialize(pooled.groupBy("pool").applyInArrow(pack_pool, schema))
    remainders = packed.filter("is_rest").withColumn(
        "pool", F.floor(F.col("pool") / POOLS_PER_MERGE)
    )
    repacked = remainders.groupBy("pool").applyInArrow(
        repack_remainders, _PLACEMENT_SCHEMA
    )
    placements = packed.filter("NOT is_rest").select(repacked.columns).union(repacked)
    return unnest_columns(
        numbered.join(placements, "number"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``offsets`` and ``doc_ids`` of its pieces."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    columns = {
        "token_ids": token_ids,
        "offsets": F.col("parts.offset"),
        "doc_ids": F.col("parts.doc_id"),
    }
    return packed.groupBy("sequence_id").agg(parts).withColumns(columns).drop("parts")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin index and offset within the bin.

    Each bin is filled greedily with the longest item that fits. Its smallest item is then swapped for the pair of
    unpacked items that best fills the resulting space, if that wastes less capacity.
    """
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must lie between 0 and {capacity}")
    unpacked = _UnpackedItems(lengths, capacity)
    packed_bins = []
    while unpacked.lengths:
        bin_items, free_space = [], capacity
        while (length := unpacked.longest_within(free_space)) is not None:
            bin_items.append(unpacked.take(length))
            free_space -= length
        if (
            free_space
            and len(bin_items) > 1
            and (
                pair := unpacked.tightest_pair(
                    bin_items[-1], bin_items[-1] + free_space
                )
            )
        ):
            unpacked.put_back(bin_items.pop())
            bin_items += map(unpacked.take, pair)
        packed_bins.append(bin_items)

    # The bins contain only lengths at this point. Assign items to the slots of matching length in input order.
    slot_lengths = np.array(
        [length for bin_items in packed_bins for length in bin_items], np.int64
    )
    counts = np.array([len(bin_items) for bin_items in packed_bins], np.int64)
    item_slots = np.empty(len(lengths), np.int64)
    item_slots[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    bins = parent_indices(counts)[item_slots]
    slot_offsets = lengths_to_offsets(slot_lengths)
    return (
        bins,
        slot_offsets[item_slots] - slot_offsets[lengths_to_offsets(counts)[bins]],
    )


class _UnpackedItems:
    """Counts of unpacked items by length. ``lengths`` holds the distinct remaining lengths in ascending order."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self._counts).tolist()

    def longest_within(self, max_length: int) -> int | None:
        n_fitting = bisect_right(self.lengths, max_length)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def tightest_pair(self, threshold: int, max_total: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum in ``(threshold, max_total]``, or None if there is no such pair.

        Ties go to the most balanced pair, which keeps short items available.
        """
        lengths = np.flatnonzero(self._counts[: max_total + 1])
        shorter = lengths[2 * lengths <= max_total][::-1]
        longer = lengths[
            np.searchsorted(lengths, max_total - shorter, side="right") - 1
        ]
        totals = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), longer + shorter, 0
        )
        if totals.max(initial=0) <= threshold:
            return None
        return int(longer[totals.argmax()]), int(shorter[totals.argmax()])

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            self.lengths.insert(bisect_right(self.lengths, length), length)
        self._counts[length] += 1
