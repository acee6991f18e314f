"""Row hashes and checksums for comparing tables, or subsets of them, without a join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Use a different ``seed`` for 64 additional bits."""
    # xxhash64 skips nulls, so include null flags to distinguish which of two columns holds a value.
    return F.expr(
        f"xxhash64({seed}, {', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )


def checksum(digest: Column) -> Column:
    """Aggregate: sum the digests exactly. The sum is order-independent, counts duplicates, and is additive."""
    # A wide decimal would be deserialized and reserialized for every row. Instead, split each digest into three limbs
    # and sum them as integers, which supports four trillion rows without overflow.
    mask = (1 << 21) - 1
    limbs = (
        F.shiftright(digest, 42),
        F.shiftright(digest, 21).bitwiseAND(mask),
        digest.bitwiseAND(mask),
    )
    high, middle, low = (F.sum(limb).cast("decimal(20,0)") for limb in limbs)
    return (high * (1 << 42) + middle * (1 << 21) + low).cast("decimal(38,0)")
