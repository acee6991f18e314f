"""A blocked Bloom filter, built and probed using only Spark's built-in functions.

Each key sets a few bits within a single 64-bit word (Putze, Sanders and Singler, 2007). The filter is therefore a table
of words built by one small aggregation, and a probe is one lookup in a broadcast join. There are no false negatives.
At four keys per word, the false positive rate is about 0.5%.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.skew import key_hash
from spendloom.sources.workspace import materialize

KEYS_PER_WORD, BITS_PER_KEY = 4, 4
# Each broadcast row has several words of memory overhead, so store a page of words per row.
PAGE_WORDS = 16

# Caps the broadcast bit array at 32 MB. Beyond 16 million keys the filter still works, but the false positive rate
# rises, reaching about 20% at 64 million keys.
MAX_WORDS = 1 << 22

# Six hash bits select each bit of the mask, and the remaining hash bits select the word.
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))"
    for bit in range(BITS_PER_KEY)
)


class BloomFilter:
    """A Bloom filter over the ``keys`` columns of ``members``, sized for about ``expected_count`` keys.

    Null is treated as a regular key. Probe columns must have the same data types as the key columns.
    """

    def __init__(self, members: DataFrame, keys: Sequence[str], expected_count: int):
        self._keys = keys
        self._size = min(expected_count // KEYS_PER_WORD + 1, MAX_WORDS)
        words = (
            F.expr(f"bit_or(if(_word = {word}, _mask, 0))")
            for word in range(PAGE_WORDS)
        )
        self.pages = materialize(
            self._located(members).groupBy("_page").agg(F.array(*words).alias("_words"))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        probed = self._located(rows).join(F.broadcast(self.pages), "_page", "left")
        might_contain = F.expr("(_words[_word] & _mask) <=> _mask")
        return probed.filter(might_contain).select(*rows.columns), probed.filter(
            ~might_contain
        ).select(*rows.columns)

    def _located(self, rows: DataFrame) -> DataFrame:
        word_index = f"shiftrightunsigned(_hash, {6 * BITS_PER_KEY}) % {self._size}"
        exprs = [
            f"{word_index} DIV {PAGE_WORDS} AS _page",
            f"{word_index} % {PAGE_WORDS} AS _word",
            f"{_MASK} AS _mask",
        ]
        return rows.withColumn("_hash", key_hash(self._keys)).selectExpr("*", *exprs)
