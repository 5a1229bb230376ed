"""A Bloom filter stored as a small table, used to filter out most unmatched rows before a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import key_hash
from accordant.dataflow.storage import checkpoint

# Setting four bits per key, with four keys per word, gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)
# Caps the broadcast size. Exceeding the capacity raises the false positive rate but never causes false negatives.
_MAX_WORDS = 1 << 21


class BloomFilter:
    """A blocked Bloom filter over the keys of ``df``. Each key sets a few bits in one 64-bit word."""

    def __init__(self, df: DataFrame, keys: Sequence[str], row_count: int):
        self._keys = list(keys)
        self._word_count = min(row_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._words = checkpoint(
            self._hashed(df)
            .groupBy("_word")
            .agg(F.expr(f"bit_or({_KEY_BITS}) AS _bits"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        probed_df = self._hashed(df).join(F.broadcast(self._words), "_word", "left")
        might_match = F.expr(f"(({_KEY_BITS}) & ~coalesce(_bits, 0L)) = 0")
        temp_columns = ("_hash", "_word", "_bits")
        return probed_df.filter(might_match).drop(*temp_columns), probed_df.filter(
            ~might_match
        ).drop(*temp_columns)

    def _hashed(self, df: DataFrame) -> DataFrame:
        hash_expr = key_hash(self._keys)
        return df.withColumns(
            {"_hash": hash_expr, "_word": F.pmod(hash_expr, F.lit(self._word_count))}
        )
