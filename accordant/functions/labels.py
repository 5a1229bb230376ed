"""Normalize spelling variants of a label to a single join key."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Fast path: most labels only need lowercasing, and checking for that is much cheaper than regex replacement.
_PLAIN_WORDS = r"\A\p{Alnum}++(?: \p{Alnum}++)*+\z"
# (?U) makes \s match all Unicode whitespace, such as the no-break space.
_PUNCTUATION = r"(?U)[^\p{L}\p{N}\s]+"
_WHITE_SPACE = r"(?U)\s+"


def label_key(label: Column) -> Column:
    """Lowercase the label, strip punctuation and normalize whitespace: ``' U.S.A. '`` becomes ``usa``."""
    lowercased = F.lower(label)
    normalized = F.trim(
        F.regexp_replace(
            F.regexp_replace(lowercased, _PUNCTUATION, ""), _WHITE_SPACE, " "
        )
    )
    return F.when(label.rlike(_PLAIN_WORDS), lowercased).otherwise(normalized)


def decompose_accents(text: Column) -> Column:
    """Apply Unicode NFD normalization so that :func:`label_key` strips accents. Spark has no built-in for this."""

    @F.arrow_udf("string")
    def canonical_decomposition(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFD", text) for text in texts.to_pylist()],
            pa.string(),
        )

    return canonical_decomposition(text)
