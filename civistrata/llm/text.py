"""Word splitting and hashing. A word is a sequence of characters other than ASCII whitespace."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, sha2, substring
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def words(text: Column) -> Column:
    """Split ``text`` into an ordered array of words. Null produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_key(text: Column | str) -> Column:
    """Return a 128-bit hex digest of ``text`` for use as a join key. Null is treated as an empty string."""
    return substring(sha2(coalesce(text, lit("")), 256), 1, 32)


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash for each word of a UTF-8 text, after lowercasing ASCII letters."""
    lowercase_words = text.lower().split()
    return np.fromiter(
        map(xxh3_64_intdigest, lowercase_words), np.uint64, len(lowercase_words)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.ones(num_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
