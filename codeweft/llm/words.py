"""Tokenization on ASCII whitespace, and word hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NON_WHITESPACE}+")), F.lit(0)).cast(
        "long"
    )


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate ``text`` after its first ``num_words`` words, preserving the original whitespace."""
    tokens = F.split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    return F.array_join(F.slice(tokens, 1, num_words.cast("int")), "")


class TokenizedTexts(NamedTuple):
    """The words of several texts in order, dictionary-encoded as ``codes`` into a ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split full texts into ASCII-lowercased words. A null text yields no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    lengths = np.bincount(text_ids, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
