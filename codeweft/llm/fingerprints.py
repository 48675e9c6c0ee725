"""Lempel-Ziv phrase fingerprints, which approximate compression-based text similarity.

A text is parsed into a dictionary by repeatedly taking the shortest phrase not seen before.
Texts that compress well together share many phrases, and a MinHash signature of the
dictionary estimates that overlap (Raff and Nicholas, "An Alternative to NCD for Large Sequences,
Lempel-Ziv Jaccard Distance", 2017).

The signature partitions the phrase hashes into bins and keeps 15 bits of each bin's minimum, so
fingerprints have a fixed length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.batches import add_columns

NUM_BINS = 256

_EMPTY_BIN = np.iinfo(np.uint64).max
# Each bin is serialised as four hex digits: 0000 if empty, otherwise at least 8000.
_FILLED_BIN_FLAG = 0x8000


def extract_lz_phrases(text: str) -> set[str]:
    """Return the Lempel-Ziv phrase dictionary of the full text."""
    phrases, phrase = set(), ""
    for char in text:
        phrase += char
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str, bins: int = NUM_BINS) -> np.ndarray:
    """Return the low bits of the minimum phrase hash in each bin, or 0 for an empty bin."""
    encoded = map(str.encode, extract_lz_phrases(text))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)
    min_hashes = np.full(bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes, ((hashes >> np.uint64(16)) % np.uint64(bins)).view(np.int64), hashes
    )
    return (min_hashes.astype(np.uint16) | _FILLED_BIN_FLAG) * (
        min_hashes != _EMPTY_BIN
    )


def fingerprint_texts(
    docs: DataFrame, against: Sequence[str] = (), bins: int = NUM_BINS
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, a hex string.

    Each text column ``c`` in ``against`` is replaced with ``c_fingerprint`` and ``near_c``, its
    :func:`fingerprint_similarity` to ``text``. Equal texts have equal fingerprints, and null is
    treated as empty. All rows are preserved; existing columns with the output names are overwritten.
    """

    def fingerprint_batch(*columns: pa.Array) -> list:
        # Deduplicate across all columns so each distinct text in a slice is parsed only once.
        texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        signatures = np.array(
            [signature(text.as_py(), bins) for text in texts.dictionary]
        )
        fingerprints = pa.array(
            [row.astype(">u2").tobytes().hex() for row in signatures]
        )
        text_indices, *against_indices = texts.indices.to_numpy().reshape(
            len(columns), -1
        )
        results = [fingerprints.take(text_indices)]
        for indices in against_indices:
            results += [
                fingerprints.take(indices),
                _estimate_jaccard(signatures[text_indices], signatures[indices]),
            ]
        return results

    against_schema = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in against
    )
    text_columns = ["text", *against]
    inputs = [docs[name] for name in text_columns]
    return add_columns(
        docs,
        inputs,
        fingerprint_batch,
        f"fingerprint string{against_schema}",
        drop=text_columns,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their stored fingerprints.

    Two empty texts have similarity 1. The result is null if either fingerprint is null.
    """
    left_bins, right_bins = (
        F.regexp_extract_all(col, F.lit("...."), 0) for col in (left, right)
    )
    bin_matches = F.array_compact(
        F.zip_with(
            left_bins,
            right_bins,
            lambda a, b: F.when((a != "0000") | (b != "0000"), a == b),
        )
    )
    match_ratio = F.try_divide(
        F.array_size(F.array_remove(bin_matches, False)), F.array_size(bin_matches)
    )
    return F.when(F.array_size(bin_matches) == 0, 1.0).otherwise(match_ratio)


def _estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    num_filled = np.count_nonzero(left | right, axis=1)
    return 1 - np.count_nonzero(left != right, axis=1) / np.maximum(num_filled, 1)
