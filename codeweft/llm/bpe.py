"""BPE encoding and decoding using a tokenization automaton.

Reads the ``tokenizer.json`` format. Texts are split into words by the file's own normaliser and
pre-tokenizer, so they match the ``tokenizers`` library on every Unicode character. The merges
are compiled into a :class:`~codeweft.llm.automaton.TokenAutomaton`, which encodes the words.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from codeweft.llm.automaton import TokenAutomaton
from codeweft.llm.batches import (
    add_columns,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_list_array,
)

# Per-task cache limit for encoded text pieces, and the batch size for encoding cache misses.
MEMO_ENTRIES, PIECES_AT_A_TIME = 1 << 20, 1 << 14

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class BpeCodec:
    """A compiled BPE tokenizer, with or without an end-of-word suffix.

    Options that make encoding non-deterministic or dependent on a word's position are rejected.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = tokenizers.Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._check(config)

        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # Map each character to its base token ids: one within a word, one at the end of a word.
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._symbols = np.full((max(map(ord, alphabet)) + 2, 2), -1)
        for char in alphabet:
            self._symbols[ord(char)] = vocabulary[char], vocabulary.get(
                char + suffix, -1
            )
        self._automaton = TokenAutomaton(np.unique(self._symbols)[1:].tolist(), merges)

        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._specials).items()
        }
        self._labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def _check(self, config: dict) -> None:
        model = config["model"]
        options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
        flags = "single_word lstrip rstrip normalized".split()
        unsupported = [name for name in options if model.get(name)]
        unsupported += [
            name
            for name in flags
            if any(token[name] for token in config["added_tokens"])
        ]
        unsupported += [
            token
            for token in config["added_tokens"]
            if re.search(r"\s", token["content"])
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE is supported, not {unsupported or model['type']}"
            )
        if not self._splitter or self._words("a\nb c") != [
            word for piece in ("a", "\nb", " c") for word in self._words(piece)
        ]:
            raise ValueError(
                "the tokenizer must split at white space, and add nothing to a text"
            )

    def _words(self, piece: str) -> list[str]:
        if self._normalizer:
            piece = self._normalizer.normalize_str(piece)
        return [word for word, _ in self._splitter.pre_tokenize_str(piece)]

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each text or text piece."""
        words, piece_offsets, special_ids = [], [0], {}
        for piece in pieces.to_numpy(zero_copy_only=False):
            for part in self._special_pattern.split(piece):
                if part in self._specials:
                    special_ids[len(words)] = self._specials[part]
                    words.append("")
                else:
                    words += self._words(part)
            piece_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), int, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        is_word_end = np.zeros(len(code_points), int)
        is_word_end[np.cumsum(lengths[lengths > 0]) - 1] = 1
        symbols = self._symbols[
            np.minimum(code_points, len(self._symbols) - 1), is_word_end
        ]
        symbol_counts = np.bincount(
            lengths_to_parent_indices(lengths)[symbols >= 0], minlength=len(words)
        )
        ids, counts = self._automaton.encode(symbols[symbols >= 0], symbol_counts)

        ids = np.insert(
            ids,
            lengths_to_offsets(counts)[list(special_ids)],
            list(special_ids.values()),
        )
        counts[list(special_ids)] = 1
        return to_list_array(
            ids.astype(np.int32), np.diff(lengths_to_offsets(counts)[piece_offsets])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Look up each list's tokens and join them with the file's decoder, or spaces if it has none."""
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._labels))
        )
        tokens = self._labels.take(pc.if_else(in_range, flat_ids, None))
        row_indices = lengths_to_parent_indices(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_lists = to_list_array(
            tokens.drop_null(), np.bincount(row_indices[is_known], minlength=len(ids))
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )


class _CachingEncoder:
    """Encodes texts piece by piece, caching the results. The cache is cleared when it is full."""

    def __init__(self, codec: BpeCodec):
        self._codec = codec
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self._pieces) > MEMO_ENTRIES:
            self._pieces, self._ids = self._pieces[:0], self._ids[:0]
        pieces, text_offsets = _split_into_pieces(texts)
        num_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = dict_array.dictionary
        starts = range(num_cached, len(self._pieces), PIECES_AT_A_TIME)
        new_ids = [
            self._codec.encode(self._pieces.slice(start, PIECES_AT_A_TIME))
            for start in starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids, counts = flatten_list_array(
            self._ids.take(dict_array.indices[num_cached:])
        )
        return to_list_array(ids, np.diff(lengths_to_offsets(counts)[text_offsets]))


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before spaces and newlines that follow a visible character; no word spans such a split.

    Returns a flat array of pieces and each text's offsets into it.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, text_offsets[-1])
    space_indices = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_indices - 1]
    follows_visible = np.where(
        prev_bytes < 0x80,
        prev_bytes > 0x20,
        ~np.isin(data[space_indices - 2], _SPACE_BYTES),
    )
    offsets = np.sort(
        np.concatenate([space_indices[follows_visible], text_offsets])
    ).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, text_offsets)


def encode_texts(
    docs: DataFrame, codec: BpeCodec, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with its untruncated token ``ids``. ``round_trip`` also adds ``decoded``.

    Null is treated as empty. No special tokens are added, but any in the text are recognised.
    Out-of-vocabulary characters are skipped. All rows are preserved, and existing columns
    with the output names are overwritten.
    """
    encoder = _CachingEncoder(codec)

    def encode_batch(texts: pa.Array) -> list:
        ids = encoder(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    added_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return add_columns(docs, [docs["text"]], encode_batch, added_schema, drop=["text"])


def decode_ids(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add or overwrite ``decoded`` with the text of ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    ids = df["ids"].cast("array<int>")
    return add_columns(
        df, [ids], lambda id_lists: [codec.decode(id_lists)], "decoded string"
    )
