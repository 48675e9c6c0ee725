import hashlib
import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from codeweft.llm import queries
from codeweft.llm.automaton import TokenAutomaton
from codeweft.llm.batches import to_list_array
from codeweft.llm.bpe import BpeCodec, decode_ids, encode_texts
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    collect_sorted,
    table,
    with_extra_columns,
)
from tests.support import read_table


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def apply_merges_sequentially(tokens: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        result = []
        for token in tokens:
            if token == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(token)
        tokens = result
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = (rng.randrange(rng.randint(2, len(vocab))) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton([0, 1], merges)

    def encode_reference(word: str) -> list[int]:
        return apply_merges_sequentially(list(map(vocab.index, word)), merges)

    words = [
        "".join(letters)
        for length in range(10)
        for letters in product("ab", repeat=length)
    ]
    symbols = np.array(list(map(vocab.index, "".join(words))))
    encoded = to_list_array(*automaton.encode(symbols, np.array(list(map(len, words)))))
    assert encoded.to_pylist() == list(map(encode_reference, words))
    reachable_tokens = [
        token for token, text in enumerate(vocab) if encode_reference(text) == [token]
    ]
    for sequence in product(reachable_tokens, repeat=3):
        accepted = all(automaton.follows(*pair) for pair in pairwise(sequence))
        assert accepted == (
            encode_reference("".join(vocab[token] for token in sequence))
            == list(sequence)
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(8)
    fragments = [*"    \n\t\r\x0b\x1c\x85\xa0\u2003\u200b\0"]
    fragments += [*"!.'-1²٣ΣİßﬁÅ日😀\u0301\u0323\ua7cf", "'s", "'LL"]
    fragments += [
        "the",
        "ing",
        "ha",
        "É",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", "ha" * 50_000, "!" * 50_001, "word " * 50_000, texts[0]]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    codec = BpeCodec(get_tokenizer_path(name))
    encoded_df = encode_texts(with_extra_columns(documents(spark, texts), "ids"), codec)
    rows = collect_sorted(decode_ids(encoded_df, codec))
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
    assert_extra_columns_preserved(rows)
    if tokenizer.decoder:
        assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_unknown_ids_are_skipped(spark):
    ids_df = table(
        spark, "doc_id long, ids array<long>", [(1, [0, -1, None, 10**6, 1]), (2, None)]
    )
    decoded_df = decode_ids(ids_df, queries.load_codec())
    assert [row["decoded"] for row in collect_sorted(decoded_df)] == ['! "', ""]


def test_empty_input_returns_no_rows(spark):
    assert queries.compute_token_digests(
        documents(spark, []), queries.load_codec()
    ).isEmpty()


@pytest.mark.parametrize(
    ("part", "option", "value"),
    [("model", "dropout", 0.1), ("pre_tokenizer", "add_prefix_space", True)],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, option, value):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config[part][option] = value
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain BPE|add nothing"):
        BpeCodec(tmp_path / "changed.json")


def test_sample_data_digests_match_tokenizers_library(spark, sample):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows_by_id = {
        row.pop("doc_id"): row
        for row in collect_sorted(queries.token_round_trips(spark, sample))
    }
    for doc in read_table(sample, "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(rows_by_id[doc["doc_id"]].values()) == [len(ids), *digests]
