import math
import random

import numpy as np
import pyarrow as pa
import pytest

from codeweft.llm import queries
from codeweft.llm.language_model import LanguageModel, score_texts, train_language_model
from codeweft.llm.window_network import NUM_SLOTS, SMOOTHING, WindowNetwork
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    collect_sorted,
    with_extra_columns,
)
from tests.support import read_table

ANIMAL_SOUNDS = {"cats": "purr", "dogs": "bark", "cows": "moo", "owls": "hoot"}


def generate_sentences(seed: int, count: int) -> str:
    animals = random.Random(seed).choices(list(ANIMAL_SOUNDS), k=count)
    return " ".join(
        f"The {animal} {ANIMAL_SOUNDS[animal]} at night ." for animal in animals
    )


def log_probabilities(model: LanguageModel, *texts: str) -> np.ndarray:
    return model.network.log_probabilities(model.vocabulary.windows(pa.array(texts)))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        documents(spark, [generate_sentences(seed, 500) for seed in range(240)])
    )


def test_vocabulary_counts_every_word(model):
    total_words = model.vocabulary.class_counts.sum() - NUM_SLOTS * SMOOTHING
    assert total_words == pytest.approx(240 * 500 * 6, abs=1)


def test_outperforms_unigram_baseline_on_held_out_text(model):
    unigram_model = LanguageModel(
        model.vocabulary, WindowNetwork.untrained(model.vocabulary, 0)
    )
    text = generate_sentences(1000, 50)
    assert log_probabilities(unigram_model, text).mean() < -2
    assert log_probabilities(model, text).mean() > -0.2


def test_prediction_uses_bidirectional_context(model):
    correct = log_probabilities(model, "the cats purr at night")
    incorrect = log_probabilities(model, "the cats moo at night")
    # The noun is predicted from its right context, and the verb from its left context.
    assert correct[1] > incorrect[1] + 1 and correct[2] > incorrect[2] + 1


def test_masked_word_probabilities_sum_to_one(model):
    known_words = sorted(set(generate_sentences(0, 50).lower().split()))
    log_probs = log_probabilities(
        model, *[f"the cats {word} at night" for word in [*known_words, "unseen"]]
    )
    *known_probs, unseen_prob = np.exp(log_probs[2::5])
    assert sum(known_probs) + unseen_prob * (
        NUM_SLOTS - len(known_words)
    ) == pytest.approx(1, abs=1e-3)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    network = WindowNetwork(rng.normal(0, 0.3, len(model.network.parameters)))
    windows = model.vocabulary.windows(
        pa.array([generate_sentences(0, 5), "unseen cats"])
    )
    gradient = network.gradient(windows, *windows.steps(np.arange(len(windows.target))))
    for step in rng.normal(0, 1e-3, (5, len(gradient))):
        network_plus, network_minus = (
            WindowNetwork(network.parameters + sign * step) for sign in (1, -1)
        )
        loss_delta = (
            np.mean(
                network_minus.log_probabilities(windows)
                - network_plus.log_probabilities(windows)
            )
            / 2
        )
        assert loss_delta == pytest.approx(gradient @ step, abs=1e-5)


def test_scores_aggregate_log_probabilities_per_document(spark, model):
    texts = [
        None,
        "",
        " \n",
        "cats",
        "cats",
        generate_sentences(1, 30_000),
        "the owls moo",
    ]
    docs_df = with_extra_columns(documents(spark, texts), "perplexity")
    rows = collect_sorted(score_texts(docs_df, model))
    for text, row in zip(texts, rows, strict=True):
        log_probs = log_probabilities(model, text or "")
        assert (row["n_words"], row["log_likelihood"]) == pytest.approx(
            (len(log_probs), log_probs.sum())
        )
        assert row["perplexity"] == (
            pytest.approx(np.exp(-log_probs.mean())) if len(log_probs) else None
        )
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_corpus_yields_uniform_distribution(spark, texts):
    model = train_language_model(documents(spark, texts), rounds=1)
    assert log_probabilities(model, "any") == pytest.approx([-math.log(NUM_SLOTS)])
    assert score_texts(documents(spark, texts), model).count() == len(texts)


def test_sample_data_junk_has_higher_perplexity_than_prose(spark, sample):
    scores = {
        row["doc_id"]: row
        for row in collect_sorted(queries.pseudo_likelihoods(spark, sample))
    }
    junk_perplexities, prose_perplexities = [], []
    for doc in read_table(sample, "documents"):
        (junk_perplexities if "###" in doc["text"] else prose_perplexities).append(
            scores[doc["doc_id"]]["perplexity"]
        )
    assert np.median(junk_perplexities) > 2 * np.median(prose_perplexities)
