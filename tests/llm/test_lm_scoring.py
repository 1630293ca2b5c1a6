"""Tests for the GRU against a reference forward pass and numerical gradients, and for document scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from panelflow.llm import lm_scoring, queries
from panelflow.llm.gru import END_TOKEN_ID, GruModel, Trainer
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)


def random_model(vocab_size=12):
    rng = np.random.default_rng(0)
    model = GruModel.untrained(
        1 / np.arange(1, vocab_size + 1) ** 2, hidden=4, classes=4
    )
    model.weights = {
        name: rng.normal(0, 0.7, values.shape) for name, values in model.weights.items()
    }
    return model


def reference_log_likelihood(model, tokens):
    weights, total = model.weights, 0.0
    state = np.zeros(weights["recurrent"].shape[1])
    for input_id, target_id in zip([END_TOKEN_ID, *tokens], tokens):
        input_proj = np.split(
            weights["input"] @ weights["embedding"][input_id] + weights["bias"][:, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(model.class_offsets, target_id, "right") - 1
        start, end = model.class_offsets[class_id : class_id + 2]
        for layer, target_index in (
            (weights["classes"], class_id),
            (weights["tokens"][start:end], target_id - start),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += math.log(exp_logits[target_index] / exp_logits.sum())
    return total


def test_hidden_state_persists_within_and_resets_between_documents():
    model = random_model()
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, 12, length), END_TOKEN_ID]
        for length in (0, 150, 3, 31, 32, 33, 0, 70, 70, 9)
    ]
    scores = model.log_likelihoods(np.concatenate(docs), np.array(list(map(len, docs))))
    assert scores == pytest.approx(
        [reference_log_likelihood(model, doc) for doc in docs], rel=1e-6
    )


def test_gradients_match_finite_differences():
    model = random_model()
    rng = np.random.default_rng(2)
    batch = *rng.integers(0, 12, (2, 7, 3)), rng.normal(0, 0.5, (4, 3))
    _, gradients, _ = model.gradients(*batch)
    for name, values in model.weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        perturbed_models = (
            GruModel(model.weights | {name: values + sign * delta}, model.class_offsets)
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            perturbed.gradients(*batch)[0] for perturbed in perturbed_models
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


def test_training_learns_a_dependency_over_several_tokens():
    first_tokens = np.random.default_rng(3).integers(2, 6, 1500)
    trainer = Trainer(
        GruModel.untrained(np.ones(10), hidden=8, classes=3), learning_rate=0.03
    )
    for _ in range(12):
        trainer.learn(
            np.concatenate(
                [[first, 1, 1, 1, first + 4, END_TOKEN_ID] for first in first_tokens]
            )
        )
    correct_score, incorrect_score = trainer.model.log_likelihoods(
        np.array([2, 1, 1, 1, 6, END_TOKEN_ID, 2, 1, 1, 1, 7, END_TOKEN_ID]),
        np.array([6, 6]),
    )
    assert correct_score > math.log(0.15) and incorrect_score < correct_score - 3


def test_scores_edge_case_rows_and_out_of_vocabulary_words(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 80, 300) for seed in range(30)),
        "x" * 500,
    ]
    texts = [*train_texts, "never SEEN before", "x" * 500, random_text(99, 3000, 300)]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "word", "count", "score", "row"
    )
    model = lm_scoring.train_language_model(
        docs_df.filter(f"doc_id < {len(train_texts)}"), 10, max_listed_words=40
    )
    rows = lm_scoring.score_documents(docs_df.union(docs_df), model).collect()
    assert len(rows) == 2 * len(texts) and 10 < len(model.vocabulary.words) <= 40

    def tokenize(text):
        return [
            *(word.decode() for word in (text or "").encode().lower().split()),
            None,
        ]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    token_to_id = {None: END_TOKEN_ID} | {
        word: 2 + i for i, word in enumerate(model.vocabulary.words[:10].to_pylist())
    }
    total_mass = counts.total() + 0.5 * (len(counts) + 1)
    unk_mass = total_mass - sum(counts[token] + 0.5 for token in token_to_id)
    for row in rows:
        doc_tokens = tokenize(texts[row.doc_id])
        assert row[1:4] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / total_mass) for token in doc_tokens)
        )
        log_likelihood = reference_log_likelihood(
            model.network,
            [token_to_id.get(token, lm_scoring.UNK_TOKEN_ID) for token in doc_tokens],
        )
        unk_correction = sum(
            math.log10((counts[token] + 0.5) / unk_mass)
            for token in doc_tokens
            if token not in token_to_id
        )
        assert row.score == pytest.approx(
            log_likelihood / math.log(10) + unk_correction, rel=1e-4
        )


def test_empty_tables(spark):
    docs_df = documents(spark, ["a b", None])
    model = lm_scoring.train_language_model(docs_df.limit(0))
    assert lm_scoring.score_documents(docs_df.limit(0), model).collect() == []
    rows = sorted(lm_scoring.score_documents(docs_df, model).collect())
    assert [row[:4] for row in rows] == [(0, 3, 0, 0), (1, 1, 0, 0)]
    assert all(row.base_score == pytest.approx(0) and row.score < 0 for row in rows)


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, data_dir
):
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("score"), run_reference_sql("unigram_scores", data_dir)
    )
    held_out = scores.filter(scores["held_out"])
    assert (
        pc.sum(held_out["score"]).as_py()
        > 0.98 * pc.sum(held_out["base_score"]).as_py()
    )
