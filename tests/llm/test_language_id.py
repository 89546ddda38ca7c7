"""Tests for GRU gradients and the language identifier's held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pytest
from pytest import approx

from holdfast.llm import gru, jobs, language_id
from holdfast.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from holdfast.sources.tables import create_local_df
from tests.llm.corpora import SYLLABLES, collect_by_id, documents, random_text

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    rng = Random(1)
    rows = [
        (random_text(rng, 80, lang), lang) for lang in ["aa"] * 90 + ["bb", "cc"] * 10
    ]
    invalid_rows = [(None, "xx"), ("123", "xx"), ("no label", None)]
    return fit_language_identifier(
        create_local_df(spark, rows + invalid_rows, LABELLED_SCHEMA), steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(5, 3, rng))
    )
    windows = rng.integers(0, 6, (9, 4))
    classes = np.array([0, 2, 1, 2])
    windows[4:, 1] = gru.PAD

    def compute_loss(weights: gru.Network) -> float:
        return -np.log(
            weights.label(windows)[classes, :, np.arange(4)][windows.T != gru.PAD]
        ).mean()

    for name, gradient in network.gradient(windows, classes)._asdict().items():
        direction = 1e-6 * rng.normal(size=gradient.shape)
        if name == "inputs":
            direction[:, :, gru.PAD] = 0
        perturbed = (getattr(network, name) + sign * direction for sign in (1, -1))
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights})) for weights in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == approx(
            (gradient * direction).sum(), rel=1e-5
        )


def test_padding_does_not_affect_predictions():
    network = gru.Network.random(5, 3, np.random.default_rng(2))
    window = np.arange(6)[:, None]
    padded_probs = network.label(np.vstack([window, np.full((4, 1), gru.PAD)]))
    assert (
        padded_probs[:, :6] == approx(network.label(window), abs=1e-6)
        and not padded_probs[:, 6:].any()
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng, langs = Random(2), list(SYLLABLES) * 30
    predictions = collect_by_id(
        identify_languages(
            documents(spark, [random_text(rng, 10, lang) for lang in langs]), model
        ),
        "lang_pred",
    )
    assert model.languages == ["aa", "bb", "cc"] and predictions == dict(
        enumerate(langs)
    )


def test_predictions_are_case_insensitive(spark, model):
    texts = [random_text(Random(5), 30, lang) for lang in SYLLABLES]
    original_df, uppercase_df = (
        identify_languages(documents(spark, batch), model)
        for batch in (texts, [*map(str.upper, texts)])
    )
    assert collect_by_id(uppercase_df, "lang_pred") == dict(enumerate(SYLLABLES))
    assert collect_by_id(uppercase_df, "score") == approx(
        collect_by_id(original_df, "score")
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = Random(3)
    texts = [
        f"{random_text(rng, 20_000)} {random_text(rng, 40_000, 'cc')}",
        None,
        "",
        "12 + 3 …",
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert predictions == {
        0: ("cc", approx(0.7, abs=0.05)),
        1: ("und", 0),
        2: ("und", 0),
        3: ("und", 0),
    }


def test_filter_drops_unselected_mixed_and_undetermined_languages(spark, model):
    rng = Random(4)
    texts = [
        random_text(rng, 50),
        random_text(rng, 50, "bb"),
        " ".join(random_text(rng, 50, lang) for lang in SYLLABLES),
        "1",
    ]
    assert collect_by_id(
        filter_by_language(documents(spark, texts), model), "text"
    ).keys() == {0, 1}
    assert collect_by_id(
        filter_by_language(documents(spark, texts), model, ["bb"]), "text"
    ) == {1: texts[1]}


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert (
        LanguageIdentifier.load(spark, str(tmp_path)).probabilities([b"ab"])
        == model.probabilities([b"ab"])
    ).all()


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    labelled_df = spark.range(30_000).selectExpr(
        "concat('w', id) AS text", "IF(id % 30 = 0, 'rare', 'usual') AS lang"
    )
    sample = language_id._collect_training_sample(labelled_df, 400, seed=0)
    assert (
        300 < len(sample) <= 400
        and 150 < sum(lang == "rare" for lang, _ in sample) < 250
    )
    assert (
        language_id._collect_training_sample(labelled_df.repartition(5), 400, seed=0)
        == sample
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    untrained = fit_language_identifier(
        create_local_df(spark, [("words", None)], LABELLED_SCHEMA)
    )
    assert collect_by_id(
        identify_languages(documents(spark, ["words"]), untrained), "lang_pred", "score"
    ) == {0: ("und", 0)}


def test_job_is_accurate_on_held_out_documents(spark, sample):
    labels = collect_by_id(spark.read.parquet(f"{sample}/documents.parquet"), "lang")
    predictions = collect_by_id(
        jobs.document_languages(spark, sample), "held_out", "lang_pred", "score"
    )
    held_out_ids = [doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1]
    assert {doc_id for doc_id in labels if predictions[doc_id][0]} == set(held_out_ids)
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        > 0.98
    )
    assert all(0 <= score <= 1 for _, _, score in predictions.values())
