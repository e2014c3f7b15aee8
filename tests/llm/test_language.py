"""Test held-out accuracy and the effect of each evidence type. Pages and hosts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import values
from tests.llm.prose import SYLLABLES, generate_text, add_conflicting_columns
from tillbook.llm.jobs import corpus_languages, read_table
from tillbook.llm.language import (
    FusionConfig,
    TextModel,
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)

EVIDENCE_SCHEMA = "id string, text string, declared string, host string"
LABELLED_SCHEMA = "text string, lang string"
PAGES_SCHEMA = "page_id long, url string, html string"
AMBIGUOUS_TEXT = "okay"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (f"{generate_text(rng, 50, lang)} {AMBIGUOUS_TEXT}", lang)
        for lang in [*SYLLABLES] * 60
    ]
    rows += [(None, "en"), ("", "it"), ("no label", None), ("no label", "")]
    return TextModel.train(
        spark.createDataFrame(rows, LABELLED_SCHEMA), texts_per_language=40
    )


def run_language_id(
    spark, model, rows: list, config: FusionConfig = FusionConfig()
) -> dict:
    evidence = add_conflicting_columns(
        spark.createDataFrame(rows, EVIDENCE_SCHEMA), "key vote odds language"
    )
    predictions = identify_languages(evidence, "id", model, config).collect()
    assert len(predictions) == len(rows)
    return {row.id: row for row in predictions}


def test_accuracy_on_held_out_documents(spark, sample):
    documents = read_table(spark, sample, "documents")
    is_held_out = F.pmod(F.hash("text"), 2) == 0
    trained_model = TextModel.train(documents.filter(~is_held_out))
    predictions = identify_languages(
        extract_document_evidence(documents.filter(is_held_out)),
        "doc_id",
        trained_model,
    )
    results = values(
        predictions.join(documents, "doc_id"), "language", "lang", "accepted"
    )
    assert (
        np.mean([pred == label and accepted for pred, label, accepted in results])
        >= 0.99
    )


def test_job_covers_documents_and_pages(spark, sample):
    predictions = corpus_languages(spark, sample)
    assert predictions.agg(F.count("doc_id"), F.count("page_id")).first() == (1000, 250)
    pages = values(
        predictions.join(read_table(spark, sample, "pages"), "page_id"),
        "language",
        "url",
    )
    assert np.mean([f"/{language}/" in url for language, url in pages]) >= 0.95


def test_metadata_determines_language_only_for_short_texts(spark, model):
    rng = random.Random(2)
    rows = [
        ("site", generate_text(rng, 30, "fr"), None, "www.a.co.uk") for _ in range(60)
    ]
    rows += [
        ("rest", generate_text(rng, 30, lang), None, f"{lang}.com")
        for lang in ["en", "de"] * 90
    ]
    rows += [
        ("declared", AMBIGUOUS_TEXT, "FR-ca", "one.com"),
        ("suffix", AMBIGUOUS_TEXT, None, "two.fr"),
        ("host", AMBIGUOUS_TEXT, None, "www.a.co.uk"),
        ("domain", AMBIGUOUS_TEXT, None, "blog.a.co.uk"),
        ("other domain", AMBIGUOUS_TEXT, None, "b.co.uk"),
        ("long", generate_text(rng, 40, "de"), "fr", "www.a.co.uk"),
    ]
    predictions = run_language_id(spark, model, rows)
    assert [predictions[row[0]].language for row in rows[-6:]] == [
        "fr",
        "fr",
        "fr",
        "fr",
        "en",
        "de",
    ]


def test_posterior_matches_bayes_rule(spark, model):
    hosts = ["a.x.com", "a.x.com", "b.x.com", "y.com"]
    texts = [AMBIGUOUS_TEXT, "okay eau", "okay keit", "okay thing"]
    likelihoods = np.exp([model.log_likelihoods(text) for text in texts])
    likelihoods[0, model.languages.index("de")] *= FusionConfig().declared_odds
    probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    prior = np.full(len(model.languages), 1 / len(model.languages))
    for peer_probs in (probs[1:], probs[1:3], probs[1:2]):
        prior = (peer_probs.sum(axis=0) + 2 * prior) / (len(peer_probs) + 2)
    rows = list(zip("abcd", texts, ["de", None, None, None], hosts))

    prediction = run_language_id(spark, model, rows, FusionConfig(smoothing=2))["a"]

    posterior = prior * probs[0] / (prior @ probs[0])
    assert prediction.confidence == pytest.approx(posterior.max(), abs=1e-5)


def test_rejects_undetermined_and_unwanted_languages(spark, model):
    rng = random.Random(3)
    texts = {
        "null": None,
        "empty": "",
        "digits": "12 + 3",
        "foreign": "совсем другой язык",
    }
    texts |= {
        "unwanted": generate_text(rng, 20, "fr"),
        None: generate_text(rng, 100_000).upper(),
    }
    rows = [(name, text, "??", None) for name, text in texts.items()]
    predictions = run_language_id(
        spark, model, rows * 2, FusionConfig(wanted=["en", "de"])
    )
    results = [
        (predictions[name].language, predictions[name].accepted) for name in texts
    ]
    assert results == [*[("und", False)] * 4, ("fr", False), ("en", True)]


def test_extracts_visible_text_declared_language_and_host_from_pages(spark):
    pages = [
        (
            1,
            "http://me@A.de:80/x",
            "<html LANG='de-AT'><script>a<b</script><!-- c --><p>eins&amp;",
        ),
        (2, None, '<meta content="fr" http-equiv="Content-Language">deux<style>open'),
        (3, "nowhere", None),
    ]
    evidence = values(extract_page_evidence(spark.createDataFrame(pages, PAGES_SCHEMA)))
    assert [(text and text.strip(), *rest) for _, text, *rest in evidence] == [
        ("eins", "de-AT", "a.de"),
        ("deux", "fr", ""),
        (None, None, ""),
    ]


def test_empty_tables(spark, model):
    assert run_language_id(spark, model, []) == {}
    empty_model = TextModel.train(spark.createDataFrame([], LABELLED_SCHEMA))
    prediction = run_language_id(spark, empty_model, [("a", "text", "en", "a.uk")])["a"]
    assert (prediction.language, prediction.accepted) == ("und", False)
