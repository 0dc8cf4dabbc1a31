import math
from collections import Counter, defaultdict

import pytest
import regex

from airside.llm import jobs, language_id
from airside.llm.language_id import identify_languages, learn_languages
from tests.helpers import physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_table_rows

TRAINING_ROWS = [
    (1, "the cat sat on the mat and the dog was watching", "en"),
    (2, "thinking is nothing without the doing, chat", "en"),
    (3, "Die Katze saß auf der Matte, der Hund möchte Ordnung", "de"),
    (4, "le chat était sur le tapis et le chien regardait", "fr"),
    (5, "zzz zzz zzz", None),
    (6, None, "fr"),
]


def features(word: str, level: int) -> list[str]:
    padded = f" {word} " if level > 1 else word
    return (
        [padded[i : i + level] for i in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def reference_prediction(text: str | None) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, training_text, language in TRAINING_ROWS:
        for word in regex.findall(r"[\p{L}\p{M}]+", (training_text or "").lower()):
            for level in range(6):
                counts[language, level].update(features(word, level))
    scores = dict.fromkeys(["en", "fr", "de"], 0.0)
    recognised_count = 0
    words = regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    if not words:
        return "und", 0.0
    for word, frequency in Counter(words).items():
        for level in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, level)
                if any(counts[lang, level][f] for lang in scores)
            ]
            if known_features:
                recognised_count += frequency
                for candidate in scores:
                    feature_counts = counts[candidate, level]
                    log_probs = [
                        math.log(feature_counts[f] / feature_counts.total() or 1e-6)
                        for f in known_features
                    ]
                    scores[candidate] += (
                        frequency
                        * sum(log_probs)
                        / len(log_probs)
                        / math.sqrt(len(words))
                    )
                break
    best_language = max(scores, key=scores.get)
    confidence = 1 / sum(
        math.exp(score - scores[best_language]) for score in scores.values()
    )
    return best_language, confidence * recognised_count / len(words)


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_languages(documents(spark, TRAINING_ROWS))


def test_predictions_match_reference_backoff_including_edge_cases(spark, profiles):
    texts = [
        "THE DOG!",
        "Zeitung",
        "regardaient",
        "chat",
        "ßß",
        "zzz",
        "漢字",
        "der chien",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    actual = identify_languages(documents(spark, rows), profiles).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        language, score = reference_prediction(row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score))
    by_text = {row.text: (row.lang_pred, row.score) for row in actual}
    assert [by_text[text][0] for text in texts[:3]] == ["en", "de", "fr"]
    assert by_text[None] == by_text[""] == by_text["1234 ... !!!"] == ("und", 0.0)
    # This script is unseen in training, so all languages tie. Ties are broken by size, then name.
    assert by_text["漢字"] == ("en", 0.0)


def test_prediction_evaluates_udf_once_without_shuffle(spark, profiles, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = physical_plan(
        identify_languages(docs_df, profiles).select("lang_pred", "score")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_predicts_undetermined_without_training_labels(spark, profiles):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    for training_df in (docs_df, empty_df):
        actual = identify_languages(docs_df, learn_languages(training_df)).collect()
        assert {(row.lang_pred, row.score) for row in actual} == {("und", 0.0)}
    assert identify_languages(empty_df, profiles).collect() == []


def test_training_handles_edge_cases_and_samples_per_language(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [(100, "123", "digits")]
    rows += [(1000 + n, chr(0x4E00 + n), "many") for n in range(400)]
    model = learn_languages(documents(spark, rows), documents_per_language=40)
    assert model.languages == ["many", "odd", "digits"]
    words = model.levels[0]["feature"].to_pylist()
    assert "quick" in words
    assert 20 <= sum("一" <= word < "倀" for word in words) <= 60


def test_rejects_too_many_distinct_language_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="different values"):
        learn_languages(documents(spark, TRAINING_ROWS))


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    actual = jobs.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert len(actual) == len(labels) and len(is_correct) > len(actual) / 6
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in actual)
