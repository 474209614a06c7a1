"""Test language identification accuracy on held-out texts."""

import random
import zlib

from mapstead.llm import reports
from mapstead.llm.language import fit_identifier
from tests.llm.corpus import sample_folder, sample_rows

# Synthetic syllables. Languages in the same family share most of them.
SYLLABLES = {
    "da": "ska den ver lig hed øj",
    "sv": "ska den ver lig het öj",
    "es": "ra do que men ción ñ",
    "pt": "ra do que men ção nh",
    "xx": "жи ло ка ту",
}

LABELLED_SCHEMA = "doc_id long, text string, lang string, count string, place string"


def make_sentence(lang, seed, n_words=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def identify(spark, identifier, texts):
    texts_df = spark.createDataFrame(
        [(text, "xx") for text in texts], "text string, lang string"
    )
    return [row[0] for row in texts_df.select(identifier.identify("text")).collect()]


def test_distinguishes_languages_in_same_family(spark):
    examples = [(make_sentence(lang, n), lang) for lang in SYLLABLES for n in range(60)]
    examples += [
        (None, "da"),
        ("123", "zz"),
        (make_sentence("es", 0), None),
        *examples[:3],
    ]
    rows = [(n or None, *example, "x", "x") for n, example in enumerate(examples)]
    identifier = fit_identifier(
        spark.createDataFrame(rows, LABELLED_SCHEMA), sample_size=240
    )

    labels = [lang for lang in SYLLABLES for _ in range(20)]
    predictions = identify(
        spark, identifier, [make_sentence(lang, -n) for n, lang in enumerate(labels, 1)]
    )
    assert [row.lang for row in predictions] == labels
    assert {row.family for row in predictions} == {"germanic", "romance", "xx"}
    assert all(0.5 < row.score <= 1 for row in predictions)

    # A prediction depends only on the text, and on all of it rather than just a prefix.
    mixed_text = make_sentence("da", 0, 2_000) + " " + make_sentence("pt", 0, 100_000)
    mixed_prediction, *other_predictions = identify(
        spark,
        identifier,
        [mixed_text, None, "", "12 -- 3.4 €", make_sentence("da", -1)],
    )
    assert mixed_prediction.lang == "pt"
    assert other_predictions == [("und", "und", 0)] * 3 + predictions[:1]
    assert identify(spark, identifier, []) == []


def test_fit_on_empty_or_single_language_training_data(spark):
    train_df = spark.createDataFrame(
        [(1, "ska den", "da", None, None)], LABELLED_SCHEMA
    )
    assert identify(spark, fit_identifier(train_df.limit(0)), ["ska"]) == [
        ("und", "und", 0)
    ]
    assert identify(spark, fit_identifier(train_df), ["ra"]) == [("germanic", "da", 1)]


def test_report_on_realistic_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = reports.languages(spark, sample_folder()).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
