from statistics import mean

import pytest
from pyspark.sql.functions import expr

from starmill.llm.documents import sample_per_class
from starmill.llm.language import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from starmill.llm.quality import fit_quality_model, quality_score
from starmill.llm.reports import document_languages, quality_scores
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    read_sample_rows,
)

# Synthetic languages with real codes: two families whose members differ by one letter, and one unrelated language.
ALPHABETS = {
    "es": "aeoslñ",
    "pt": "aeoslã",
    "it": "aeoslz",
    "da": "krgdeø",
    "sv": "krgdeö",
    "xx": "qwxyuv",
}


def test_language_accuracy_on_held_out_documents(spark, larger_sample):
    labels = {doc_id: lang for doc_id, _, lang, *_ in read_sample_rows(larger_sample)}
    predictions = document_languages(spark, larger_sample).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.98
    )


def test_distinguishes_similar_languages_within_family(spark):
    rows = [
        (doc_id, generate_text(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 40)
    ]
    model = fit_language_model(create_corpus_df(spark, rows[:180]))
    languages_by_family = {family.name: family.languages for family in model.families}
    assert languages_by_family == {
        "Germanic": ["da", "sv"],
        "Romance": ["es", "it", "pt"],
        "xx": ["xx"],
    }
    assert [model.predict(text.upper().encode())[0] for _, text, _ in rows[180:]] == [
        row[2] for row in rows[180:]
    ]

    unidentifiable_rows = [(1, None), (2, ""), (3, "12 + 3 = 15"), (4, "漢字 仮名")]
    assert collect_row_counts(
        filter_by_language_score(
            create_corpus_df(spark, rows[180:] + unidentifiable_rows), model
        )
    ) == collect_row_counts(create_corpus_df(spark, rows[180:]))


def test_predicts_minority_language_despite_class_imbalance(spark):
    languages = ["es"] * 300 + ["pt"] * 24
    rows = [
        (doc_id, generate_text(doc_id, 200, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    model = fit_language_model(create_corpus_df(spark, rows[:304]))
    assert {model.predict(text.encode())[0] for _, text, _ in rows[304:]} == {"pt"}


def test_classifies_one_hundred_unrelated_languages(spark):
    alphabets = [
        "".join(chr(0x4E00 + 8 * language + letter) for letter in range(8))
        for language in range(100)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 30, alphabets[doc_id % 100]), f"x{doc_id % 100}")
        for doc_id in range(500)
    ]
    model = fit_language_model(create_corpus_df(spark, rows[:400]), rows_per_class=100)
    assert [model.predict(text.encode())[0] for _, text, _ in rows[400:]] == [
        row[2] for row in rows[400:]
    ]


def test_predict_language_handles_edge_case_rows(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    predictions = docs.select(
        "doc_id", predict_language(fit_language_model(docs))
    ).collect()
    assert {
        doc_id for doc_id, (lang, score) in predictions if (lang, score) == ("und", 0)
    } == {4, 5, 6}
    assert {lang for _, (lang, _) in predictions} == {"und", "en", "de"}


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs = create_corpus_df(spark, [(1, "words"), (2, "42")])
    assert [
        row.doc_id
        for row in filter_by_language_score(docs, fit_language_model(docs)).collect()
    ] == [1]


def test_quality_accuracy_on_held_out_documents(spark, larger_sample):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in read_sample_rows(larger_sample, "labels")
    }
    predictions = [
        row
        for row in quality_scores(spark, larger_sample).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert mean(row.predicted == labels[row.doc_id] for row in predictions) > 0.94
    assert mean((row.score - labels[row.doc_id]) ** 2 for row in predictions) < 0.05


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1)],
        [
            (1, 1),
            (1, 0),
            (4, 0),
            (5, 1),
            (7, 1),
            (8, 0),
            (8, 0),
            (9, 0),
            (2, None),
            (None, 1),
        ],
    ],
)
def test_quality_model_scores_all_edge_case_rows_with_few_or_no_labels(spark, labels):
    docs = create_corpus_df(spark, make_edge_case_rows())
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    scores = [score for (score,) in docs.select(quality_score(model)).collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert labels or set(scores) == {0.5}


def test_sample_per_class_caps_large_classes_and_preserves_small_classes(spark):
    df = spark.range(20_000).withColumn(
        "label", expr("CASE WHEN id < 7 THEN 'rare' WHEN id > 99 THEN 'hot' END")
    )
    df = df.union(spark.range(20_000).selectExpr("0", "'rare'"))
    assert collect_row_counts(sample_per_class(df, "label", 50), "label") == {
        ("rare",): 7,
        ("hot",): 50,
    }
