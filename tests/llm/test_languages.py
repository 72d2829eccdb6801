from __future__ import annotations

import pytest

from starmart.llm import queries
from starmart.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.compare import collect_rows, values
from tests.llm.corpus import (
    make_documents,
    random_text,
    stored,
    table,
    with_conflicting_columns,
)

# Synthetic alphabets. Languages in the same family share most of their letters.
LETTERS = {
    "de": "ensrtü",
    "nl": "ensrtj",
    "sv": "ensrtå",
    "es": "aolcdñ",
    "pt": "aolcdã",
}
LETTERS["xx"] = "жщы"


def examples(spark, rows):
    return with_conflicting_columns(table(spark, "lang string, text string", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(n, 40, letters))
        for lang, letters in LETTERS.items()
        for n in range(25)
    ]
    rows += [("de", random_text(n, 40, LETTERS["de"])) for n in range(1_000)]
    rows += [(None, "unlabelled"), ("fi", None), ("fi", "123"), *[rows[0]] * 500]
    return train_language_model(examples(spark, rows), max_examples=120)


def test_model_groups_by_family_with_one_hyperplane_per_language_pair(model):
    assert model.families.classes == ("germanic", "only xx", "romance")
    assert [len(classifier.planes) for classifier in model.languages.values()] == [
        3,
        0,
        1,
    ]


def test_distinguishes_related_languages_in_unseen_text(spark, model):
    expected = [*LETTERS] * 10
    rows = [
        (i, random_text(-i - 1, 30, LETTERS[lang]).upper())
        for i, lang in enumerate(expected)
    ]
    predictions = values(identify_languages(make_documents(spark, rows), model))
    assert [lang for _, lang, _ in predictions] == expected
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    long_text = f"{random_text(1, 2_000, LETTERS['es'])} {random_text(2, 100_000, LETTERS['nl'])}"
    docs_df = make_documents(
        spark, [(None, None), (1, ""), (1, ""), (2, "12 € ²"), (3, long_text)]
    )
    predictions = values(identify_languages(docs_df, model))
    assert predictions[:-1] == [
        (None, "und", 0),
        (1, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert predictions[-1][1] == "nl"
    assert identify_languages(make_documents(spark, []), model).count() == 0


def test_filter_drops_low_confidence_and_unselected_languages(spark, model):
    texts = [
        random_text(0, 40, LETTERS["sv"]),
        random_text(0, 40, LETTERS["pt"]),
        random_text(0, 40, "ensrt"),
        None,
    ]
    docs_df = make_documents(spark, enumerate(texts))
    filtered_df = filter_by_language(docs_df, model, min_score=0.9)
    assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df, "doc_id") == [
        (0,),
        (1,),
    ]
    assert values(filter_by_language(docs_df, model, languages=["pt"]), "doc_id") == [
        (1,)
    ]


def test_empty_model_predicts_undetermined_and_keeps_text_with_letters(spark):
    model = train_language_model(examples(spark, []))
    docs_df = make_documents(spark, [(1, "words"), (2, "42")])
    assert values(identify_languages(docs_df, model)) == [(1, "und", 0), (2, "und", 0)]
    assert values(filter_by_language(docs_df, model), "doc_id") == [(1,)]


def test_query_is_accurate_on_held_out_documents(spark, typical):
    true_labels = {row["doc_id"]: row["lang"] for row in stored(typical.folder)}
    held_out = collect_rows(
        queries.document_languages(spark, typical.folder).filter("held_out")
    )
    assert 0.25 < len(held_out) / len(true_labels) < 0.4
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.97 * len(held_out)
