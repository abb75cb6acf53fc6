import random

import pytest

from caseatlas.llm.language_id import LanguageModel
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

# Synthetic languages and their alphabets. One language uses two scripts.
SCRIPTS = [("aa", "aeinrst"), ("bb", "aeinolk"), ("cc", "oumpdh"), ("cc", "абвг")]


def make_labelled_texts(seed: int, count: int) -> tuple[list[str], list[str]]:
    rng = random.Random(seed)
    sampled_scripts = rng.choices(SCRIPTS, k=count)
    texts = [
        random_text(rng, rng.randint(8, 200), letters) for _, letters in sampled_scripts
    ]
    return texts, [lang for lang, _ in sampled_scripts]


@pytest.fixture(scope="module")
def model(spark):
    texts, langs = make_labelled_texts(1, 400)
    docs = documents(
        spark, [*texts, None, "12", "unlabelled"], lang=[*langs, "no", "no", None]
    )
    return LanguageModel.train(
        with_conflicting_columns(docs, "group", "share", "length"), sample_size=80
    )


def collect_predictions(spark, model, texts):
    return sorted(model.predict(documents(spark, texts)).drop("text").collect())


def test_held_out_texts_are_classified_correctly_and_accepted(spark, model):
    texts, langs = make_labelled_texts(2, 200)
    predictions = collect_predictions(spark, model, texts)
    assert set(model.languages) == {"aa", "bb", "cc"}
    assert model.languages.count("cc") > 1
    assert [row.lang_pred for row in predictions] == langs
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(3)
    text = f"{random_text(rng, 200, 'oumpdh')} {random_text(rng, 200_000, 'aeinrst').upper()}"
    assert collect_predictions(spark, model, [text])[0].lang_pred == "aa"


def test_unknown_language_is_rejected_but_still_gets_prediction(spark, model):
    rng = random.Random(4)
    texts = [random_text(rng, 100, letters) for letters in ("αβγδ", "qwxzjvy")]
    assert all(
        row.rejected and row.lang_pred != "und"
        for row in collect_predictions(spark, model, texts)
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 2 * len(EDGE_CASE_TEXTS))
    predictions = model.predict(
        with_conflicting_columns(docs, "score", "lang")
    ).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred == "und") != has_letters
        assert has_letters or (row.rejected and row.score == 0)


def test_model_without_labels_accepts_all_texts_with_letters(spark):
    docs = documents(spark, ["some words", "?"], lang=[None, None])
    predictions = (
        LanguageModel.train(docs)
        .predict(docs)
        .select("doc_id", "lang_pred", "rejected")
    )
    assert_rows(predictions, [(0, "und", False), (1, "und", True)])


@pytest.mark.parametrize(("n_changed", "sample_size"), [(0, 2000), (3, 2000), (3, 40)])
def test_accepts_short_texts_when_a_third_of_rows_are_duplicates(
    spark, n_changed, sample_size
):
    # All texts are synthetic. Each duplicate has ``n_changed`` of its words replaced.
    rng = random.Random(5)
    letters = "bcdefghijklmnopu"
    majority_texts = [random_text(rng, 40, "aeinrst") for _ in range(1500)]
    minority_texts = [random_text(rng, rng.randint(4, 120), letters) for _ in range(60)]
    short_texts = [random_text(rng, 6, letters) for _ in range(20)]
    original = random_text(rng, 80, letters)

    def make_duplicate() -> str:
        words = original.split()
        for i in rng.sample(range(len(words)), n_changed):
            words[i] = random_text(rng, 1, letters)
        return " ".join(words)

    texts = [
        *majority_texts,
        *minority_texts,
        *short_texts,
        *(make_duplicate() for _ in range(790)),
    ]
    docs = documents(spark, texts, lang=["aa"] * 1500 + ["bb"] * 870)
    trained_model = LanguageModel.train(docs, sample_size=sample_size)
    *predictions, unknown = collect_predictions(
        spark, trained_model, [*short_texts, original, random_text(rng, 100, "αβγδ")]
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("bb", False)
    ] * 21
    assert unknown.rejected
