import pytest

from purser.llm.language import drop_rejected, fit_language_model, predict_language
from tests.llm.texts import SYLLABLES, generate_text

SCHEMA = "text string, lang string"
LABELLED_TEXTS = [
    (generate_text(seed, 5 + seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(60)
]


@pytest.fixture(scope="module")
def model(frame, with_clashes):
    edge_cases = [
        (None, "aa"),
        ("12345", "dd"),
        (generate_text(1, 20), None),
        *[LABELLED_TEXTS[0]] * 90,
    ]
    return fit_language_model(with_clashes(frame(LABELLED_TEXTS + edge_cases, SCHEMA)))


@pytest.fixture(scope="module")
def predict(spark, evaluate, model):
    return lambda texts: evaluate(
        lambda text: predict_language(spark, model, text), texts
    )


def test_predicts_language_of_unseen_texts(predict, model):
    unseen = [
        (generate_text(seed, 6, lang), lang)
        for lang in SYLLABLES
        for seed in range(500, 600)
    ]
    predictions = predict([text for text, _ in unseen])
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [lang for _, lang in unseen]
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_texts_without_letters_are_undetermined(predict):
    assert set(map(tuple, predict([None, "", " \n", "12 + 3!", "😀", "²"]))) == {
        ("und", 0.0, True)
    }


def test_unseen_script_is_rejected_but_assigned_a_known_language(predict):
    for row in predict(["съешь же ещё этих мягких булок", "漢字だけの文です", "z"]):
        assert row.rejected and row.lang_pred in SYLLABLES


def test_prediction_uses_entire_text(predict):
    [row] = predict(
        [f"{generate_text(1, 5_000, 'aa')} {generate_text(2, 60_000, 'bb').upper()}"]
    )
    assert row.lang_pred == "bb"


def test_label_noise_lowers_calibrated_score(frame):
    texts = [
        (generate_text(seed, 40, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(400)
    ]
    flipped = {"aa": "bb", "bb": "aa"}
    noisy = [
        (text, lang if i % 5 else flipped[lang]) for i, (text, lang) in enumerate(texts)
    ]
    language, score, _ = fit_language_model(frame(noisy, SCHEMA)).predict(
        generate_text(900, 40)
    )
    assert language == "aa" and score == pytest.approx(0.8, abs=0.1)


def test_sampling_retains_rare_language_regardless_of_partitioning(frame):
    rows = [(generate_text(seed, 30), "aa") for seed in range(600)] + LABELLED_TEXTS[
        -12:
    ]
    training_dfs = frame(rows, SCHEMA).coalesce(1), frame(
        rows[::-1], SCHEMA
    ).repartition(7)
    model_a, model_b = (fit_language_model(df, max_examples=60) for df in training_dfs)
    assert model_a.predict(generate_text(7, 9, "cc")) == model_b.predict(
        generate_text(7, 9, "cc")
    )
    assert model_a.predict(generate_text(7, 9, "cc"))[0] == "cc"


def test_drop_rejected_preserves_accepted_rows(documents, model):
    docs = documents(
        [
            (1, generate_text(3, 9)),
            (1, generate_text(3, 9)),
            (None, generate_text(4, 9)),
            (2, None),
            (3, "?"),
        ]
    )
    accepted = drop_rejected(docs, model)
    assert accepted.schema == docs.schema
    assert sorted(row.doc_id or 0 for row in accepted.collect()) == [0, 1, 1]


def test_empty_model_rejects_only_texts_without_letters(frame, documents):
    empty_model = fit_language_model(frame([], SCHEMA))
    assert [empty_model.predict(text) for text in ("a", "1")] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert drop_rejected(documents([]), empty_model).collect() == []
