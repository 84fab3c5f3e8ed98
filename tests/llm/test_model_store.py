import pytest

from purser.llm import model_store
from purser.llm.language import fit_language_model, predict_language
from purser.llm.licenses import examples as license_examples
from purser.llm.licenses.model import fit_license_model
from purser.llm.licenses.scan import scan_licenses
from purser.llm.pii import examples as pii_examples
from purser.llm.pii.model import SpanModel, fit_span_model
from tests.llm.texts import SYLLABLES, generate_text


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


@pytest.mark.parametrize("examples", [0, 20])
def test_language_model_round_trip_preserves_predictions(
    spark, frame, evaluate, folder, examples
):
    rows = [
        (generate_text(seed, 30, lang), lang)
        for lang in SYLLABLES
        for seed in range(examples)
    ]
    model = fit_language_model(frame(rows, "text string, lang string"))
    model_store.save_language_model(spark, model, folder)
    loaded = model_store.load_language_model(spark, folder)

    texts = ["", "漢字", *[generate_text(99, 2, lang) for lang in SYLLABLES]]
    predictions = evaluate(lambda text: predict_language(spark, loaded, text), texts)
    assert predictions == list(map(model.predict, texts))


def test_license_model_round_trip_preserves_scan_results(spark, documents, folder):
    model = fit_license_model(license_examples.generate_labelled_examples(spark))
    model_store.save_license_model(spark, model, folder)
    loaded = model_store.load_license_model(spark, folder)

    docs = documents(
        [(1, "Licensed under the MIT License."), (2, generate_text(1, 20))]
    )
    before, after = (sorted(scan_licenses(docs, m).collect()) for m in (model, loaded))
    assert before == after and [row.license for row in after] == ["MIT", None]


def test_span_model_round_trip(spark, folder):
    model = fit_span_model(pii_examples.labelled_examples(spark, 20), trees=2)
    model_store.save_span_model(spark, model, folder)
    assert model_store.load_span_model(spark, folder) == model


def test_rejects_missing_model_overwrite_and_wrong_model_type(spark, folder):
    model = SpanModel((), (), 1, {})
    with pytest.raises(ValueError, match="no finished span model"):
        model_store.load_span_model(spark, folder)
    model_store.save_span_model(spark, model, folder)
    with pytest.raises(FileExistsError):
        model_store.save_span_model(spark, model, folder)
    with pytest.raises(ValueError, match="no finished license model"):
        model_store.load_license_model(spark, folder)
