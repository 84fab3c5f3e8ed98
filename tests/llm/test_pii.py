# All addresses, numbers and credentials in this file are synthetic test data.

import random
import re

import pytest

from purser.llm.pii.examples import labelled_examples
from purser.llm.pii.model import fit_span_model
from purser.llm.pii.redaction import detect_pii_spans, redact
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.texts import make_edge_case_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = [
    *"  ..--@@++_()a1😀é\n",
    *(
        "x@y.org",
        "10.0.0.1",
        "255.",
        "256.",
        "0000249.",
        "4111 1111 1111 1111",
        "+44 20 7946 0000",
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(labelled_examples(spark))


@pytest.fixture(scope="module")
def cleaned(frame, model):
    def redact_texts(texts):
        docs = frame([(text,) for text in texts], "text string")
        return [row.text for row in redact(docs, model).collect()]

    return redact_texts


def test_rule_based_spans_match_reference_regexes(evaluate, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1_500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        " ".join(f"u{i}@example.org 1.2.3.{i}" for i in range(700)),
    ]
    for text, spans in zip(
        texts, evaluate(lambda text: detect_pii_spans(model, text), texts)
    ):
        expected = [
            (pii_type, *match.span())
            for pii_type, (pattern, is_valid) in RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert [tuple(span)[:3] for span in spans if span.by_rule] == expected


def test_model_redacts_pii_missed_by_rules(cleaned):
    cases = {
        "Write to jane.roe [at] example [dot] org soon": "Write to [MAILBOX] soon",
        "Please call (202) 555-0142 after six": "Please call [TELEPHONE] after six",
        "His SSN is 000-12-3456.": "His SSN is [IDENTITY].",
        "She was born on 1984-03-07 in town": "She was born on [BIRTHDATE] in town",
        "a slip in card 4111111111111112 remains": "a slip in card [ACCOUNT] remains",
        "both 4111111111111111 4111111111111112 here": "both [ACCOUNT] 4111111111111112 here",
        "IBAN XX00 1234 5678 9012 3456 78 please": "IBAN [ACCOUNT] please",
        "from 2001:db8:85a3::8a2e:7334 today": "from [DEVICE] today",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "ring +1 (202) 555-0142 192.0.2.144 now": "ring [TELEPHONE] [IP] now",
    }
    assert cleaned(cases) == list(cases.values())


def test_hard_negatives_are_not_redacted(cleaned):
    texts = [
        "Fixed in commit 0123456789abcdef0123456789abcdef01234567 yesterday.",
        "Your order 4111111111111112 has shipped.",
        "Nothing says what 4111111111111112 is.",
        "Version 4.1.2 was released 2019-10-03 at 12:30:05.",
        "Between 1914-1918 some 12 500 000 people paid 19.99 each.",
        "ISBN 978-0-00-000000-2, pages 120-145.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    assert cleaned(texts) == texts


def test_merges_overlapping_spans_and_preserves_multibyte_characters(cleaned):
    texts = ["\ufeff😀 a@b.org\ufeffé", "x 1.2.3.4@10.0.0.1 y", "a@b.org c@d.org"]
    assert cleaned(texts) == [
        "\ufeff😀 [EMAIL]\ufeffé",
        "x [EMAIL] y",
        "[EMAIL] [EMAIL]",
    ]


def test_handles_long_repetitive_texts_and_many_spans(cleaned):
    repetitive_texts = ["1" * 200_000, "a" * 200_000, "1 " * 100_000, "a." * 100_000]
    assert cleaned(repetitive_texts) == repetitive_texts
    email_texts = ["é a@b.org " * 20_000, "a@b" + ".c" * 100_000]
    assert cleaned(email_texts) == ["é [EMAIL] " * 20_000, "[EMAIL]"]


def test_preserves_clean_rows_and_uses_no_python_udfs_or_joins(documents, model):
    docs = documents(make_edge_case_rows())
    assert_same_rows(redact(docs, model), docs)
    assert redact(docs, model).dtypes == docs.dtypes
    assert not re.search("Python|Arrow|Join", get_executed_plan(redact(docs, model)))
    assert redact(documents([]), model).collect() == []


def test_updates_n_chars_only_for_redacted_rows(frame, model):
    rows = [("to someone@example.org", 22), ("a", 9), (None, None)]
    docs = frame(rows, "text string, n_chars long")
    assert_same_rows(redact(docs, model), [("to [EMAIL]", 10), ("a", 9), (None, None)])


def test_thresholds_increase_to_meet_min_precision_on_validation_set(frame):
    def make_row(index, value, is_pii):
        return f"{value} {'z' * (index // 20)} {'y' * (index % 20)}", [(0, 11)] * is_pii

    rows = [make_row(i, "000-12-3456", i % 10 < 7) for i in range(400)] + [
        ("12.50", None)
    ]
    labelled_df = frame(rows, "text string, spans array<struct<start: int, end: int>>")
    strict_model, lenient_model = (
        fit_span_model(labelled_df, min_precision=p, trees=2) for p in (0.95, 0.5)
    )
    assert (
        lenient_model.thresholds["identity"]
        == 0.5
        < strict_model.thresholds["identity"]
    )
    with pytest.raises(ValueError, match="both personal and harmless"):
        fit_span_model(labelled_df.filter("spans IS NULL"))
