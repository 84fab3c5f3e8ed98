import re

import pytest

from purser.llm.licenses.examples import generate_labelled_examples
from purser.llm.licenses.model import fit_license_model
from purser.llm.licenses.paragraphs import paragraphs_of
from purser.llm.licenses.scan import scan_licenses
from purser.llm.licenses.templates import TEMPLATES
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.texts import make_edge_case_rows, generate_text

# Held-out examples: none of these appear in the training data.
UNSEEN_LICENSE_TEXTS = {
    "Our parser is distributed under the MIT licence; enjoy.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this "
    'software and associated documentation\n# files (the "Software"), to deal in the '
    "Software": "MIT",
    "/* LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE LICENSE) */": "Apache",
    "The tool is available under the terms of the GNU General Public License v2.": "GPL",
    "This library is released under the GNU Lesser General Public License 2.1": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Photos are licensed under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "Text is released under CC BY-SA 4.0; more terms may apply.": "CC-BY-SA",
    "The data are licensed under CC BY 4.0": "CC-BY",
    "© 1999 Example Ltd - all rights reserved": "proprietary",
    "The fonts are released under the BSD 3-clause licence.": "BSD",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(generate_labelled_examples(spark))


@pytest.fixture(scope="module")
def scan(documents, model):
    return lambda texts: sorted(
        scan_licenses(documents(list(enumerate(texts))), model).collect()
    )


def test_predicts_license_family_of_unseen_texts(scan):
    assert [row.license for row in scan(UNSEEN_LICENSE_TEXTS)] == list(
        UNSEEN_LICENSE_TEXTS.values()
    )


def test_detects_every_template_embedded_in_text(scan):
    cases = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    actual = scan(
        [
            f"{generate_text(1, 30)}.\n{generate_text(2, 9)} {text}\n{generate_text(3, 30)}"
            for _, text in cases
        ]
    )
    assert [(row.license, text) for row, (_, text) in zip(actual, cases)] == cases


def test_keyword_mentions_and_unknown_licenses_are_not_confirmed(scan):
    texts = [
        "He left MIT in 2004 and lost his fishing license.",
        "An Apache helicopter flew over the general public.",
        "Licensed under the Imaginary Community License.",
        "We reserved all tables, since guests have rights.",
    ]
    assert [row.families for row in scan(texts)] == [[]] * len(texts)


def test_prediction_without_template_match_is_unknown(scan):
    [row] = scan(["gnu affero, agpl and agplv3"])
    assert (row.license, row.families) == ("unknown", [])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("AGPL", False)
    ]


def test_detects_multiple_licenses_at_end_of_long_text(scan):
    [row] = scan(
        [
            f"{generate_text(1, 60_000)}.\nReleased under the MIT License.\n\nAll rights reserved."
        ]
    )
    assert row.families == ["MIT", "proprietary"]
    assert [(finding.paragraph, finding.overlap) for finding in row.findings] == [
        (1, 1.0),
        (3, 1.0),
    ]


def test_wrapped_lines_stay_in_one_paragraph(evaluate):
    [paragraphs] = evaluate(paragraphs_of, ["one,\r\n * two\nthree.\nfour\n\nfive"])
    assert paragraphs == ["one,\r\n * two\nthree.", "four", "", "five"]
    with_heading, wrapped = evaluate(
        paragraphs_of, ["A heading\nThen text", "word " * 12 + "GNU\nGeneral"]
    )
    assert (len(with_heading), len(wrapped)) == (2, 1)


def test_returns_one_row_per_edge_case_without_python_udfs(documents, model):
    licensed_rows = [
        (None, "All rights reserved."),
        *[(-20, "Released under the MIT License.")] * 2,
    ]
    actual = scan_licenses(documents(make_edge_case_rows() + licensed_rows), model)
    expected = [(doc_id, None) for doc_id, _ in make_edge_case_rows()]
    expected += [(None, "proprietary"), (-20, "MIT"), (-20, "MIT")]
    assert_same_rows(actual.select("doc_id", "license"), expected)
    assert not re.search("Python|Arrow|UDF", get_executed_plan(actual))
    assert scan_licenses(documents([]), model).collect() == []


def test_fit_requires_unknown_class(frame):
    with pytest.raises(ValueError, match="unknown"):
        fit_license_model(
            frame([("MIT", "MIT"), (None, None)], "text string, family string")
        )
