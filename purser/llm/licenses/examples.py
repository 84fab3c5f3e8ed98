"""Synthetic labelled paragraphs for training the classifier when no real data is available."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from purser.llm.columns import create_model_table
from purser.llm.licenses.templates import TEMPLATES, UNKNOWN

_OPENINGS = (
    "This work is",
    "This software is",
    "The content of this page is",
    "Copyright (c) 2020 The Authors.",
    "This program is free software.",
)
_CLOSINGS = (
    "See the LICENSE file for details.",
    "You may not use this file except in compliance with the License.",
    "Either version 3 of the License, or (at your option) any later version.",
    "Unless otherwise noted.",
)

# Hard negatives: ordinary prose that shares vocabulary with licence statements.
_PROSE = (
    "She studied at MIT and was licensed to practise law.",
    "The Apache people lived in the mountains, and the Apache server is named after them.",
    "A driving license is required by law, and a copy must be kept in the car.",
    "All seats are reserved, and all guests have the same rights.",
    "The general public was not admitted under the terms of the treaty.",
    "Version 2.0 of the program was released under pressure, and version 3 is due.",
    "Send the file to me and cc the creative team by noon.",
    "The prisoner was released under the conditions of the court.",
    "Permission was granted to any person who asked, free of charge.",
    "The source of the river lies in a public park, which is the domain of the herons.",
    "We compared GNU tools, BSD systems and the Mozilla browser for this work.",
    "Er kam mit dem Zug und ging mit uns.",
    "The painting is of uncertain attribution and was distributed as a print.",
    "You should have received a letter with more details and the following forms.",
    "No part of the software works without modification for any purpose.",
    "It is the best of all that was, and this is as it should be for the most part.",
)

# Licences outside the supported families.
_OTHER_LICENCES = (
    "Artistic License 2.0",
    "Eclipse Public License",
    "Open Font License, Version 1.1",
    "Open Government Licence",
    "Boost Software License",
    "zlib License",
    "same license as the original",
)

# Matches the phrase that precedes the licence name in a notice.
_LICENSE_NAME_PREFIX = re.compile(r"(?:under the terms of|under|Identifier:) ")


def generate_labelled_examples(spark: SparkSession, per_family: int = 120) -> DataFrame:
    """Generate `text` and `family` rows from templates and negative examples, with random context."""
    rng = random.Random(0)
    notice_prefixes = sorted(
        {
            t[: m.end()]
            for texts in TEMPLATES.values()
            for t in texts
            if (m := _LICENSE_NAME_PREFIX.search(t))
        }
    )
    other_notices = [
        f"{prefix}the {name}." for prefix in notice_prefixes for name in _OTHER_LICENCES
    ]
    words = sorted({word for text in (*_PROSE, *_CLOSINGS) for word in text.split()})
    random_texts = [
        " ".join(rng.sample(words, rng.randint(1, 12))) for _ in range(per_family)
    ]

    def add_context(text: str) -> str:
        before = rng.choice(("", "", rng.choice(_OPENINGS), rng.choice(_PROSE)))
        after = rng.choice(("", "", rng.choice(_CLOSINGS), rng.choice(_PROSE)))
        return f"{before} {text} {after}"

    groups = [
        *TEMPLATES.items(),
        *[(UNKNOWN, texts) for texts in (other_notices, _PROSE, random_texts)],
    ]
    rows = [
        (add_context(texts[index % len(texts)]), family)
        for family, texts in groups
        for index in range(per_family)
    ]
    return create_model_table(spark, rows, "text string, family string")
