import os
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql.functions import lit

from purser.llm.tokenizing import TokenizerFile

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "key row digest score start length count word term segment fingerprint n_tokens ids shard rank "
    "held_out language spans redacted family gram place dimensions a.b"
).split()


@pytest.fixture(scope="session")
def with_clashes():
    """Add columns whose names could collide with an operator's own or require escaping."""
    return lambda df: df.select(
        "*", *[lit("x").alias(name) for name in CLASHING_COLUMNS]
    )


@pytest.fixture(scope="session")
def documents(frame, with_clashes):
    """Build a multi-partition DataFrame from (id, text) rows, with `CLASHING_COLUMNS` added."""
    return lambda rows: with_clashes(
        frame(rows, "doc_id bigint, text string").repartition(3)
    )


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids():
    """Encode a text directly with the tokenizers library to get reference token ids."""
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
