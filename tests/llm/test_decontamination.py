import random
import re

import pytest

from purser.llm import decontamination, postings
from purser.llm.decontamination import (
    build_index,
    summarize_contamination,
    drop_contaminated,
    find_passages,
)
from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_rows

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_match_end(words, start, window, slop):
    """Return the exclusive end index of the shortest match beginning at `start`, or None."""
    candidates = iter(enumerate(words[start : start + len(window) + slop], start + 1))
    ends = [
        next((end for end, word in candidates if word == target), None)
        for target in window
    ]
    return ends[-1] if ends[0] == start + 1 else None


def reference_contamination(doc_id, text, items, size, slop):
    words = split_words(text)
    exact_positions = set()
    near_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for offset in range(max(len(item_words) - size + 1, 1) if item_words else 0):
            window = item_words[offset : offset + size]
            for start in (
                position for position, word in enumerate(words) if word == window[0]
            ):
                end = find_match_end(words, start, window, slop) or start
                near_positions.update(range(start, end))
                if end - start == len(window):
                    exact_positions.update(range(start, end))
                    matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(exact_positions),
        sorted(map(str, matched_ids - {None})),
        len(near_positions),
    )


@pytest.mark.parametrize("size, slop", [(10, 0), (4, 2)])
def test_contamination_summary_matches_brute_force(
    documents, frame, with_clashes, tmp_path, monkeypatch, either_size, size, slop
):
    monkeypatch.setattr(decontamination, "_SEGMENT_BYTES", 2_000)
    monkeypatch.setattr(decontamination, "_WINDOWS_PER_BLOCK", 20)
    monkeypatch.setattr(postings, "_CANDIDATES_PER_STEP", 50)
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("a B c, d_ É".split(), k=rng.randrange(90)))
        for _ in range(60)
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=1_000))
    items = [(i, text[4 : 4 + 5 * i]) for i, text in enumerate(texts[:12])]
    items += [
        items[9],
        (100, items[9][1]),
        (9, "TWO words"),
        (None, "one"),
        (20, None),
        (21, "?"),
    ]
    longest = max((text or "" for _, text in rows), key=len)
    items += [(22, "same " * 12), (23, "absent a b"), (24, longest[-90:])]

    index = build_index(documents(rows), str(tmp_path / "index"))
    actual = summarize_contamination(
        index, with_clashes(frame(items, ITEM_SCHEMA)), window_words=size, slop=slop
    )
    expected = [reference_contamination(*row, items, size, slop) for row in rows]
    assert_same_rows(actual.drop("digest"), expected)


def test_passages_are_merged_and_never_span_documents(frame, tmp_path):
    rows = [(1, "x a b c d y a b z c"), (2, "x a b"), (3, "c d"), (4, "c b a")]
    docs = frame(rows, "doc_id bigint, text string").coalesce(1)
    index = build_index(docs, str(tmp_path / "index"))
    passages = find_passages(
        index, frame([(7, "A, b; c d.")], ITEM_SCHEMA), window_words=3, slop=1
    )
    assert_same_rows(passages, [(1, "7", True, 1, 5), (1, "7", False, 6, 10)])


def test_drops_only_contaminated_rows(documents, frame):
    contaminated = "It was a dark night"
    clean = "it was a bright night"
    docs = documents(
        [
            (1, contaminated),
            (1, clean),
            (None, contaminated),
            (None, clean),
            (2, None),
            (2, None),
        ]
    )
    actual = drop_contaminated(docs, frame([(1, "a dark night!")], ITEM_SCHEMA))
    assert actual.dtypes == docs.dtypes
    expected = [(1, clean), (None, clean), (2, None), (2, None)]
    assert_same_rows(actual.select("doc_id", "text"), expected)


def test_empty_tables(documents, frame):
    assert drop_contaminated(documents([]), frame([(1, "a")], ITEM_SCHEMA)).count() == 0
    assert drop_contaminated(documents([(1, "a")]), frame([], ITEM_SCHEMA)).count() == 1
