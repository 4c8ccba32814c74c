"""Test Merkle tree fingerprints against direct paragraph comparison."""

import random
from collections import Counter

import pytest

from crewledger.llm.fingerprints import compare, edit_report, fingerprint
from crewledger.llm.neighbours import with_next_text
from tests.helpers import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "b\na",
        "a\n\nb",
        "ab",
        "line\n" * 50_000,
    ]
    docs_df = documents(spark, texts, tree=["clashes"] * len(texts))
    pairs = {
        (row.text or "", row.fingerprint) for row in fingerprint(docs_df).collect()
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert fingerprint(docs_df.limit(0)).collect() == []


def test_stored_tree_locates_edits_and_shares_unchanged_sections(spark):
    rng = random.Random(1)
    lines = [generate_text(rng, 12) + "😀\n" for _ in range(200)]
    edited = "".join(["new start\n", *lines[:90], "changed\n", *lines[92:]])
    before, after = collect_sorted_by_id(
        fingerprint(documents(spark, ["".join(lines), edited]))
    )
    assert (
        len(set(before.tree.sections) - set(after.tree.sections))
        <= 3
        < len(after.tree.sections)
    )

    stored_df = fingerprint(documents(spark, [before.text], now=[edited])).drop("text")
    diff = compare(stored_df, "tree", {"change": "now"}).first().change
    assert [before.text[start:end] for start, end in diff.removed] == [
        lines[90] + lines[91]
    ]
    assert [edited[start:end] for start, end in diff.added] == [
        "new start\n",
        "changed\n",
    ]
    assert diff.fingerprint == after.fingerprint


def test_similarity_is_length_weighted_paragraph_overlap(spark):
    rng = random.Random(2)
    paragraphs = ["a\n", "bb\n", "\n", "ccc\n", "dddd\n"]
    pairs = [
        [rng.choices(paragraphs, k=rng.randint(1, 30)) for _ in "ab"]
        for _ in range(100)
    ]
    left, right = ([*map("".join, side), None, None] for side in zip(*pairs))
    rows = collect_sorted_by_id(
        compare(
            documents(spark, left, other=right[:-1] + ["x"]), "text", {"it": "other"}
        )
    )
    overlaps = ["".join((Counter(a) & Counter(b)).elements()) for a, b in pairs]
    expected = [
        2 * len(overlap) / len("".join(a + b))
        for overlap, (a, b) in zip(overlaps, pairs)
    ]
    assert [row.it.likeness for row in rows] == pytest.approx([*expected, 1.0, 0.0])


def test_edit_in_long_line_is_located_within_tolerance(spark):
    line = generate_text(random.Random(3), 20_000)
    edits = [
        f"{line[:60_000]}😀{line[60_010:]}",
        f"Dear {line}",
        line[: len(line) // 2],
    ]
    docs_df = documents(
        spark, [line] * 3, edited_text=edits, next_text=[line, "other", None]
    )
    replaced, prefixed, truncated = collect_sorted_by_id(edit_report(docs_df))
    assert (
        59_700 < replaced.edit_located_from <= 60_000
        and prefixed.edit_located_from == 0
    )
    assert 0.99 < replaced.near_edited < 1 and 0.99 < prefixed.near_edited < 1
    assert truncated.near_edited == pytest.approx(2 / 3, abs=0.01)
    assert [row.near_next for row in (replaced, prefixed, truncated)] == [1, 0, 0]


@pytest.mark.parametrize("size", [0, 1, 300])
def test_pairs_each_document_with_next_and_wraps_around(spark, size):
    rng = random.Random(4)
    ids = [rng.choice([None, 7, rng.randint(-(10**15), 10**15)]) for _ in range(size)]
    texts = rng.choices(EDGE_CASE_TEXTS, k=size)
    rows = sorted(
        (doc_id is not None, doc_id, text or "") for doc_id, text in zip(ids, texts)
    )
    expected = [
        (*row[1:], next_row[2]) for row, next_row in zip(rows, rows[1:] + rows[:1])
    ]
    paired_df = with_next_text(documents(spark, texts, doc_id=ids))
    assert sort_rows(paired_df.collect()) == sort_rows(expected)
