"""Test periodic run detection against a brute-force search over every period and word offset."""

import random
from hashlib import sha256

import pytest

from crewledger.llm.periodic_runs import find_runs, run_report
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def reference_periodic_runs(words, min_words=24, min_repeats=3):
    """Return (start, length, period) for each run, keeping only its smallest period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, p) for span, p in periods.items()), key=lambda r: (r[0], r[2])
    )


def reference_collapse_runs(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return b" ".join(word for n, word in enumerate(words) if n not in dropped)


def generate_repetitive_texts(rng):
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 700:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        fibonacci[-1],
        "Ho ho " * 20,
        ("la " * 30 + "di\n") * 5,
        "12345678x 12345678y " * 12,
    ]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            unit = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 12))
            parts += (unit * 40)[: rng.randint(1, 90)] + generate_text(
                rng, rng.randint(0, 2)
            ).split()
        texts.append(rng.choice([" ", "\t\n"]).join(parts * rng.randint(1, 3)))
    return texts


@pytest.mark.parametrize("limits", [(24, 3), (1, 2), (7, 2), (10, 5)])
def test_runs_and_collapsed_texts_match_reference(spark, limits):
    texts = generate_repetitive_texts(random.Random(1))
    texts = [*EDGE_CASE_TEXTS, *texts, texts[-1], texts[-1]]
    rows = collect_sorted_by_id(find_runs(documents(spark, texts), *limits))
    for row, text in zip(rows, texts, strict=True):
        words = (text or "").encode().split()
        runs = reference_periodic_runs(words, *limits)
        assert (row.runs, row.collapsed.encode()) == (
            runs,
            reference_collapse_runs(words, runs),
        )
    assert sum(len(row.runs) for row in rows) > 300


def test_thresholds_are_inclusive_and_runs_do_not_span_documents(spark):
    ten_words = "a b c d e f g h i j "
    texts = ["x " * 23, "x " * 23, "x " * 24, (ten_words * 3)[:-2], ten_words * 3]
    rows = collect_sorted_by_id(find_runs(documents(spark, texts).coalesce(1)))
    assert [row.runs for row in rows] == [[], [], [(0, 24, 1)], [], [(0, 30, 10)]]


def test_long_texts_are_not_truncated(spark):
    prefix = " ".join(map(str, range(200_000)))
    texts = ["go " * 200_000, f"{prefix} {'to and fro ' * 30_000}", "w" * 1_000_000]
    full_run, suffix_run, long_word = collect_sorted_by_id(
        find_runs(documents(spark, texts))
    )
    assert (full_run.runs, full_run.collapsed) == ([(0, 200_000, 1)], "go")
    assert (suffix_run.runs, suffix_run.collapsed) == (
        [(200_000, 90_000, 3)],
        f"{prefix} to and fro",
    )
    assert (long_word.runs, long_word.collapsed) == ([], texts[2])


def test_report_selects_first_run_with_most_repeats(spark):
    texts = [f"{'a b ' * 12} - {'c d e ' * 13} - {'f g ' * 13}", None]
    repetitive_row, null_row = collect_sorted_by_id(run_report(documents(spark, texts)))
    runs, collapsed, empty = b"0,24,2\n25,39,3\n65,26,2\n", b"a b - c d e - f g", b""
    runs, collapsed, empty = (
        sha256(text).hexdigest() for text in (runs, collapsed, empty)
    )
    assert repetitive_row == (0, 3, 25, 39, 3, 13_000, runs, collapsed)
    assert null_row == (1, 0, None, None, None, None, empty, empty)


def test_preserves_other_columns_and_avoids_shuffle(spark):
    runs_df = find_runs(
        documents(spark, ["a  b"], doc_id=[None], runs=[1], _computed_columns=[2])
    )
    expected = dict(
        doc_id=None, text="a  b", _computed_columns=2, runs=[], collapsed="a b"
    )
    assert runs_df.first().asDict() == expected and "Exchange" not in get_physical_plan(
        runs_df
    )
    assert run_report(documents(spark, [])).collect() == []
