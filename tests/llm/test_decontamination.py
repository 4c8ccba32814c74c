"""Test benchmark contamination detection against a brute-force n-gram search."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from crewledger.llm.automaton import Automaton
from crewledger.llm.decontamination import find_contamination
from tests.helpers import get_physical_plan, written_plans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


def tokenize_words(text):
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination(text, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        item = tokenize_words(item)
        for start in range(max(len(item) - window + 1, bool(item))):
            item_ids_by_ngram[item[start : start + window]].add(item_id)
    words, hit_positions, item_ids = tokenize_words(text), set(), set()
    for width, start in itertools.product(
        set(map(len, item_ids_by_ngram)), range(len(words))
    ):
        if (ngram := words[start : start + width]) in item_ids_by_ngram:
            hit_positions.update(range(start, start + len(ngram)))
            item_ids |= item_ids_by_ngram[ngram]
    return (
        len(words),
        len(hit_positions),
        sorted(str(matched_id) for matched_id in item_ids - {None}),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 250], ids=["one automaton", "joined"]
)
def test_hits_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_random_text(n_words):
        fragments = zip(
            rng.choices("abcAé7", k=n_words), rng.choices([" ", ", ", "_"], k=n_words)
        )
        return "".join(map("".join, fragments))

    items = [(n, generate_random_text(rng.choice([2, 4, 9]))) for n in range(15)]
    items += [
        (3, generate_random_text(5)),
        (99, items[0][1]),
        (None, "two WORDS"),
        (20, None),
        (21, "?!"),
    ]
    items += [(22, EDGE_CASE_TEXTS[-2]), items[1]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng.randint(1, 60)) for _ in range(60)),
        generate_random_text(20_000),
    ]
    docs_df = documents(spark, texts, spans=texts)
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    rows = collect_sorted_by_id(
        find_contamination(
            docs_df, benchmark_df, window=4, automaton_bytes=automaton_bytes
        )
    )
    actual = [(row.n_words, row.n_hit, row.item_ids) for row in rows]
    assert actual == [reference_contamination(text, items, 4) for text in texts]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "😀 Quiz: WHAT is   the café's name?\nIt is... Chez--Léo! Name chez léon."
    benchmark_df = spark.createDataFrame(
        [("q1", "What is the café's name?", "Chez Léo")],
        "item_id string, q string, a string",
    )
    result_df = find_contamination(
        documents(spark, [text, text]), benchmark_df, item_texts=["q", "a"]
    )
    matched_texts = [
        [text[span.start : span.end] for span in row.spans]
        for row in result_df.collect()
    ]
    assert matched_texts == [["WHAT is   the café's name", "Chez--Léo"]] * 2


def test_empty_inputs_return_no_hits(spark):
    docs_df = documents(spark, ["a b"])
    benchmark_df = spark.createDataFrame([], "item_id int, text string")
    assert find_contamination(docs_df, benchmark_df).first()[2:] == (2, 0, [], [])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


@pytest.mark.parametrize("window", [1, 2, 5, 70])
def test_automaton_finds_all_matches_and_source_sequences(window):
    rng = random.Random(window)
    sequences = [
        tuple(rng.choices(range(3), k=rng.choice([0, 3, 4, 9, 80]))) for _ in range(25)
    ]
    ids_by_ngram = defaultdict(set)
    for sequence_id, sequence in enumerate(sequences):
        for start in range(max(len(sequence) - window + 1, bool(sequence))):
            ids_by_ngram[sequence[start : start + window]].add(sequence_id)
    parts = rng.choices([*sequences, (-1,), (0,), (1, 2)], k=60)
    text = sum((part[rng.randint(0, 1) :] for part in parts), ())
    spans = {
        (i, i + n)
        for n in set(map(len, ids_by_ngram))
        for i in range(len(text) - n + 1)
    }

    offsets = np.cumsum([0, *map(len, sequences)])
    automaton = Automaton(np.array(sum(sequences, ())), offsets, window)
    matches = sorted(zip(*automaton.matches(np.array(text))))
    assert [
        (begin, end, set(automaton.sequences_of([state])))
        for begin, end, state in matches
    ] == [
        (a, b, ids_by_ngram[text[a:b]])
        for a, b in sorted(spans)
        if text[a:b] in ids_by_ngram
    ]


def test_large_benchmark_uses_single_scan_without_intermediate_writes(spark):
    words_expr = (
        "transform(sequence(0, 99), n -> concat('w', pmod(xxhash64(id, n), 50000)))"
    )
    benchmark_df = spark.range(9000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    contaminated_texts = [
        f"so {row.text}"
        for row in benchmark_df.filter("item_id IN (7, 8999)").collect()
    ]
    with written_plans() as writes:
        result_df = find_contamination(
            documents(spark, [*contaminated_texts, "w1 w2"]), benchmark_df
        )
    assert not writes and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    hits = [(row.n_hit, row.item_ids) for row in collect_sorted_by_id(result_df)]
    assert hits == [(100, ["7"]), (100, ["8999"]), (0, [])]
