"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from dockwatch.llm import queries
from dockwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    documents,
    make_df,
    ascii_lower,
    random_text,
    sample_rows,
    sorted_rows,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def _tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text)))


def _expected_overlap(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = _tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids - {None}))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return results


@pytest.mark.parametrize("automaton_text_bytes", [1 << 20, 200])
def test_finds_nested_and_overlapping_ngrams_in_edge_case_rows(
    spark, automaton_text_bytes
):
    rng = random.Random(1)
    items = [(n, random_text(rng, rng.randint(3, 12), 5)) for n in range(14)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "éCOLE"),
        (3, "w6 w6"),
        (None, "w5 w5 w5"),
        items[0],
    ]
    texts = [
        random_text(rng, rng.randrange(60), 7).replace(" ", rng.choice(" -\n"))
        for _ in range(150)
    ]
    rows = with_edge_case_rows(
        [*texts, random_text(rng, 100_000, 9).upper(), "École", "école."]
    )
    result_df = find_contamination(
        documents(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        window=4,
        automaton_text_bytes=automaton_text_bytes,
    )
    assert sorted_rows(result_df.drop("spans")) == sorted_rows(
        _expected_overlap(rows, items, 4)
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "Größe \U0001f6b2: WHO rode -- the bike? Nobody; ask Zoë, twice."
    schema = "item_id string, question string, answer string"
    items_df = make_df(spark, [("q", "Who rode the bike?", "Ask Zoë")], schema)
    docs_df = documents(spark, [(1, "äöü"), (2, text)]).coalesce(1)
    _, row = find_contamination(docs_df, items_df, ["question", "answer"]).collect()
    spans = [(*span[:2], text[span.start : span.end]) for span in row.spans]
    assert spans == [(2, 6, "WHO rode -- the bike"), (7, 9, "ask Zoë")]
    assert row.item_ids == ["q"]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    clean_rows = [
        (1, "secret" + " filler" * 20),
        (2, None),
        (2, None),
        (None, "secretive"),
    ]
    docs_df = documents(spark, [*clean_rows, (1, "secret" + " filler" * 19)])
    items_df = make_df(spark, [(1, "Secret")], ITEMS_SCHEMA)
    assert sorted_rows(drop_contaminated(docs_df, items_df)) == sorted_rows(
        documents(spark, clean_rows)
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5
    assert find_contamination(documents(spark, []), items_df).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    rows = sample_rows(sample_data, "documents", "doc_id", "text")
    overlaps = _expected_overlap(
        rows, sample_rows(sample_data, "benchmark", "item_id", "text"), 13
    )
    expected = [
        (
            *fields,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *fields, ids, contaminated in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(queries.benchmark_overlap(spark, sample_data)) == sorted_rows(
        expected
    )
