"""End-to-end pipeline tests on a dataset with one test case for each stage."""

import itertools
import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

import corpus_pipeline
from dockwatch.storage.scratch import shared_folder, write_scratch_table
from tests.llm.support import (
    documents,
    make_df,
    random_text,
    sorted_rows,
    with_edge_case_rows,
    split_words,
)


def _write_dataset(
    spark, folder, docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng, insult = random.Random(1), "grumblefoot"  # An insult made up for the test.
    question = random_text(rng, 20)
    clean_rows = [
        (n, random_text(rng, 70), "en", "a" if n < 10 else "b") for n in range(70)
    ]
    toxic_rows = [
        (n, f"{random_text(rng, 70)} {insult}", "en", "a") for n in range(100, 140)
    ]
    injected_rows = [
        (200, f"{clean_rows[0][1]} again", "en", "a"),
        (201, clean_rows[1][1], None, "a"),
        (202, f"{random_text(rng, 70)} {question}", "en", "a"),
        (203, None, None, None),
        clean_rows[2],
    ]
    labels = [(row[0], int(row in toxic_rows)) for row in clean_rows + toxic_rows[:30]]
    data_dir = _write_dataset(
        spark,
        tmp_path,
        clean_rows + toxic_rows + injected_rows,
        labels,
        [(1, question)],
    )

    index = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    doc_counts = Counter(row.doc_id for row in index)
    # Source a would get 5/7 of the 70 output rows, but its 10 documents are upsampled at most 3x.
    assert [doc_counts[n] for n in range(10)] == [3] * 10
    assert (
        doc_counts.keys() < set(range(70))
        and len(doc_counts) == 50
        and doc_counts.total() == 70
    )
    assert [row.doc_id for row in index] == sorted(doc_counts.elements())
    end_offsets = itertools.accumulate(row.n_tokens for row in index)
    assert [row.start for row in index] == [0, *end_offsets][:-1]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    rng, insult = random.Random(2), "grumblefoot"  # An insult made up for the test.
    question = random_text(rng, 20)
    rows = with_edge_case_rows(
        [random_text(rng, size) for size in [*[70] * 40, 100_000]]
    )
    toxic_rows = [(n, f"{random_text(rng, 70)} {insult}") for n in range(100, 130)]
    contaminated_rows = [(None, question), (200, question.upper())]
    labels = [(n, int(n >= 100)) for n in [*range(40), *range(100, 130)]] + [
        (None, 1),
        (7, None),
    ]
    benchmark_items = [(1, question), (2, None), (None, "")]
    data_dir = _write_dataset(
        spark, tmp_path, rows + toxic_rows + contaminated_rows, labels, benchmark_items
    )
    expected_by_stage = {
        "toxicity": rows + contaminated_rows,
        "near_duplicates": [*set(rows), *toxic_rows, contaminated_rows[1]],
        "decontamination": rows + toxic_rows,
        "mixing": [
            row for row in rows + toxic_rows + contaminated_rows if split_words(row[1])
        ],
        "token_ids": rows + toxic_rows + contaminated_rows,
    }

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    columns = "doc_id" if name == "token_ids" else "*"
    expected = documents(spark, expected_by_stage[name])
    assert sorted_rows(actual.select(columns)) == sorted_rows(expected.select(columns))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, _write_dataset(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


class _StubPipeline:
    """Pipeline with stub stages that record each call and drop the doc_id equal to their index."""

    def __init__(self, spark, folder, monkeypatch):
        rows = [(n, f"text {n}") for n in range(6)]
        self._spark = spark
        self._data_dir = _write_dataset(spark, folder, rows, [(1, 0)], [(1, "item")])
        *selection_stages, tokenization_stage = corpus_pipeline.STAGES
        self.names = [name for name, _ in selection_stages]
        stub_stages = [(name, partial(self._stage, name)) for name in self.names]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [*stub_stages, tokenization_stage]
        )

    def _stage(self, name, spark, docs, data_dir):
        self._ran.append(name)
        filtered_df = write_scratch_table(
            docs.filter(docs.doc_id != self.names.index(name)), "rehearsal"
        )
        return (
            filtered_df.filter("isnull(raise_error('cut short'))")
            if name == self._failing
            else filtered_df
        )

    def stages_run(self, failing: str | None = None, **run_kwargs) -> list[str]:
        self._ran, self._failing = [], failing
        index = corpus_pipeline.run(self._spark, self._data_dir, **run_kwargs)
        assert sorted_rows(index.select("doc_id")) == [(4,), (5,)]
        return self._ran


def test_rerun_executes_only_incomplete_and_stale_stages(spark, tmp_path, monkeypatch):
    pipeline = _StubPipeline(spark, tmp_path, monkeypatch)
    progress_dir = f"{tmp_path}/progress"
    with pytest.raises(Exception, match="cut short"):
        pipeline.stages_run(failing="near_duplicates", progress=progress_dir)
    assert pipeline.stages_run(progress=progress_dir) == pipeline.names[1:]
    assert pipeline.stages_run(progress=progress_dir) == []

    new_item_df = make_df(spark, [(2, "another item")], "item_id bigint, text string")
    new_item_df.write.parquet(f"{tmp_path}/benchmark.parquet", mode="append")
    assert pipeline.stages_run(progress=progress_dir) == ["decontamination", "mixing"]


def test_run_cleans_up_intermediate_data(spark, tmp_path, monkeypatch):
    pipeline = _StubPipeline(spark, tmp_path, monkeypatch)
    shared_dir = Path(shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    assert pipeline.stages_run(output=f"{tmp_path}/out") == pipeline.names
    assert set(shared_dir.iterdir()) == paths_before
