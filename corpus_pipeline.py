"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the dataset directory
containing the ``labels`` and ``benchmark`` tables. All but the last return rows of ``documents``,
passing extra columns through. Texts are never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockwatch.llm.decontamination import drop_contaminated
from dockwatch.llm.minhash import drop_near_duplicates
from dockwatch.llm.mixing import plan_mix
from dockwatch.llm.progress import load_or_compute
from dockwatch.llm.queries import source_weights, store_tokens, load_training_labels
from dockwatch.llm.tables import read_table
from dockwatch.llm.toxicity import drop_toxic
from dockwatch.session import build_session
from dockwatch.storage import filesystem
from dockwatch.storage.scratch import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as an empty string, and a null language uses the default threshold.
    Duplicate rows and rows with a null id are scored like any other row.
    """
    return drop_toxic(docs, load_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Each group keeps the row with the smallest id (nulls last), and duplicate rows collapse to one.
    Null and blank texts never match, so all of them are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Each row is evaluated on its text alone, regardless of id. Null and blank texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep their id.

    A null source is treated as its own source, and duplicate rows and rows with a null id all
    count. Null and blank texts contribute no words and are dropped.
    """
    return plan_mix(docs, source_weights).apply(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token ids and return each one's position, length and checksum.

    Null text is encoded as just the end token. Rows with the same id are stored contiguously, and
    rows with a null id come last.
    """
    return store_tokens(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]
# Tables that each stage reads in addition to the documents.
EXTRA_INPUTS = {"toxicity": ["labels"], "decontamination": ["benchmark"]}


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    The token store is written to ``output``, or to scratch space that is removed when the
    application exits. Each intermediate result is deleted once the next is written, unless
    ``progress`` specifies a checkpoint directory. A rerun with that directory skips stages whose
    input files are unchanged, so it resumes after a crash, and a new benchmark does not rerun
    deduplication. Code changes do not invalidate checkpoints; use a new directory in that case.
    """
    *selection_stages, (_, encode) = STAGES
    load_table = partial(read_table, spark, sf_dir)
    scratch = scratch_folder(spark, "stages")
    docs = load_table("documents")
    previous_name = None
    for name, stage in selection_stages:
        inputs = [docs, *map(load_table, EXTRA_INPUTS.get(name, ()))]
        path = f"{progress or scratch.path}/{name}"
        docs = load_or_compute(partial(stage, spark, docs, sf_dir), inputs, path)
        if previous_name:
            scratch.remove_entry(previous_name)
        previous_name = name
    index = encode(spark, docs, sf_dir, output)
    scratch.remove()
    return index


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a dataset directory and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder in which to create token_store")
    parser.add_argument(
        "--progress", help="folder that keeps finished stages for later runs"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if filesystem.exists(spark, f"{args.output}/token_store"):
        parser.error(f"{args.output} already holds a token store")
    index = run(spark, args.data_dir, args.output, args.progress)
    num_docs, num_tokens = index.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(f"{num_docs} documents, {num_tokens} tokens")


if __name__ == "__main__":
    main()
