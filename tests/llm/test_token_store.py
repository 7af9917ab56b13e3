"""Round-trip tests that check the token store exactly matches the tokenizer's output."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from dockwatch.llm import queries
from dockwatch.llm.token_store import (
    CachingEncoder,
    read_tokens,
    resolve_tokenizer_path,
    write_tokens,
)
from tests.llm.support import (
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.TOKENIZER)


def _encode_texts(path: str, texts: list, eos_id: int = 0) -> list[list[int]]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [[*encoding.ids, eos_id] for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    fragments = [
        *"ab sS'.,!1<|>é日\n\n\t    \x85\x1c\x00",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(Tokenizer.from_file(path), end_id=7, cached_pieces=3000)
    for size in (0, 1, 30, 30, 30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, size))) for _ in range(600)
        ]
        token_ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == _encode_texts(path, texts, 7)


def test_edge_case_rows_round_trip_in_id_order_with_contiguous_offsets(
    spark, tmp_path, tokenizer_path
):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        [random_text(rng, size) for size in [*range(1, 60), 200_000]]
    )
    rng.shuffle(rows)
    write_tokens(documents(spark, rows), f"{tmp_path}/store", tokenizer_path, shards=5)
    actual = read_tokens(spark, f"{tmp_path}/store").orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    assert [row.doc_id for row in actual] == [
        *sorted(i for i in doc_ids if i is not None),
        None,
    ]
    stored_tokens = [(row.doc_id, row.ids) for row in actual]
    assert sorted_rows(stored_tokens) == sorted_rows(
        zip(doc_ids, _encode_texts(tokenizer_path, texts))
    )
    end_offsets = list(itertools.accumulate(len(row.ids) for row in actual))
    assert [row.start + row.n_tokens for row in actual] == end_offsets
    assert len(list(tmp_path.glob("store/tokens/*.orc"))) == 5


def test_skewed_doc_id_is_split_across_shards(spark, tmp_path, tokenizer_path):
    docs = spark.range(6000, numPartitions=12).selectExpr(
        "greatest(id, 4000) doc_id", "'a' text"
    )
    write_tokens(docs, f"{tmp_path}/store", tokenizer_path, shards=6)
    shard_sizes = [
        row.documents for row in spark.read.orc(f"{tmp_path}/store/manifest").collect()
    ]
    assert len(shard_sizes) == 6 and max(shard_sizes) < 1700
    actual = read_tokens(spark, f"{tmp_path}/store").orderBy("start").collect()
    assert [row[:2] for row in actual] == [(max(n, 4000), 2 * n) for n in range(6000)]


def test_stripes_are_read_in_parallel_with_predicate_pushdown(
    spark, tmp_path, tokenizer_path, configure, capsys
):
    docs = spark.range(20_000).selectExpr("2 * id AS doc_id", "md5(string(id)) AS text")
    write_tokens(
        docs, f"{tmp_path}/store", tokenizer_path, shards=1, stripe_bytes=50_000
    )
    (shard_path,) = tmp_path.glob("store/tokens/*.orc")
    orc_file = orc.ORCFile(shard_path)
    assert orc_file.nstripes > 3
    assert orc_file.read(["doc_id"])[0].to_pylist() == list(range(0, 40_000, 2))

    configure("spark.sql.files.maxPartitionBytes", "100k")
    tokens_df = read_tokens(spark, f"{tmp_path}/store")
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 3
    filtered_df = tokens_df.filter("doc_id = 31000")
    filtered_df.explain("formatted")
    assert "EqualTo(doc_id,31000)" in capsys.readouterr().out
    assert filtered_df.count() == 1


def test_empty_table_produces_empty_store(spark):
    assert queries.store_tokens(documents(spark, [])).collect() == []


def test_job_indexes_all_sample_documents(spark, sample_data, tokenizer_path):
    doc_ids, texts = zip(
        *sorted(sample_rows(sample_data, "documents", "doc_id", "text"))
    )
    encoded = _encode_texts(tokenizer_path, texts)
    start_offsets = itertools.accumulate(map(len, encoded), initial=0)
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in encoded]
    actual = queries.token_index(spark, sample_data)
    assert actual.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted_rows(actual) == sorted_rows(
        zip(doc_ids, start_offsets, map(len, encoded), checksums)
    )
