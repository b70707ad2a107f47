"""Tests for token store round trips, Parquet layout and selective reads."""

from __future__ import annotations

import random
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stintlab.llm.token_store import ShardLayout, write_tokens
from stintlab.llm.tokenizing import TokenizerFile
from tests.comparing import collect_rows
from tests.llm.corpus import documents, generate_sentences

END = 2


@pytest.fixture(scope="module")
def pairs() -> list[tuple]:
    rng = random.Random(7)
    edge_cases = [
        (None, "no id"),
        (-3, None),
        (-2, ""),
        (-1, "a"),
        (-1, "a"),
        (-1, "b <|endoftext|>"),
    ]
    return edge_cases + [
        (n, generate_sentences(rng, 20_000 if n == 150 else 12)) for n in range(300)
    ]


@pytest.fixture(scope="module")
def expected(spark, pairs) -> list[tuple]:
    tokenizer = TokenizerFile.read(spark).library
    sequences = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        for _, text in pairs
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (pair[0], offset, len(ids), ids)
        for pair, offset, ids in zip(pairs, offsets, sequences)
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def layout(request) -> ShardLayout:
    return ShardLayout(
        request.param, row_group_bytes=16 << 10, page_bytes=2 << 10, page_documents=4
    )


@pytest.fixture(scope="module")
def store(spark, pairs, layout, tmp_path_factory):
    docs_df = documents(spark, random.Random(8).sample(pairs, len(pairs)))
    return write_tokens(
        docs_df, str(tmp_path_factory.mktemp("store")), END, layout=layout, shards=3
    )


def test_writes_all_token_ids_in_document_order(store, expected):
    assert collect_rows(store.documents().orderBy("start")) == expected
    on_disk = pq.read_table(f"{store.folder}/tokens")
    assert on_disk["ids"].to_pylist() == [ids for *_, ids in expected]


def test_encoding_row_groups_and_page_indexes_match_layout(store, layout):
    shards = [
        pq.read_metadata(path)
        for path in pq.ParquetDataset(f"{store.folder}/tokens").files
    ]
    assert len(shards) == 3 < sum(shard.num_row_groups for shard in shards)
    doc_id_chunk, ids_chunk = (shards[0].row_group(0).column(index) for index in (0, 3))
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[layout.encoding]
    assert expected_encoding in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index


def test_metadata_read_uses_column_pruning_and_predicate_pushdown(
    store, expected, capsys
):
    metadata_df = store.documents().filter("doc_id = 7").drop("ids")
    assert collect_rows(metadata_df) == [expected[13][:3]]
    metadata_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_range_read_matches_token_stream_slice(store, expected):
    stream = [token for *_, ids in expected for token in ids]
    for start, end in (
        (1, 9),
        (5000, len(stream) - 5000),
        (len(stream), len(stream) + 5),
    ):
        chunks = collect_rows(store.stretch(start, end).orderBy("start"), "ids")
        assert [token for (ids,) in chunks for token in ids] == stream[start:end]


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    assert write_tokens(documents(spark, []), str(tmp_path), END).documents().isEmpty()
    with pytest.raises(AnalysisException, match="exists"):
        write_tokens(documents(spark, [(1, "text")]), str(tmp_path), END)
