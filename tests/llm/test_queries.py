"""Tests for the corpus queries and pipeline on the sample tables."""

from __future__ import annotations

import zlib
from array import array

import pandas as pd
import pytest

import corpus_pipeline
from stintlab.llm import queries, queries_sql
from stintlab.llm.tokenizing import TokenizerFile
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, sha256


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "name", ["near_duplicates", "contamination", "exact_duplicates", "secrets"]
)
def test_query_matches_reference_sql(spark, small, name):
    result_df = getattr(queries, name)(spark, small).drop("longest_match", "spans")
    assert_matches_sql(result_df, small, getattr(queries_sql, name.upper()))


@pytest.mark.parametrize(
    "query, table, truth, guess, fold, folds, least",
    [
        (queries.languages, "documents", "lang", "lang_pred", 2, 4, 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0, 5, 0.95),
        (queries.quality_scores, "labels", "quality", "predicted", 1, 3, 0.98),
    ],
)
def test_held_out_accuracy(
    spark, sample, query, table, truth, guess, fold, folds, least
):
    predictions = query(spark, sample).toPandas()
    assert sorted(predictions.doc_id) == sorted(
        pd.read_parquet(f"{sample}/documents.parquet").doc_id
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample}/{table}.parquet")
    )
    assert (held_out[guess] == held_out[truth]).mean() >= least


def test_held_out_labels_do_not_leak_into_predictions(spark, small, tmp_path):
    docs, labels = (
        pd.read_parquet(f"{small}/{name}.parquet") for name in ("documents", "labels")
    )

    def assign_folds(df, num_folds):
        return df.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % num_folds)

    docs.loc[assign_folds(docs, 4) == 2, "lang"] = "other"
    labels.loc[assign_folds(labels, 5) == 0, "toxic"] ^= 1
    labels.loc[assign_folds(labels, 3) == 1, "quality"] ^= 1
    docs.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    for query in (queries.languages, queries.toxicity_scores, queries.quality_scores):
        assert_same_rows(
            collect_rows(query(spark, str(tmp_path))), collect_rows(query(spark, small))
        )


def test_token_digests_match_reference_tokenizer(spark, small):
    tokenizer = TokenizerFile.read(spark).library
    expected_digests = []
    expected_stored = []
    offset = 0
    for doc in (
        pd.read_parquet(f"{small}/documents.parquet").sort_values("doc_id").itertuples()
    ):
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        serialized_ids = " ".join(map(str, ids))
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected_digests.append(
            (doc.doc_id, len(ids), sha256(serialized_ids), sha256(decoded))
        )
        expected_stored.append(
            (doc.doc_id, offset, len(ids) + 1, zlib.crc32(array("I", [*ids, 2])))
        )
        offset += len(ids) + 1
    assert_same_rows(
        collect_rows(queries.bpe_round_trip(spark, small)), expected_digests
    )
    assert_same_rows(collect_rows(queries.stored_tokens(spark, small)), expected_stored)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, sample, tmp_path):
    result_df = corpus_pipeline.run(spark, sample, str(tmp_path))
    source_docs = pd.read_parquet(f"{sample}/documents.parquet")
    outputs = {
        name: pd.read_parquet(tmp_path / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(list(docs) == list(source_docs) for docs in outputs.values())

    labels = pd.read_parquet(f"{sample}/labels.parquet")
    assert (
        labels.doc_id.isin(outputs["quality"].doc_id) == labels.quality
    ).mean() >= 0.98
    for previous_stage, stage, statement, predicate in (
        ("quality", "exact_dedup", queries_sql.EXACT_DUPLICATES, "kept"),
        ("exact_dedup", "near_dedup", queries_sql.NEAR_DUPLICATES, "kept"),
        (
            "near_dedup",
            "decontamination",
            queries_sql.CONTAMINATION,
            "NOT contaminated",
        ),
    ):
        with connect_duckdb(sample) as conn:
            conn.read_parquet(f"{tmp_path}/{previous_stage}/*.parquet").create_view(
                "documents"
            )
            expected = conn.sql(statement).filter(predicate).df().doc_id
        assert sorted(outputs[stage].doc_id) == sorted(expected)
        assert len(expected) < len(outputs[previous_stage])
    final_docs = outputs["decontamination"]
    assert list(final_docs.n_chars) == list(final_docs.text.str.len())
    assert sorted(collect_rows(result_df, "doc_id")) == sorted(
        (doc_id,) for doc_id in final_docs.doc_id
    )


LONG = " ".join(f"w{i}" for i in range(200_000))
ODD = [
    (1, None),
    (2, ""),
    (3, "Twin"),
    (4, "twin"),
    (4, "twin"),
    (5, " twin"),
    (6, "An item."),
]


@pytest.mark.parametrize(
    "pairs, staying",
    [
        ([], []),
        ([*ODD, (None, "twin"), (7, LONG)], [(4, "twin"), (None, "twin"), (7, LONG)]),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_inputs(spark, tmp_path, pairs, staying):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    documents(spark, pairs).write.parquet(f"{input_dir}/documents.parquet")
    documents(spark, [(1, "an item")], "item_id").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    spark.sql("SELECT 1L AS doc_id, int(NULL) AS quality").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == len(staying)
    result_df = spark.read.parquet(f"{output_dir}/decontamination")
    assert_same_rows(
        collect_rows(result_df),
        [(*pair, *CONFLICTING_COLUMN_NAMES) for pair in staying],
    )
