"""End-to-end and per-stage pipeline tests on a synthetic corpus with known bad records."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    create_labels_df,
    edge_case_rows,
    generate_prose,
    generate_toxic_corpus,
)
from weirline.llm.tables import DOCUMENT_COLUMNS

CLEAN_DOC_IDS = [n for n in range(240) if n % 8]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    corpus = generate_toxic_corpus(1, 240)
    text = generate_prose(random.Random(2), 400)
    corpus += [
        (500, " | ".join(text.split())),
        (501, "too short"),
        (502, f"{text} zorkish vrax zorkish"),
        (503, text),
        (504, text),
        (505, f"{text} and a little more"),
        (506, None),
    ]
    create_documents_df(spark, corpus).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = create_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(240)])
    labels_df.selectExpr("*", "1 AS quality").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_packs_only_clean_deduplicated_documents(spark, planted_dir, vocabulary):
    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert sorted(row.doc_id for row in packed_df.collect()) == [*CLEAN_DOC_IDS, 503]


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.drop_low_quality, [9005, 9007, 9007, 9007, None]),
        (corpus_pipeline.drop_toxic, [doc_id for doc_id, _ in edge_case_rows()]),
        (
            corpus_pipeline.drop_near_duplicates,
            [-5, *range(9001, 9008), 9007, None, None],
        ),
    ],
)
def test_filters_handle_edge_case_rows(spark, planted_dir, stage, kept):
    result_df = stage(spark, create_documents_df(spark, edge_case_rows()), planted_dir)
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert collect_multiset(result_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id in kept
    )


def test_packing_handles_edge_case_rows(spark, planted_dir, vocabulary):
    docs = create_documents_df(spark, edge_case_rows())
    first_chunks_df = corpus_pipeline.pack(spark, docs, planted_dir).filter("piece = 0")
    assert collect_multiset(first_chunks_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id, _ in edge_case_rows()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, planted_dir, vocabulary, name, stage):
    assert stage(spark, create_documents_df(spark, []), planted_dir).count() == 0
