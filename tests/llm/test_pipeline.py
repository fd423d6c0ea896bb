"""End-to-end tests on a synthetic corpus with a case for each of the five pipeline stages."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import frame, edge_case_documents, prose


@pytest.fixture
def run(spark, documents, tokenizer, tmp_path):
    """Return a function that runs the pipeline and decodes the packed tokens by doc_id."""

    def run_pipeline(rows, labels, benchmark_items) -> dict:
        tables = {
            "documents": documents(
                rows, "lang", "verdict", "finding", "length", "item"
            ),
            "labels": frame(spark, {"doc_id": "int64", "toxic": "int32"}, labels),
            "benchmark": frame(
                spark, {"item_id": "int64", "text": "string"}, benchmark_items
            ),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        ids_by_doc = {}
        for chunk in (
            corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
        ):
            ids_by_doc.setdefault(chunk.doc_id, []).extend(
                np.frombuffer(chunk.ids, "<u4").tolist()
            )
        return {
            doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
        }

    return run_pipeline


def test_applies_all_stages_and_preserves_clean_documents(run):
    rng = random.Random(12)
    clean = {doc_id: f"{prose(rng, 30)}\n{prose(rng, 30)}" for doc_id in range(60)}
    toxic = {doc_id: f"{prose(rng, 30)} dimwit" for doc_id in range(100, 120)}
    labels = [*((n, 0) for n in range(40)), *((n, 1) for n in range(100, 115))]
    unique_line = prose(rng, 30)
    question = prose(rng, 12)
    stage_cases = {
        200: f"{clean[0].splitlines()[0]} more\n{unique_line}",
        201: clean[1].replace("\n", " "),
        202: f"{prose(rng, 40)} {question}",
    }
    rows = [
        *clean.items(),
        *toxic.items(),
        *stage_cases.items(),
        *edge_case_documents(3000),
    ]
    result = run(rows, labels, [(1, question)])
    assert {n: text for n, text in result.items() if n in range(1000)} == {
        **clean,
        200: unique_line,
    }
    assert result.keys() - range(1000) == {None, -3, 9000, 9003, 9004, 9005, 9006}
    assert result[9005] == dict(rows)[9005]


def test_empty_corpus_returns_no_documents(run):
    assert run([], [], []) == {}
