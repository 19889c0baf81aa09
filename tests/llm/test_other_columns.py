"""Operators and pipeline stages leave columns alone that they don't know, whatever their names."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import corpus_pipeline
from tripflow.llm import  toxicity
from tripflow.session import work_dir

OTHERS = ["spans", "_gone", "_lines", "version_", "bad_share_bound", "toxicity", "removed_lines", "a.b", "node", "line", "set", "with space", "component", "_rule", "host"]
# Made-up texts and addresses.
TEXTS = ["first line of the made-up text here\nwrite to someone@example.org today", "first line of the made-up text here\nanother line", "", None]


def documents(spark):
    rows = [(i, text, *(f"{name} {i}" for name in OTHERS)) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'`{name}` string' for name in OTHERS)}")


def test_pipeline_stages_return_the_columns_of_the_documents(spark, scratch):
    docs = documents(spark)
    os.makedirs(f"{scratch}/tables", exist_ok=True)
    spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic long").write.parquet(f"{scratch}/tables/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, f"{scratch}/tables")
        assert result.columns == docs.columns
        for row in result.collect():
            assert all(row[other] == f"{other} {row.doc_id}" for other in OTHERS), name


def test_pipeline_keeps_the_last_table_only(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, lambda spark, docs, folder: docs) for name in ("first step", "second step", "third step")])
    folder = Path(work_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    assert corpus_pipeline.run(spark, scratch).count() == 2
    assert [p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before] == ["third-step"]
    assert Path(scratch, "documents.parquet").exists()
