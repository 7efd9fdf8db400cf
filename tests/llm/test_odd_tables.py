"""Every corpus job and pipeline stage on tables with nulls, repeated rows,
empty and very long texts and columns that share names with the jobs' own, and
on empty tables.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {"documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int",
          "pages": "page_id long, url string, html string",
          "embeddings": "vec_id long, embedding array<float>, label int"}
#: Names that the jobs give to columns of their own.
CLASHING = ("id size sources copies copy words key keys task family component node left right block shingles "
            "next_text edited score held_out kept shard slot bin n s word y x cluster pattern draw more").split()


def documents() -> list[tuple]:
    draw = np.random.default_rng(4)
    rows = []
    for i in range(60):
        words = [f"w{k}" for k in draw.integers(0, 300, 40)]
        words[3] = "awful" if i % 4 == 0 else words[3]
        rows.append((i, " ".join(words) + (" !!! | | |" * 9 if i % 5 == 0 else ""), "en", f"s{i % 3}", 1))
    rows += [rows[7], rows[7], (60, rows[7][1], None, None, None), (61, None, "en", "s1", None),
             (62, "", "en", "s1", 0), (63, " \n\t ", "en", "s0", 4), (64, "Straße 東京 \U0001f600", "de", "s2", 9),
             (None, "a text without an id", "en", "s0", 20), (None, None, None, None, None),
             (65, " ".join(f"v{k % 5000}" for k in range(200_000)), "en", "s1", None)]
    return rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    rows = documents()
    filled = {
        "documents": rows,
        "labels": [(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(60)]
        + [(7, 1, 0), (8, None, None), (None, 1, 1), (9999, 0, 1)],
        "pages": [(1, "u", "<p>One</p><p>Two"), (1, "u", "<p>One</p><p>Two"), (2, None, None), (None, "u", ""),
                  (3, "u", "<div>" * 3000 + "deep" + "</b>" * 10)],
        "embeddings": [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (2, [1.0, 0.01], 0), (3, None, 0), (4, [], 0),
                       (5, [1.0, None], 0), (6, [0.0, 0.0], 0), (None, [5.0, 5.0], 1), (7, [1.0, 0.0], None)]}
    paths = {}
    for kind in ("odd", "empty"):
        paths[kind] = str(tmp_path_factory.mktemp(kind))
        for name, schema in TABLES.items():
            table = spark.createDataFrame(filled[name] if kind == "odd" else [], schema)
            extra = {c: F.lit(f"{c} of the table") for c in CLASHING}
            table.withColumns(extra).write.parquet(f"{paths[kind]}/{name}.parquet")
    return paths


@pytest.mark.parametrize("job, table", [
    (jobs.page_main_text, "pages"), (jobs.near_duplicate_documents, "documents"),
    (jobs.source_mix, "documents"), (jobs.document_shards, "documents"),
    (jobs.document_likelihood, "documents"),
    (jobs.document_quality, "documents"), (jobs.document_toxicity, "documents"),
    (jobs.near_duplicate_embeddings, "embeddings"), (jobs.document_tokens, "documents")])
def test_jobs_answer_for_every_row(spark, folders, job, table):
    key = spark.read.parquet(f"{folders['odd']}/{table}.parquet").columns[0]
    expected = [r[0] for r in spark.read.parquet(f"{folders['odd']}/{table}.parquet").select(key).collect()]
    found = job(spark, folders["odd"]).collect()
    assert sorted(str(r[key]) for r in found) == sorted(map(str, expected))
    for name in ("score", "base_score"):
        if name in (found[0].asDict()):
            assert all(r[name] is not None and np.isfinite(r[name]) for r in found)
    assert job(spark, folders["empty"]).collect() == []


def test_packing_places_every_word_once(spark, folders):
    pieces = jobs.packed_documents(spark, folders["odd"]).collect()
    assert sum(p.n_words for p in pieces) == sum(len((r[1] or "").split()) for r in documents())
    placed = sorted((p.bin, p.offset, p.n_words) for p in pieces if p.bin is not None)
    for (bin_, offset, n), (next_bin, next_offset, _) in zip(placed, placed[1:]):
        assert next_offset == (offset + n if bin_ == next_bin else 0)
    assert jobs.packed_documents(spark, folders["empty"]).collect() == []


def test_pipeline_stages_keep_the_table_and_clean_documents(spark, folders):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    toxic, poor = ({i for i in range(60) if i % k == 0} for k in (4, 5))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folders["odd"])
        assert found.schema.names == docs.schema.names
        rows = found.collect()
        assert {r["copy"] for r in rows} == {"copy of the table"}
        left[name] = [r.doc_id for r in rows]
    assert not toxic & set(left["toxicity"]) and set(range(60)) - toxic <= set(left["toxicity"])
    assert not poor & set(left["quality"]) and set(range(60)) - poor <= set(left["quality"])
    assert left["near duplicates"].count(7) == 1 and 60 not in left["near duplicates"]
    assert set(range(60)) <= set(left["near duplicates"])
    assert max(left["source mix"].count(i) for i in range(60) if i != 7) <= 2


def test_pipeline_runs_from_end_to_end(spark, folders):
    assert corpus_pipeline.run(spark, folders["odd"]).count() > 0
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
