"""The corpus pipeline's stages on small made-up tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices([f"word{i}" for i in range(500)], k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables: repeated rows, a near copy, a repeated passage, a benchmark passage and nulls."""
    rng = random.Random(5)
    texts = [made_up_prose(rng, 80) for _ in range(12)]
    texts.append(texts[0] + " end")
    texts.append(made_up_prose(rng, 40) + " " + " ".join(texts[1].split()[:30]))
    texts.append("before " + made_up_prose(rng, 20))
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (7, made_up_prose(rng, 60), "en", "b", 1), (20, None, None, None, None), (21, "", "en", "a", 0), (None, made_up_prose(rng, 50), "en", "a", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(12)] + [(20, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(texts[14].split()[5:18])), (2, None), (3, "word7"), (4, "Word9, word8")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, tables).cache()
    ids = [r.doc_id for r in single.collect()]
    near = {0, 12} & set(ids)
    assert len(near) == 1  # one of the two near copies
    assert Counter(ids) == Counter([*near, *range(1, 12), 7, 13, 14, 20, 21, None])  # two texts share id 7, one has no id
    before = {(r.doc_id, r.text) for r in single.collect()}
    cut = {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, single, tables).collect()}
    ((_, whole),), ((_, rest),) = before - cut, cut - before
    assert rest.split() == whole.split()[:40] and whole.startswith(rest) and len(cut) == len(before)
    clean = {(r.doc_id, r.text) for r in corpus_pipeline.drop_contaminated(spark, single, tables).collect()}
    assert {i for i, _ in before - clean} == {14}
    mixed = [tuple(r)[:2] for r in corpus_pipeline.mix(spark, single, tables).collect()]
    assert {None, 7} < {i for i, _ in mixed} and len(mixed) == len(set(mixed))


def test_pipeline_keeps_the_columns_of_documents(spark, tables):
    done = corpus_pipeline.run(spark, tables)
    assert done.columns == ["doc_id", "text", "lang", "source", "n_chars", "taken"]
    assert done.count() == done.select("doc_id", "text").distinct().count() > 0


def test_stages_take_an_empty_table(spark, tables):
    none = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0
