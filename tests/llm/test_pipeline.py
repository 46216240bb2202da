"""The corpus pipeline from a documents table in files to token ids, with odd rows and clashing column names."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from corpus_samples import documents, odd_texts

from tocoflow.llm.shared import mark_likely, with_row_key


@pytest.fixture(scope="module")
def table(documents, odd_texts, tmp_path_factory):
    # the password is made up for the test
    clean = [" ".join(f"t{t}w{i}" for i in range(60)) + f" password=abcdef{t}{t}" for t in range(30)]
    near = [text.replace(f"t{t}w59", "other") for t, text in enumerate(clean[:10])]
    folder = tmp_path_factory.mktemp("corpus")
    docs = documents([*odd_texts, *clean, *near, clean[3]], _key="7", _row="'own'").repartition(5)
    docs.selectExpr("nullif(doc_id, 28) AS doc_id", "text", "lang", "source", "n_chars", "_key", "_row").write.parquet(
        str(folder / "documents.parquet"))
    return folder, clean


def test_every_stage_keeps_the_right_documents(spark, table):
    folder, clean = table
    docs, left = spark.read.parquet(str(folder / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        path = str(folder / name.replace(" ", "-"))
        stage(spark, docs, str(folder)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and {r["_key"] for r in docs.collect()} == {7}
        left[name] = Counter(r["text"] for r in docs.collect())
    assert not {None, "", "word"} & left["quality rules"].keys() and left["quality rules"][clean[3]] == 2
    assert left["near-duplicates"].keys() >= set(clean) and max(left["near-duplicates"].values()) == 1
    assert not any("other" in text for text in left["near-duplicates"])
    assert left["secrets"].total() == left["near-duplicates"].total() and not any("abcdef" in t for t in left["secrets"])
    assert left["source mix"].keys() <= left["secrets"].keys() and max(left["source mix"].values()) <= 3
    tokens = corpus_pipeline.run(spark, str(folder))
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids"] and tokens.count() == left["source mix"].total()


def test_row_keys_of_files_are_unique_and_lasting(spark, table):
    docs = spark.read.parquet(str(table[0] / "documents.parquet"))
    keyed, key = with_row_key(docs, "unused")
    assert key == "_key_" and set(keyed.inputFiles()) == set(docs.inputFiles())
    first = {r[key]: r["text"] for r in keyed.select(key, "text").collect()}
    assert len(first) == docs.count() and first == {r[key]: r["text"] for r in keyed.where("length(text) >= 0 OR text IS NULL").collect()}


def test_filter_of_ids_misses_none(spark):
    marked = mark_likely(spark.range(20_000), "id", spark.range(0, 20_000, 40)).where("_likely")
    ids = {r["id"] for r in marked.collect()}
    assert ids >= set(range(0, 20_000, 40)) and len(ids) < 700
