import pytest
from brute_force import SCHEMA, made_up_texts, rows, without_repeated_lines, without_repeated_passages

from loadpanel.llm import line_dedup, substring_dedup

TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(TEXTS), SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("bucket", [4096, 2])
def test_repeated_passages(spark, docs, monkeypatch, bucket):
    monkeypatch.setattr(substring_dedup, "BUCKET_STRINGS", bucket)
    found = substring_dedup.remove_repeated_passages(spark, docs, window=20).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == without_repeated_passages(TEXTS, 20)


def test_repeated_passages_in_several_batches(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [(i, f"own{i} {passage}") for i in range(40, 0, -1)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        found = substring_dedup.remove_repeated_passages(spark, spark.createDataFrame(rows(texts), SCHEMA), window=20).collect()
    finally:
        spark.conf.set(size, before)
    assert {r[0]: tuple(r)[1:] for r in found} == without_repeated_passages(sorted(texts), 20)


def test_repeated_lines(spark, docs):
    found = line_dedup.drop_repeated_lines(spark, docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == without_repeated_lines(TEXTS, 20, 3)
    assert {r.row.row for r in found} == {"other"}


@pytest.mark.parametrize("common", [1, 10**9])
def test_repeated_lines_whether_broadcast_or_not(spark, docs, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    found = line_dedup.drop_repeated_lines(spark, docs, batches=7).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == without_repeated_lines(TEXTS, 20, 3)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_first_batch_with_a_line_settles_its_last_document(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for batch in ([(9, 1), (8, 1), (8, 2)], [(7, 1), (6, 3), (5, 3)], [(4, 1), (3, 2), (2, 3)]):
        runs.add(spark.createDataFrame([(doc, line, line) for doc, line in batch], "doc_id bigint, high bigint, low bigint"))
    named = [r.last_doc for level in runs.levels for run in level for r in run.collect() if r.last_doc]
    assert sorted(named) == [6, 8, 9]
    assert sorted((r.high, r.docs, r.last_doc) for r in runs.lines().collect()) == [(1, 4, 9), (2, 2, 8), (3, 3, 6)]
    runs.close()
