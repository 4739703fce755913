import base64
import hashlib

import numpy as np

from loadpanel.llm import vector_search, warc
from loadpanel.session import scratch_dir


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8))
    vectors = np.round(centres[rng.integers(0, 5, 900)] + rng.normal(size=(900, 8)) / 4, 3)
    vectors[100:160] = vectors[100]  # ties
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [1.0, 2.0]), (2050, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>").repartition(3)
    whole = np.floor(vectors * 256)
    expected = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.search_top_k(table, table.where("vec_id % 50 = 0")).collect()} == expected


def test_archives_return_pages_and_refer_to_copies(spark):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://b", "other é"), (4, "http://c", None), (5, "http://d", ""), (6, "http://e", "same")]
    path = scratch_dir(spark, "archive")
    warc.archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    read = spark.read.format("warc").load(path)
    found = {r.record_id.split(":")[-1]: r for r in read.collect()}
    digest = lambda html: "sha1:" + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert {int(k): (r.payload_bytes, r.payload_digest, r.target_uri) for k, r in found.items()} == {i: (len((h or "").encode()), digest(h), u) for i, u, h in pages}
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {"1": "urn:page:6", "2": "urn:page:6", "4": "urn:page:5"}
    assert bytes(found["3"].payload).decode() == "other é"
    assert read.where("record_type = 'response' and target_uri like 'http://b%'").count() == 1


def test_archives_grow_by_each_delivery(spark):
    path = scratch_dir(spark, "archive")
    for i in (1, 2, 3):
        warc.archive_pages(spark, spark.createDataFrame([(i, "http://a", f"page {i}")], "page_id long, url string, html string"), path)
    read = lambda: spark.read.format("warc").load(path)
    assert {r.record_id for r in read().collect()} == {f"urn:page:{i}" for i in (1, 2, 3)}
    other = scratch_dir(spark, "archive")
    warc.archive_pages(spark, spark.createDataFrame([(4, "http://a", "page 4")], "page_id long, url string, html string"), other)
    digest = "unhex(sha1('page 4')) payload_digest"
    spark.read.format("warc").load(other).selectExpr("record_id", "record_type", "target_uri", "refers_to", digest, "payload_bytes", "payload").write.format("warc").mode("overwrite").save(path)
    assert [r.record_id for r in read().collect()] == ["urn:page:4"]
