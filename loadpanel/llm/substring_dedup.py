"""Remove long passages that an earlier document already holds.

A passage is a window of ``window`` consecutive words.  A word goes when a
window over it also starts in a document with a smaller id.

Method: super-k-mer partitioning.  Every window has a minimiser, the smallest
hash of the short word runs inside it.  Neighbouring windows mostly share
their minimiser, so they travel together as one packed string to the bucket of
that minimiser, where equal windows meet and sorting finds the first document
of each.  Two things keep this small and even at any size:

* Only minimisers found in two documents or more can hold a repeated window;
  the others are dropped from their hashes alone, before any text moves.
* A minimiser with very many strings is dealt over several buckets by
  document.  What is still first in its bucket is then settled by a 128-bit
  hash of the window, with one document at most for each of those buckets.

Defined results: a null text has no words.  A row without an id is returned
whole and takes no part.  Rows with the same id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadpanel.llm.words import WHITE_SPACE, Alphabet, Words, range_hashes, split_words
from loadpanel.plans.stages import save_stage

WINDOW = 50
#: Words in a run whose hash can become a minimiser.
RUN = 8
#: Packed strings that one bucket takes of one minimiser.
BUCKET_STRINGS = 4096

WORDS = Alphabet(WHITE_SPACE)
WORDS_AGAIN = Alphabet(WHITE_SPACE, seed=11)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def super_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word in the row, number of windows and minimiser of each run of windows sharing one."""
    n = len(words.hash)
    none = np.zeros(0, np.int64)
    if n < window:
        return none, none, none, none
    run = min(RUN, window)
    at = np.arange(n - run + 1)
    lowest = sliding_min(range_hashes(words.hash, at, at + run), window - run + 1)
    row = words.row_of_word()[: len(lowest)]
    whole = np.arange(len(lowest)) + window <= words.first[row + 1]
    change = np.ones(len(lowest) + 1, bool)
    change[1:-1] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    edge = np.flatnonzero(change)
    head = edge[:-1][whole[edge[:-1]]]
    count = np.diff(edge)[whole[edge[:-1]]]
    return row[head], head - words.first[row[head]], count, lowest[head].view(np.int64)


def _find_runs(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["doc_id"], batch["text_key"]
            for words in split_words(batch["text"], WORDS):
                row, start, count, lowest = super_runs(words, window)
                row = pa.array(row + words.rows.start)
                yield pa.record_batch([ids.take(row), keys.take(row), pa.array(start), pa.array(count), pa.array(lowest)], names=["doc_id", "text_key", "start", "windows", "minimiser"])

    return find


def _pack_runs(window: int):
    """Cut the listed runs out of each text: one packed string a run."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"]
            for words in split_words(batch["text"], WORDS):
                part = runs.slice(words.rows.start, words.rows.stop - words.rows.start)
                row = part.value_parent_indices().to_numpy()
                flat = part.flatten()
                start, count = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
                head = words.first[row] + start
                begin, stop = words.start[head], words.end[head + count + window - 2]
                text = words.text.tobytes()
                packed = pa.array([text[a:b] for a, b in zip(begin.tolist(), stop.tolist())], pa.binary()).cast(pa.string())
                ids, keys = (batch[c].take(pa.array(row + words.rows.start)) for c in ("doc_id", "text_key"))
                yield pa.record_batch([flat.field("minimiser"), flat.field("share"), flat.field("shares"), ids, keys, pa.array(start), packed], names=["minimiser", "share", "shares", "doc_id", "text_key", "start", "packed"])

    return pack


def _window_hashes(column: pa.Array, alphabet: Alphabet, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and offset in the row of every window of the packed strings."""
    hashes, rows, offsets = [], [], []
    for words in split_words(column, alphabet):
        row = words.row_of_word()
        at = np.arange(len(row))
        at = at[at + window <= words.first[row + 1]]
        hashes.append(range_hashes(words.hash, at, at + window))
        rows.append(row[at] + words.rows.start)
        offsets.append(at - words.first[row[at]])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (hashes, rows, offsets))


def _first_holders(window: int):
    """Sort the windows of each bucket and report those that an earlier document holds.

    Batches arrive in the order of minimiser, share and document, so only the
    windows of the last pair are kept for the next batch, and no later batch
    holds an earlier document.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 3), np.uint64)
        last = None
        for batch in batches:
            if not len(batch):
                continue
            high, row, offset = _window_hashes(batch["packed"], WORDS, window)
            low = _window_hashes(batch["packed"], WORDS_AGAIN, window)[0]
            ids = batch["doc_id"].to_numpy()
            bucket = np.stack([batch["minimiser"].to_numpy(), batch["share"].to_numpy().astype(np.int64)], 1)
            if last is None or (bucket[0] != last).any():
                kept = kept[:0]
            n = len(kept)
            high, low, doc = (np.concatenate([a, b]) for a, b in ((kept[:, 0], high), (kept[:, 1], low), (kept[:, 2].view(np.int64), ids[row])))
            order = np.lexsort((doc, low, high))
            new = np.ones(len(order), bool)
            new[1:] = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
            first = np.empty(len(order), np.int64)
            first[order] = doc[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
            head = np.zeros(len(order), bool)
            head[order[new]] = True

            repeated = doc[n:] > first[n:]
            open_ = ~repeated & (batch["shares"].to_numpy()[row] > 1)
            place = batch["start"].to_numpy()[row] + offset
            # neighbouring repeated windows make one span
            begins = repeated.copy()
            begins[1:] &= ~repeated[:-1] | (row[1:] != row[:-1])
            ends = repeated.copy()
            ends[:-1] &= ~repeated[1:] | (row[1:] != row[:-1])
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
            keys = batch["text_key"]
            for a, b, hashed in ((begins, ends, False), (np.flatnonzero(open_), np.flatnonzero(open_), True)):
                hashes = [pa.array(x[n:][a].view(np.int64)) if hashed else pa.nulls(len(a), pa.int64()) for x in (high, low)]
                yield pa.record_batch([pa.array(ids[row[a]]), keys.take(pa.array(row[a])), pa.array(place[a]), pa.array(place[b] + window), *hashes], names=["doc_id", "text_key", "begin", "stop", "high", "low"])

            last = bucket[-1]
            same = np.concatenate([np.full(n, (bucket[0] == last).all()), (bucket == last).all(1)[row]]) & head
            kept = np.stack([high[same], low[same], doc[same].view(np.uint64)], 1)

    return find


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch["spans"].fill_null([]) if batch["spans"].null_count else batch["spans"]
        for words in split_words(batch["text"], WORDS):
            part = spans.slice(words.rows.start, words.rows.stop - words.rows.start)
            row, flat = part.value_parent_indices().to_numpy(), part.flatten()
            depth = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(depth, words.first[row] + flat.field("begin").to_numpy(), 1)
            np.add.at(depth, words.first[row] + flat.field("stop").to_numpy(), -1)
            keep = np.cumsum(depth)[:-1] == 0
            total = np.concatenate([[0], np.cumsum(keep)])
            removed = words.counts - np.diff(total[words.first])
            # each kept word is copied with one space before it, except the first of a text
            start, end = words.start[keep], words.end[keep]
            size = end - start + 1
            out = np.full(int(size.sum()), 32, np.uint8)
            to = np.cumsum(size) - size
            source = np.zeros(len(words.text) + 1, np.int64)
            np.add.at(source, start, 1)
            np.add.at(source, end, -1)
            inside = np.ones(len(out), bool)
            inside[to] = False
            out[inside] = words.text[np.cumsum(source)[:-1] > 0]
            stops = np.concatenate([[0], np.cumsum(size)])[total[words.first]]
            text = out.tobytes()
            kept = pa.array([text[a + 1 : b] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())], pa.binary()).cast(pa.string())
            rows = batch.slice(words.rows.start, len(kept))
            yield pa.record_batch([rows["doc_id"], pa.array(words.counts), pa.array(removed), kept], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each document: ``doc_id, n_words, n_removed`` and its kept words as ``text``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("text_key", F.xxhash64("text"))
    runs = save_stage(spark, docs.where("doc_id is not null and text is not null").mapInArrow(_find_runs(window), "doc_id long, text_key long, start long, windows long, minimiser long"), "window-runs")
    shared = (
        runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("strings"))
        .where("low < high")
        .select("minimiser", F.ceil(F.col("strings") / BUCKET_STRINGS).cast("int").alias("shares"))
    )
    wanted = (
        runs.join(shared, "minimiser")
        .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "windows", "minimiser", "share", "shares")).alias("runs"))
    )
    packed = docs.join(wanted, ["doc_id", "text_key"]).mapInArrow(_pack_runs(window), "minimiser long, share int, shares int, doc_id long, text_key long, start long, packed string")
    found = save_stage(
        spark,
        packed.repartition("minimiser", "share").sortWithinPartitions("minimiser", "share", "doc_id").mapInArrow(_first_holders(window), "doc_id long, text_key long, begin long, stop long, high long, low long"),
        "repeated-windows",
    )
    split = found.where("high is not null").withColumn("first", F.min("doc_id").over(Window.partitionBy("high", "low"))).where("doc_id > first")
    spans = (
        found.where("high is null").select("doc_id", "text_key", "begin", "stop")
        .union(split.select("doc_id", "text_key", "begin", "stop"))
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "stop")).alias("spans"))
    )
    return docs.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(_cut_spans, "doc_id long, n_words long, n_removed long, text string")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 50-word passages removed from all documents, with a digest of what each keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(spark, docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
