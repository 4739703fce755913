"""Find benchmark items that texts quote, exactly or with a few characters changed.

An item, or each overlapping passage of a long one, is looked for with a
budget of edits (``edit_rate`` of its length).  Items of more than ``PART``
characters are also looked for in part, by passages that start so close to each
other that any ``PART`` characters copied from an item are found.

Method: q-gram lemma filtering.  An edit spoils at most Q of the character
q-grams of a passage, so a quotation within the budget still shares a known
number of them, and all near one diagonal: the place in the text less the place
in the passage.  Shared q-grams are counted in overlapping bands of diagonals.
Only bands with enough of them are verified, by an alignment that stays within
the band.

Benchmarks are sent to the tasks in blocks of at most ``BLOCK_CHARS``
characters; a larger benchmark means more passes, not more memory.

Defined results: letters A-Z match in either case and any white space matches
any other.  Null texts hold nothing, and blank items are nowhere.  Of an item
quoted whole and in part, the longest passage found is reported.  Items under
``EXACT_BELOW`` characters count only without edits, and those under ``Q`` only
where they don't begin or end inside a word or number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.llm.words import RangeHashes, row_slices, text_buffer

Q = 12
EXACT_BELOW = 40
PASSAGE = 200
#: Length of the passages for quotations in part, and the distance between their starts.
PART = 100
PART_STEP = 10
EDIT_RATE = 0.05
BLOCK_CHARS = 400_000
#: Passages aligned at once.
ALIGNED = 20_000
#: Stands between texts and equals no character.
GAP = 0xFFFFFFFF
FILTER_BITS = 20


def folded(text: bytes) -> np.ndarray:
    """Code points of UTF-8 text, A-Z in lower case and white space as plain spaces."""
    chars = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
    chars[(chars >= 65) & (chars <= 90)] += 32
    chars[(chars >= 9) & (chars <= 13)] = 32
    return chars


def gram_hashes(chars: np.ndarray, size: int = Q) -> np.ndarray:
    at = np.arange(max(0, len(chars) - size + 1))
    return RangeHashes(chars.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)).of(at, at + size)


def passages(chars: np.ndarray, size: int, step: int) -> list[np.ndarray]:
    """Parts of ``size`` characters every ``step``, the last one at the end; all of a shorter text."""
    last = max(0, len(chars) - size)
    return [chars[start : start + size] for start in (*range(0, last, step), last)]


class PassageIndex:
    """Q-grams of all passages, with the places where they stand."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.item, self.chars = [], []
        self.short: dict[int, dict[int, list[int]]] = {}  # items without a q-gram, by length and hash
        for item, text in items:
            chars = folded(text.encode())
            if len(chars) < EXACT_BELOW:
                inked = np.flatnonzero(chars != 32)
                chars = chars[inked[0] : inked[-1] + 1] if len(inked) else chars[:0]
            if len(chars) < Q:
                if len(chars):
                    self.short.setdefault(len(chars), {}).setdefault(int(gram_hashes(chars, len(chars))[0]), []).append(item)
                continue
            own = passages(chars, PASSAGE, PASSAGE // 2) + (passages(chars, PART, PART_STEP) if len(chars) > PART else [])
            self.item += [item] * len(own)
            self.chars += own
        size = np.array([len(c) for c in self.chars], np.int64)
        self.budget = np.where(size < EXACT_BELOW, 0, np.minimum((size * edit_rate).astype(np.int64), (size - Q) // Q))
        self.least = size - Q + 1 - self.budget * Q
        self.width = int(self.budget.max(initial=0)) + 1  # of half a band
        grams = [gram_hashes(c) for c in self.chars]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.passage = np.repeat(np.arange(len(grams)), np.array([len(g) for g in grams], np.int64))[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order].astype(np.int64)
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.first = np.append(self.first, len(hashes))
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def bands(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and first diagonal of each band with enough shared q-grams."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = gram_hashes(chars)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        gram = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[gram] == hashes[at]
        at, gram = at[known], gram[known]
        count = self.first[gram + 1] - self.first[gram]
        entry = np.arange(int(count.sum())) + np.repeat(self.first[gram] - (np.cumsum(count) - count), count)
        passage, diagonal = self.passage[entry], np.repeat(at, count) - self.place[entry] + PASSAGE
        half = diagonal // self.width
        bands = (1 << 40) * passage[None, :] + np.stack([half, half - 1])
        found, shared = np.unique(bands, return_counts=True)
        passage = found >> 40
        enough = shared >= self.least[passage]
        return passage[enough], (found[enough] & ((1 << 40) - 1)) * self.width - PASSAGE

    def short_items(self, chars: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, start and end of the first place in each row of each item without a q-gram."""
        word = np.zeros(len(chars) + 2, bool)
        word[1:-1] = ((chars >= 97) & (chars <= 122)) | ((chars >= 48) & (chars <= 57))
        edge = ~(word[:-1] & word[1:])
        for size, items in self.short.items():
            hashes = gram_hashes(chars, size)
            at = np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64)) & edge[: len(hashes)] & edge[size : size + len(hashes)])
            row = np.searchsorted(bounds, at, side="right") - 1
            first = np.unique(np.stack([row.astype(np.uint64), hashes[at]]), axis=1, return_index=True)[1] if len(at) else at
            for r, start in zip(row[first].tolist(), at[first].tolist()):
                for item in items[int(hashes[start])]:
                    yield r, item, start, start + size

    def align(self, chars: np.ndarray, passage: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each passage into a part of the text within its band, and where that part ends."""
        if len(passage) > ALIGNED:
            parts = [self.align(chars, passage[i : i + ALIGNED], diagonal[i : i + ALIGNED]) for i in range(0, len(passage), ALIGNED)]
            return tuple(np.concatenate(x) for x in zip(*parts))
        size = np.array([len(self.chars[p]) for p in passage])
        wide = 4 * self.width
        text = np.concatenate([np.zeros(PASSAGE + wide, np.uint32), chars, np.zeros(PASSAGE + 2 * wide, np.uint32)])
        pattern = np.zeros((len(passage), int(size.max())), np.uint32)
        for row, p in zip(pattern, passage):
            row[: len(self.chars[p])] = self.chars[p]
        step = np.arange(wide)
        start = diagonal - self.width + PASSAGE + wide
        cost, edits, end = np.zeros((len(passage), wide), np.int32), np.zeros(len(passage), np.int64), np.zeros(len(passage), np.int64)
        for i in range(pattern.shape[1]):
            change = cost + (text[start[:, None] + i + step] != pattern[:, i : i + 1])
            change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(change - step, axis=1) + step
            done = np.flatnonzero(size == i + 1)
            if len(done):
                best = cost[done].argmin(1)
                edits[done], end[done] = cost[done, best], diagonal[done] - self.width + best + i + 1
        return edits, end


def _search_texts(index: PassageIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffer(batch["text"])
            ids = batch["doc_id"].to_pylist()
            rows = []
            for part in row_slices(offsets):
                text = data[offsets[part.start] : offsets[part.stop]]
                leads = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
                bounds = leads[offsets[part.start : part.stop + 1] - offsets[part.start]]
                # the gap costs more edits than any budget, so nothing is found across two texts
                chars = np.insert(folded(text.tobytes()), np.repeat(bounds[1:-1], index.width), GAP)
                bounds = bounds + index.width * np.arange(len(bounds))
                best = {(r, item): (0, 0, start - int(bounds[r]), stop - int(bounds[r])) for r, item, start, stop in index.short_items(chars, bounds)}
                passage, diagonal = index.bands(chars)
                if len(passage):
                    edits, end = index.align(chars, passage, diagonal)
                    row = np.searchsorted(bounds, end - 1, side="right") - 1
                    size = np.array([len(index.chars[p]) for p in passage])
                    good = edits <= index.budget[passage]
                    for p, r, e, stop, n in zip(passage[good], row[good], edits[good], end[good], size[good]):
                        key, found = (int(r), index.item[p]), (-int(n), int(e), int(max(0, stop - n - bounds[r])), int(stop - bounds[r]))
                        best[key] = min(found, best.get(key, found))
                rows += [(ids[part.start + r], item, start, stop, e) for (r, item), (_, e, start, stop) in best.items()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "first_char", "end_char", "edits"])

    return search


def find_quotations(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """One row for each text and benchmark item in it: ``doc_id, item_id, first_char, end_char, edits``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    found = None
    for block in range(blocks):
        own = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        part = docs.mapInArrow(_search_texts(PassageIndex(own, edit_rate)), "doc_id long, item_id long, first_char long, end_char long, edits long") if own else docs.limit(0).selectExpr("doc_id", "doc_id item_id", "doc_id first_char", "doc_id end_char", "doc_id edits")
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items quoted in any document."""
    return find_quotations(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
