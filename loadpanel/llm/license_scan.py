"""Find licences in texts: names that stand word for word, and notices that texts quote in whole or in part.

Method: a suffix automaton over the words of all templates reads a text word
by word and knows at each word the longest template part that ends there.
Long parts that follow one another in the text and in the same template are
chained into a span.  A span over enough of its template adds the template's
label.  A text only enters the automaton where two neighbouring words also
stand side by side in a template.

Defined results: a null text is empty and has no words; it gets no label and
score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.llm.license_templates import NOTICES, PHRASES
from loadpanel.llm.words import PUNCTUATION, Alphabet, find, split_words

#: Words of a match that counts towards a span, and words that a span may skip between matches.
MATCH_WORDS, GAP_WORDS = 5, 10
#: Share of a notice that a span must cover.
COVERAGE = 0.5
WORDS = Alphabet(PUNCTUATION, lower=True)
SPANS = "array<struct<label:string,first_word:bigint,last_word:bigint,coverage:double>>"


class TemplateAutomaton:
    """Generalised suffix automaton of phrases and notices, given as word lists."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.phrases, self.labels = list(phrases.items()), list(notices)
        texts = [p.split() for p in phrases] + [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", n.lower()) for n in notices.values()]
        words = sorted({w for t in texts for w in t})
        hashes = WORDS.hash(words)
        self.hashes = np.sort(hashes)
        number = {words[i]: k for k, i in enumerate(np.argsort(hashes))}
        self.templates = [[number[w] for w in t] for t in texts]
        self.pairs = np.unique([a * len(words) + b for t in self.templates for a, b in zip(t, t[1:])])
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> where the state's string first ends in it
        for k, template in enumerate(self.templates):
            last = 0
            for at, word in enumerate(template):
                last = self._extend(last, word)
                self.ends[last].setdefault(k, at)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.size[s]):
            for k, at in self.ends[state].items():
                into = self.ends[self.link[state]]
                into[k] = min(at, into.get(k, at))
        self.named = [self._phrases_at(state) for state in range(len(self.next))]

    def _state(self, size: int, follow: dict[int, int], link: int) -> int:
        self.next.append(dict(follow))
        self.link.append(link)
        self.size.append(size)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of a step, cut so that its longest string is the one that the step spells."""
        target = self.next[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._state(self.size[state] + 1, self.next[target], self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _phrases_at(self, state: int) -> list[int]:
        """Phrases that end wherever the longest string of a state ends."""
        found = []
        while state > 0:
            found += [k for k, at in self.ends[state].items() if k < len(self.phrases) and self.size[state] >= len(self.templates[k]) == at + 1]
            state = self.link[state]
        return list(dict.fromkeys(found))

    def read(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest template part that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def scan(self, words: np.ndarray, starts: list[int], stops: list[int]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Places of phrases and spans of notices in a text, read only between ``starts`` and ``stops``."""
        places, matches = [], []
        for start, stop in zip(starts, stops):
            steps = list(self.read(words[start:stop].tolist()))
            for i, (state, length) in enumerate(steps):
                for k in self.named[state]:
                    if length >= len(self.templates[k]):
                        places.append((start + i + 1 - len(self.templates[k]), self.phrases[k][1]))
                if length >= MATCH_WORDS and (i + 1 == len(steps) or steps[i + 1][1] <= length):
                    matches.append((start + i, length, self.ends[state]))
        return places, self._chain(matches)

    def _chain(self, matches: list[tuple[int, int, dict[int, int]]]) -> list[tuple[str, int, int, float]]:
        spans = []
        for k, label in enumerate(self.labels, len(self.phrases)):
            first = last = at = -1
            covered = 0
            for end, length, ends in [*matches, (1 << 60, 0, {k: -1})]:
                if k not in ends:
                    continue
                if covered and ends[k] > at and end - length - last <= GAP_WORDS:
                    covered += min(length, end - last, ends[k] - at)
                else:
                    if covered >= COVERAGE * len(self.templates[k]):
                        spans.append((label, first, last, min(1.0, covered / len(self.templates[k]))))
                    first, covered = end - length + 1, length
                last, at = end, ends[k]
        return spans


def _scan_texts(automaton: TemplateAutomaton):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(automaton.hashes)
        for batch in batches:
            for words in split_words(batch["text"], WORDS):
                number = find(automaton.hashes, words.hash)
                row = words.row_of_word()
                pair = np.zeros(len(number) + 1, bool)
                if len(number) > 1:
                    pair[1:-1] = (number[:-1] >= 0) & (number[1:] >= 0) & (row[1:] == row[:-1]) & (find(automaton.pairs, number[:-1] * width + number[1:]) >= 0)
                edge = np.diff(np.concatenate([[False], pair, [False]]).astype(np.int8))
                starts, stops = np.flatnonzero(edge == 1) - 1, np.flatnonzero(edge == -1)
                bounds = np.searchsorted(starts, words.first)
                places, spans = [], []
                for i, base in enumerate(words.first[:-1].tolist()):
                    own = slice(bounds[i], bounds[i + 1])
                    found = automaton.scan(number, starts[own].tolist(), stops[own].tolist()) if own.start < own.stop else ([], [])
                    places.append([{"first_word": at - base, "label": label} for at, label in found[0]])
                    spans.append([{"label": label, "first_word": a - base, "last_word": b - base, "coverage": share} for label, a, b, share in found[1]])
                place = pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string())]))
                span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())]))
                ids = batch["doc_id"].slice(words.rows.start, len(places))
                yield pa.record_batch([ids, pa.array(words.counts), pa.array(places, place), pa.array(spans, span)], names=["doc_id", "n_words", "names", "notices"])

    return scan


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_words``, the licence ``names`` in the text and the quoted ``notices``.

    Words are counted from 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_scan_texts(TemplateAutomaton(phrases, notices)), f"doc_id long, n_words long, names array<struct<first_word:bigint,label:string>>, notices {SPANS}")


def documents_scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in all documents.  A bare name scores 0.5, a quoted notice its covered share if higher."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda *labels: F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first_word").alias("first_word"),
        F.array_max("names.first_word").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"),
        joined(F.col("names.label"), F.col("notices.label")).alias("labels"),
        F.greatest(F.when(F.size("names") > 0, 0.5).otherwise(0.0), F.coalesce(F.array_max("notices.coverage"), F.lit(0.0))).alias("score"),
    )
