"""Identify the language of texts: known words first, then shorter and shorter character n-grams.

A word that the training texts hold scores by its log frequency in each
language.  An unseen word is cut into its character 5-grams; if none of them
is known either, into 4-grams, and so on down to single characters.  A text
gets the language with the best mean score over its words.

The model is fitted on a bounded sample of labelled texts (``max_docs``) and
keeps the most frequent words of each language, at most ``max_terms``, and as
many n-grams, so it is small whatever the corpus and a rare language keeps its
own words.  A kept term has its counts in all languages.

Defined results: a text that is null or has no letter is ``und``, with score 0;
so is every text if there are no labelled ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadpanel.llm.words import NO_LETTERS, NO_LETTERS_SQL, Alphabet, Words, find, split_words

LONGEST = 5
MAX_DOCS = 10_000
MAX_TERMS = 250_000
#: Scores in the model, one for each term and language, of words and again of n-grams.
MAX_SCORES = 10_000_000
UNKNOWN = "und"
#: Score, as a negative decimal logarithm, of a term that a language never had.
UNSEEN = 7.0
LETTERS = Alphabet(NO_LETTERS, lower=True)


def highest_hash(rows: int, wanted: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of so many rows lie."""
    return min(2**64 * wanted // max(rows, 1), 2**64 - 1) - 2**63


def sampled(labelled: DataFrame, max_docs: int) -> DataFrame:
    """About ``max_docs`` of the rows, chosen by a hash of the id, or all if there are fewer."""
    return labelled.where(F.xxhash64("doc_id") <= highest_hash(labelled.count(), max_docs))


def least_counts(spread: list[Row], max_terms: int) -> list[tuple[str, bool, int]]:
    """Language, whether words or n-grams, and the count from which on at most ``max_terms`` of its terms are left.

    If more terms than that share the highest count, they all stay.
    """
    least: dict[tuple[str, bool], int] = {}
    total: Counter[tuple[str, bool]] = Counter()
    for r in sorted(spread, key=lambda r: -r["count"]):
        key = (r.lang, r.whole)
        total[key] += r.terms
        if total[key] <= max_terms or key not in least:
            least[key] = r["count"]
    return [(*key, count) for key, count in least.items()]


@dataclass
class TermScores:
    """Sorted hashes of words or n-grams of one length, with a score for each language."""

    hashes: np.ndarray
    scores: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    terms: list[TermScores]  # words, then n-grams of 1 to LONGEST characters

    def word_scores(self, words: Words) -> np.ndarray:
        """A score for each word and language; the lowest is the likeliest."""
        at = find(self.terms[0].hashes, words.hash)
        scores = self.terms[0].scores[at]
        open_ = np.flatnonzero(at < 0)
        starts, first, last = words.characters()
        for size in range(LONGEST, 0, -1):
            if not len(open_):
                break
            table = self.terms[size]
            count = np.maximum(last[open_] - first[open_] - size + 1, 0)
            begin = np.cumsum(count) - count
            char = np.arange(int(count.sum())) + np.repeat(first[open_] - begin, count)
            at = find(table.hashes, words.parts.of(starts[char], starts[char + size]))
            total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(table.scores[at], 0)])
            seen = np.concatenate([[0], np.cumsum(at >= 0)])
            hit = seen[begin + count] > seen[begin]
            scores[open_[hit]] = ((total[begin + count] - total[begin])[hit] / count[hit, None])
            open_ = open_[~hit]
        scores[open_] = UNSEEN
        return scores


def fit_languages(labelled: DataFrame, max_docs: int = MAX_DOCS, max_terms: int = MAX_TERMS) -> LanguageModel:
    """Count the words and n-grams of ``doc_id, text, lang``, about ``max_docs`` of them."""
    docs = sampled(labelled.where("lang is not null and text is not null"), max_docs)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select("lang", F.explode(F.split(lower, NO_LETTERS_SQL)).alias("term")).where("term <> ''").groupBy("lang", "term").count()
    sizes = F.sequence(F.lit(1), F.lit(LONGEST))
    grams = words.withColumn("size", F.explode(sizes)).where(F.length("term") >= F.col("size"))
    grams = grams.select("lang", "size", "count", F.explode(F.transform(F.sequence(F.lit(1), F.length("term") - F.col("size") + 1), lambda i: F.substring(F.col("term"), i, F.col("size")))).alias("term"))
    grams = grams.groupBy("lang", "size", "term").agg(F.sum("count").alias("count"))
    counted = words.select("lang", F.lit(0).alias("size"), "term", "count").union(grams.select("lang", "size", "term", "count")).withColumn("whole", F.col("size") == 0)
    spread = counted.groupBy("lang", "whole", "count").agg(F.count(F.lit(1)).alias("terms")).collect()
    languages = sorted({r.lang for r in spread})
    least = least_counts(spread, min(max_terms, MAX_SCORES // max(1, len(languages)) ** 2))
    kept = (
        counted.join(F.broadcast(labelled.sparkSession.createDataFrame(least, "lang string, whole boolean, least long")), ["lang", "whole"])
        .groupBy("size", "term").agg(F.max(F.col("count") >= F.col("least")).alias("kept"), F.collect_list(F.struct("lang", "count")).alias("counts"))
        .where("kept").select("size", "term", F.inline("counts")).toArrow()
    )

    column = {lang: i for i, lang in enumerate(languages)}
    terms = []
    for size in range(LONGEST + 1):
        own = kept.filter(pc.equal(kept["size"], size))
        hashes, at = np.unique(LETTERS.hash(own["term"]), return_inverse=True)
        counts = np.zeros((len(hashes) + 1, len(languages)))
        np.add.at(counts, (at, np.array([column[x] for x in own["lang"].to_pylist()], np.int64)), own["count"].to_numpy())
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = np.minimum(-np.log10(counts / counts.sum(0)), UNSEEN)
        terms.append(TermScores(hashes, np.where(counts > 0, scores, UNSEEN)))  # the row after the last is for what isn't found
    return LanguageModel(languages, terms)


def _score_texts(model: LanguageModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            lettered = batch["lettered"].to_numpy(zero_copy_only=False).astype(bool)
            for words in split_words(batch["text"], LETTERS):
                rows = batch.slice(words.rows.start, words.rows.stop - words.rows.start)
                best, score = np.full(len(rows), -1), np.zeros(len(rows))
                if model.languages:
                    total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(model.word_scores(words), 0)])
                    mean = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(words.counts, 1)[:, None]
                    known = lettered[words.rows]
                    best = np.where(known, mean.argmin(1), -1)
                    score = np.where(known, 1 / (10.0 ** (mean.min(1)[:, None] - mean)).sum(1), 0.0)
                yield pa.record_batch([rows["doc_id"], pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return score


def has_letter(text: str) -> Column:
    """Whether a text can be in any language; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, lang_pred`` and a ``score`` from 0 to 1."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter("text").alias("lettered"))
    return docs.mapInArrow(_score_texts(model), "doc_id long, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, by a checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def documents_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, from a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")
