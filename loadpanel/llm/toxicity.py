"""Score texts for toxicity by weak supervision.

1. *Voters.*  A lexicon of word beginnings that toxic texts use more than
   others, and a few patterns of tone, are mined from a bounded sample of
   labelled texts.  Each votes "toxic" on a text that it matches.
2. *Label model.*  A generative model with a hidden class explains the votes
   and so estimates how often each voter fires on either class.  Voters that
   fire together beyond what the class explains are correlated (``disgust`` and
   ``disgusti``); each then counts only for its share.
3. *Classifier.*  A linear model over the same matches, and more of them, is
   trained on the posterior labels.

Only bounded things reach one machine: ``max_docs`` texts' matches and
``max_terms`` terms.  Scoring runs over whole texts wherever Spark put them.

Defined results: a null or empty text matches nothing and gets the score of
such texts.  Without toxic samples every score is the share of toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.llm.language_id import fold, sampled
from loadpanel.llm.words import NO_LETTERS, NO_LETTERS_SQL, Alphabet, find, split_words

SHORTEST, LONGEST = 4, 8
MAX_DOCS = 10_000
MAX_TERMS = 1_000
VOTERS = 200
#: Toxic sample texts that a term must occur in: so many, and this share of them.
MIN_DOCS, MIN_SHARE = 3, 0.01
#: Correlation within a class from which two voters share their weight.
CORRELATED = 0.3
LABEL_ACCURACY = 0.98
LETTERS = Alphabet(NO_LETTERS, lower=True)
PATTERNS = ["mostly capitals", "three exclamation marks", "masked letters"]


def patterns(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which of PATTERNS each text matches; ``first`` holds the bounds of the texts."""

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[first[1:]] - total[first[:-1]]

    upper, lower = count((text >= 65) & (text <= 90)), count((text >= 97) & (text <= 122))
    star = text == ord("*")
    masked = np.zeros(len(text), bool)
    masked[1:] = star[1:] & star[:-1]
    return np.stack([upper > lower, count(text == ord("!")) >= 3, count(masked) > 0], 1)


@dataclass
class Lexicon:
    """Word beginnings in the order of their hashes; numbers after them stand for PATTERNS."""

    terms: list[str]

    def __post_init__(self):
        hashes = LETTERS.hash(self.terms)
        order = np.argsort(hashes)
        self.terms = [self.terms[i] for i in order]
        self.hashes = hashes[order]
        self.stems = np.unique(LETTERS.hash([t[:SHORTEST] for t in self.terms]))

    def matches(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each slice of rows: a row and a term or pattern for each match, once a row."""
        for words in split_words(column, LETTERS):
            starts, first, last = words.characters()
            row = words.row_of_word()
            long = np.flatnonzero(last - first >= SHORTEST)
            long = long[find(self.stems, words.parts.of(starts[first[long]], starts[first[long] + SHORTEST])) >= 0]
            found = []
            for size in range(SHORTEST, LONGEST + 1):
                long = long[last[long] - first[long] >= size]
                term = find(self.hashes, words.parts.of(starts[first[long]], starts[first[long] + size]))
                found.append(np.stack([row[long], term], 1)[term >= 0])
            in_row, pattern = np.nonzero(patterns(words.text, words.bounds))
            pairs = np.unique(np.concatenate([*found, np.stack([in_row, pattern + len(self.terms)], 1)]), axis=0)
            yield words.rows, pairs[:, 0], pairs[:, 1]


def mine_terms(labelled: DataFrame, max_terms: int) -> list[str]:
    """Word beginnings of ``text, toxic`` whose texts are toxic most above the average."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = labelled.select("toxic", F.explode(F.array_distinct(F.transform(F.split(lower, NO_LETTERS_SQL), lambda w: F.substring(w, 1, LONGEST)))).alias("word"), "doc_id")
    terms = words.where(F.length("word") >= SHORTEST).select("doc_id", "toxic", F.explode(F.transform(F.sequence(F.lit(SHORTEST), F.length("word")), lambda n: F.substring(F.col("word"), F.lit(1), n))).alias("term")).distinct()
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("docs"))
    gain = F.col("bad") * F.log((F.col("bad") + 0.5) / (F.col("docs") - F.col("bad") + 0.5))
    least = max(MIN_DOCS, MIN_SHARE * (labelled.agg(F.sum("toxic")).first()[0] or 0))
    found = {r.term: r.docs - r.bad for r in counts.where(F.col("bad") >= least).orderBy(gain.desc(), "term").limit(max_terms).collect()}
    # a longer beginning adds nothing to a shorter one that clean texts use as little
    return [t for t, clean in found.items() if not any(found.get(t[:n], clean + 1) <= clean for n in range(SHORTEST, len(t)))]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from a boolean matrix of votes by text and voter.

    A voter that doesn't match a text abstains: what marks toxic texts of one
    language is absent from those of another.  The given label of a text is one
    voter more, right with probability LABEL_ACCURACY; it never abstains and
    keeps the hidden classes from drifting to other meanings.
    """
    told = np.where(labels > 0, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    belief, weight = np.where(labels > 0, LABEL_ACCURACY, 1 - LABEL_ACCURACY), np.ones(votes.shape[1])
    for step in range(rounds):
        if_bad = (belief @ votes + 0.5) / (belief.sum() + 1)  # how often each voter fires on toxic texts
        if_good = ((1 - belief) @ votes + 0.5) / ((1 - belief).sum() + 1)
        if step == rounds // 2:
            left = votes - np.outer(belief, if_bad) - np.outer(1 - belief, if_good)
            spread = np.sqrt((left**2).sum(0)) + 1e-9
            together = (left.T @ left) / np.outer(spread, spread)
            weight = 1 / np.where(together > CORRELATED, together, 0).sum(0).clip(1)
        prior = belief.mean()
        odds = np.log(prior / (1 - prior)) + told + votes @ (np.log(if_bad / if_good) * weight)
        belief = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return belief


def linear_model(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights, the constant last, of a ridge-penalised logistic regression on soft labels, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (target - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return weights


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray


def _match_texts(lexicon: Lexicon):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, row, term in lexicon.matches(batch["text"]):
                bounds = np.searchsorted(row, np.arange(rows.stop - rows.start + 1))
                terms = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(term, pa.int32()))
                yield pa.record_batch([batch["toxic"].slice(rows.start, len(terms)).cast(pa.int32()), terms], names=["toxic", "terms"])

    return match


def fit_toxicity(labelled: DataFrame, max_docs: int = MAX_DOCS, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit on ``doc_id, text, toxic``, about ``max_docs`` of them."""
    sample = sampled(labelled.where("toxic is not null"), max_docs).dropDuplicates(["text"])
    prior = float(np.clip(sample.agg(F.avg("toxic")).first()[0] or 0.0, 0.001, 0.999))
    terms = mine_terms(sample, max_terms)
    voters = set(terms[:VOTERS])
    lexicon = Lexicon(terms)
    rows = sample.select("text", "toxic").mapInArrow(_match_texts(lexicon), "toxic int, terms array<int>").collect()
    if not terms or not rows:
        return ToxicityModel(lexicon, np.append(np.zeros(len(terms) + len(PATTERNS)), np.log(prior / (1 - prior))))
    features = np.zeros((len(rows), len(terms) + len(PATTERNS)), np.float32)
    for i, r in enumerate(rows):
        features[i, r.terms] = 1
    votes = features[:, [i for i in range(features.shape[1]) if i >= len(terms) or lexicon.terms[i] in voters]]
    return ToxicityModel(lexicon, linear_model(features, label_model(votes, np.array([r.toxic for r in rows], float))))


def _score_texts(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, row, term in model.lexicon.matches(batch["text"]):
                odds = np.bincount(row, model.weights[term], rows.stop - rows.start) + model.weights[-1]
                yield pa.record_batch([batch["doc_id"].slice(rows.start, len(odds)), pa.array(1 / (1 + np.exp(-odds.clip(-30, 30))))], names=["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and a ``score`` from 0 to 1, higher for likelier toxic texts."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score_texts(model), "doc_id long, score double")


def documents_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, from a model that never saw the held-out fifth of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_toxicity(docs.join(sampled(labels.where(~held_out & F.col("toxic").isNotNull()), MAX_DOCS), "doc_id"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
