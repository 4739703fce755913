"""Encode texts into the pieces of a SentencePiece BPE model, and decode them again.

The ids equal those of the sentencepiece library.  Every prefix of a word has
exactly one encoding, and so one last piece.  That makes a table over the
prefixes enough: an automaton lists the pieces that end at a position, and a
piece is the last one if it can stand beside the last piece of what comes
before it.  The ids are then read off the table from the end backwards.

Two pieces can stand side by side if no merge across their border would have
been made while they were built up.  Both pieces' merge histories decide that,
and the answer is kept for the next time.

No piece spans the start of a word, so each word is encoded on its own and its
ids are kept: a task pays once for a word that it meets a thousand times.

Defined results: a null text is encoded as an empty one, which has no ids.
"""

from __future__ import annotations

import itertools
import os
import re
from array import array
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.llm.words import row_slices, text_buffer

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Words whose ids a task keeps before it starts afresh.
KEPT_WORDS = 400_000
NEVER = float("inf")
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}*\n|{SPACE}+")


class PieceVocabulary:
    """Pieces of a model with their ids and the order in which merges make them."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        ordinary = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = [model.id_to_piece(i) for i in range(count)]
        self.ids = {self.pieces[i]: i for i in ordinary}
        self.rank = {i: -model.get_score(i) for i in ordinary}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = ["" if model.is_control(i) else model.decode([i]) if model.is_unknown(i) else p.replace(SPACE, " ") for i, p in enumerate(self.pieces)]
        self.data = [t.encode() for t in texts]
        for byte, i in enumerate(self.byte_ids):
            self.data[i] = bytes([byte])


class PieceCodec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.ids, self.rank, self.pieces, self.byte_ids = vocabulary.ids, vocabulary.rank, vocabulary.pieces, vocabulary.byte_ids
        self.characters = {p for p in self.ids if len(p) == 1}
        self.runs = {len(p): i for p, i in self.ids.items() if not p.strip(SPACE)}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) == 1 or piece.strip(SPACE):
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.edges: dict[tuple[int, bool], list[tuple[int, float, float]]] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        self.units: dict[str, bytes] = {"": b""}
        self.piece_bytes = np.frombuffer(b"".join(vocabulary.data), np.uint8)
        self.piece_size = np.array([len(d) for d in vocabulary.data], np.int64)
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge completes this one, or None for a single character."""
        if piece not in self.halves:
            parts = [self.ids.get(c) for c in self.pieces[piece]]
            while len(parts) > 2:
                merges = [(self.rank[m], i, m) for i in range(len(parts) - 1) if (m := self.ids.get(self.pieces[parts[i]] + self.pieces[parts[i + 1]])) is not None]
                if not merges:
                    break
                _, i, merged = min(merges)
                parts[i : i + 2] = [merged]
            self.halves[piece] = tuple(parts) if len(parts) == 2 else None
        return self.halves[piece]

    def _edge(self, piece: int, right: bool) -> list[tuple[int, float, float]]:
        """What stands at one edge while the piece is built: (piece, made at, merged away at), the last one first."""
        key = (piece, right)
        if key not in self.edges:
            found, gone = [], NEVER
            while True:
                made = self.rank[piece] if self._halves(piece) else -1.0
                found.append((piece, made, gone))
                if made < 0:
                    break
                gone, piece = made, self._halves(piece)[right]
            self.edges[key] = found
        return self.edges[key]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the two pieces stay apart: no merge over their border comes before those inside them."""
        key = (left, right)
        if key not in self.beside:
            self.beside[key] = not any(
                (merged := self.ids.get(self.pieces[a] + self.pieces[b])) is not None
                and max(self.rank[merged], a_made, b_made) < a_gone
                and max(self.rank[merged], a_made, b_made) <= b_gone
                for a, a_made, a_gone in self._edge(left, True)
                for b, b_made, b_gone in self._edge(right, False)
                if a_made < b_gone and b_made < a_gone
            )
        return self.beside[key]

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        sizes, last = [0] * len(text), [-1] * len(text)
        beside = self.beside
        for end, (size, piece) in self.automaton.iter(text):
            if sizes[end]:
                continue
            before = end - size
            if before >= 0:
                pair = (last[before], piece)
                fits = beside.get(pair)
                if not (self._fits(*pair) if fits is None else fits):
                    continue
            sizes[end], last[end] = size, piece
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]

    def word(self, word: str) -> list[int]:
        """Ids of a word without inner spaces; characters outside the vocabulary become their bytes."""
        if self.characters.issuperset(word):
            return self._known(word)
        ids: list[int] = []
        for known, part in itertools.groupby(word, self.characters.__contains__):
            part = "".join(part)
            ids += self._known(part) if known else [self.byte_ids[b] for b in part.encode()]
        return ids

    def spaces(self, count: int) -> list[int]:
        """Ids of spaces in a row: their merges all rank the same, so the leftmost piece grows as far as it can."""
        ids = []
        while count:
            size = max(n for n in self.runs if n <= count)
            ids.append(self.runs[size])
            count -= size
        return ids

    def _unit(self, unit: str) -> bytes:
        """Packed ids of spaces followed by a word, of a word alone, or of spaces alone."""
        bare = unit.lstrip(SPACE)
        before = len(unit) - len(bare)
        if not bare:
            ids = self.spaces(before)
        elif not before:
            ids = self.word(bare)
        else:  # the last space joins the word if it can
            ids = self.word(SPACE + bare)
            lone = ids[0] == self.runs[1]
            ids = self.spaces(before - 1 + lone) + ids[lone:]
        packed = array("i", ids).tobytes()
        if len(self.units) >= KEPT_WORDS:
            self.units.clear()
        self.units[unit] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit numbers."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in text:
            units = UNIT.findall(text)
        else:
            units = text.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")
        get, unit = self.units.get, self._unit
        return b"".join([found if (found := get(u)) is not None else unit(u) for u in units])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of many id sequences, ``ids[offsets[k]:offsets[k + 1]]`` each."""
        size = self.piece_size[ids]
        ends = np.cumsum(size)
        steps = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
        steps[:1] = 0
        some = size > 0
        start, size, to = self.piece_start[ids[some]], size[some], (ends - size)[some]
        steps[to] = start - np.concatenate([[1], start[:-1] + size[:-1]]) + 1
        steps[:1] = start[:1]
        data = self.piece_bytes[np.cumsum(steps)].tobytes()
        stops = np.concatenate([[0], ends])[offsets].tolist()
        texts = (data[a:b] for a, b in zip(stops[:-1], stops[1:]))
        return [(t[1:] if t[:1] == b" " else t).decode("utf-8", "replace") for t in texts]


#: Codecs of this worker, each as long as its vocabulary is in use.
_codecs: WeakKeyDictionary[Broadcast, PieceCodec] = WeakKeyDictionary()


def _codec(vocabulary: Broadcast) -> PieceCodec:
    """The codec of a vocabulary, with the words it knows, for all tasks of a worker."""
    if vocabulary not in _codecs:
        _codecs[vocabulary] = PieceCodec(vocabulary.value)
    return _codecs[vocabulary]


def _code_texts(vocabulary: Broadcast):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for rows in row_slices(text_buffer(batch["text"])[0]):
                part = batch.slice(rows.start, rows.stop - rows.start)
                packed = [codec.encode(t or "") for t in part["text"].to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])
                ids = np.frombuffer(b"".join(packed), np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.record_batch([part["doc_id"], tokens, pa.array(codec.decode(ids, offsets), pa.string())], names=["doc_id", "ids", "decoded"])

    return code


def encode_and_decode(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """One row for each document: ``doc_id``, its piece ``ids`` and the text ``decoded`` from them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    vocabulary, some ten thousand pieces, is read here and sent to the tasks.
    """
    vocabulary = spark.sparkContext.broadcast(PieceVocabulary(model_file))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_code_texts(vocabulary), "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Number of pieces of each document, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(spark, docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of all documents."""
    return token_digests(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
