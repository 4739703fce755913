"""Pack tokenized examples into training sequences under several limits at once.

Method: vector bin packing by dot products.  A sequence has room for so many
tokens, segments and tokens that bear loss.  Of the waiting pieces that fit in
all three ways, the one goes in whose needs point most towards the room that
is left.  Examples beyond a limit are cut into consecutive pieces first.

With ``cut``, a piece is also cut where nothing fits whole, so sequences are
full until their segments run out.  What is left at the end of a task then goes
into sequences whose lengths are powers of two, which need no padding.

Each task packs the rows of its own partition and keeps at most ``WAITING``
pieces, so rows are not shuffled and memory follows the longest example.

Defined results: a null text is an empty one.  Each text ends with the end id,
so every row has a token.  Rows that repeat an id are packed one by one.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.json"
#: How byte-level vocabularies split a text into words before merging; \p{L} are letters, \p{N} digits.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END = 0
WAITING = 4096
#: What a piece needs once it is gone: more than any sequence has room for.
GONE = 1 << 40
NAMES = ["doc_id", "start", "ids", "learned", "doc_tokens", "sequence", "offset"]
PIECES = "doc_id long, start long, ids binary, learned long, doc_tokens long, sequence long, offset long"


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most; ``learned`` counts tokens that bear loss."""

    tokens: int = 1024
    segments: int = 64
    learned: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.learned) < 1:
            raise ValueError("each limit must be at least 1")


@dataclass
class Piece:
    """Tokens of an example from ``start`` on; ``learned[k]`` counts those that bear loss among the first k."""

    doc_id: int
    start: int
    ids: np.ndarray
    learned: np.ndarray
    doc_tokens: int

    @property
    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(self.learned[-1] - self.learned[0])

    def split(self, tokens: int) -> tuple["Piece", "Piece"]:
        head = Piece(self.doc_id, self.start, self.ids[:tokens], self.learned[: tokens + 1], self.doc_tokens)
        return head, Piece(self.doc_id, self.start + tokens, self.ids[tokens:], self.learned[tokens:], self.doc_tokens)

    def most(self, tokens: int, learned: int) -> int:
        """How many of the first tokens fit."""
        return min(tokens, int(np.searchsorted(self.learned, self.learned[0] + learned, side="right")) - 1)


@dataclass
class Packer:
    """Waiting pieces of a task, with the sequences that they have filled."""

    limits: Limits
    cut: bool
    pieces: list[Piece] = field(default_factory=list)
    sequences: int = 0

    def __post_init__(self):
        self.most = np.array([self.limits.tokens, self.limits.segments, self.limits.learned])
        self.needs = np.zeros((0, 3), np.int64)

    def add(self, examples: list[Piece]) -> Iterator[list[Piece]]:
        """Cut long examples, and yield the sequences that they fill alone."""
        for piece in examples:
            while any(need > most for need, most in zip(piece.needs, self.most)):
                head, piece = piece.split(piece.most(self.limits.tokens, self.limits.learned))
                if len(head.ids) == self.limits.tokens:
                    yield [head]
                else:
                    self.pieces.append(head)
            self.pieces.append(piece)

    def fill(self, leave: int) -> Iterator[list[Piece]]:
        """Yield sequences until at most ``leave`` pieces wait."""
        self.needs = np.array([p.needs for p in self.pieces]).reshape(-1, 3)
        waiting = len(self.pieces)
        while waiting > leave:
            room, chosen = self.most.copy(), []
            while room[0] and room[1] and waiting:
                towards = self.needs @ (room / self.most**2)
                fits = (self.needs <= room).all(1)
                at = int(np.where(fits, towards, -1.0).argmax())
                if fits[at]:
                    piece = self.pieces[at]
                    waiting -= 1
                    self.pieces[at], self.needs[at] = None, GONE
                elif self.cut:
                    at = int(np.where(self.needs[:, 0] < GONE, towards, -1.0).argmax())
                    tokens = self.pieces[at].most(room[0], room[2])
                    if not tokens:
                        break
                    piece, self.pieces[at] = self.pieces[at].split(tokens)
                    self.needs[at] = self.pieces[at].needs
                else:
                    break
                chosen.append(piece)
                room -= piece.needs
            if self.cut and not waiting and room[0]:
                yield from powers_of_two(chosen)
            else:
                yield chosen
        self.pieces = [p for p in self.pieces if p is not None]


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence into shorter ones, the longest first, each as long as a power of two."""
    left = sum(len(p.ids) for p in pieces)
    while left:
        room, chosen = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            piece = pieces.pop(0)
            if len(piece.ids) > room:
                piece, rest = piece.split(room)
                pieces.insert(0, rest)
            chosen.append(piece)
            room -= len(piece.ids)
        yield chosen


def _pack(examples: Iterator[list[Piece]], limits: Limits, cut: bool) -> Iterator[pa.RecordBatch]:
    packer = Packer(limits, cut)

    def rows(sequences: Iterator[list[Piece]]) -> pa.RecordBatch:
        found = []
        for pieces in sequences:
            offset = 0
            for p in pieces:
                found.append((p.doc_id, p.start, p.ids.tobytes(), p.needs[2], p.doc_tokens, packer.sequences, offset))
                offset += len(p.ids)
            packer.sequences += 1
        kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 7, kinds)], names=NAMES)

    for some in examples:
        yield rows(packer.add(some))
        if len(packer.pieces) > WAITING:
            yield rows(packer.fill(WAITING // 2))
    yield rows(packer.fill(0))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
    """Examples of ``doc_id, ids, learns``: packed ids, and a byte for each token that is 0 if it bears no loss."""
    for batch in batches:
        some = []
        for doc_id, ids, learns in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "learns"))):
            ids = np.frombuffer(ids or b"", "<u4")
            learned = np.ones(len(ids), bool) if learns is None else np.frombuffer(learns, np.uint8) > 0
            if len(ids):
                some.append(Piece(doc_id, 0, ids, np.concatenate([[0], np.cumsum(learned)]), len(ids)))
        yield some


def byte_level_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens and special tokens of a byte-level BPE vocabulary, with their ids.

    The file spells bytes as characters: printable ones of Latin-1 as themselves, the others from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}, special


@functools.lru_cache(maxsize=1)
def _encoding(vocabulary: Broadcast) -> tiktoken.Encoding:
    tokens, special = vocabulary.value
    return tiktoken.Encoding("texts", pat_str=WORDS, mergeable_ranks=tokens, special_tokens=special)


def _tokenized(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[list[Piece]]:
    encoding = _encoding(vocabulary)
    for batch in batches:
        some = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(END)).astype("<u4")
            some.append(Piece(doc_id, 0, ids, np.arange(len(ids) + 1), len(ids)))
        yield some


def _numbered(pieces: DataFrame) -> DataFrame:
    """Tell the sequences of different tasks apart."""
    return pieces.withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("sequence")).drop("sequence")


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False) -> DataFrame:
    """Pieces of tokenized examples with their ``sequence_id`` and ``offset`` there.

    ``examples`` needs ``doc_id``, ``ids`` (32-bit numbers, packed) and
    ``learns`` (a byte for each token, 0 if it bears no loss; null: all do).
    """
    return _numbered(examples.select("doc_id", "ids", "learns").mapInArrow(lambda batches: _pack(_examples(batches), limits, cut), PIECES))


def pack_texts(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenize ``doc_id, text`` and pack the ids, each text followed by the end id; texts may be cut anywhere."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(byte_level_vocabulary(tokenizer_file))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _numbered(texts.mapInArrow(lambda batches: _pack(_tokenized(batches, vocabulary), limits, True), PIECES))


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with a checksum of each piece."""
    packed = pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
