import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadpanel.llm import sequence_packing as packing

KINDS = "doc_id long, text string, ids string"


def by_sequence(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.offset):
        found[r.sequence_id].append(r)
    return found


def test_texts_fill_sequences_without_loss(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rng = np.random.default_rng(5)
    words = ["a", "the", " ", "  ", "\n", "don't", "Straße", "中文", "123", "<|endoftext|>", "…", " ", "x" * 30]
    texts = [" ".join(rng.choice(words, rng.integers(1, 900))) for _ in range(150)] + [None, "", "word " * 6000, *["same text"] * 6]
    spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], KINDS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.documents_packed(spark, str(tmp_path)).collect()

    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for sequence in by_sequence(rows).values():
        length = 0
        for r in sequence:
            assert r.offset == length
            length += r.length
        assert length <= 1024 and (len(sequence) == 64 or length & (length - 1) == 0)


def test_examples_keep_all_three_limits(spark):
    """Uncut unless beyond a limit; a third of the tokens of each example bear loss."""
    rng = np.random.default_rng(6)
    sizes = [*rng.integers(1, 90, 400).tolist(), 350, 0]
    examples = [(i, np.arange(n, dtype="<u4").tobytes(), bytes(k % 3 == 0 for k in range(n)) if i % 2 else None) for i, n in enumerate(sizes)]
    limits = packing.Limits(tokens=100, segments=4, learned=60)
    rows = packing.pack_examples(spark.createDataFrame(examples, "doc_id long, ids binary, learns binary").coalesce(1), limits).collect()
    for sequence in by_sequence(rows).values():
        assert len(sequence) <= 4 and sum(len(r.ids) // 4 for r in sequence) <= 100 and sum(r.learned for r in sequence) <= 60
    whole = {r.doc_id for r in rows if len(r.ids) // 4 == r.doc_tokens}
    assert whole == {i for i, n in enumerate(sizes) if 0 < n <= (100 if i % 2 else 60)}
    for i, n in enumerate(sizes):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == np.arange(n, dtype="<u4").tobytes()
        assert sum(r.learned for r in own) == (-(-n // 3) if i % 2 else n)
    least = max(sum(sizes) / 100, len(whole) / 4, sum(-(-n // 3) if i % 2 else n for i, n in enumerate(sizes)) / 60)
    assert len(by_sequence(rows)) < 1.12 * least


def test_the_piece_that_suits_the_room_goes_first():
    """With few segments left over and many tokens, dot products prefer long pieces; with equal needs, the first."""
    piece = lambda i, n: packing.Piece(i, 0, np.zeros(n, "<u4"), np.zeros(n + 1, np.int64), n)
    packer = packing.Packer(packing.Limits(tokens=10, segments=2, learned=10), cut=False)
    packer.pieces = [piece(0, 1), piece(1, 6), piece(2, 4), piece(3, 9)]
    assert [[p.doc_id for p in s] for s in packer.fill(0)] == [[3, 0], [1, 2]]


def test_empty_tables_and_impossible_limits(spark):
    assert packing.pack_examples(spark.createDataFrame([], "doc_id long, ids binary, learns binary")).count() == 0
    with pytest.raises(ValueError):
        packing.Limits(learned=0)
