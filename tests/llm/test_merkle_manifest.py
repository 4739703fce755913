import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from loadpanel.llm import merkle_manifest as merkle

KINDS = "doc_id long, text string, lang string, source string, n_chars int, digest string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, at):
    found = []
    for level in tree[:-1]:
        first = at - at % 8
        found += [x for k, x in enumerate(level[first : first + 8], first) if k != at]
        at //= 8
    return found


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 100, 511, 512])
@pytest.mark.parametrize("whole_tree", [True, False])
def test_log_positions_address_every_node(leaves, whole_tree):
    names = [digest(str(i)) for i in range(leaves)]
    top = merkle.height(leaves, whole_tree)
    log = merkle.append_log(names, top)
    level = names
    for k in range(top + 1):
        assert [log[merkle.position(k, i, leaves, top)] for i in range(len(level))] == level
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    assert log[-1] == log[merkle.position(top, 0, leaves, top)]
    assert len(log) == len({merkle.position(k, i, leaves, top) for k in range(top + 1) for i in range(-(-leaves // 8**k))})


def test_manifest_equals_trees_built_in_memory(spark, tmp_path):
    """A tree of several blocks, a lone leaf, a null language, ten languages, null fields and a column with a clashing name."""
    rows = [(i, f"Text {i}" if i % 5 else None, "en", None if i % 7 else "web", i) for i in range(1, 1400)]
    rows += [(5000, "", None, "web", None), (5001, "ALONE é", "fr", None, 3)]
    rows += [(6000 + i, "lower case", f"l{i}", "x", 1) for i in range(8)]
    spark.createDataFrame([(*r[:2], r[2], r[3], r[4], "extra") for r in rows], KINDS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in merkle.documents_proved(spark, str(tmp_path)).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {i: digest("".join(map(field, (i, source, lang, chars, text)))) for i, text, lang, source, chars in rows}
    members = {}
    for i, _, lang, _, _ in sorted(rows):
        members.setdefault(lang, []).append(i)
    languages = sorted(members, key=lambda x: (x is not None, x or ""))
    trees = {lang: levels([leaf[i] for i in members[lang]]) for lang in languages}
    over = levels([trees[lang][-1][0] for lang in languages])
    assert len(found) == len(rows)
    for place, lang in enumerate(languages):
        for at, i in enumerate(members[lang]):
            r = found[i]
            assert (r.leaf, r.subroot, r.root) == (leaf[i], trees[lang][-1][0], over[-1][0])
            assert r.proof_sha256 == digest("".join(siblings(trees[lang], at) + siblings(over, place)))
            assert r.verified == (r.folded_root == r.root)
    changed = {i for i, text, *_ in rows if text and text != text.lower() and zlib.crc32(str(i).encode()) % 3 == 0}
    assert changed and {i for i, r in found.items() if not r.verified} == changed


def test_repeated_ids_and_empty_tables(spark):
    leaves = spark.createDataFrame([("t", 1, digest("a"), ""), ("t", 1, digest("a"), ""), ("t", None, digest("b"), "")], "tree string, id long, digest string, found string")
    found = merkle.prove_leaves(leaves)
    assert found.count() == 3 and found.where(merkle.fold(F.col("digest"), F.col("path")) != F.col("root")).count() == 0
    assert merkle.prove_leaves(leaves.limit(0)).count() == 0
