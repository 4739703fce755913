"""A Merkle manifest of a dataset: one digest that fixes every row, and a short proof for each of them.

Method: postorder append logs.  A builder takes an aligned block of leaves and
appends each node to the block's log as soon as it is complete, so children
come before their parent and the block's top comes last.  Because subtrees
have known sizes, the position of any node in the log follows from its level
and index alone; proofs are read from the log by these positions.  The tops of
all blocks are the leaves of the next band of blocks, until each tree has one
node left.  The tops of all trees form one more tree, whose top is the root.

Eight neighbours have one parent: the hash of their digests, concatenated
as lowercase hex text.  A last group may be smaller, down to a single node.

Tasks hold one block at a time, of at most ``BLOCK`` leaves, however many rows
a tree has.

Defined results: a null field counts as ``-``, any other field as its length in
bytes, ``:`` and its value, so no two rows look alike to the hash.  Rows that
repeat an id are leaves side by side.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from loadpanel.session import save_stage

EIGHT = 8
LEVELS = 3
#: Leaves of a block.
BLOCK = EIGHT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Hex digits of a digest.
WIDTH = 64
NO_ID = "cast(null as long) as id"
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
ROWS = "tree string, place long, id long, digest string, found string, path array<struct<left: string, right: string>>, subroot string, root string"


def parent(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def height(leaves: int, whole_tree: bool) -> int:
    """Levels above the leaves: up to the single top of a tree, or all levels of one block among many."""
    return next(h for h in range(LEVELS + 1) if EIGHT**h >= leaves) if whole_tree else LEVELS


def append_log(leaves: list[str], top: int) -> list[str]:
    """All nodes of a block in the order of their completion; the last one is its top."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(top + 1)]

    def add(digest: str, level: int) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < top and len(waiting[level]) == EIGHT:
            close(level)

    def close(level: int) -> None:
        group, waiting[level] = waiting[level], []
        add(parent("".join(group)), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(top):
        if waiting[level]:
            close(level)
    return log


def written(leaves: int, top: int) -> int:
    """Length of the log once so many leaves are in it, before smaller last groups are closed."""
    return sum(leaves // EIGHT**level for level in range(top + 1))


def position(level: int, index: int, leaves: int, top: int) -> int:
    """Where the node ``index`` of a ``level`` stands in the log of a block of ``leaves``."""
    end = (index + 1) * EIGHT**level
    if end <= leaves:
        return written(end - 1, top) + level
    first_smaller = next(k for k in range(top + 1) if leaves % EIGHT**k)
    return written(leaves, top) + level - first_smaller


def paths(log: list[str], leaves: int, top: int, above: list[dict]) -> list[list[dict]]:
    """For each leaf the digests to the left and right of its path, level by level up to the root."""
    found = [above]
    for level in range(top - 1, -1, -1):
        nodes = -(-leaves // EIGHT**level)
        own = []
        for group, rest in enumerate(found):
            members = range(group * EIGHT, min((group + 1) * EIGHT, nodes))
            digests = "".join(log[position(level, i, leaves, top)] for i in members)
            own += [[{"left": digests[: k * WIDTH], "right": digests[(k + 1) * WIDTH :]}, *rest] for k in range(len(members))]
        found = own
    return found


@F.arrow_udf(ArrayType(StringType()))
def _logs(leaves: pa.Array, whole_tree: pa.Array) -> pa.Array:
    logs = [append_log(block, height(len(block), whole)) for block, whole in zip(leaves.to_pylist(), whole_tree.to_pylist())]
    return pa.array(logs, pa.list_(pa.string()))


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = batch.slice(row, 1)
            items = block["items"].flatten()
            leaves, digests = len(items), items.field("digest")
            found = paths(block["log"][0].as_py(), leaves, height(leaves, block["whole_tree"][0].as_py()), block["path"][0].as_py())
            same = lambda name: pa.repeat(block[name][0], leaves)
            columns = [same("tree"), items.field("place"), items.field("id"), digests, items.field("found"), pa.array(found, pa.list_(STEP)), same("subroot"), same("root")]
            yield pa.record_batch(columns, names=["tree", "place", "id", "digest", "found", "path", "subroot", "root"])


def number_leaves(leaves: DataFrame, by: str) -> DataFrame:
    """Add ``place``, from 0 in the order of ``by`` within each tree, and the ``total`` of the tree.

    Rows are sorted in ranges, so a tree may be as large as the table.
    """
    order = ["tree", by, "digest"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranges = save_stage(leaves.sparkSession, ranges.withColumn("_range", F.shiftright("_at", 33)), "ordered-leaves")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = ranges.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    counts = counts.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("total"))
    return ranges.join(counts, ["tree", "_range"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def build_logs(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees with their logs, band by band; in the last band each tree is one block."""
    bands: list[DataFrame] = []
    while True:
        items = F.sort_array(F.collect_list(F.struct("place", "id", "digest", "found"))).alias("items")
        blocks = leaves.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(items).withColumn("whole_tree", F.col("total") <= BLOCK)
        bands.append(save_stage(leaves.sparkSession, blocks.withColumn("log", _logs("items.digest", "whole_tree")), "logs"))
        if not bands[-1].where("not whole_tree").take(1):
            return bands
        leaves = bands[-1].select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("place"), F.expr(NO_ID), F.element_at("log", -1).alias("digest"), F.lit("").alias("found")
        )


def read_paths(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """From the paths ``above`` each tree, the path of each of its leaves, band by band downwards."""
    for blocks in reversed(bands):
        found = blocks.join(above, ["tree", "block"]).mapInArrow(_read_paths, ROWS)
        above = found.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
    return found


def prove_leaves(leaves: DataFrame) -> DataFrame:
    """Each leaf with its proof.

    ``leaves`` needs ``tree``, ``id`` (its order within the tree), ``digest``
    and ``found``, a text to carry along.  The result adds ``path`` (the digests
    beside the way up, from the leaf to the root), ``subroot`` (the top of its
    tree) and ``root``.  Trees are ordered by name.
    """
    bands = build_logs(number_leaves(leaves, "id"))
    tops = bands[-1].select(F.lit("").alias("tree"), F.expr(NO_ID), F.element_at("log", -1).alias("digest"), F.col("tree").alias("found"))
    over = build_logs(number_leaves(tops, "found"))
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    start = over[-1].select("tree", "block", nothing.alias("path"), F.lit("").alias("subroot"), F.element_at("log", -1).alias("root"))
    trees = read_paths(over, start).select(F.col("found").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root")
    return read_paths(bands, trees)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its way up."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def row_digest(*fields: Column) -> Column:
    """Digest of a row by the length and value of each field."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in text)), 256)


def documents_proved(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents by language, checked against a copy in which a third of the texts lost their capitals."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = {name: F.col(name) for name in FIELDS}
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0) & F.rlike("text", F.lit("[A-Z]"))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("id"),
        row_digest(*fields.values()).alias("digest"),
        F.when(changed, row_digest(*(fields | {"text": lowered}).values())).alias("found"),
    )
    proved = prove_leaves(save_stage(spark, leaves, "leaves").withColumn("found", F.coalesce("found", "digest")))
    folded = fold(F.col("found"), F.col("path"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proved.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
