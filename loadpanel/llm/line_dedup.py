"""Drop lines that many documents repeat, keeping each in its latest document.

A line counts by its key: the line without surrounding white space, with ASCII
letters in lower case.  A key of at least ``min_chars`` characters that at
least ``min_docs`` documents hold stays only in the document with the largest
id; all its lines elsewhere go.

Method: levelled sorted runs.  Documents come in batches, the largest ids
first.  Each batch is reduced to its line hashes, which are merge-joined
against the runs written so far: hashes without a match are new, and the batch
that brings them settles their final document.  Later batches only add to their
count.  The batch is then added as a run of its own, and once ``fanout`` runs
stand on a level they are compacted into one run of the next.  Runs are tables
bucketed and sorted by hash, so neither a merge nor a compaction deals old runs
out again.

Lines are then looked up among the repeated hashes.  The few that make up a
thousandth of all lines or more are broadcast, so no task gets all copies of a
very common line.

Defined results: a null or empty text is one empty line.  A row without an id
keeps all its lines and counts for none.  Rows with the same id count as one
document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadpanel.plans.stages import save_stage
from loadpanel.session import remove_stage, scratch_dir

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
COMMON = 1000  # at most this many hashes can each make up 1/COMMON of all lines
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["high", "low"]


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is far quicker than translate(), and the same where all is ASCII
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineRuns:
    """Runs of line hashes by level.

    Each row holds a hash, the number of documents and ``last_doc``, the largest
    id.  Only the batch that brought a hash first names that document; in the
    runs of later batches it is null.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark = spark
        self.fanout = fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.written: dict[str, str] = {}

    def _write(self, rows: DataFrame) -> DataFrame:
        name, path = f"line_run_{uuid.uuid4().hex}", scratch_dir(self.spark, "line-run")
        self.written[name] = path
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(name)
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> None:
        """Merge a batch of ``doc_id, high, low``, one row for each document and hash, into the runs.

        Batches must come in falling order of id.
        """
        batch = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_doc"))
        older = [run for level in self.levels for run in level]
        fresh = batch
        for run in older:
            fresh = fresh.join(run.where("last_doc is not null"), KEY, "left_anti")
        if older:
            batch = batch.drop("last_doc").join(fresh.drop("docs"), KEY, "left")
        self._push(0, self._write(batch))

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._push(level + 1, self._write(merged))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            other = run.withColumnsRenamed({"docs": "other_docs", "last_doc": "other_last"})
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("other_docs", F.lit(0))
            # at most one of the two names the document
            merged = merged.join(other, KEY, "full").select(*KEY, docs.alias("docs"), F.coalesce("last_doc", "other_last").alias("last_doc"))
        return merged

    def lines(self) -> DataFrame:
        """Every hash once, with its number of documents and the largest id."""
        return self._merged([run for level in self.levels for run in level])

    def close(self) -> None:
        """Delete all runs."""
        for name, path in self.written.items():
            self.spark.sql(f"DROP TABLE {name}")
            remove_stage(self.spark, path)
        self.levels, self.written = [], {}


def _id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Conditions that cut the documents into about equal batches, the largest ids first."""
    cuts = lines.select(F.percentile_approx("doc_id", [i / batches for i in range(batches - 1, 0, -1)])).first()[0]
    cuts = list(dict.fromkeys(cuts or []))
    doc = F.col("doc_id")
    return [
        (F.lit(True) if upper is None else doc <= upper) & (F.lit(True) if lower is None else doc > lower)
        for upper, lower in zip([None, *cuts], [*cuts, None])
    ]


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """One row for each document: ``doc_id, n_lines, n_dropped``, the kept ``text``, and ``row``.

    ``row`` is a struct of the other columns of ``docs``, whatever their names.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.struct(*others) if others else F.lit(None)).alias("row"),
    ).withColumn("text_key", F.xxhash64("text"))

    lines = docs.where("doc_id is not null").select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "value")).withColumn("value", line_key(F.col("value")))
    lines = save_stage(
        spark,
        lines.where(F.length("value") >= min_chars).select("doc_id", "text_key", "line", F.xxhash64("value").alias("high"), F.xxhash64(F.lit(1), "value").alias("low")),
        "line-hashes",
    )
    runs = LineRuns(spark)
    for batch in _id_ranges(lines, batches):
        runs.add(lines.where(batch).select("doc_id", *KEY).distinct())

    repeated = save_stage(spark, runs.lines().where(F.col("docs") >= min_docs), "repeated-lines")
    runs.close()
    common = F.col("docs") * COMMON >= lines.count()
    few = F.broadcast(repeated.where(common).drop("docs"))
    found = lines.join(few, KEY).unionByName(lines.join(few, KEY, "left_anti").join(repeated.where(~common).drop("docs"), KEY))
    dropped = found.where("doc_id < last_doc").groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped"))
    # both uses of value make Spark split each text once, not once for each line
    found = docs.join(dropped, ["doc_id", "text_key"], "left").withColumn("value", F.split("text", "\n"))
    found = found.withColumn("n_lines", F.size("value").cast("long")).withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("long"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("value") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("value", i)), "\n"))
    return found.select("doc_id", "n_lines", "n_dropped", text.alias("text"), "row")


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated in three documents or more dropped from all documents, with a digest of what each keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(spark, docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
