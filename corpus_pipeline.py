"""Cleans a document table for training and packs it into sequences.

Each stage takes what the one before it kept: poor texts go, then passages that
occur earlier, near-duplicates, and documents that hold benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.llm import decontaminate, line_dedup, near_dedup, packing, quality, tables


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, tables.read(spark, root, "labels"))
    return docs.where(quality.quality_score(model)("text") >= 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go."""
    lost = tables.unused(docs, "removed_chars")
    # Stored, so that each text is cut once and not again for every use below.
    cut = tables.store(line_dedup.drop_repeated_lines(docs, runs_column=tables.unused(docs, "removed_runs"), chars_column=lost), "cut-texts")
    changed = F.col(lost) > 0
    kept = cut.where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, or one without an id where none has any.

    Rows that repeat an id are copies only if their texts are alike too. Of
    texts without words, one stays for each id.
    """
    rows, row = tables.numbered(docs, "numbered-texts")
    named = rows.select(F.col(row).alias("row"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("hash"))
    groups = near_dedup.near_duplicates(rows, row).withColumnRenamed(row, "row").join(named, "row")
    wordless = F.col("n_shingles") == 0
    first = F.min(F.struct(F.isnull("doc").alias("unnamed"), "doc", "hash", "row")).alias("first")
    kept = groups.groupBy(F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc"))).agg(first)
    return rows.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, whether they have an id or not."""
    # Rows with the same id and text hold the same items, so a hash of both is name enough.
    name = tables.unused(docs, "name")
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    leaked = decontaminate.find_items(rows, tables.read(spark, root, "benchmark"), name).select(name).distinct()
    return rows.join(leaked, name, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of at most 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near-duplicates", keep_first_copies),
    ("benchmark items", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written and read back before the next."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
