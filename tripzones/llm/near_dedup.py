"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its five-word shingles; documents belong together when
they share at least three quarters of all their shingles, directly or through
others. The smallest hashes of a set are a fair sample of it. Documents that
retain the same hash meet in that hash's list; the sample of their union
estimates how alike two of them are, and their full sets decide.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripzones.llm import tables
from tripzones.llm.words import shingle_sets
from tripzones.operators.graph import connected_components

KEPT = 64
# Of their 24 smallest hashes, similar documents share 18 on average and 7 or more but for one pair in a
# million. So they still meet in a list when each document leaves out its 6 most common ones.
LISTED, LEFT_OUT = 24, 6
LEADERS = 3
# Estimates from 64 hashes stay within this of the true similarity but for one pair in ten million.
MARGIN = 0.3
# Shingles of a block of texts that are compared with another block in one task; a short text counts as 100.
BLOCK_SHINGLES = 150_000


def sketch_column(width: int):
    @F.arrow_udf("struct<shingles bigint, mark binary, sketch array<bigint>>")
    def sketch(text: pa.Array) -> pa.Array:
        sizes, marks, kept = [], [], []
        for found in shingle_sets(text, width):
            sizes.append(len(found))
            marks.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            kept.append((found[:KEPT] >> np.uint64(1)).astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(kept, pa.list_(pa.int64()))], ["shingles", "mark", "sketch"])

    return sketch


def similar_column(width: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        alike = []
        for a, b in zip(shingle_sets(one, width), shingle_sets(other, width)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            alike.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(alike, pa.bool_())

    return similar


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``percent`` similarity. A text with fewer than ``width`` words has
    one shingle; a null or empty text has none and is linked with nothing. Rows
    with a null id belong to no component; rows that repeat an id share all
    their links.

    Equal sets are one class from the start. In each list every class is
    compared with a few leaders, then classes not yet joined with the list's
    largest component are compared with all others outside their own, so large
    groups of copies never become all their pairs.
    """
    described = docs.select(F.col(id_column).alias("id"), sketch_column(width)(text_column).alias("s"))
    described = tables.store(described.select("id", "s.*"), "sketches")
    classes = (
        described.where("shingles > 0 AND id IS NOT NULL")
        .groupBy("mark")
        .agg(F.min("id").alias("id"), F.any_value("sketch").alias("sketch"), F.any_value("shingles").alias("shingles"))
    )
    classes = tables.store(classes, "classes")
    lists = tables.store(_lists(classes), "lists")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = tables.store(texts.join(lists.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    nodes = lists.select(F.col("id").alias("node")).distinct()
    pairs = tables.store(_leader_pairs(lists), "leader-pairs")
    links = tables.store(_confirm(pairs, classes, texts, width, percent), "leader-links")
    joined = connected_components(nodes, links).withColumnRenamed("node", "id")
    weights = classes.groupBy("id").agg(F.greatest(F.max("shingles"), F.lit(100)).alias("shingles"))
    members = tables.store(_unfinished(lists).join(joined, "id").join(weights, "id"), "members")
    links = links.unionByName(_open_links(members, texts, width, percent))
    labels = connected_components(nodes, tables.store(links, "links"))
    return (
        described.join(classes.select("mark", F.col("id").alias("first")), "mark", "left")
        .join(labels.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_column), F.col("shingles").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
    )


def _lists(classes: DataFrame) -> DataFrame:
    """``value, id, held``: who retains each hash, and all hashes under which a class is listed.

    Left out are each class's most common hashes, and those that only one class retains.
    """
    listed = F.slice("sketch", 1, LISTED)
    entries = classes.select("id", F.floor(F.size(listed) * LEFT_OUT / LISTED).alias("out"), F.explode(listed).alias("value"))
    shared = entries.groupBy("value").count().where("count > 1")
    common = W.partitionBy("id").orderBy(F.desc("count"), "value")
    kept = entries.join(shared, "value").withColumn("place", F.row_number().over(common)).where("place > out")
    return kept.withColumn("held", F.collect_list("value").over(W.partitionBy("id"))).select("value", "id", "held")


def _leaders(lists: DataFrame) -> DataFrame:
    """``value, leaders, members``: a few members of each list, drawn by hash, and how many it has."""
    draws = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id")).alias(f"l{k}") for k in range(LEADERS)]
    drawn = lists.groupBy("value").agg(F.count("*").alias("members"), *draws)
    return drawn.select("value", F.array_distinct(F.array(*(f"l{k}.id" for k in range(LEADERS)))).alias("leaders"), "members")


def _unfinished(lists: DataFrame) -> DataFrame:
    """The lists in which two or more members were no leaders, so that not all pairs are compared yet."""
    return lists.join(_leaders(lists).where(F.col("members") - F.size("leaders") > 1).select("value"), "value", "left_semi")


def _leader_pairs(lists: DataFrame) -> DataFrame:
    """Each class with the leaders of its lists: few pairs, which join most of a large group of copies."""
    led = lists.join(_leaders(lists), "value").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set("leaders"))).alias("leaders"))
    pairs = led.select("id", F.explode("leaders").alias("leader")).where("id != leader")
    return pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _open_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between a list's components: all members outside its largest one are compared with the rest.

    A list is cut into blocks of bounded text, and each pair of blocks is a task of its own, so every
    text travels once for a block and not once for a pair.
    """
    sizes = members.groupBy("value", "component").agg(F.count("*").alias("count"), F.sum("shingles").alias("total"))
    top = F.max(F.struct("count", "component", "total"))
    lists = sizes.groupBy("value").agg(top.alias("top"), F.count("*").alias("components"), F.sum("total").alias("total"))
    blocks = lambda total: F.ceil(total / BLOCK_SHINGLES).cast("int")
    lists = lists.where("components > 1").select(
        "value", F.col("top.component").alias("largest"), blocks(F.col("total") - F.col("top.total")).alias("rows"), blocks(F.col("total")).alias("columns")
    )
    parts = members.join(lists, "value").withColumn("outside", F.expr("component != largest")).join(texts, "id")
    place = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    carried = ["id", "component", "outside", "held", "text"]
    rows = parts.where("outside").select("value", place("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("left"), *carried)
    columns = parts.select("value", every("rows").alias("row"), place("columns").alias("column"), F.lit(False).alias("left"), *carried)
    compare = lambda block: _block_links(block, width, percent)
    # A fixed number of partitions, for the work of a block is more than its size tells.
    count = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = rows.unionByName(columns).repartition(count, "value", "row", "column").groupBy("value", "row", "column")
    kind = members.schema["id"].dataType.simpleString()
    return pairs.applyInArrow(compare, f"a {kind}, b {kind}")


def _block_links(block: pa.Table, width: int, percent: int) -> pa.Table:
    """One link for each member on the left and each other component that it is similar to."""
    block = block.combine_chunks()
    value, left = block["value"][0].as_py(), block["left"].to_numpy()
    ids, components, outside = (block[name].to_numpy() for name in ("id", "component", "outside"))
    sets = [shingles for chunk in block["text"].chunks for shingles in shingle_sets(chunk, width)]
    held = block["held"].combine_chunks()
    earlier = [h[h < value] for h in np.split(held.flatten().to_numpy(), np.cumsum(held.value_lengths().to_numpy())[:-1])]
    found = lambda links: pa.table({name: pa.array([link[n] for link in links], block["id"].type) for n, name in enumerate("ab")})
    right = np.flatnonzero(~left)
    if not len(right):
        return found([])
    lengths = np.array([len(sets[k]) for k in right])
    starts = np.cumsum(lengths) - lengths
    shingles = np.concatenate([sets[k] for k in right])
    sketches = np.full((len(right), KEPT), np.iinfo(np.uint64).max)
    for n, k in enumerate(right):
        sketches[n, : len(sets[k])] = sets[k][:KEPT]
    met, owner = np.concatenate([earlier[k] for k in right]), np.repeat(np.arange(len(right)), [len(earlier[k]) for k in right])
    order = np.argsort(met, kind="stable")
    met, owner = met[order], owner[order]
    links = []
    for k in np.flatnonzero(left):
        open_ = (components[right] != components[k]) & (~outside[right] | (ids[right] > ids[k]))
        # A pair that shares a smaller hash is compared in that hash's list.
        for first, last in zip(np.searchsorted(met, earlier[k]), np.searchsorted(met, earlier[k], "right")):
            open_[owner[first:last]] = False
        rest = np.flatnonzero(open_)
        rest = rest[_estimates(sets[k][:KEPT], len(sets[k]), sketches[rest], lengths[rest]) >= percent / 100 - MARGIN]
        if not len(rest):
            continue
        if len(rest) * 4 > len(right):
            common = np.add.reduceat(_within(shingles, sets[k]), starts)[rest]
        else:
            common = np.array([_within(sets[right[n]], sets[k]).sum() for n in rest])
        alike = rest[100 * common >= percent * (len(sets[k]) + lengths[rest] - common)]
        for n in alike[np.unique(components[right[alike]], return_index=True)[1]]:
            links.append(sorted((ids[k], ids[right[n]])))
    return found(links)


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """1 for each value that the ordered array holds, else 0."""
    return (ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values).astype(np.int64)


def _estimates(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The share of common values among the ``KEPT`` smallest of each union; ``others`` has a sketch in each row."""
    before = np.searchsorted(one, others)
    common = one[np.minimum(before, len(one) - 1)] == others
    common &= np.arange(KEPT) < sizes[:, None]
    rank = np.arange(KEPT) + before - (np.cumsum(common, axis=1) - common)
    union = np.minimum(KEPT, np.minimum(size, KEPT) + np.minimum(sizes, KEPT) - common.sum(axis=1))
    return (common & (rank < KEPT)).sum(axis=1) / union


def _confirm(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar: first by the sample of their union, then by their full sets."""
    sketch = lambda name: classes.select(F.col("id").alias(name), F.col("sketch").alias(f"s{name}"))
    text = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"t{name}"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, KEPT)
    near = pairs.join(sketch("a"), "a").join(sketch("b"), "b").withColumn("union", union)
    shared = F.size(F.array_intersect(F.array_intersect("union", "sa"), F.col("sb")))
    near = near.where(shared >= (percent / 100 - MARGIN) * F.size("union")).select("a", "b")
    return near.join(text("a"), "a").join(text("b"), "b").where(similar_column(width, percent)("ta", "tb")).select("a", "b").distinct()
