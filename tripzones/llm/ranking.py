"""Ranking all documents for each of many short items, by turning the search around.

The items, not the documents, are indexed. Every document then passes through
the index once, and each item keeps the best documents it has met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripzones.llm import tables, words

# What one task adds up at a time: postings met, and scores held.
_POSTINGS, _SCORES = 1 << 21, 1 << 21


@dataclass
class ItemIndex:
    """For each term (by hash, ascending) the items that hold it and how often."""

    ids: np.ndarray
    terms: np.ndarray
    longest: int
    first: np.ndarray  # where each term's items begin in the next two, one more at the end
    items: np.ndarray
    times: np.ndarray


def index_items(ids: np.ndarray, texts: pa.Array) -> ItemIndex:
    """The inverted index of the items; texts with the same id are one item."""
    ids, rows = np.unique(ids, return_inverse=True)
    found, longest = [np.empty((2, 0), np.uint64)], 0
    for row, data, offsets in words.text_chunks(texts):
        starts, ends = words.word_bounds(data, offsets, words.NOT_LETTERS)
        longest = max(longest, int((ends - starts).max(initial=0)))
        owner = rows[row + np.searchsorted(offsets, starts, "right") - 1]
        found.append(np.stack([words.hash_words(data, starts, ends), owner.astype(np.uint64)]))
    (terms, items), times = np.unique(np.concatenate(found, 1), axis=1, return_counts=True)
    terms, first = np.unique(terms, return_index=True)
    return ItemIndex(ids, terms, longest, np.append(first, len(items)), items.astype(np.int64), times)


def count_terms(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    """``doc_id, length, terms, counts`` of documents: all their terms, and how often they hold those of the items."""
    for batch in batches:
        for row, data, offsets in words.text_chunks(batch.column(1)):
            starts, ends = words.word_bounds(data, offsets, words.NOT_LETTERS)
            owner = np.searchsorted(offsets, starts, "right") - 1
            lengths = np.bincount(owner, minlength=len(offsets) - 1)
            known = ends - starts <= index.longest  # longer words are in no item
            starts, ends, owner = starts[known], ends[known], owner[known]
            keys = [np.empty(0, np.int64)]
            for at in range(0, len(starts), _POSTINGS):
                part = slice(at, at + _POSTINGS)
                hashes = words.hash_words(data, starts[part], ends[part])
                place = np.searchsorted(index.terms, hashes)
                place[place == len(index.terms)] = 0
                held = index.terms[place] == hashes if len(index.terms) else np.zeros(len(hashes), bool)
                keys.append(owner[part][held] * len(index.terms) + place[held])
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            owner, terms = np.divmod(keys, max(1, len(index.terms)))
            bounds = pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32())
            listed = lambda values, kind: pa.ListArray.from_arrays(bounds, pa.array(values, kind))
            yield pa.record_batch(
                [batch.column(0).slice(row, len(lengths)), pa.array(lengths, pa.int64()), listed(terms, pa.int32()), listed(counts, pa.int64())],
                ["doc_id", "length", "terms", "counts"],
            )


def best_documents(batches: Iterator[pa.RecordBatch], index: ItemIndex, weights: np.ndarray, documents: int, all_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """Each item's ``k`` best documents of one task, from the rows of ``count_terms``."""
    n_items, postings = len(index.ids), np.diff(index.first)
    kept = np.empty((3, 0), np.int64)  # item, score, document

    def best(found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < k]

    for batch in batches:
        ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        sizes = batch.column(2).value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        terms, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        spread = 25 + 75 * lengths * documents // all_terms
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[owner]))
        met = np.concatenate([[0], np.cumsum(postings[terms])])
        begins = np.concatenate([[0], np.cumsum(sizes)])
        row = 0
        while row < len(ids):
            last = int(np.searchsorted(met[begins], met[begins[row]] + _POSTINGS, "right")) - 1
            last = min(max(row + 1, last), row + max(1, _SCORES // n_items), len(ids))
            part = slice(begins[row], begins[last])
            often = postings[terms[part]]
            place = np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often) + np.repeat(index.first[terms[part]], often)
            scores = np.zeros((n_items, last - row), np.int64)
            np.add.at(scores, (index.items[place], np.repeat(owner[part] - row, often)), index.times[place] * np.repeat(gains[part], often))
            top = min(k, last - row)
            least = np.partition(scores, last - row - top, axis=1)[:, last - row - top]
            item, doc = np.nonzero(scores >= np.maximum(least, 1)[:, None])
            kept = best(np.concatenate([kept, np.stack([item, scores[item, doc], ids[row + doc]])], 1))
            row = last
    if kept.shape[1]:
        yield pa.record_batch([pa.array(index.ids[kept[0]]), pa.array(kept[2]), pa.array(kept[1])], ["item_id", "doc_id", "score"])


def rank_documents(
    items: DataFrame, docs: DataFrame, k: int = 10, index_bytes: int = 16 << 20, item_column: str = "item_id", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that share the most telling terms with each item.

    Terms are runs of ASCII letters, digits and all letters beyond ASCII, with
    A-Z as a-z. A term counts the more the fewer documents hold it, and less
    with each repeat in a document or the longer that document is. Only scores
    above 0 are listed; equal ones by smaller document id. Scores are whole
    numbers and the same however the documents are dealt over tasks.

    Texts that share an item id are one item. Null texts have no terms, and
    items without an id are left out. Documents without an id count in the
    statistics, but can't be listed; rows that repeat an id are documents of
    their own.

    The index of the items goes to every task. Items with more than about
    ``index_bytes`` of text are handled in several rounds, each over all
    documents. Terms are told apart by 64-bit hashes: that a term of the
    documents is taken for one of the items has odds of one in a billion for
    ten thousand item terms and two million others.
    """
    spark = items.sparkSession
    items = items.select(F.col(item_column).cast("long").alias("item_id"), F.col(text_column).alias("text")).dropna().distinct()
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    rounds = -(-size // index_bytes)
    found = []
    for n in range(rounds):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == n).toPandas()
        index = spark.sparkContext.broadcast(index_items(own["item_id"].to_numpy(np.int64), pa.array(own["text"], pa.string())))
        schema = "doc_id bigint, length bigint, terms array<int>, counts array<bigint>"
        counted = tables.store(docs.mapInArrow(lambda batches, index=index: count_terms(batches, index.value), schema).where("length > 0"), "term-counts")
        documents, all_terms = counted.agg(F.count("*"), F.sum("length")).first()
        frequency = np.zeros(len(index.value.terms), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = df
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
        best = lambda batches, args=(index, weights, documents, all_terms): best_documents(batches, args[0].value, *args[1:], k)
        met = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
        found.append(met.mapInArrow(best, "item_id bigint, doc_id bigint, score bigint"))
    none = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found, none).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
