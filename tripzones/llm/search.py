"""Exact search for the best inner products, one term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def quantise(vector: str, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def top_products(queries: DataFrame, rows: DataFrame, k: int = 20, block: int = 4096, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products of each query with all rows.

    Ties go to the smaller id; a row with the query's own id is not a
    candidate. Vectors of unequal length are compared over the components both
    have. Null vectors and null ids take no part.

    Queries are handled in blocks of ``block``, each small enough to send to
    every task. A task scans its rows once: the rows' components are laid out by
    term, every query's non-zero terms add their weighted postings to a dense
    array of scores, and only each query's best ``k`` leave the task.
    """
    spark = queries.sparkSession
    ready = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector")).dropna()
    queries, rows = ready(queries), ready(rows)
    found = None
    numbered = queries.select("*", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-queries.count() // block)))).alias("block"))
    numbered = numbered.persist()
    for (part,) in numbered.select("block").distinct().orderBy("block").collect():
        own = numbered.where(F.col("block") == part).select("id", "vector").toPandas()
        width = max(1, *map(len, own["vector"]))
        weights = np.zeros((len(own), width))
        for i, v in enumerate(own["vector"]):
            weights[i, : len(v)] = v
        sent = spark.sparkContext.broadcast((own["id"].to_numpy(np.int64), weights))
        best = rows.mapInArrow(lambda batches, sent=sent: _best(batches, *sent.value, k), "query_id bigint, vec_id bigint, score bigint")
        found = best if found is None else found.unionByName(best)
    numbered.unpersist()
    if found is None:
        found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, weights: np.ndarray, k: int, rows_at_once: int = 8192) -> Iterator[pa.RecordBatch]:
    """Every query's best rows of one task. Sums of whole numbers below 2**53 are exact in doubles."""
    width = weights.shape[1]
    kept = np.empty((0, 3), np.int64)

    def best_of(found: np.ndarray) -> np.ndarray:
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        return found[place < k]

    for batch in batches:
        for first in range(0, batch.num_rows, rows_at_once):
            part = batch.slice(first, rows_at_once)
            ids, vectors = part.column(0).to_numpy(), part.column(1)
            lengths = vectors.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(ids)), lengths)
            term = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            own = term < width
            postings = np.zeros((width, len(ids)))
            postings[term[own], owner[own]] = vectors.flatten().to_numpy()[own]
            terms = np.flatnonzero(postings.any(1))
            for at in range(0, len(query_ids), 256):
                # All postings of the terms that these queries hold, weighted and summed.
                block = weights[at : at + 256]
                held = terms[block[:, terms].any(0)]
                scores = block[:, held] @ postings[held]
                scores[query_ids[at : at + 256, None] == ids[None, :]] = -np.inf
                top = min(k, len(ids))
                least = np.partition(scores, len(ids) - top, axis=1)[:, len(ids) - top]
                q, r = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                kept = np.concatenate([kept, best_of(np.column_stack([query_ids[at + q], ids[r], scores[q, r].astype(np.int64)]))])
        kept = best_of(kept)
    if len(kept):
        yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in kept.T], ["query_id", "vec_id", "score"])
