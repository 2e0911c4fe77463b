"""Finding benchmark items in documents, also when some of their words were changed.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus. A randomised SVD of that matrix,
whose products are summed over partitions, gives each word a latent vector.
Document passages close to an item's in that space are candidates; the longest
common subsequence of words decides, and for rewritten passages the item's end,
where its answer stands, must be there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm.words import text_chunks, word_hashes

BLOCK = 16
"""Passages are two blocks of words long and begin at every block."""
PART = 64
"""Longer items are compared in parts of at most this many words."""
MARGIN = 2 * BLOCK
"""Words around the expected place that are compared as well."""


@dataclass(frozen=True)
class Index:
    """What a task needs to find some benchmark items."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    """The latent vector of each word, times the word's weight."""
    outside: np.ndarray
    """The squared weight of each word that has no latent vector, else 0; last that of words not in the benchmark."""
    passages: np.ndarray
    """Latent vectors of the items' passages, scaled so that a passage's product with its own copy is the copy's norm."""
    part: np.ndarray
    begins: np.ndarray
    """The part that each passage is from and the passage's first word there."""
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    last: np.ndarray
    """For each part its words, padded, their number, its item and whether it is the item's end."""


def lookup(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions in a sorted vocabulary, -1 for words it lacks."""
    if not len(vocabulary):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, -1)


def document_counts(docs: DataFrame, vocabulary: np.ndarray, text_column: str) -> np.ndarray:
    """How many documents hold each word of the vocabulary, counted over all of them; the last number is that of documents."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, found = len(sent.value), np.zeros(len(sent.value) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                words, rows = word_hashes(data, offsets)
                at, owner = lookup(sent.value, words), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                held = np.unique(owner[at >= 0] * size + at[at >= 0]) % max(size, 1)
                found[:size] += np.bincount(held, minlength=size)
                found[size] += len(rows) - 1
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], ["word", "documents"])

    counted = docs.select(text_column).mapInArrow(count, "word bigint, documents bigint").groupBy("word").sum("documents").toPandas()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[counted["word"].to_numpy(np.int64)] = counted.iloc[:, 1]
    return total


def latent_rows(words: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Products of sparse rows with a basis; each row has its words' positions and their weights, padded with weight 0."""
    return np.einsum("nk,nkr->nr", weights, basis[words])


def randomised_svd(spark, chunks: list[tuple[np.ndarray, np.ndarray]], width: int, rank: int) -> np.ndarray:
    """The ``rank`` leading right singular vectors, one column each, from products that partitions sum up.

    The matrix has ``width`` columns and comes in chunks of sparse rows.
    """
    rank = min(rank, width, sum(len(words) for words, _ in chunks))
    rows = spark.sparkContext.parallelize(chunks)

    def squared(parts: Iterator[tuple[np.ndarray, np.ndarray]], basis: np.ndarray) -> Iterator[np.ndarray]:
        total = np.zeros(basis.shape)
        for words, weights in parts:
            np.add.at(total, words, weights[:, :, None] * latent_rows(words, weights, basis)[:, None])
        yield total

    basis = np.random.default_rng(11).standard_normal((width, min(rank + 16, width)))
    for _ in range(3):
        basis, _ = np.linalg.qr(rows.mapPartitions(lambda parts, q=basis: squared(parts, q)).treeReduce(np.add))
    small = rows.map(lambda chunk, q=basis: (y := latent_rows(*chunk, q)).T @ y).treeReduce(np.add)
    values, turn = np.linalg.eigh(small)
    return basis @ turn[:, np.argsort(-values)[:rank]]


def build_index(docs: DataFrame, items: list[tuple], rank: int, text_column: str, common: float = 0.05, rarest: int = 8) -> Index:
    """Words in more than ``common`` of the documents only count where they are among their passage's ``rarest``."""
    texts = pa.array([t for _, t in items], pa.string())
    parts, owner, last = [], [], []
    for first, data, offsets in text_chunks(texts):
        words, rows = word_hashes(data, offsets)
        for k, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
            pieces = np.array_split(words[a:b], -(-(b - a) // PART)) if b > a else []
            parts += pieces
            owner += [items[first + k][0]] * len(pieces)
            last += [n == len(pieces) - 1 for n in range(len(pieces))]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *parts]))
    counts = document_counts(docs, vocabulary, text_column)
    weight = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
    begins = [(p, s) for p, words in enumerate(parts) for s in range(0, max(1, len(words) - BLOCK), BLOCK)]
    kept = counts[:-1] <= common * counts[-1]
    passages = [lookup(vocabulary, parts[p][s : s + 2 * BLOCK]) for p, s in begins]
    for ids in passages:
        kept[ids[np.argsort(-weight[ids], kind="stable")[:rarest]]] = True
    # Sparse rows, for passages times vocabulary would be far larger than the items.
    words, weights = np.zeros((len(passages), 2 * BLOCK), np.int64), np.zeros((len(passages), 2 * BLOCK))
    for row, ids in enumerate(passages):
        held, times = np.unique(ids, return_counts=True)
        words[row, : len(held)], weights[row, : len(held)] = held, times * weight[held]
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    weights *= kept[words]
    words = np.where(kept[words], np.cumsum(kept)[words] - 1, 0)
    chunks = [(words[a : a + 256], weights[a : a + 256]) for a in range(0, len(passages), 256)]
    vectors = randomised_svd(docs.sparkSession, chunks, int(kept.sum()), rank) if chunks else np.zeros((0, 1))
    latent = np.concatenate([np.zeros((0, vectors.shape[1])), *(latent_rows(*chunk, vectors) for chunk in chunks)])
    # An exact copy reaches 1 even where most of the passage's words are too common to have a latent vector.
    latent *= norms / np.maximum((latent**2).sum(1, keepdims=True), 1e-9)
    table = np.zeros((len(vocabulary), vectors.shape[1]), np.float32)
    table[kept] = vectors * weight[kept][:, None]
    padded = np.zeros((len(parts), PART), np.uint64)
    for row, words in enumerate(parts):
        padded[row, : len(words)] = words
    return Index(
        vocabulary, table, np.append(np.where(kept, 0, weight), weight[kept].mean() if kept.any() else 1) ** 2, latent.astype(np.float32),
        np.array([p for p, _ in begins], np.int64), np.array([s for _, s in begins], np.int64),
        padded, np.array([len(p) for p in parts], np.int64), np.array(owner, object), np.array(last, bool),
    )


def common_words(one: np.ndarray, sizes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Lengths of the longest common subsequences, row by row; of ``one`` only the first ``sizes`` words count, and 0 in ``other`` none."""
    best = np.zeros((len(one), other.shape[1] + 1), np.int16)
    for k in range(int(sizes.max()) if len(sizes) else 0):
        equal = (one[:, k, None] == other) & (other != 0) & (k < sizes)[:, None]
        best[:, 1:] = np.maximum(best[:, 1:], best[:, :-1] + equal)
        np.maximum.accumulate(best, axis=1, out=best)
    return best[:, -1]


def candidates(index: Index, words: np.ndarray, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, part and expected first word of the part, for document passages whose cosine with one of the part's is at least ``least``."""
    at = lookup(index.vocabulary, words)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    blocks = np.diff(rows) // BLOCK + 2  # an empty block between rows keeps passages apart
    first = np.cumsum(blocks) - blocks
    block = first[owner] + (np.arange(len(words)) - rows[owner]) // BLOCK
    outside = np.bincount(block, index.outside[at], int(blocks.sum()) + 1)
    active = np.flatnonzero(index.outside[at] == 0)
    block = block[active]
    found = [np.empty((0, 3), np.int64)]
    for a in range(0, len(active), 40_000):
        # One more block than this slice owns, so that its last passage is whole.
        lo = 0 if a == 0 else int(np.searchsorted(block, block[a - 1], "right"))
        if a + 40_000 >= len(active):
            stop, hi = int(blocks.sum()), len(active)
        else:
            stop = int(block[a + 39_999]) + 1
            hi = int(np.searchsorted(block, stop, "right"))
        if lo >= hi:
            continue
        held, begin = np.unique(block[lo:hi], return_index=True)
        sums = np.add.reduceat(index.vectors[at[active[lo:hi]]], begin, axis=0)
        # A passage begins at each block with evidence and at the one before it.
        starts = np.union1d(held, held - 1)
        starts = starts[(starts < stop) & (starts >= (0 if a == 0 else block[lo] - 1))]
        padded = np.vstack([sums, np.zeros((1, sums.shape[1]), np.float32)])
        place = lambda b: np.where((k := np.minimum(np.searchsorted(held, b), len(held) - 1)) >= 0, np.where(held[k] == b, k, len(held)), 0)
        passage = padded[place(starts)] + padded[place(starts + 1)]
        norm = np.sqrt((passage**2).sum(1) + np.where(starts < 0, 0, outside[starts]) + outside[starts + 1])
        near, which = np.nonzero(passage @ index.passages.T >= least * np.maximum(norm, 1e-6)[:, None])
        row = np.searchsorted(first, np.maximum(starts[near], 0), "right") - 1
        begins = rows[row] + (starts[near] - first[row]) * BLOCK - index.begins[which]
        found.append(np.column_stack([row, index.part[which], begins]))
    return tuple(np.unique(np.concatenate(found), axis=0).T)


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    rank: int = 128,
    cosine: float = 0.4,
    copied: float = 0.6,
    rewritten: float = 0.5,
    answer_words: int = 6,
    items_at_once: int = 5000,
) -> DataFrame:
    """``doc_id, item_id, share``: documents that hold a benchmark item, and the share of its words found in order.

    An item is there when ``copied`` of its words are, or when ``rewritten`` of
    them are and so is most of its end, its last ``answer_words`` words. The
    benchmark is read in blocks of ``items_at_once``; every document's whole text
    is searched for each block. Null or empty items and texts match nothing.
    """
    spark = docs.sparkSession
    kinds = [docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    schema = f"{id_column} {kinds[0]}, {item_column} {kinds[1]}, share double"
    items = benchmark.select(item_column, F.col("text")).where("text IS NOT NULL")
    blocks = max(1, -(-items.count() // items_at_once))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(build_index(docs, [tuple(r) for r in own], rank, text_column))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                for first, data, offsets in text_chunks(batch.column(1)):
                    rows, items, shares = held_items(sent.value, *word_hashes(data, offsets), cosine, copied, rewritten, answer_words)
                    yield pa.record_batch([ids.take(pa.array(rows + first)), pa.array(items.tolist(), kind), pa.array(shares)], [id_column, item_column, "share"])

        kind = pa.int64() if kinds[1] == "bigint" else None
        part = docs.select(id_column, text_column).mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found.groupBy(id_column, item_column).agg(F.max("share").alias("share"))


def held_items(index: Index, words: np.ndarray, rows: np.ndarray, cosine: float, copied: float, rewritten: float, answer_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, items and shares of all matches in a chunk of texts."""
    if not len(index.passages) or not len(words):
        return np.empty(0, np.int64), np.empty(0, object), np.empty(0)
    row, part, begin = candidates(index, words, rows, cosine)
    kept = [np.empty((0, 3))]
    for a in range(0, len(row), 2000):
        r, p, b = row[a : a + 2000], part[a : a + 2000], begin[a : a + 2000]
        place = b[:, None] - MARGIN + np.arange(PART + 2 * MARGIN)
        inside = (place >= rows[r][:, None]) & (place < rows[r + 1][:, None]) & (place < (b + index.lengths[p] + MARGIN)[:, None])
        around = np.where(inside, words[np.clip(place, 0, len(words) - 1)], 0).astype(np.uint64)
        size = index.lengths[p]
        share = common_words(index.words[p], size, around) / size
        end = np.minimum(size, answer_words)
        answer = np.take_along_axis(index.words[p], np.minimum((size - end)[:, None] + np.arange(answer_words), PART - 1), 1)
        answered = common_words(answer, end, around) > end / 2
        good = (share >= copied) | ((share >= rewritten) & answered & index.last[p])
        kept.append(np.column_stack([r, p, share])[good])
    found = np.concatenate(kept)
    return found[:, 0].astype(np.int64), index.items[found[:, 1].astype(np.int64)], found[:, 2]
