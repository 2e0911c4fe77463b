"""Packing token sequences by minimum bin slack.

A document's ids are cut into full sequences first; what remains of it, shorter
than a sequence, is packed whole with others. Each new sequence takes the
multiset of remaining lengths whose sum comes closest to the capacity. A bitset
subset-sum over the counts of lengths finds it, and walking the bitsets back
tells how many pieces of each length it takes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODERS: dict[str, tiktoken.Encoding] = {}
_TOKENIZERS: dict[str, Tokenizer] = {}


def load_encoder(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` text, whose ids are the ranks of its merges.

    Special tokens written out in a text become their own ids.
    """
    if vocabulary not in _ENCODERS:
        described = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in described["added_tokens"] if t["special"]}
        # Printable stand-ins for the 256 bytes: those that print stand for themselves, the rest follow from 256.
        printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        rest = [b for b in range(256) if b not in printing]
        letters = {chr(b): b for b in printing} | {chr(256 + k): b for k, b in enumerate(rest)}
        ranks = {bytes(letters[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
        _ENCODERS[vocabulary] = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _ENCODERS[vocabulary]


def encode(text: str, encoder: tiktoken.Encoding, vocabulary: str) -> list[int]:
    """The ids of a whole text; ``encoder`` comes from the ``vocabulary``."""
    try:
        return encoder.encode(text, allowed_special="all")
    except ValueError:
        # Its regular expressions give up on a million blanks in a row. This slower library gives the same ids.
        if vocabulary not in _TOKENIZERS:
            _TOKENIZERS[vocabulary] = Tokenizer.from_str(vocabulary)
        return _TOKENIZERS[vocabulary].encode(text, add_special_tokens=False).ids


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity`` without passing it."""
    mask = (1 << (capacity + 1)) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, size = min(counts[length], capacity // length), 1
        while left:  # doubling bundles reach every count up to the limit
            take = min(size, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left, size = left - take, size * 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            taken[length] = taken.get(length, 0) + take
    return taken


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A bin and an offset for each length (1 to ``capacity``), and the number of bins."""
    order = np.argsort(lengths, kind="stable")
    sizes, begins = np.unique(lengths[order], return_index=True)
    ends = np.append(begins[1:], len(order))
    waiting = {int(s): order[a:b].tolist() for s, a, b in zip(sizes, begins, ends)}
    counts = {s: len(w) for s, w in waiting.items()}
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    while counts:
        taken = fullest(counts, capacity)
        for _ in range(min(counts[s] // n for s, n in taken.items())):
            at = 0
            for size, n in taken.items():
                for _ in range(n):
                    piece = waiting[size].pop()
                    bins[piece], offsets[piece] = used, at
                    at += size
            used += 1
        for size in taken:
            counts[size] = len(waiting[size])
            if not counts[size]:
                del counts[size]
    return bins, offsets, used


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    window: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents in sequences of at most ``capacity`` ids, each document's ids ending with ``end_id``.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    ``ids`` are the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` counts the document's ids before it. A null or empty text is the
    end id alone. Rows that repeat an id are packed as documents of their own.
    A window of ``window`` documents' remainders is packed at a time, so memory
    stays bounded; no rows are shuffled.

    ``vocabulary_path`` is a byte-level BPE ``tokenizer.json``, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = load_encoder(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 40
        tails: list[tuple] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            doc, start, ids, total = zip(*tails)
            bins, offsets, used = pack(np.array([len(i) // 4 for i in ids]), capacity)
            found = rows(doc, start, ids, total, sequence + bins, offsets)
            sequence += used
            tails.clear()
            return found

        def rows(doc, start, ids, total, sequences, offsets) -> pa.RecordBatch:
            long = pa.int64()
            data = pa.array(ids, pa.binary())
            length = pc.cast(pc.divide(pc.binary_length(data), 4), long)
            return pa.record_batch([pa.array(doc, kind), pa.array(start, long), length, data, pa.array(total, long), pa.array(sequences, long), pa.array(offsets, long)], names)

        for batch in batches:
            kind = batch.schema.field(0).type
            full: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "", encoder, vocabulary.value)
                ids.append(end_id)
                total, data = len(ids), np.array(ids, "<u4").tobytes()
                cut = total - total % capacity
                for start in range(0, cut, capacity):
                    full.append((doc, start, data[4 * start : 4 * (start + capacity)], total, sequence, 0))
                    sequence += 1
                if cut < total:
                    tails.append((doc, cut, data[4 * cut :], total))
                if len(tails) >= window:
                    yield flush()
                if len(full) >= 2000:
                    yield rows(*zip(*full))
                    full.clear()
            if full:
                yield rows(*zip(*full))
        if tails:
            yield flush()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(id_column, text_column).mapInArrow(run, schema)
