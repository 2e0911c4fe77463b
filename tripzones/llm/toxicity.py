"""Toxic spans by a linear-chain conditional random field.

Every word of a text is tagged toxic or not. Words are described by hashes of
their whole spelling and of their first letters; only descriptions that occur
mostly in texts labelled toxic carry weight. All other words look alike to the
model, so a run of them is one power of the transition matrix and the exact
forward-backward pass only stops at the words that matter. The marginals give
the offending offsets and, put together, the score of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm import tables
from tripzones.llm.words import NOT_LETTERS, hash_words, mix, text_chunks, word_bounds

PREFIXES = (4, 5, 6)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of hashes per word: its spelling, then its first 4, 5 and 6 bytes (0 for shorter words)."""
    found = [hash_words(data, starts, ends)]
    for n in PREFIXES:
        long = ends - starts >= n
        prefix = np.zeros(len(starts), np.uint64)
        prefix[long] = mix(hash_words(data, starts[long], starts[long] + n) + np.uint64(n))
        found.append(prefix)
    return np.column_stack(found)


@dataclass(frozen=True)
class Evidence:
    """The words of some texts that carry weight: features, words skipped before each, where each text's begin."""

    features: np.ndarray
    gaps: np.ndarray
    tails: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    """Sorted feature hashes; position k has weight k + 1, weight 0 belongs to no feature."""
    weights: np.ndarray
    transition: np.ndarray
    """Potentials from one word's tag to the next one's, the next word carrying no weight."""
    base: float
    """Share of toxic texts among those without any evidence."""

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> Evidence:
        starts, ends = word_bounds(data, offsets, NOT_LETTERS)
        rows = np.searchsorted(starts, offsets)
        if not len(self.vocabulary) or not len(starts):
            none = np.empty(0, np.int64)
            return Evidence(np.empty((0, 1 + len(PREFIXES)), np.int64), none, np.diff(rows), np.zeros(len(rows), np.int64), none, none)
        hashes = word_features(data, starts, ends)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[place] == hashes, place + 1, 0)
        active = np.flatnonzero(ids.any(1))
        bounds = np.searchsorted(active, rows)
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(bounds))
        before = np.empty(len(active), np.int64)
        before[1:] = active[:-1]
        first = np.diff(owner, prepend=-1) > 0
        before[first] = rows[:-1][owner[first]] - 1
        last = rows[:-1] - 1
        full = np.diff(bounds) > 0
        last[full] = active[bounds[1:][full] - 1]
        return Evidence(ids[active], active - before - 1, rows[1:] - last - 1, bounds, starts[active], ends[active])

    def marginals(self, found: Evidence) -> np.ndarray:
        """The chance that each word with evidence is toxic, by an exact forward-backward pass."""
        counts = np.diff(found.rows)
        order = np.argsort(-counts, kind="stable")
        begins, counts = found.rows[:-1][order], counts[order]
        boost = np.exp(np.clip(self.weights[found.features].sum(1), -30, 30))
        value, vector = np.linalg.eig(self.transition)
        value, vector = value.real / value.real.max(), vector.real
        inverse = np.linalg.inv(vector)

        def step(gaps: np.ndarray) -> np.ndarray:
            return np.einsum("ij,nj,jk->nik", vector, value[None, :] ** gaps[:, None], inverse)

        forward, backward = np.empty((len(boost), 2)), np.empty((len(boost), 2))
        steps = int(counts.max()) if len(counts) else 0
        for k in range(steps):
            at = begins[: np.searchsorted(-counts, -k)] + k
            state = np.tile([1.0, 0.0], (len(at), 1)) if k == 0 else forward[at - 1]
            state = np.einsum("ni,nij->nj", state, step(found.gaps[at] + 1))
            state[:, 1] *= boost[at]
            forward[at] = state / state.sum(1, keepdims=True)
        for k in range(steps - 1, -1, -1):
            more = int(np.searchsorted(-counts, -(k + 1)))
            size = int(np.searchsorted(-counts, -k))
            at = begins[:size] + k
            state = np.empty((size, 2))
            after = at[:more] + 1
            state[:more] = backward[after] * np.column_stack([np.ones(more), boost[after]])
            state[:more] = np.einsum("nij,nj->ni", step(found.gaps[after] + 1), state[:more])
            state[more:] = step(found.tails[order[more:size]]).sum(2)
            backward[at] = state / state.sum(1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def score(self, found: Evidence, chance: np.ndarray) -> np.ndarray:
        """The chance that a text holds a toxic word at all."""
        clean = np.bincount(np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows)), np.log1p(-np.minimum(chance, 1 - 1e-9)), len(found.rows) - 1)
        return 1 - (1 - self.base) * np.exp(clean)


def telling_features(sample: DataFrame, least: int, odds: float, limit: int) -> np.ndarray:
    """Hashes of word features found after at least ``least`` different words in toxic texts, ``odds`` times as often as elsewhere.

    Copies of one toxic text repeat its words in the same places, so they add nothing to a feature's count.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch.column("text")):
                starts, ends = word_bounds(data, offsets, NOT_LETTERS)
                hashes, rows = word_features(data, starts, ends), np.searchsorted(starts, offsets)
                after = np.concatenate([np.zeros(1, np.uint64), hashes[:-1, 0]])
                toxic = labels[first : first + len(rows) - 1] == 1
                own = np.repeat(toxic, np.diff(rows))
                keys, before = hashes[own].ravel(), np.repeat(after[own], hashes.shape[1])
                once = np.unique(mix(keys + mix(before)), return_index=True)[1]
                yield pa.record_batch([pa.array(keys[once].view(np.int64)), pa.array(before[once].view(np.int64)), pa.array(np.zeros(len(once), np.int64))], names)
                sets = [np.unique(hashes[a:b]) for a, b, t in zip(rows[:-1], rows[1:], toxic) if not t]
                if sets:
                    keys, texts = np.unique(np.concatenate(sets), return_counts=True)
                    yield pa.record_batch([pa.array(keys.view(np.int64)), pa.nulls(len(keys), pa.int64()), pa.array(texts)], names)

    names = ["feature", "after", "other"]
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    ratio = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1) / ((F.col("other") + 0.5) / (sizes.get(0, 0) + 1))
    found = (
        sample.mapInArrow(distinct, "feature bigint, after bigint, other bigint")
        .where("feature != 0")
        .groupBy("feature", "after")
        .agg(F.sum("other").alias("other"))
        .groupBy("feature")
        .agg(F.count("after").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= least) & (ratio >= odds))
        .orderBy(F.desc("toxic"), "feature")
        .limit(limit)
        .toPandas()
    )
    return np.sort(found["feature"].to_numpy(np.int64).view(np.uint64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: int = 12_000,
    label: str = "toxic",
    least: int = 5,
    odds: float = 12.0,
    features: int = 20_000,
    steps: int = 60,
) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents.

    Labels are of whole texts, so a word with telling features counts as toxic
    in a toxic text and as harmless elsewhere. The transitions come from how
    tags follow each other, the weights from gradient steps on the field's
    likelihood. Only the words with evidence come to the driver. Of the features
    that tell toxic texts from others, the ``features`` most frequent in toxic
    ones are learned from.
    """
    sample = tables.store(tables.labelled_sample(docs, labels, label, limit), "toxicity-sample")
    start = ToxicityModel(telling_features(sample, least, odds, features), np.zeros(0), np.eye(2), 0.0)

    def active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("label").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch.column("text")):
                e = start.evidence(data, offsets)
                bounds = list(zip(e.rows[:-1], e.rows[1:]))
                yield pa.record_batch(
                    [
                        pa.array([e.features[a:b].ravel() for a, b in bounds], pa.list_(pa.int64())),
                        pa.array([e.gaps[a:b] for a, b in bounds], pa.list_(pa.int64())),
                        pa.array(e.tails, pa.int64()),
                        pa.array(marks[first : first + len(bounds)], pa.int64()),
                    ],
                    ["features", "gaps", "tail", "label"],
                )

    rows = sample.mapInArrow(active, "features array<bigint>, gaps array<bigint>, tail bigint, label bigint").toPandas()
    marks = rows["label"].to_numpy()
    counts = np.array([len(g) for g in rows["gaps"]], np.int64)
    flat = lambda c: np.concatenate([np.empty(0, np.int64), *rows[c]]).astype(np.int64)
    found = Evidence(flat("features").reshape(-1, 1 + len(PREFIXES)), flat("gaps"), rows["tail"].to_numpy(np.int64), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), *[np.empty(0)] * 2)
    tags = np.repeat(marks, counts)

    words = found.gaps.sum() + found.tails.sum() + len(tags) + 2.0
    follows = float(((tags[1:] == 1) & (tags[:-1] == 1) & (found.gaps[1:] == 0)).sum()) + 0.1
    toxic = tags.sum() + 1.0
    stay = min(0.9, follows / toxic)
    enter = min(0.5, (toxic - follows) / words + 1e-6)
    empty = counts == 0
    base = float(np.clip((marks[empty].sum() + 0.01) / (empty.sum() + 1), 0, 0.49))
    # A word without evidence is hardly ever toxic.
    model = replace(start, weights=np.zeros(len(start.vocabulary) + 1), transition=np.array([[1 - enter, enter], [1 - stay, stay]]) * [1.0, 0.05], base=base)
    seen = np.zeros(len(model.weights))
    np.add.at(seen, found.features, 1)
    for _ in range(steps if len(tags) else 0):
        slope = np.zeros(len(model.weights))
        np.add.at(slope, found.features, (tags - model.marginals(found))[:, None])
        weights = model.weights + 4 * (slope - 0.02 * model.weights) / np.sqrt(seen + 1)
        weights[0] = 0
        model = replace(model, weights=np.clip(weights, -15, 15))
    return model


def toxicity(model: ToxicityModel):
    """A column function: ``score`` from 0 to 1 and the toxic ``spans`` (start, end in characters) of each whole text.

    A null or empty text has no spans and scores as a text without evidence.
    """

    @F.arrow_udf("struct<score double, spans array<struct<start bigint, end bigint>>>")
    def tag(text: pa.Array) -> pa.Array:
        scores, starts, ends, sizes = [np.empty(0)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_chunks(text):
            found = model.evidence(data, offsets)
            chance = model.marginals(found)
            scores.append(model.score(found, chance))
            toxic = chance >= 0.5
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.rows))[toxic]
            starts.append(letters[found.starts[toxic]] - letters[offsets[owner]])
            ends.append(letters[found.ends[toxic]] - letters[offsets[owner]])
            sizes.append(np.bincount(owner, minlength=len(offsets) - 1))
        span = pa.StructArray.from_arrays([pa.array(np.concatenate(starts), pa.int64()), pa.array(np.concatenate(ends), pa.int64())], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), span)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), spans], ["score", "spans"])

    return tag
