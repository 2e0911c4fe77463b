"""Ranked search against scores worked out text by text. The texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tripzones.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(items, docs, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item in sorted({i for i, t in items if i is not None and t is not None}):
        scores = []
        for doc, held in counts:
            m = 100 - 75 + (75 * held.total() * n) // max(1, all_terms)
            asked = [t for i, text in sorted(set(items) - {(None, None)}, key=str) if i == item for t in terms(text)]
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m)) for t in asked)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


def ranked(table, items, docs, k=4, **options):
    items, docs = table(items, "item_id long, text string"), table(docs, "doc_id long, text string")
    return sorted(tuple(r) for r in rank_documents(items, docs, k, **options).collect())


@pytest.mark.parametrize("index_bytes", [1 << 24, 200])
def test_scores_and_order_equal_brute_force(table, index_bytes):
    rng = random.Random(5)
    vocabulary = ["the", "The", "été", "Été", "x1", "日本", "a_b", "co-op", "rare", "w" * 300, "of", "of"]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=n))
    items = [(n, text(rng.randrange(12))) for n in range(20)] + [(20, None), (21, ""), (22, "..."), (3, "rare rare"), (3, "rare rare"), (None, "the")]
    docs = [(n, text(rng.randrange(40))) for n in range(150)] + [(n, "the same rare text") for n in (900, 700, 800)]
    docs += [(1000, None), (1001, ""), (1002, "!?"), (None, "x1 rare rare"), (5, "a second x1"), (1003, "of the été " * 20_000)]
    assert ranked(table, items, docs, index_bytes=index_bytes) == brute_force(items, docs, 4)


def test_ties_go_to_the_smaller_id_whatever_the_partitions(table):
    docs = [(n, "one shared line") for n in range(500, 0, -1)] + [(n, f"other {n}") for n in range(1000, 1600)]
    assert [r[2] for r in ranked(table, [(1, "shared")], docs)] == [1, 2, 3, 4]


def test_tables_without_rows_or_terms(table):
    assert ranked(table, [], [(1, "a")]) == [] == ranked(table, [(1, "a")], [])
    assert ranked(table, [(1, "...")], [(1, "a")]) == [] == ranked(table, [(1, "a")], [(1, None)])
