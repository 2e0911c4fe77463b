"""Single texts that once stopped or slowed a whole job, all made up."""

from __future__ import annotations

import random
import time

import numpy as np
from tokenizers import Tokenizer

from tripzones.llm import decontaminate, line_dedup, packing, personal_data


def test_a_million_blanks_are_packed(table):
    text = "a" + " " * 1_200_000 + "b" + "\n" * 1_100_000
    pieces = packing.pack_documents(table([(1, text)], "doc_id long, text string")).toPandas().sort_values("start")
    ids = np.frombuffer(b"".join(pieces["ids"]), "<u4")
    tokenizer = Tokenizer.from_file(f"{packing.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_a_million_digits_are_searched_in_seconds():
    text = "1.2.3.4 and " + "7" * 1_000_000 + " and 10.0.0.1.x"
    start = time.monotonic()
    found = personal_data.pattern_spans(text)
    assert [text[a:b] for k, a, b in found if k == 1] == ["1.2.3.4", "10.0.0.1"] and time.monotonic() - start < 10


def test_numbers_like_none_that_is_well_formed_are_left_alone(table):
    # The long number has a wrong check digit and stands there once; the short one repeats the phone number.
    rows = [(1, "Card 4111 1111 1111 1111, ref 4111 1111 1111 1234."), (2, "Call +1 555 010 2485. Again: 555 010 2485.")]
    docs = table(rows * 20, "doc_id long, text string")
    found = docs.select("doc_id", personal_data.personal_data(personal_data.fit_mentions(docs))("text").alias("s")).distinct().collect()
    texts = dict(rows)
    assert {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in found for s in r.s if not s.known} == {(2, "555 010 2485")}


def test_items_with_a_quarter_of_their_words_replaced_are_found(table, spark):
    rng = random.Random(31)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ter", "san", "vu", "pel"], k=3))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(50)) for i in range(40)]
    changed = lambda t: " ".join(word() if rng.random() < 0.25 else w for w in t.split())
    docs = [(i, f"{text(120)} {changed(t)} {text(120)}") for i, t in items] + [(1000 + i, text(300)) for i in range(200)]
    found = decontaminate.find_items(table(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 0.9 * len(items)


def test_texts_of_many_lines_are_compared_in_seconds(table):
    text = "".join(f"line {i} of many\n" for i in range(60_000))
    docs = table([(1, text), (2, f"Another start.\n{text}")], "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: text, 2: "Another start.\n"} and time.monotonic() - start < 30
