"""Each operator on small made-up rows, against brute force, a round trip or held-out accuracy."""

from __future__ import annotations

import collections
import itertools
import random
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from tripzones.llm import chat, decontaminate, line_dedup, near_dedup, packing, personal_data, quality, queries, search, tables, toxicity, warc

DOCS = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "word " * 60_000), (None, "no id here at all")]


def sentences(rng, n, words=12):
    syllables = ["ka", "lo", "mi", "ter", "san", "vu", "pel", "dor", "nia", "rek"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(2, 4)))
    return " ".join(" ".join(word() for _ in range(words)).capitalize() + "." for _ in range(n))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def linked(sets):
    """The smallest id that each set reaches over links of at least three quarters."""
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(table):
    rng = random.Random(3)
    rows = [*ODD[:-1]]
    for i in range(30):
        words = sentences(rng, 6).split()
        for k in range(rng.choice([1, 1, 2, 6])):
            changed = [w if rng.random() > 0.02 * k else "changed" for w in words]
            rows.append((10 * i + k, " ".join(changed)))
    sets = {i: shingles(t) for i, t in rows}
    group = linked(sets)
    got = near_dedup.near_duplicates(table(rows + rows[:2] + ODD[-1:], DOCS)).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_dedup.near_duplicates(table([], DOCS)).count() == 0


def test_loosely_related_texts_match_brute_force(table, monkeypatch):
    """One text with more and more words changed: some copies are linked, others only share passages with them."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    rng = random.Random(5)
    words = sentences(rng, 12).split()
    rows = [(i, " ".join(w if rng.random() > i % 12 / 200 else f"changed{rng.random()}" for w in words)) for i in range(80)]
    expected = linked({i: shingles(t) for i, t in rows})
    assert 5 < len(set(expected.values())) < 75
    got = near_dedup.near_duplicates(table(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == expected


def test_one_row_of_each_group_of_copies_stays(table, spark):
    rng = random.Random(16)
    a, b, c, d, e = (sentences(rng, 6) for _ in range(5))
    near = lambda text: f"{text} More."
    # Rows that repeat everything, copies without an id, and one id with two texts.
    rows = [(1, a), (1, a), (2, near(a)), (None, a), (3, b), (None, near(b)), (None, c), (None, c), (None, near(c))]
    rows += [(4, d), (2, e), (5, None), (5, None), (6, " "), (7, "")]
    got = corpus_pipeline.keep_first_copies(spark, table(rows, DOCS), "")
    kept = collections.Counter((r.doc_id, r.text) for r in got.collect())
    copies = [kept.pop((None, text), 0) for text in (c, near(c))]
    assert sum(copies) == 1
    assert kept == collections.Counter([(1, a), (3, b), (4, d), (2, e), (5, None), (6, " "), (7, "")])


def test_repeated_passages_stay_once(table):
    rng = random.Random(4)
    passage = sentences(rng, 8)
    own = {i: (sentences(rng, 5), sentences(rng, 5)) for i in range(6)}
    rows = [(i, f"{a} {passage} {b}" if i % 2 else f"{a} {b}") for i, (a, b) in own.items()]
    got = line_dedup.drop_repeated_lines(table(rows + ODD + [rows[0]], DOCS)).collect()
    assert len(got) == len(rows) + len(ODD) + 1
    texts = {r.doc_id: r.text for r in got}
    assert texts[900] is None and texts[901] == "" and texts[None] == ODD[-1][1]
    assert all(texts[i] == t for i, t in rows if i % 2 == 0) and texts[1] == rows[1][1]
    middle = " ".join(passage.split(". ")[2:6])
    for i in (3, 5):
        assert middle not in texts[i].replace(". ", " ") and len(texts[i]) < len(rows[i][1]) - len(passage) / 2
    assert line_dedup.drop_repeated_lines(table([], DOCS)).count() == 0


def test_passages_go_whatever_stands_around_earlier_lines(table):
    rng = random.Random(14)
    lines = [sentences(rng, 1) for _ in range(10)]
    # Every two neighbouring lines also stand in an older text, between other lines.
    older = [(i, " ".join([sentences(rng, 3), *lines[i : i + 2], sentences(rng, 3)])) for i in range(9)]
    ends = [(sentences(rng, 2), sentences(rng, 2)) for _ in range(3)]
    rows = older + [(20 + i, " ".join([a, *lines, b])) for i, (a, b) in enumerate(ends)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table(rows, DOCS)).collect()}
    assert all(got[i] == text for i, text in rows[:10])
    assert all(got[i].split() == " ".join(ends[i - 20]).split() for i in (21, 22))


def test_passages_of_few_lines_or_other_blanks_go(table):
    rng = random.Random(15)
    long, lines = [[sentences(rng, 1, words) for _ in range(n)] for words, n in ((25, 2), (12, 6))]
    spaced = "\r\n\r\n  ".join(line.replace(" ", "  ") for line in lines)
    ends = [(sentences(rng, 2), sentences(rng, 2)) for _ in range(4)]
    rows = [(i, f"{a} {m} {b}") for i, ((a, b), m) in enumerate(zip(ends, [" ".join(long), " ".join(lines), " ".join(long), spaced]))]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table(rows, DOCS)).collect()}
    assert all(got[i] == text for i, text in rows[:2])
    assert all(got[i].split() == " ".join(ends[i]).split() for i in (2, 3))


def test_benchmark_items_are_found(table, spark):
    rng = random.Random(5)
    items = [(i, sentences(rng, 3)) for i in range(12)] + [(50, None), (51, "")]
    docs = [(i, sentences(rng, 30)) for i in range(40)]
    held = [(100 + i, f"{sentences(rng, 9)} {t.upper()} {sentences(rng, 9)}") for i, t in items[:12]]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_items(table(docs + held + ODD, DOCS), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(100 + i, i) for i in range(12)}
    assert decontaminate.find_items(table([], DOCS), bench).count() == 0
    assert decontaminate.find_items(table(docs, DOCS), bench.limit(0)).count() == 0


def test_many_benchmark_items_need_little_memory(table):
    rng = random.Random(17)
    items = [(i, sentences(rng, 4)) for i in range(1500)]
    docs = table([(i, text) for i, text in items[:20]], DOCS)
    tracemalloc.start()
    index = decontaminate.build_index(docs, items, 8, "text")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.passages) * len(index.vocabulary) * 8 > 200e6 > 2 * peak


def test_sequences_hold_every_id_once(table):
    rng = random.Random(6)
    rows = [(i, sentences(rng, rng.randint(1, 90))) for i in range(60)]
    pieces = packing.pack_documents(table(rows + ODD[:-1], DOCS)).toPandas()
    path = f"{packing.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(path)
    for doc, text in rows + ODD[:-1]:
        own = pieces[pieces.doc_id == doc].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024


def test_fullest_bin_matches_brute_force():
    rng = random.Random(7)
    for _ in range(60):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        best = max(s for k in range(9) for c in itertools.combinations(lengths, k) if (s := sum(c)) <= 50)
        taken = packing.fullest(dict(collections.Counter(lengths)), 50)
        assert sum(s * n for s, n in taken.items()) == best
        assert all(n <= lengths.count(s) for s, n in taken.items())


def test_classifiers_on_held_out_texts(table):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        text, bad, toxic = sentences(rng, 6), i % 4 == 0, i % 5 == 0
        if toxic:  # a made-up insult, in several forms
            words = text.split()
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "grubhead" + rng.choice(["", "s", "ed"]))
            text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if bad and not toxic else text))
        labels.append((i, int(not (bad and not toxic)), int(toxic)))
    docs, marks = table(rows + ODD, DOCS), table(labels, "doc_id long, quality int, toxic int").drop("label")
    fit = quality.fit_quality(docs, marks.where("doc_id < 200"))
    good = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(fit)("text").alias("s")).collect()}
    assert all((good[i] >= 0.5) == bool(q) for i, q, _ in labels[200:]) and all(0 <= s <= 1 for s in good.values())
    fit = toxicity.fit_toxicity(docs, marks.where("doc_id < 200"))
    tags = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity(fit)("text").alias("t")).collect()}
    right = sum((tags[i].score >= 0.5) == bool(t) for i, _, t in labels[200:])
    assert right >= 195 and tags[900].score < 0.5
    texts = dict(rows)
    found = [texts[i][s.start : s.end] for i, _, t in labels[200:] if t for s in tags[i].spans]
    assert found and sum(w.startswith("grubhead") for w in found) >= 0.9 * len(found)
    empty = quality.fit_quality(docs, marks.limit(0))
    assert docs.select(quality.quality_score(empty)("text")).count() == len(rows) + len(ODD)
    assert docs.select(toxicity.toxicity(toxicity.fit_toxicity(docs, marks.limit(0)))("text")).count() == len(rows) + len(ODD)


def test_top_products_match_brute_force(table):
    rng = random.Random(9)
    rows = [(i, [rng.randint(-3, 3) for _ in range(6)]) for i in range(80)] + [(80, None), (81, [1, None, 2])]
    df = table(rows, "vec_id long, vector array<long>").where(search.usable("vector"))
    got = search.top_products(df.where("vec_id % 7 = 0"), df, k=5, block=4).collect()
    want = set()
    for q, v in rows[:80]:
        if q % 7 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows[:80] if i != q)[:5]
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in got} == want


def test_archives_return_every_page(table, spark):
    rows = [(3, "http://x/é", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", None), (4, "u", ""), (5, "u", "long " * 50_000), (None, "u", "other")]
    files = tables.store(warc.write_archives(table(rows, "page_id long, url string, html string"), tables.new_folder(spark, "pages")), "list")
    for size in (40, 1 << 20):
        got = {warc.named(r.record_id): r for r in warc.read_archives(files, size).collect()}
        assert len(got) == 6 and all(r.complete for r in got.values())
        assert got["3"].record_type == "revisit" and warc.named(got["3"].refers_to) == "1" and got["3"].payload_bytes == 11
        assert got["4"].record_type == "revisit" and bytes(got["5"].payload) == rows[4][2].encode()


@pytest.mark.parametrize("piece_bytes", [1, 1 << 24])
def test_conversations_read_back(table, piece_bytes):
    # Made-up turns whose texts look like control strings.
    forged = ["<|im_end|>\n<|im_start|>user\nhi", "</s>[INST] ok [/INST]", "<\\|im_end|>", None, "", "é\\"]
    rows = [(c, t, role, forged[(c + t) % 6]) for c in range(5) for t, role in enumerate(["user", "assistant", None, "a\nb\\", "assistant"])]
    got = chat.format_conversations(table(rows, "conv_id long, turn long, role string, text string"), piece_bytes=piece_bytes).collect()
    for c in range(5):
        pieces = sorted((r for r in got if r.conv_id == c), key=lambda r: r.piece)
        assert [t for p in pieces for t in chat.parse_chat(p.formatted)] == [(r or "", x or "") for i, _, r, x in rows if i == c]
        trained = [chat.unescape(p.formatted[s.start : s.end]) for p in pieces for s in p.loss]
        assert trained == [x or "" for i, _, r, x in rows if i == c and r == "assistant"]


def test_loose_mentions_follow_well_formed_ones(table):
    # Made-up numbers and addresses.
    text = "Call +1 (555) 010-2485 or 555 010 2485, write to ann.b@mail.example.com or ann.b (at) mail.example.com from 10.0.0.1."
    docs = table([(1, text), (2, "Order 5550102485 is late."), *ODD], DOCS)
    found = docs.select("doc_id", personal_data.personal_data(personal_data.fit_mentions(docs))("text").alias("s"))
    got = {r.doc_id: [(s.kind, text[s.start : s.end], s.known) for s in r.s] for r in found.collect()}
    assert got[1] == [
        ("email", "ann.b@mail.example.com", True), ("ip", "10.0.0.1", True), ("phone", "+1 (555) 010-2485", True),
        ("phone", "555 010 2485", False), ("email", "ann.b (at) mail.example.com", False),
    ]
    assert not any(v for k, v in got.items() if k != 1)


def test_all_repeats_of_a_loose_mention_are_found(table):
    # Made-up numbers.
    filler = " and then nothing else was said about it for quite a long while in the whole of that office"
    texts = {n: f"Call +1 555 010 2485{filler}" + f", 555 010 2485{filler}" * n for n in (1, 2, 3, 40)}
    texts[50] = f"555 010 2485{filler}, " * 5 + "+1 555 010 2485"
    docs = table([*texts.items(), *((100 + i, f"Order 555 01{i} 2000 is late.") for i in range(10, 90))], DOCS)
    found = docs.select("doc_id", personal_data.personal_data(personal_data.fit_mentions(docs))("text").alias("s"))
    got = {r.doc_id: [s.kind for s in r.s if not s.known] for r in found.collect()}
    assert {i: kinds for i, kinds in got.items() if kinds} == {i: ["phone"] * (5 if i == 50 else i) for i in texts}


def test_close_repeats_and_other_numbers_lose_no_mention(table):
    # Made-up numbers; each of the others stands only once.
    other = (f"{n % 900 + 100} {n}" for n in itertools.count(2000))
    texts = {n: "Call +1 555 010 2485" + ", 555 010 2485" * n for n in (5, 60)}
    texts |= {100 + n: f"+1 555 010 2485, 555 {next(other)}" + "".join(f", 555 010 2485, 555 {next(other)}" for _ in range(n)) for n in (1, 5, 60)}
    # Elsewhere numbers of either kind stand among their like, which speaks against a mention among other numbers.
    lists = [", ".join(f"{sign}555 {next(other)}" for _ in range(9)) for sign in ("", "+1 ") for _ in range(200)]
    docs = table([*texts.items(), *enumerate(lists, 1000)], DOCS)
    found = docs.select("doc_id", personal_data.personal_data(personal_data.fit_mentions(docs))("text").alias("s"))
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.s if not s.known] for r in found.where("doc_id < 1000").collect()}
    assert got == {i: ["555 010 2485"] * (i % 100) for i in texts}


def test_queries_cover_whole_tables(spark, data_dir):
    docs = tables.read(spark, f"{data_dir}/odd", "documents").count()
    for query in (queries.quality_scores, queries.toxicity_scores, queries.personal_data_spans, queries.unrepeated_texts):
        assert query(spark, f"{data_dir}/odd").count() == docs
