"""Addresses judged by rules and words. All hosts and paths are made up."""

from __future__ import annotations

import re

from tripzones.llm.urls import VOCABULARY, judge_url, split_url, term_weights

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "org/": "block", "plain.example": "allow"}


def judged(table, urls):
    rows = table([(n, u) for n, u in enumerate(urls)], "page_id int, url string").select("page_id", judge_url(RULES)("url").alias("j"))
    return [r.j for r in sorted(rows.collect())]


def test_longest_fitting_rule_decides(table):
    urls = ["http://a.B.net/x", "https://www.Example.NET/en/1?x#y", "http://example.net/EN/1", "http://notexample.com/de/1", "http://example.com/de/1"]
    urls += ["http://org/fr/1", "http://x.org/de", "http://x.org", "http://plain.example", "http://xnet/"]
    got = judged(table, urls)
    assert [r.rule for r in got] == ["net/", "example.net/en/", "net/", None, "example.com/de/", "org/fr/", "org/", None, "plain.example", None]
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow", "block", "allow", "block", "allow", "allow", "allow"]


def test_hosts_and_paths_of_odd_addresses(table):
    urls = [None, "", "no scheme/at all", "://", "a://B.c?x://y", "http://É.Com/Ä?q", "x" * 200_000 + "://h/p", "h://" + "a." * 100_000 + "net/"]
    got = judged(table, urls)
    assert [(r.host, r.path) for r in got[:7]] == [("", ""), ("", ""), ("", ""), ("", ""), ("b.c", ""), ("É.com", "/Ä"), ("h", "/p")]
    assert got[7].verdict == "block" and got[0].verdict == "allow"


def test_one_strict_or_two_soft_terms_block(table):
    words = ["casino", "free", "free-free", "free-bets", "freebets", "grandcasinos", "CASINO", "c%61sino", "casinoé", "free/x?bonus=1", "casino\nx"]
    got = judged(table, [f"http://{w}.example.com/" if "/" not in w else f"http://{w}" for w in words])
    assert [r.verdict == "block" for r in got] == [True, False, False, True, False, False, True, True, False, True, True]


def test_weights_equal_a_search_term_by_term():
    urls = ["http://cheap.example/free_win", "x", "", "winwin win-win", "deal\tfarm", "free pills", "bet bets", *("/".join(list(VOCABULARY)[n : n + 3]) for n in range(12))]
    plain = lambda term, u: re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", u)
    assert term_weights(urls, VOCABULARY).tolist() == [sum(w for t, w in VOCABULARY.items() if plain(t, u)) for u in urls]
    assert term_weights(["free"], {}).tolist() == [0]


def test_empty_table(table):
    assert judged(table, []) == []
    assert split_url("a://b//c") == ("b", "//c")
