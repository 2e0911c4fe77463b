"""Allowing or blocking pages by their address: rules for hosts first, telling words second.

A rule names a host and the start of a path, such as ``example.net/en/``. It
fits the host and all of its subdomains; of several that fit, the longest wins.
Where no rule fits, the words in the address decide.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT, SOFT = 2, 1
# Words of addresses that sell or trick rather than inform. One strict word blocks, or two different soft ones.
VOCABULARY = dict.fromkeys(["casino", "escort", "malware", "phishing", "porn", "spam", "viagra", "warez", "xxx"], STRICT) | dict.fromkeys(
    ["adult", "bet", "bets", "bonus", "cheap", "crack", "dating", "deal", "farm", "free", "keygen", "loan", "pills", "poker", "prize", "win"], SOFT
)

_PARTS = re.compile(r"([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both are empty without ``://``."""
    host, path = _PARTS.match((url or "").partition("://")[2]).groups()
    return host.translate(_LOWER), path


def _rule_finder(rules: dict[str, str]) -> Callable[[str, str], str | None]:
    """A function from host and path to the longest rule that fits; its time doesn't grow with the number of hosts."""
    paths: dict[str, list[str]] = {}
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        paths.setdefault(host, []).append(slash + path)
    labels = max((host.count(".") + 1 for host in paths), default=0)

    def find(host: str, path: str) -> str | None:
        ends = host.rsplit(".", labels)[-labels:] if labels else []
        fitting = []
        for n in range(len(ends)):
            name = ".".join(ends[n:])
            fitting += [name + p for p in paths.get(name, ()) if path.startswith(p)][:1]
        return max(fitting, key=len, default=None)

    return find


def term_weights(urls: list[str], vocabulary: dict[str, int]) -> np.ndarray:
    """For each address the sum of the weights of the different terms in it.

    Upper case and percent signs don't hide a term, and a term inside a longer
    run of letters and digits doesn't count. One search over all addresses
    finds all terms, however many there are.
    """
    finder = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        finder.add_word(term.lower(), (term.lower(), weight))
    finder.make_automaton()
    plain = [" ".join(unquote(u).lower().split()) for u in urls]
    starts = np.cumsum([0, *(len(u) + 1 for u in plain)])
    text = "\n".join(plain) + "\n"
    hits = set()
    for last, (term, weight) in finder.iter(text) if vocabulary else ():
        first = last - len(term)
        if not text[last + 1].isalnum() and (first < 0 or not text[first].isalnum()):
            hits.add((int(np.searchsorted(starts, last, "right")) - 1, term, weight))
    weights = np.zeros(len(urls), np.int64)
    for row, _, weight in hits:
        weights[row] += weight
    return weights


def judge_url(rules: dict[str, str], vocabulary: dict[str, int] = VOCABULARY, limit: int = STRICT) -> Callable[[str], Column]:
    """A function from an address column to ``struct<host, path, rule, verdict, weight>``.

    ``rules`` maps each rule to ``allow`` or ``block``. Without a fitting rule
    (``rule`` is null), an address is blocked if the different ``vocabulary``
    terms in it weigh ``limit`` or more together. A null or empty address has
    no host, path or terms and is allowed.
    """

    @F.pandas_udf("host string, path string, rule string, verdict string, weight long")
    def judge(urls: pd.Series) -> pd.DataFrame:
        find = _rule_finder(rules)
        urls = urls.fillna("").tolist()
        found = pd.DataFrame([split_url(u) for u in urls], columns=["host", "path"], dtype=object)
        found["rule"] = pd.Series([find(*parts) for parts in zip(found["host"], found["path"])], dtype=object)
        found["weight"] = term_weights(urls, vocabulary)
        by_terms = np.where(found["weight"] >= limit, "block", "allow")
        found["verdict"] = pd.Series([rules.get(r, v) for r, v in zip(found["rule"], by_terms)], dtype=object)
        return found[["host", "path", "rule", "verdict", "weight"]]

    return judge
