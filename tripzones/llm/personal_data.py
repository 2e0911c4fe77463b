"""Personal data by patterns and a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The same address or number often returns in a looser form that no
pattern admits, such as a phone number without its plus sign. In the field every
possible mention is a node: neighbours in the text share a potential, and so do
mentions with the same digits or letters anywhere in the document: each loose one
with a well-formed one, or with the one before it where none is well-formed. Loopy
message passing then carries the label of a well-formed mention to its other forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
CERTAIN = -1e9
"""Log potential of the labels that a well-formed mention doesn't have; no number of loose ones outweighs it."""
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Only from the first digit of a run on, or a long run would be searched anew from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = re.compile(r"\(?[0-9][\x20()./0-9-]{5,}[0-9]")
_AT = re.compile(r"\x20?(?:\(at\)|\[at\])\x20?", re.IGNORECASE)
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right: every second digit from the right counts double, with its digits summed."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Local part, at sign and domain, from the left and apart; found from the at signs, so long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of all well-formed mentions, by kind and then by place."""
    spans = [(0, a, b) for a, b in _addresses(text)]
    if _DIGIT.search(text):
        if text.count(".") > 2:
            spans += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Other possible mentions: long groups of digits and addresses with the at sign written out."""
    found = [m.span() for m in _LOOSE.finditer(text)] if _DIGIT.search(text) else []
    for m in _AT.finditer(text) if "(" in text or "[" in text else ():
        start, domain = m.start(), _DOMAIN.match(text, m.end())
        while start > 0 and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < m.start():
            found.append((start, domain.end()))
    found.sort()
    held, kept, k = sorted((a, b) for _, a, b in taken), [], 0
    last = 0
    for a, b in found:
        while k < len(held) and held[k][1] <= a:
            k += 1
        if a >= last and (k == len(held) or held[k][0] >= b):
            kept.append((a, b))
            last = b
    return kept


def shape(mention: str) -> str:
    """A coarse description: how many digits, and which other signs."""
    digits = sum(map(str.isdigit, mention))
    return f"{min(digits, 20)}" + "".join(c for c in "+(-./@ " if c in mention) + "a" * any(map(str.isalpha, mention))


def likeness(mention: str) -> str:
    """What different forms of a mention have in common: its letters and digits, or a number's last nine digits."""
    kept = re.sub(r"[^a-z0-9]", "", _AT.sub("", mention.lower()))
    return kept if not kept.isdigit() else kept[-9:]


@dataclass(frozen=True)
class MentionField:
    shapes: dict[str, np.ndarray]
    """Log potentials of the labels for each shape."""
    follows: np.ndarray
    """Log potentials of neighbours' labels."""
    alike: np.ndarray
    """Log potentials of similar mentions' labels."""

    def label(self, nodes: list[tuple[str, int]], edges: list[tuple[int, int, bool]], rounds: int = 10) -> np.ndarray:
        """The chances of each node's labels; nodes are ``shape, known kind or -1``, edges join two of them, true if alike."""
        own = np.array([self.shapes.get(s, np.zeros(NONE + 1)) if k < 0 else np.where(np.arange(NONE + 1) == k, 0.0, CERTAIN) for s, k in nodes])
        if not edges:
            return np.exp(own - np.logaddexp.reduce(own, 1)[:, None])
        one, other, similar = map(np.array, zip(*edges))
        source, target = np.concatenate([one, other]), np.concatenate([other, one])
        pair = np.where(similar[:, None, None], self.alike, self.follows)
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(one))
        messages = np.zeros((len(source), NONE + 1))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            messages = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pair, axis=1)
            messages -= np.logaddexp.reduce(messages, 1)[:, None]
        belief = own.copy()
        np.add.at(belief, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, 1)[:, None])


def mentions(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Well-formed mentions, and all possible ones in the order of the text with kind -1 for loose ones."""
    known = pattern_spans(text)
    loose = loose_spans(text, known)
    return known, sorted([*known, *((-1, a, b) for a, b in loose)], key=lambda s: (s[1], s[2]))


def fit_mentions(docs: DataFrame, text_column: str = "text", near: int = 60) -> MentionField:
    """Potentials from counts over all texts, each kind of factor fitted by itself.

    Well-formed mentions are the labels; a loose one counts as none, but never
    so surely that a similar well-formed one could not overrule it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                _, nodes = mentions(text or "")
                for k, a, b in nodes:
                    found["shape", shape(text[a:b]), k % (NONE + 1)] += 1
                for (k, _, b), (n, a, _) in zip(nodes, nodes[1:]):
                    if a - b <= near:
                        found["next", str(k % (NONE + 1)), n % (NONE + 1)] += 1
        yield pa.record_batch([pa.array([k[i] for k in found], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))] + [pa.array(list(found.values()), pa.int64())], ["factor", "one", "other", "n"])

    rows = docs.select(text_column).mapInArrow(count, "factor string, one string, other bigint, n bigint").groupBy("factor", "one", "other").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    follows = np.ones((NONE + 1, NONE + 1))
    for r in rows:
        if r.factor == "shape":
            shapes.setdefault(r.one, np.ones(NONE + 1))[r.other] += r.n
        else:
            follows[int(r.one), r.other] += r.n
    logs = {s: np.clip(np.log(n / n.sum()), -3, 0) for s, n in shapes.items()}
    share = follows / follows.sum()
    follows = np.clip(np.log(share / np.outer(share.sum(1), share.sum(0))), -1, 1)
    # A mention's shape weighs up to 3 against a label and each of two neighbours up to 2, which is less.
    return MentionField(logs, follows, np.where(np.eye(NONE + 1, dtype=bool), 9.0, 0.0))


def personal_data(model: MentionField, near: int = 60, least: float = 0.8):
    """A column function: all mentions of each whole text as ``kind, start, end, known``, in characters.

    ``known`` marks well-formed ones; others have a chance of ``least`` or more. A null or empty text has none.
    """

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint, known boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        out, nodes, edges, loose = [], [], [], []
        for row, value in enumerate(texts):
            text = value.as_py() or ""
            known, every = mentions(text)
            out.append([{"kind": KINDS[k], "start": a, "end": b, "known": True} for k, a, b in known])
            if len(known) == len(every) or not known:
                continue  # nothing to decide, or nothing to learn it from
            likes = [likeness(text[a:b]) for _, a, b in every]
            formed = {like: len(nodes) + n for n, ((k, _, _), like) in enumerate(zip(every, likes)) if k >= 0}
            seen: dict[str, int] = {}
            for n, ((k, a, b), like) in enumerate(zip(every, likes)):
                node = len(nodes)
                if n and a - every[n - 1][2] <= near:
                    edges.append((node - 1, node, False))
                # Not from one loose mention to the next if it can be helped, for many of them outweigh the well-formed one.
                similar = formed.get(like, seen.get(like))
                if k < 0 and len(like) >= 7 and similar is not None:
                    edges.append((similar, node, True))
                seen[like] = node
                nodes.append((shape(text[a:b]), k))
                # Without a well-formed mention of the same number or address, nothing tells what a loose one is.
                if k < 0 and len(like) >= 7 and like in formed:
                    loose.append((row, node, a, b))
        if loose:
            chances = model.label(nodes, edges)
            for row, node, a, b in loose:
                kind = int(chances[node, :NONE].argmax())
                if chances[node, kind] >= least:
                    out[row].append({"kind": KINDS[kind], "start": a, "end": b, "known": False})
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())])))

    return find
