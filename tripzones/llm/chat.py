"""Chat turns as training text, assembled column by column.

Every turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. Control strings inside a role or text get a
backslash after their first character, which ``parse_chat`` takes out again, so
no text can forge a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of a control string: <|, <s>, </s>, [INST] and [/INST].
_REST = r"(\||/?s>|/?INST\])"
_PLAIN = r"([<\[])(\\*)" + _REST
_ESCAPED = re.compile(r"([<\[])(\\*)\\" + _REST)

SCHEMA = "{id} {kind}, piece int, turns bigint, formatted string, loss array<struct<start bigint, end bigint>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _PLAIN, r"\1\2\\\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one more at the end)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def assemble(roles: pa.Array, texts: pa.Array, begins: np.ndarray, trained_role: str = "assistant") -> tuple[pa.Array, pa.Array]:
    """Formatted texts, one for each run of turns that starts at ``begins``, and the character spans to train on."""
    roles, texts = roles.fill_null(""), texts.fill_null("")
    kinds = pc.dictionary_encode(roles)
    names = escape(pc.replace_substring(pc.replace_substring(kinds.dictionary, "\\", "\\\\"), "\n", "\\n"))
    head_data, head_at = _parts(pc.binary_join_element_wise(START, names, "\n", ""))
    kind = kinds.indices.to_numpy().astype(np.int64)
    text_data, text_at = _parts(escape(texts))
    foot = np.frombuffer(END.encode(), np.uint8)

    heads, bodies = np.diff(head_at)[kind], np.diff(text_at)
    ends = np.cumsum(heads + bodies + len(foot))
    head_to = ends - len(foot) - bodies - heads
    body_to = head_to + heads
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    within = np.arange(int(heads.sum())) - np.repeat(np.cumsum(heads) - heads, heads)
    out[np.repeat(head_to, heads) + within] = head_data[np.repeat(head_at[:-1][kind], heads) + within]
    out[np.repeat(body_to - text_at[:-1], bodies) + np.arange(len(text_data))] = text_data
    out[(ends - len(foot))[:, None] + np.arange(len(foot))] = foot

    bounds = np.append(begins, len(texts))
    at = np.concatenate([[0], ends])[bounds]
    formatted = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(at.astype(np.int64).tobytes()), pa.py_buffer(out)).cast(pa.string())

    letters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    trained = pc.equal(roles, trained_role).to_numpy(zero_copy_only=False)
    owner = np.searchsorted(begins, np.flatnonzero(trained), "right") - 1
    spans = [pa.array(letters[x[trained]] - letters[at[owner]]) for x in (body_to, body_to + bodies)]
    sizes = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(begins)))])
    return formatted, pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(spans, ["start", "end"]))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", piece_bytes: int = 16 << 20, trained_role: str = "assistant") -> DataFrame:
    """Every conversation as training text: ``conv_id, piece, turns, formatted, loss``.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` besides the id.
    Turns are ordered by ``turn``, then role and text, nulls first; repeated
    rows stay. A null role or text is empty, and turns with a null id form one
    conversation. ``loss`` holds the character spans of the trained role's
    texts. A conversation comes in one piece unless its turns pass
    ``piece_bytes``; pieces follow each other in their partition, so no task
    holds a whole conversation of any length.
    """
    kind = turns.schema[id_column].dataType.simpleString()
    names = [id_column, "piece", "turns", "formatted", "loss"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last, piece = (), 0

        def write(rows: pa.Table) -> pa.RecordBatch:
            nonlocal last, piece
            rows = rows.combine_chunks().to_batches()[0]
            ids = rows.column(0)
            one, two = ids[1:], ids[:-1]
            both_null = pc.and_(one.is_null(), two.is_null())
            new = pc.if_else(both_null, False, pc.fill_null(pc.not_equal(one, two), True)).to_numpy(zero_copy_only=False)
            begins = np.concatenate([[0], np.flatnonzero(new) + 1])
            pieces = np.zeros(len(begins), np.int32)
            first, final = ids[0].as_py(), ids[len(ids) - 1].as_py()
            pieces[0] = piece + 1 if last == (first,) else 0
            last, piece = (final,), int(pieces[-1])
            formatted, loss = assemble(rows.column(1), rows.column(2), begins, trained_role)
            counts = np.diff(np.append(begins, len(ids)))
            return pa.record_batch([ids.take(pa.array(begins)), pa.array(pieces), pa.array(counts), formatted, loss], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows = pa.Table.from_batches(held)
            ids = rows.column(0)
            # The last conversation may go on in the next batch.
            final = ids[len(ids) - 1]
            other = pc.invert(ids.is_null()) if not final.is_valid else pc.fill_null(pc.not_equal(ids, final), True)
            whole = pc.sum(other.cast(pa.int64())).as_py()
            if whole:
                yield write(rows.slice(0, whole))
                rows = rows.slice(whole)
            if rows.nbytes >= piece_bytes:
                yield write(rows)
                rows = rows.slice(rows.num_rows)
            held = rows.combine_chunks().to_batches() if rows.num_rows else []
        if held:
            yield write(pa.Table.from_batches(held))

    ordered = turns.select(id_column, "role", "text", "turn").repartition(id_column).sortWithinPartitions(id_column, "turn", "role", "text")
    return ordered.select(id_column, "role", "text").mapInArrow(run, SCHEMA.format(id=id_column, kind=kind))


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, as they were before."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns
