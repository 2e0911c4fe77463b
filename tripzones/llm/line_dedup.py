"""Removing passages that occur earlier in the corpus, by hashes of short runs of lines.

Texts are cut into lines: at line breaks and after punctuation, so a passage
pasted into the middle of a paragraph still has lines of its own. From every
line on, the shortest run with enough words is hashed, and the same up to every
line. Any longer run is made up of these, so a passage occurs earlier just when
they do, wherever that is and whatever stands around it there.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripzones.llm import tables

# After a line break, or after one blank that follows punctuation.
LINE_END = r"(?<=\n)|(?<=[.,;:!?]\s)"
BREAK = r"\n|[.,;:!?]\s"
"""The same places, taking the break out of the lines, which is quicker."""
BLANKS = r"[ \t\x0B\f\r]+"
OTHER_BLANKS = ("  ", "\t", "\x0b", "\f", "\r")


def hashed_lines(text: Column) -> Column:
    """The lines of ``text`` that have words: two hashes of each, of 64 and 32 bits, how many words it has, and its place."""
    # Looking for other blanks than single spaces is quicker than replacing them, and most texts have none.
    uneven = functools.reduce(operator.or_, (F.contains(text, F.lit(other)) for other in OTHER_BLANKS))
    even = F.when(uneven, F.regexp_replace(text, BLANKS, " ")).otherwise(text)
    words = lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    hashes = lambda line: (F.xxhash64(line).alias("hash"), F.hash(line).alias("check"))
    describe = lambda line, i: F.when(line != "", F.struct(*hashes(line), words(line).alias("words"), (i + 1).alias("place")))
    return F.array_compact(F.transform(F.transform(F.split(even, BREAK), lambda line: F.trim(line)), describe))


def short_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, copy, hash, check, start, end``: the runs of lines that have ``min_words`` words but not without their first or last line.

    ``docs`` has ``id``, ``copy`` and ``text``; the first two name a text. Lines count from 1. Blank lines and the kind
    and number of blanks between words make no difference to the two hashes, of 64 and 32 bits.
    """
    lines = docs.select(F.struct("id", "copy").alias("key"), hashed_lines(F.col("text")).alias("lines"))
    # For every word of a text the line it stands in, counted from 0 without blank ones.
    line_of = F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, line["words"])))
    lines = lines.select("key", *[F.col("lines")[name].alias(name) for name in ("hash", "check", "words", "place")], line_of.alias("line_of"))
    # Plain posexplode would first look for empty arrays, and cut all texts twice for that.
    first = lines.select("*", F.posexplode_outer("line_of").alias("word", "line"))
    first = first.where((F.col("word") == 0) | (F.get("line_of", F.col("word") - 1) < F.col("line")))

    # From each line to the first with enough words, and on to where the next line's run ends.
    enough = F.col("word") + max(min_words, 1) - 1
    last, following = F.get("line_of", enough), F.get("line_of", enough + F.get("words", "line"))
    ends = F.sequence(last, F.greatest(last, F.coalesce(following, F.size("words")) - 1))
    runs = first.select("key", "hash", "check", "place", "line", F.explode_outer(ends).alias("last")).where("last is not null")
    taken = lambda column: F.slice(column, F.col("line") + 1, F.col("last") - F.col("line") + 1)
    places = (F.get("place", "line").alias("start"), F.get("place", "last").alias("end"))
    return runs.select("key.*", F.xxhash64(taken("hash")).alias("hash"), F.hash(taken("check")).alias("check"), *places)


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, copy, runs``: for each text the runs of lines (``start``, ``end``) that occur before, in order and apart."""
    # Rows that repeat a text have equal ranks, so a document isn't its own copy.
    earlier = F.rank().over(W.partitionBy("hash", "check").orderBy("id", "copy", "start", "end"))
    spans = short_runs(docs, min_words).withColumn("rank", earlier).where("rank > 1").select("id", "copy", "start", "end")
    before = W.partitionBy("id", "copy").orderBy("start", "end")
    apart = F.col("start") > F.coalesce(F.max("end").over(before.rowsBetween(W.unboundedPreceding, -1)), F.lit(-1)) + 1
    runs = spans.withColumn("new", apart.cast("int")).withColumn("run", F.sum("new").over(before))
    runs = runs.groupBy("id", "copy", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("id", "copy").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))


def drop_repeated_lines(
    docs: DataFrame,
    min_words: int = 30,
    id_column: str = "doc_id",
    text_column: str = "text",
    runs_column: str = "removed_runs",
    chars_column: str = "removed_chars",
) -> DataFrame:
    """``docs`` without the runs of lines that occur earlier, and how many runs and characters each row lost.

    Earlier means in a text with a smaller id, or before in the same text. All
    runs of ``min_words`` words or more go, and no shorter ones; every removed
    line has an equal one that stays, up to blanks and the mark at its end. All
    rows and columns stay, but for columns named like the two new ones; a text
    may become empty. Null texts stay null, texts with a null id stay whole, and
    rows that repeat both id and text count as one document.

    Runs are told apart by 96 bits of hashes: among ten trillion runs, the odds
    that any two different ones count as equal are about one in a thousand.
    """
    named = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("copy"), F.col(text_column).alias("text"))
    runs = repeated_runs(named.where(F.length("text") > 0), min_words)
    own = docs.drop(runs_column, chars_column)
    # Names that the rows don't use themselves.
    id_, copy, found, lines, cut = (tables.unused(own, name) for name in ("_id", "_copy", "_runs", "_lines", "_cut"))
    runs = runs.select(F.col("id").alias(id_), F.col("copy").alias(copy), F.col("runs").alias(found))
    joined = own.withColumns({id_: F.col(id_column), copy: F.xxhash64(text_column)}).join(runs, [id_, copy], "left")
    joined = joined.withColumn(lines, F.when(F.col(found).isNotNull(), F.split(text_column, LINE_END)))

    after = lambda i: F.when(i == 0, 1).otherwise(F.get(found, i - 1)["end"] + 1)
    until = lambda i: F.coalesce(F.get(found, i)["start"], F.size(lines) + 1)
    kept = F.transform(F.sequence(F.lit(0), F.size(found)), lambda i: F.array_join(F.slice(lines, after(i), F.greatest(until(i) - after(i), F.lit(0))), ""))
    text = F.when(F.size(found) > 0, F.array_join(kept, "")).otherwise(F.col(text_column))
    return joined.withColumn(cut, text).select(
        *[F.col(cut).alias(c) if c == text_column else F.col(c) for c in own.columns],
        F.coalesce(F.greatest(F.size(found), F.lit(0)), F.lit(0)).alias(runs_column),
        F.coalesce(F.length(text_column) - F.length(cut), F.lit(0)).alias(chars_column),
    )
