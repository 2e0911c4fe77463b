"""The operators applied to whole tables, each as a function of a session and the tables' folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.llm import (
    chat,
    decontaminate,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    quality,
    ranking,
    search,
    tables,
    toxicity,
    urls,
    warc,
    whitening,
)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents whose labels were never seen.
    """
    docs, folds = tables.read(spark, root, "documents"), tables.fold("doc_id", 3)
    model = quality.fit_quality(docs, tables.read(spark, root, "labels").where(folds != 1))
    scored = docs.select("doc_id", (folds == 1).alias("held_out"), quality.quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels were never seen.
    """
    docs, folds = tables.read(spark, root, "documents"), tables.fold("doc_id", 5)
    model = toxicity.fit_toxicity(docs, tables.read(spark, root, "labels").where(folds != 0))
    tagged = docs.select("doc_id", (folds == 0).alias("held_out"), toxicity.toxicity(model)("text").alias("_tags"))
    return tagged.select("doc_id", "held_out", "_tags.score", (F.col("_tags.score") >= 0.5).cast("int").alias("predicted"), "_tags.spans")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents' ids in sequences of at most 1024, one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(tables.read(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows with the highest inner product for every vector whose id is divisible by 20."""
    rows = tables.read(spark, root, "embeddings").where(search.usable("embedding"))
    rows = rows.select("vec_id", search.quantise("embedding").alias("vector"))
    return search.top_products(rows.where("vec_id % 20 = 0"), rows)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back: size and digest of each, and which page holds its payload."""
    files = warc.write_archives(tables.read(spark, root, "pages"), tables.new_folder(spark, "archives"))
    records = warc.read_archives(tables.store(files, "archive-list"))
    page = lambda c: F.regexp_extract(c, "<urn:record:(-?[0-9]*)>", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "complete"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back from the training text: turns, trained text and sizes with digests."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def close() -> dict:
            return {"conv_id": key[0]} | {k: v.hexdigest() if hasattr(v, "hexdigest") else v for k, v in state.items()}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if key != (row["conv_id"],):
                    if key:
                        done.append(close())
                    key = (row["conv_id"],)
                    state = {"n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, text in chat.parse_chat(row["formatted"]):
                    state["n_turns"] += 1
                    state["turns_sha256"].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = chat.unescape(row["formatted"][span["start"] : span["end"]])
                    state["loss_chars"] += len(text)
                    state["loss_sha256"].update(text.encode())
                state["formatted_chars"] += len(row["formatted"])
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if key:
            yield pa.RecordBatch.from_pylist([close()])

    formatted = chat.format_conversations(turns)
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(digest, schema)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents say nearly the same: the group of each, and whether it is the one to keep."""
    return near_dedup.near_duplicates(tables.read(spark, root, "documents")).withColumn("kept", F.expr("doc_id = component_id"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages that occur in an earlier one, and how much each lost."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, copied or rewritten."""
    return decontaminate.find_items(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: well-formed mentions by kind, their digest, and all spans."""
    docs = tables.read(spark, root, "documents")
    found = docs.select("doc_id", personal_data.personal_data(personal_data.fit_mentions(docs))("text").alias("all"))
    order = F.create_map(*[x for n, k in enumerate(personal_data.KINDS) for x in (F.lit(k), F.lit(n))])
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("n"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = lambda spans: F.array_join(F.transform(ordered(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("all", lambda s: s["known"])
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(text(known), 256).alias("base_sha256"), text("all").alias("spans"))


# Which sites to read: none under net/ but English ones of example.net, and French ones of org/.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page by its address, and the rule that says so."""
    pages = tables.read(spark, root, "pages")
    return pages.select("page_id", urls.judge_url(SITE_RULES)("url").alias("_judged")).select("page_id", "_judged.*")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along the four directions in which they vary most, one row per vector and component.

    ``deviation`` is the exact squared distance from the mean, times the
    squared number of different vectors; null if it doesn't fit in 64 bits.
    """
    rows = tables.read(spark, root, "embeddings").where(search.usable("embedding"))
    whitened, model, error = whitening.whiten_vectors(rows.select("vec_id", search.quantise("embedding", 256).alias("vector")))
    # (n * x - S)^2 summed as n^2 * x.x - 2n * x.S + S.S: only three steps need wide numbers.
    exact = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    dot = lambda other: F.aggregate(F.zip_with("vector", other, F.try_multiply), F.lit(0).cast("long"), F.try_add).cast("decimal(20,0)")
    sums = F.array(*[F.lit(str(s)).try_cast("long") for s in model.sums])
    wide = dot(F.col("vector")) * exact(model.count**2) - dot(sums) * exact(2 * model.count) + exact(sum(s * s for s in model.sums))
    shares = F.array(*[F.lit(x) for x in model.explained]).cast("array<double>")
    rows = whitened.select("vec_id", wide.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("_place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "_place").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return ranking.rank_documents(tables.read(spark, root, "benchmark"), tables.read(spark, root, "documents"))
