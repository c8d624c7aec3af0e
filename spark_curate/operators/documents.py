"""Search documents, sentence chunks and tokens, built with array expressions and no Python."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_curate.functions import text
from spark_curate.operators import dedup
from spark_curate.schema import FIELDS

DEFAULT_TEMPLATE = (
    "{entity} holds {event_type}: {title}. Venue: {venue} ({venue_type}), {city}. "
    "Dates: {start_date} to {end_date}, request {request_id}."
)

# A sentence ends at '.', '!' or '?' followed by whitespace; the whitespace run is removed.
SENTENCE_BREAK = text.UNICODE + "(?<=[.!?])" + text.WS + "+"


def render(template: str, values: dict) -> Column:
    """Fill ``{name}`` placeholders with columns; a null value renders as empty text."""
    parts = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(values[m.group(1)], F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def render_documents(rows: DataFrame, template: str = DEFAULT_TEMPLATE, key: str = "request_id",
                     order_by: str = "row_seq") -> DataFrame:
    """One document per distinct non-null key, from its first row: (doc_id, doc_order, text).

    The title is whitespace-collapsed; every other field goes in as stored.
    """
    first = dedup.dedup_by_key(rows.where(F.col(key).isNotNull()), keys=[key], order_by=order_by,
                               columns=[order_by, *FIELDS])
    values = {f: F.col(f) for f in FIELDS}
    values["title"] = text.collapse(F.col("title"))
    return first.select(F.col(key).alias("doc_id"), F.col(order_by).alias("doc_order"),
                        render(template, values).alias("text"))


def render_silver(rows: DataFrame, order_by: str) -> DataFrame:
    """Documents of silver rows, with dates written as in the registry: month/day/year without leading zeros."""
    written = {c: F.date_format(c, "M/d/yyyy") for c in ("start_date", "end_date")}
    return render_documents(rows.withColumns(written), order_by=order_by)


def changed_chunks(before: DataFrame, after: DataFrame) -> DataFrame:
    """(chunk_id, action, text) for each chunk to add, replace or delete between two versions of the documents.

    Only documents whose text differs are cut into chunks.
    """
    old, new = (docs.select("doc_id", "doc_order", "text") for docs in (before, after))
    same = old.join(new, ["doc_id", "text"]).select("doc_id")
    old, new = (chunk_sentences(docs.join(same, "doc_id", "left_anti")) for docs in (old, new))
    both = old.select("chunk_id", F.col("text").alias("was")).join(new.select("chunk_id", "text"), "chunk_id", "full")
    action = F.when(F.col("was").isNull(), "add").when(F.col("text").isNull(), "delete").otherwise("replace")
    return both.where(~F.col("was").eqNullSafe(F.col("text"))).select("chunk_id", action.alias("action"), "text")


def sentence_chunks(doc_text: Column, size: int = 2) -> Column:
    """Array of chunks: chunk i joins sentences i .. i+size-1 with one space (fewer at the end)."""

    def joined(sentences: Column) -> Column:
        chunks = sentences
        for ahead in range(1, size):
            later = F.slice(sentences, ahead + 1, F.size(sentences))
            chunks = F.zip_with(chunks, later, lambda chunk, sentence: F.concat_ws(" ", chunk, sentence))
        return chunks

    # a lambda binds its argument, so that the text is split once and not for every use of its sentences
    return F.get(F.transform(F.array(F.split(text.strip(doc_text), SENTENCE_BREAK, -1)), joined), 0)


def chunk_sentences(docs: DataFrame, size: int = 2) -> DataFrame:
    """Overlapping chunks of ``size`` sentences with stride one: (chunk_id, doc_id, chunk_no, doc_order, text).

    The chunk array is built before exploding, so each output row carries only its own chunk.
    Chunks that are empty after stripping are dropped; their numbers are not reused.
    """
    exploded = docs.select("doc_id", "doc_order", F.posexplode(sentence_chunks(F.col("text"), size)).alias("chunk_no", "text"))
    kept = exploded.where(F.length(text.strip(F.col("text"))) > 0)
    return kept.select(
        F.concat(F.col("doc_id"), F.lit("_"), F.col("chunk_no").cast("string")).alias("chunk_id"),
        "doc_id",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        "doc_order",
        "text",
    )


def token_lists(chunks: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``, each chunk's text lower-cased and cut at whitespace."""
    return chunks.withColumn("tokens", text.tokens(F.col(text_col)))


def tokenize(chunks: DataFrame, id_col: str = "chunk_id", text_col: str = "text") -> DataFrame:
    """One row per token occurrence: (id, pos, token), lower-cased and cut at whitespace."""
    return token_lists(chunks, text_col).select(id_col, F.posexplode("tokens").alias("pos", "token")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "token"
    )
