"""Jobs over a folder of tables: each applies one operator to a whole table and reports every row in short.

Texts, token ids and spans come back as digests and counts, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_curate.llm import (bpe, decontaminate, main_text, near_vectors, passages, quality, secrets, sharding, simhash, spelling,
                              url_filter, whitening)
from spark_curate.session import Tables

SHARDS = 40


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded text."""
    docs = Tables(spark, tables_dir).read("documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, vocabulary_file()).select("doc_id", "n_tokens", "token_ids")
    decoded = bpe.decode_tokens(encoded, vocabulary_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by four-word shingles and at most four differing bits."""
    found = simhash.near_duplicates(Tables(spark, tables_dir).read("documents"), shingle=4, distance=4)
    return found.select("doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that the corpus repeats."""
    docs = Tables(spark, tables_dir).read("documents").select("doc_id", "text")
    cut = passages.remove_repeated_passages(docs, length=400)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      passages.removed_bytes(F.col("removed")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdicts of every document."""
    ledger = quality.quality_ledger(Tables(spark, tables_dir).read("documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failures")


def quality_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents each quality rule rejects, and how many it alone rejects."""
    return quality.ablations(quality.quality_ledger(Tables(spark, tables_dir).read("documents").select("text")), "v1")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, by its id alone."""
    docs = Tables(spark, tables_dir).read("documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(Tables(spark, tables_dir).read("pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its path template has learnt."""
    pages = Tables(spark, tables_dir).read("pages").select("page_id", "url")
    return url_filter.filter_urls(pages, url_filter.RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark too, and in which items."""
    tables = Tables(spark, tables_dir)
    found = decontaminate.find_benchmark_text(tables.read("documents").select("doc_id", "text"), tables.read("benchmark"))
    hit = decontaminate.hit_words(F.col("hits"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size(F.filter(F.split("items", ","), lambda i: i != "")).cast("long").alias("n_items"),
                        F.sha2("items", 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, and how many of each known form."""
    found = secrets.scan_secrets(Tables(spark, tables_dir).read("documents").select("doc_id", "text"))
    forms = [kind for kind, *_ in secrets.FORMS]
    known = F.filter("secrets", lambda s: s["kind"].isin(forms))
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in forms]
    return found.select("doc_id", *counts, F.sha2(secrets.written_spans(known), 256).alias("base_sha256"),
                        secrets.written_spans(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row for each.

    ``deviation`` is null where no long can hold it. Without any variance there are no components and no rows.
    """
    points = whitening.grid_points(Tables(spark, tables_dir).read("embeddings").select("vec_id", "embedding"), "embedding")
    fitted = whitening.fit_whitening(points, most=16)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    made = whitening.whiten(points.select("vec_id", "points"), fitted)
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return made.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents that have six letters and five occurrences or more.

    One in 199 pairs of document and word loses a letter first, chosen by a checksum, so that every corpus
    holds misspellings whose right form is known.
    """
    runs = spelling.letter_runs(Tables(spark, tables_dir).read("documents").select("doc_id", "text"))
    checksum = F.crc32(F.encode(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "word"), "UTF-8"))
    at = (F.col("checksum") % F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    misspelt = runs.withColumn("checksum", checksum).withColumn("word", F.when(F.col("checksum") % 199 == 0, shorter).otherwise(F.col("word")))
    return spelling.spelling_variants(spelling.count_words(misspelt, least_length=6, least_count=5))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components among embeddings of one label with a cosine of at least 0.98; one of each component is kept."""
    found = near_vectors.near_duplicate_vectors(Tables(spark, tables_dir).read("embeddings"), least=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
