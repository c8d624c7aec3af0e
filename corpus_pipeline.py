"""From raw documents to token ids: quality, near duplicates, benchmark text, secrets, encoding.

Each stage takes what its predecessor kept and is stored before the next one reads it. All but the
last return the columns of ``documents``, with ``n_chars`` brought up to date where texts change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_curate.llm import bpe, decontaminate, quality, secrets, simhash
from spark_curate.llm.batches import stored
from spark_curate.llm.jobs import vocabulary_file
from spark_curate.session import Tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no rule of the quality policy rejects."""
    return quality.quality_ledger(docs).where(quality.passes("v1")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate component.

    Rows are told apart by id and text. So different texts stay under a repeated or null id unless
    they are near duplicates, and null ids come after all others.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), digest.alias("digest"))
    keyed = docs.withColumn("_row", row)
    found = simhash.near_duplicates(keyed, shingle=4, distance=4, doc_id="_row")
    first = found.where("_row = component_id").select("_row").distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*COLUMNS)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items hold too; mostly covered documents go."""
    items = Tables(spark, tables_dir).read("benchmark")
    return _documents(decontaminate.remove_benchmark_text(decontaminate.find_benchmark_text(docs, items)))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark."""
    return _documents(secrets.redact_secrets(secrets.scan_secrets(docs)))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    return bpe.encode_texts(docs, vocabulary_file()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark text", without_benchmark_text),
    ("secrets", without_secrets),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = Tables(spark, tables_dir).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
