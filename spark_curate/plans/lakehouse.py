"""Bronze, silver and gold layers, change batches and schema-enforced appends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_curate.operators import aggregate, bookings, dedup, names, registrations, transform, upsert, validate
from spark_curate.schema import FIELDS, KEY, SILVER_COLUMNS, SILVER_SCHEMA
from spark_curate.session import Tables, Workspace
from spark_curate.sources import tables as layer

# Rows in one part of the silver layer when it is split by request id.
ROWS_PER_PART = 1_000_000


def build_bronze(rows: DataFrame) -> DataFrame:
    """Accepted rows, cleaned as validation emits them, with their row_seq; rejects are absent."""
    return validate.accepted_rows(validate.validate_split(rows))


def build_silver(bronze: DataFrame) -> DataFrame:
    """One row per request id (smallest row_seq), real dates, collapsed titles, inclusive durations."""
    first = dedup.dedup_by_key(bronze, keys=[KEY], order_by="row_seq", columns=["row_seq", *FIELDS])
    return transform.silver_fields(first).select(*SILVER_COLUMNS)


def write_bronze(spark: SparkSession, rows: DataFrame, ws: Workspace) -> DataFrame:
    layer.table_overwrite(build_bronze(rows), ws.bronze)
    return layer.table_scan(spark, ws.bronze)


def write_silver(spark: SparkSession, bronze: DataFrame, ws: Workspace) -> DataFrame:
    layer.table_overwrite(build_silver(bronze), ws.silver)
    return layer.table_scan(spark, ws.silver)


def first_batch(changes: DataFrame) -> DataFrame:
    """Rows of the smallest batch_no."""
    smallest = changes.agg(F.min("batch_no")).scalar()
    return changes.where(F.col("batch_no") == smallest)


@dataclass
class ChangedSilver:
    """Silver before and after all change batches that were not refused."""

    rows: DataFrame  # every row as first stored, with its origin
    applied: DataFrame
    outcomes: DataFrame  # (batch_no, applied, rows)

    def final(self) -> DataFrame:
        return upsert.with_latest_changes(self.rows, self.applied)


def change_silver(silver: DataFrame, changes: DataFrame, ws: Workspace) -> ChangedSilver:
    """Apply every batch in ascending batch_no; a batch that matches one target row twice is refused whole."""
    refused = upsert.refused_batches(silver, changes)
    applies = ~F.col("batch_no").isin(refused)
    outcomes = changes.groupBy("batch_no").agg(F.count("*").alias("n")).select(
        "batch_no", applies.alias("applied"), F.when(applies, F.col("n")).otherwise(0).alias("rows"))
    layer.table_overwrite(outcomes, ws.path("lake", "change_batches"))
    applied = upsert.prepare_changes(changes.where(applies), keep=("change_id", "batch_no"))
    return ChangedSilver(upsert.with_inserts(silver, applied), applied, outcomes)


def write_final_silver(spark: SparkSession, changed: ChangedSilver, ws: Workspace) -> DataFrame:
    path = ws.path("lake", "silver_final")
    layer.table_overwrite(changed.final().select(*SILVER_COLUMNS), path)
    return layer.table_scan(spark, path)


def write_gold(spark: SparkSession, silver: DataFrame, ws: Workspace, dimensions=("city", "event_type")) -> DataFrame:
    """Store one count table per dimension and return them stacked as (dimension, value, events)."""
    for d in dimensions:
        layer.table_overwrite(aggregate.count_by(silver, d), ws.gold(d))
    parts = [
        layer.table_scan(spark, ws.gold(d)).select(
            F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col("events")
        )
        for d in dimensions
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refused_append_holds(spark: SparkSession, ws: Workspace, extra: str = "budget") -> bool:
    """Try to append a batch with bronze's columns plus one extra string column; True when it is refused
    and bronze is unchanged."""
    bronze = layer.table_scan(spark, ws.bronze)
    before = bronze.count()
    probe = bronze.limit(1).withColumn(extra, F.lit("0").cast("string"))
    try:
        layer.append_enforced(probe, ws.bronze)
        refused = False
    except layer.SchemaMismatchError:
        refused = True
    return refused and layer.table_scan(spark, ws.bronze).count() == before


# Jobs over a folder of registry tables.


def bronze_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated registry rows stored as the bronze layer."""
    return write_bronze(spark, Tables(spark, tables_dir).read("event_rows"), Workspace(spark))


def silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, then silver, stored; returns the stored silver rows."""
    ws = Workspace(spark)
    bronze = write_bronze(spark, Tables(spark, tables_dir).read("event_rows"), ws)
    return write_silver(spark, bronze, ws)


def _silver(spark: SparkSession, t: Tables, ws: Workspace) -> DataFrame:
    return write_silver(spark, write_bronze(spark, t.read("event_rows"), ws), ws)


def merge_first_batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, Workspace]:
    """Silver, split by request id, after the first change batch; only the parts with changed ids are written again."""
    t, ws = Tables(spark, tables_dir), Workspace(spark)
    bronze = write_bronze(spark, t.read("event_rows"), ws)
    layer.write_split(build_silver(bronze), ws.silver, KEY, parts=max(8, bronze.count() // ROWS_PER_PART))
    batch = first_batch(t.read("event_changes"))
    layer.update_split(upsert.prepare_changes(batch), ws.silver, KEY, ws.staging("merged_parts"), upsert.merge_upsert)
    return layer.scan_split(spark, ws.silver, SILVER_SCHEMA), batch, ws


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the first change batch; fails without writing on an ambiguous match."""
    return merge_first_batch(spark, tables_dir)[0]


def lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows after the first batch whose request id is one of that batch's ids."""
    merged, batch, _ = merge_first_batch(spark, tables_dir)
    return transform.lookup_keys(merged, batch.select(KEY).distinct(), KEY)


def gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both count tables from silver after the first change batch."""
    merged, _, ws = merge_first_batch(spark, tables_dir)
    return write_gold(spark, merged, ws)


def changed_silver(spark: SparkSession, t: Tables, ws: Workspace) -> ChangedSilver:
    """The stored silver layer of the registry with all its change batches."""
    return change_silver(_silver(spark, t, ws), t.read("event_changes"), ws)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after all change batches, stored."""
    ws = Workspace(spark)
    return write_final_silver(spark, changed_silver(spark, Tables(spark, tables_dir), ws), ws)


def venue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every event was to take place after any change batch: one row per version of its venue and city."""
    changed = changed_silver(spark, Tables(spark, tables_dir), Workspace(spark))
    return upsert.row_versions(changed.rows, changed.applied)


def venue_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a venue is booked for two or more events at once, after all changes."""
    return bookings.double_bookings(apply_changes(spark, tables_dir))


def unify_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard spelling of every organiser, event type and city, after all changes.

    The gold tables of cities and event types are stored as counted by standard spelling.
    """
    ws = Workspace(spark)
    silver = write_final_silver(spark, changed_silver(spark, Tables(spark, tables_dir), ws), ws)
    path = ws.path("lake", "names")
    layer.table_overwrite(names.standard_spellings(silver, ["entity", "event_type", "city"]), path)
    spellings = layer.table_scan(spark, path)
    for dimension in ("city", "event_type"):
        layer.table_overwrite(names.count_by_standard(spellings, dimension), ws.gold(dimension))
    return spellings.where("standard IS NOT NULL")


def double_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of request ids under which one event seems to be registered twice, after all changes."""
    ws = Workspace(spark)
    silver = write_final_silver(spark, changed_silver(spark, Tables(spark, tables_dir), ws), ws)
    path = ws.path("lake", "registrations")
    layer.table_overwrite(registrations.registrations(silver), path)
    return registrations.registered_twice(layer.table_scan(spark, path))


def build_lakehouse(spark: SparkSession, t: Tables, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Bronze, silver, all change batches, both gold tables and a refused extra-column append.

    Returns (gold rows, final silver)."""
    final = write_final_silver(spark, changed_silver(spark, t, ws), ws)
    gold = write_gold(spark, final, ws)
    if not refused_append_holds(spark, ws):
        raise layer.SchemaMismatchError("an append with an extra column was not refused")
    return gold, final


def lakehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows counted over silver after every change batch."""
    return build_lakehouse(spark, Tables(spark, tables_dir), Workspace(spark))[0]


def count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.count_by(silver_layer(spark, tables_dir), "city")


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.count_by(silver_layer(spark, tables_dir), "event_type")


def top_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten event types with the most silver events."""
    return aggregate.top_groups(count_by_type(spark, tables_dir), "event_type", 10)


def top_valid_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, build bronze and silver, count by city, keep the ten largest."""
    return aggregate.top_groups(count_by_city(spark, tables_dir), "city", 10)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze, then silver, to one fresh location; the second write replaces the first."""
    t, ws = Tables(spark, tables_dir), Workspace(spark)
    rows = t.read("event_rows")
    target = ws.path("lake", "overwritten")
    layer.table_overwrite(build_bronze(rows), target)
    silver = build_silver(build_bronze(rows))
    layer.table_overwrite(silver, target)
    return layer.table_scan(spark, target)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver layer as it was written."""
    ws = Workspace(spark)
    write_silver(spark, write_bronze(spark, Tables(spark, tables_dir).read("event_rows"), ws), ws)
    return layer.table_scan(spark, ws.silver)
