"""Continuous ingest of export rows as they land, and totals kept current.

Ingest reads the landing folder as a file stream with the declared schema. Each
micro-batch is cleaned, deduplicated on ``row_ord`` and anti-joined with the rows
already stored for the same export files, then appended. A replayed micro-batch after a
restart, or a copy arriving weeks late, therefore never writes a row twice, and no per-row
streaming state has to be kept. The stored table has ``SHELVES`` folders, and an export is
always in the same one: a few exports are found without reading the others, yet listing
the table, which every micro-batch does several times, takes no longer with more exports.

Downstream streams read the stored table as it grows. For each micro-batch they work out
the results of the exports it touched anew, from all their stored rows, and replace these
exports' partitions. So they keep no state of their own, a repeated micro-batch changes
nothing, and late rows give what a batch job over the whole table would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from normcraft.functions import clean_text, fold_type, parse_number
from normcraft.functions.numbers import exact_sum, total
from normcraft.operators.clean import MEASURES, UNITS, drop_copies
from normcraft.operators.joins import broadcast_bounded
from normcraft.operators.snapshots import diff_counts_from_key_counts, export_pairs
from normcraft.sources.storage import file_system, path_exists, write_runs
from normcraft.sources.tables import ASSIGNMENTS_SCHEMA

# Exports named in a filter, which reads only their partitions; more are joined instead.
LISTED_EXPORTS = 1000

# Folders of the stored table. Up to 32 are listed without a Spark job.
SHELVES = 32

TOTALS_SCHEMA = (
    "source_file string, task_id string, boq_item string, mat_budgeted double, mat_actual double, mat_remaining double, rows long"
)
KEY_COUNTS_SCHEMA = "proj_id string, source_file string, data_date timestamp, task_id string, rsrc_id string, n long"

# The stored table: landed columns, quantities as numbers.
INGESTED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DoubleType() if f.name in MEASURES else f.dataType) for f in ASSIGNMENTS_SCHEMA]
)

KEY_COLUMNS = ("task_id", "rsrc_id", "user_field_130", "rsrc_type")


def clean_landing_rows(df: DataFrame) -> DataFrame:
    """Clean keys and type, parse quantities; every other column passes through."""
    return df.withColumns({**{c: clean_text(c) for c in KEY_COLUMNS}, **{m: parse_number(m) for m in MEASURES}})


def shelf(export: str) -> Column:
    """Folder of the stored table that an export's rows are in."""
    return F.pmod(F.crc32(F.col(export).cast("binary")), F.lit(SHELVES)).cast("int")


def of_same_exports(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows of the exports that a micro-batch has rows of."""
    exports = batch.select(F.col("source_file").alias("touched")).distinct()
    some = exports.limit(LISTED_EXPORTS + 1).select("touched", shelf("touched").alias("shelf")).collect()
    if len(some) <= LISTED_EXPORTS:
        if "shelf" in stored.columns:
            stored = stored.filter(F.col("shelf").isin({r.shelf for r in some}))
        return stored.filter(F.col("source_file").isin([r.touched for r in some]))
    return stored.join(exports, F.col("source_file") == F.col("touched"), "left_semi")


def start_ingest(spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str,
                 files_per_trigger: int = 1000) -> StreamingQuery:
    """Start the landing -> assignments table stream (append, no duplicates)."""
    if path_exists(spark, table_path):
        fs, path = file_system(spark, table_path)
        if any(status.getPath().getName().startswith("source_file=") for status in fs.listStatus(path)):
            raise ValueError(f"{table_path} has a folder for each export; ingest the exports into a new table")
    reader = spark.readStream.schema(ASSIGNMENTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_path)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        rows = drop_copies(batch)
        if path_exists(spark, table_path):
            # Only ordinals are compared; the few that are stored already then leave the rows out.
            stored = of_same_exports(_shelved(spark, table_path), batch).select("row_ord")
            again = stored.join(batch.select("row_ord"), "row_ord", "left_semi")
            rows = rows.join(broadcast_bounded(again), "row_ord", "left_anti")
        rows = rows.withColumn("shelf", shelf("source_file"))
        write_runs(rows, table_path, order=("source_file", "row_ord"), run_column="shelf", mode="append", finish=clean_landing_rows)

    return (
        stream.writeStream.foreachBatch(append_new)
        .option("checkpointLocation", checkpoint_path)
        .queryName("assignments_ingest")
        .start()
    )


def _shelved(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows stored so far, with their folder."""
    return spark.read.schema(T.StructType([*INGESTED_SCHEMA, T.StructField("shelf", T.IntegerType())])).parquet(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows stored so far."""
    return _shelved(spark, table_path).drop("shelf")


def _start_results(spark: SparkSession, table_path: str, results_path: str, checkpoint_path: str, name: str,
                   compute: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Keep ``compute`` of every export's stored rows current, one partition per export."""
    stream = spark.readStream.schema(INGESTED_SCHEMA).option("basePath", table_path).parquet(table_path)

    def replace_touched(batch: DataFrame, batch_id: int) -> None:
        rows = of_same_exports(_shelved(spark, table_path), batch)
        write_runs(compute(rows), results_path, order=("task_id",))

    return (
        stream.select("source_file").writeStream.foreachBatch(replace_touched)
        .option("checkpointLocation", checkpoint_path).queryName(name).start()
    )


def start_material_totals(spark: SparkSession, table_path: str, totals_path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep material totals per (export, task, item) current as rows are stored."""

    def totals(rows: DataFrame) -> DataFrame:
        material = rows.filter(fold_type("rsrc_type") == "material")
        return material.groupBy("source_file", "task_id", F.col("user_field_130").alias("boq_item")).agg(
            *(total(exact_sum(q)).alias(f"mat_{unit}") for q, unit in zip(MEASURES, UNITS)),
            F.count("*").alias("rows"),
        )

    return _start_results(spark, table_path, totals_path, checkpoint_path, "material_totals_stream", totals)


def current_material_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals_path).select(*(c.split()[0] for c in TOTALS_SCHEMA.split(", ")))


def start_diff_key_counts(spark: SparkSession, table_path: str, counts_path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep row counts per (export, task, resource) current as rows are stored."""

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("proj_id", "source_file", "data_date", "task_id", "rsrc_id").agg(F.count("*").alias("n"))

    return _start_results(spark, table_path, counts_path, checkpoint_path, "diff_key_counts_stream", counts)


def current_diff_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Removed, added and matched counts per consecutive export pair from the key counts."""
    counts = spark.read.schema(KEY_COUNTS_SCHEMA).parquet(counts_path).withColumnsRenamed(
        {"task_id": "task_key", "rsrc_id": "rsrc_key"})
    pairs = export_pairs(counts.select("proj_id", "source_file", "data_date"))
    return diff_counts_from_key_counts(counts.select("source_file", "task_key", "rsrc_key", "n"), pairs)
