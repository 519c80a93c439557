"""normcraft: construction resource planning on Spark.

Derives labor and equipment units from material quantities and bill-of-quantities
(BOQ) norms, generates BOQ-driven assignments, and compares schedule snapshots, as
DataFrame transformations that scale with the assignment table.

Layout:
    functions/  column expressions (text cleaning, number parsing, type folding)
    sources/    declared-schema readers, workbook ingest/export, table storage
    operators/  DataFrame -> DataFrame building blocks (cleaning, totals, joins, diffs)
    plans/      jobs of (spark, base_dir) that read the landed tables and return a result
    streaming/  Structured Streaming ingest and continuously maintained totals
"""

__version__ = "0.1.0"
