"""Writing tables, and fitting a result to the columns and types of a stored one.

Tables that are replaced again and again are kept in versions, see ``versions``. A result
that a job needs more than once is kept with ``materialize``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normcraft.session import checkpoint_dir


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own for this run below the shared folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write the rows once, with these Parquet options, and return the stored table.

    The table is compressed, outlives every executor and keeps the plan above it short.
    Its size is that of its files, not an estimate carried over from the joins behind it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark resolves it against, as a full URI."""
    fs, p = file_system(spark, path)
    full = fs.makeQualified(p).toString()
    return full.replace("file:/", "file:///", 1) if not full.startswith("file://") else full


# Types a value can take on without loss, besides its own; plain values can also become text.
_WIDER = {"smallint": ("int", "bigint", "double"), "int": ("bigint", "double"), "float": ("double",)}


def fit_schema(df: DataFrame, stored: T.StructType) -> DataFrame:
    """``df`` with the columns and types of a stored table.

    Raises ValueError naming every column that is missing, unknown or of a type that
    cannot become the stored one without loss.
    """
    given = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in stored.fields}
    faults = [f"{c} is missing" for c in wanted if c not in given] + [f"{c} is not stored" for c in given if c not in wanted]
    columns = []
    for name, kind in wanted.items():
        old, new = given.get(name, kind).simpleString(), kind.simpleString()
        if old == new:
            columns.append(F.col(f"`{name}`"))
            continue
        as_text = new == "string" and isinstance(given[name], T.AtomicType) and old != "binary"
        if not as_text and new not in _WIDER.get(old, ()):
            faults.append(f"{name} is {old}, stored as {new}")
        columns.append(F.col(f"`{name}`").cast(kind).alias(name))
    if faults:
        raise ValueError("the result does not fit the stored table: " + "; ".join(faults))
    return df.select(*columns)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = file_system(spark, source)
    if not fs.rename(p, file_system(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def create_table(spark: SparkSession, df: DataFrame, table_path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a new table that appears at ``table_path`` only when it is complete."""
    table = table_path.rstrip("/")
    fresh = f"{table}-new-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(fresh)
    _rename(spark, fresh, table)


def write_runs(df: DataFrame, path: str, order: tuple[str, ...] = ("row_ord",), run_column: str = "source_file",
               mode: str = "overwrite", finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write ``df`` partitioned by run, rows of each run in ``order``.

    A range-partitioned sort on (run, order) splits even a very large run over many
    tasks, and each task's files hold a contiguous, sorted slice, so the files of a
    run read in part-number order give the run's rows in order.

    The sort reads ``df`` twice, first for its ranges. Costly columns that rows are not sorted
    by are better added by ``finish``, which is applied once, to the sorted rows.
    """
    keys = [run_column, *order]
    (
        finish(df.repartitionByRange(*keys).sortWithinPartitions(*keys))
        .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(run_column).parquet(path)
    )
