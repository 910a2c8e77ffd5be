"""Reading and writing layer tables.

Layer tables are Parquet directories under a storage root, each also
registered as a temporary view of the same name so SQL users can query it.
The root comes from the session: ``spark.riskloom.storage.dir`` if set, else the
SQL warehouse directory.  On a cluster either must name shared storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from riskloom.schema import RAW_POSITIONAL

STORAGE_KEY = "spark.riskloom.storage.dir"


def storage_root(spark: SparkSession) -> str:
    """Where layers, models and sinks are kept; on a cluster, all executors must share this folder."""
    root = spark.conf.get(STORAGE_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Where the session leaves it unset, this is a ``checkpoints`` folder under the
    storage root, so checkpoints land on the same shared storage as the layers.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{storage_root(spark)}/checkpoints"
    return root.rstrip("/")


def save_catalog_table(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Save ``df`` as the new version of ``schema.name`` in the session's catalog, and return this version.

    Each version has a folder of its own below the storage root.  Only once it is
    whole does the catalog entry point to it, in one change.  So ``df`` may read the
    table that it replaces, a failed write leaves the old version in place, and
    readers see all of one version: a query that has begun goes on with the old
    files.  Old versions are kept; delete them when no query needs them any more.
    If columns or types differ, the entry itself is replaced, and for a moment there is none.
    """
    spark = df.sparkSession
    path = table_path(spark, f"{schema}/{name}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    table, version = f"`{schema}`.`{name}`", spark.read.parquet(path)
    if spark.catalog.tableExists(table) and spark.table(table).dtypes == version.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return version


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A layer written by :func:`write_table`, or a catalog table or view of that name."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.read.parquet(table_path(spark, name))


def read_parquet(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """``{directory}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def write_table(
    df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet", path: str | None = None
) -> DataFrame:
    """Write a layer, replacing (or appending to) the previous one, and return it read back.

    Reading the written table back cuts the lineage, so later jobs plan from
    the stored layer instead of re-running its whole derivation.
    """
    spark = df.sparkSession
    target = path or table_path(spark, name)
    df.write.format(fmt).mode(mode).save(target)
    out = spark.read.format(fmt).load(target)
    out.createOrReplaceTempView(name)
    return out


def read_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = False) -> DataFrame:
    """A headered CSV; all-text unless ``infer`` is asked for."""
    return spark.read.option("header", header).option("inferSchema", infer).csv(path)


def read_raw(spark: SparkSession, table: str | None = None, csv_path: str | None = None) -> DataFrame:
    """The raw account export: the table if it exists, else the CSV export, else fail.

    The CSV is read with a declared all-text positional schema, so no type is
    guessed and every header row (the first and any repeated ones) stays a
    row that the bronze step removes.
    """
    if table and "/" in table:
        if path_exists(spark, table):
            return spark.read.parquet(table)
    elif table and spark.catalog.tableExists(table):
        return spark.table(table)
    if csv_path:
        schema = ", ".join(f"`{c}` string" for c in RAW_POSITIONAL)
        return spark.read.schema(schema).option("header", False).csv(csv_path)
    raise FileNotFoundError(f"no raw account table {table!r} and no CSV export path")


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table of that format."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def run_timestamp() -> F.Column:
    """The run's time as one literal, so every row and every layer of a run shares it."""
    return F.lit(_dt.datetime.now().replace(microsecond=0)).cast("timestamp")


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export of the account sheet whose first row is a banner of positional names.

    The banner row (``X1`` in the second column) is dropped; the named header
    row that follows, and any repeated ones, are left for the bronze step,
    which removes rows whose id cell is ``ID``.
    """
    raw = read_raw(spark, csv_path=path)
    return raw.filter(~F.regexp_replace(F.col("X1"), r"^\s+|\s+$", "").eqNullSafe(F.lit("X1")))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once with a reliable checkpoint in the shared checkpoint folder.

    Used where a table derived by several shuffles is read by several
    branches of a plan: they read the stored copy instead of each re-deriving it.
    """
    df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def write_log(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write a run's log rows (replacing the log, or appending to it) and return this run's rows.

    With ``overwrite`` the stored table is this run; with ``append`` the rows
    are materialized once, appended, and returned without the older runs.
    """
    if mode == "overwrite":
        return write_table(df, name, mode="overwrite")
    rows = cut_lineage(df)
    write_table(rows, name, mode=mode)
    return rows
