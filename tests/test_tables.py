"""Where tables and checkpoints go."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from riskloom.sources.tables import save_catalog_table

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from riskloom.sources.tables import cut_lineage
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config(
    "spark.sql.warehouse.dir", sys.argv[1]).getOrCreate()
assert cut_lineage(spark.range(5)).count() == 5
"""


def test_checkpoints_without_a_setting(tmp_path):
    """A session that names no checkpoint folder keeps checkpoints beside its tables."""
    env = os.environ | {"PYTHONPATH": ROOT, "SPARK_CONF_DIR": str(tmp_path)}
    subprocess.run([sys.executable, "-c", PLAIN_SESSION, str(tmp_path)], env=env, check=True, timeout=120)
    assert any((tmp_path / "checkpoints").iterdir())


def test_a_table_is_replaced_by_a_job_that_reads_it(spark):
    """Readers that began before the change see the old version whole; a failed write leaves it in place."""
    save_catalog_table(spark.range(100).toDF("n"), "replaced", "numbers")
    reader = spark.table("replaced.numbers")
    new = save_catalog_table(reader.filter("n < 40"), "replaced", "numbers")
    assert (reader.count(), new.count(), spark.table("replaced.numbers").count()) == (100, 40, 40)
    with pytest.raises(Exception, match="made up"):
        failing = spark.table("replaced.numbers").select(F.when(F.col("n") < 30, F.col("n")).otherwise(F.raise_error(F.lit("made up"))).alias("n"))
        save_catalog_table(failing, "replaced", "numbers")
    assert spark.newSession().table("replaced.numbers").count() == 40
    assert save_catalog_table(spark.range(3).selectExpr("id as n", "'x' as name"), "replaced", "numbers").count() == 3
    assert spark.table("replaced.numbers").columns == ["n", "name"]
