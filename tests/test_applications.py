"""Application validation against SQL, and the shape of the model feature vectors."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from riskloom.plans import monitoring as jobs

VALIDATION_SQL = """
WITH a AS (
  SELECT application_id, any_value(credit_limit) AS cl, any_value(age) AS age, any_value(sex) AS sex,
         any_value(education) AS edu, any_value(marriage) AS mar
  FROM read_parquet('{path}') GROUP BY application_id),
e AS (
  SELECT application_id, list_filter([
      CASE WHEN NOT coalesce(cl > 0 AND NOT isnan(cl), false) THEN 'credit_limit' END,
      CASE WHEN NOT coalesce(age BETWEEN 18 AND 100, false) THEN 'age' END,
      CASE WHEN NOT coalesce(sex IN (1, 2), false) THEN 'sex' END,
      CASE WHEN NOT coalesce(edu BETWEEN 1 AND 4, false) THEN 'education' END,
      CASE WHEN NOT coalesce(mar BETWEEN 1 AND 3, false) THEN 'marriage' END], lambda x: x IS NOT NULL) AS errors
  FROM a)
SELECT application_id, len(errors) = 0 AS valid, errors FROM e
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    got = sorted((r["application_id"], r["valid"], tuple(r["errors"])) for r in jobs.application_validation(spark, folder).collect())
    want = sorted((r[0], r[1], tuple(r[2])) for r in duckdb.sql(VALIDATION_SQL.format(path=f"{folder}/applications.parquet")).fetchall())
    assert got == want


def test_model_features_are_complete_vectors(spark, data_dir):
    folder = f"{data_dir}/odd"
    feats = jobs.model_features(spark, folder)
    valid = jobs.application_validation(spark, folder).filter("valid").count()
    stats = feats.agg(
        F.count("*").alias("n"),
        F.countDistinct("application_id").alias("ids"),
        F.min(F.size("features")).alias("lo"),
        F.max(F.size("features")).alias("hi"),
        F.sum(F.size(F.filter("features", lambda x: x.isNull() | F.isnan(x)))).alias("missing"),
    ).first()
    assert stats["n"] == stats["ids"] == valid
    assert stats["lo"] == stats["hi"] == 38 and stats["missing"] == 0


def test_standardization_laws(spark, data_dir):
    from riskloom.plans import modeling

    scaled = modeling.feature_standardization(spark, f"{data_dir}/sf0.001")
    train = scaled.filter("split = 'train'").select(F.posexplode("scaled").alias("i", "z"))
    stats = train.groupBy("i").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).collect()
    assert len(stats) == 38
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["s"] - 1) < 1e-9 or abs(r["s"]) < 1e-12


def test_split_laws_on_accounts(spark, data_dir):
    import math

    from riskloom.plans import modeling

    split = modeling.stratified_split(spark, f"{data_dir}/odd")
    n = split.count()
    assert sorted(r[0] for r in split.select("row_number").collect()) == list(range(1, n + 1))
    test = split.filter("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    for cls in (0, 1):
        c = split.filter(F.col("default_payment") == cls).count()
        assert abs(test.filter(F.col("default_payment") == cls).count() - 0.2 * c) <= 1


def test_training_rows_use_the_same_split(spark, data_dir):
    # The split is re-derived inside the feature plan; both must number and assign rows identically.
    from riskloom.plans import modeling

    folder = f"{data_dir}/sf0.01"
    accounts = {(r[0], r[1]) for r in modeling.account_split(spark, folder).select("row_number", "split").collect()}
    features = {(r[0], r[1]) for r in modeling.split_features(spark, folder).select("row_number", "split").collect()}
    assert accounts == features
    assert len({rn for rn, _ in features}) == len(features)
