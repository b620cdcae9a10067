"""Models: held-out accuracy, calibration and clustering sanity at sf0.01."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crashlens.plans import models as M
from crashlens.plans.crash_views import CRASH_LATEST_REPORTS_SQL
from tests.oracle import duck


def test_severity_classifier_beats_majority_on_held_out(spark, sf001):
    scored = M.crash_severity_classifier(spark, sf001).cache()
    crashes = spark.read.parquet(f"{sf001}/crashes.parquet")
    assert scored.count() == crashes.select("CRASH_ID").distinct().count()
    held = scored.where(F.col("held_out") & F.col("CRASH_SEV_ID").isin(*M.SEVERITY_LEVELS))
    accuracy = held.select(F.avg((F.col("CRASH_SEV_ID") == F.col("predicted_severity")).cast("double"))).first()[0]
    majority = held.groupBy("CRASH_SEV_ID").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy > majority + 0.05


def test_fatal_scores_are_calibrated_probabilities(spark, sf001):
    scored = M.fatal_crash_risk_scores(spark, sf001).cache()
    crashes = spark.read.parquet(f"{sf001}/crashes.parquet")
    assert scored.count() == crashes.select("CRASH_ID").distinct().count()
    lo, hi = scored.agg(F.min("fatal_probability"), F.max("fatal_probability")).first()
    assert 0.0 <= lo <= hi <= 1.0
    train = scored.where(~F.col("held_out") & F.col("is_fatal").isNotNull())
    base_rate, mean_score = train.agg(F.avg(F.col("is_fatal").cast("double")), F.avg("fatal_probability")).first()
    assert abs(base_rate - mean_score) < 0.01


def test_fatal_scores_find_a_known_cause(spark, sf0001):
    """Severities made up for the test: crashes with an old mean age are fatal, but for one in ten."""
    crashes, units, persons = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("crashes", "units", "primary_person"))
    ages = persons.where("PRSN_AGE BETWEEN 1 AND 110").groupBy("CRASH_ID").agg(F.avg("PRSN_AGE").alias("age"))
    fatal = (F.coalesce("age", F.lit(0)) > 50) != (F.pmod(F.hash("CRASH_ID"), F.lit(10)) == 0)
    severity = F.when(fatal, "KILLED").otherwise("NOT INJURED")
    caused = crashes.join(ages, "CRASH_ID", "left").withColumn("CRASH_SEV_ID", severity).select(crashes.columns)
    held = M.fatal_crash_risk_scores.plan(caused, units, persons).where("held_out").select(
        F.col("is_fatal").cast("double").alias("label"), "fatal_probability"
    )
    # A constant score has an area of 0.5.
    assert BinaryClassificationEvaluator(rawPredictionCol="fatal_probability").evaluate(held) > 0.75


def test_unknown_measurements_take_the_mean(spark):
    rows = [(i, float(i % 2), None, None) for i in range(40)] + [(100, None, None, None)]
    features = spark.createDataFrame(rows, "CRASH_ID long, mean_age double, mean_model_year double, crash_hour double")
    filled = M._with_means(features).where("CRASH_ID = 100").first()
    assert 0.2 < filled.mean_age < 0.8
    assert (filled.mean_model_year, filled.crash_hour) == (0.0, 0.0)


def test_hotspots_cover_every_located_crash(spark, sf001):
    clusters = M.crash_hotspot_clusters(spark, sf001, k=6).collect()
    assert len(clusters) == 6
    located = duck(sf001).execute(
        f"SELECT count(*) FROM ({CRASH_LATEST_REPORTS_SQL}) "
        "WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)"
    ).fetchall()[0][0]
    assert sum(r.crash_count for r in clusters) == located
    for r in clusters:
        assert 20 < r.center_latitude < 40 and -110 < r.center_longitude < -90
