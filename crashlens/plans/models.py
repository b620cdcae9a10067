"""Models over crashes: location hotspots, severity and fatality risk.

Features are built per crash with one aggregate per child table and joined
on CRASH_ID (all sides keyed and sized by crash, so the joins reuse the
aggregates' partitioning). Training and scoring use Spark ML's distributed
estimators; the train/test split is a hash of CRASH_ID, so it is stable
across runs and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import count_if, rows
from crashlens.operators.dedup import current_reports
from crashlens.session import shared_dir
from crashlens.sources.tables import reads

# Injury levels of persons and crashes, least to most severe.
SEVERITY_LEVELS = (
    "NOT INJURED",
    "POSSIBLE INJURY",
    "SUSPECTED MINOR INJURY",
    "SUSPECTED SERIOUS INJURY",
    "KILLED",
)

# Features known before the outcome: vehicles, drivers, contributing factors.
RISK_FEATURES = [
    "n_units",
    "n_pedestrians",
    "n_two_wheelers",
    "n_alcohol_factor",
    "n_speed_factor",
    "max_damage_level",
    "mean_model_year",
    "n_persons",
    "n_alcohol_positive",
    "n_licensed",
    "mean_age",
    "crash_hour",
    "mean_model_year_missing",
    "mean_age_missing",
    "crash_hour_missing",
]
# Measurements for which 0 would be a wrong value rather than a count of nothing.
MEASURED = ["mean_model_year", "mean_age", "crash_hour"]
# Outcome-side counts, usable to classify a reported crash's severity.
OUTCOME_FEATURES = ["unit_injuries", "unit_deaths"] + [
    f"n_person_{level.lower().replace(' ', '_')}" for level in SEVERITY_LEVELS
]


def _factor_mentions(word: str):
    return L.is_true(F.col("CONTRIB_FACTR_1_ID").contains(word)) | L.is_true(
        F.col("CONTRIB_FACTR_2_ID").contains(word)
    ) | L.is_true(F.col("CONTRIB_FACTR_P1_ID").contains(word))


def crash_features(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per crash report id: current severity and numeric features.

    The hour is in UTC. Counts are 0 for crashes without units or persons; what
    ``MEASURED`` names stays NULL where unknown, with a flag beside it.
    """
    current = current_reports(crashes).select(
        "CRASH_ID",
        "CRASH_SEV_ID",
        F.pmod(F.floor(F.unix_seconds("CRASH_TS") / 3600), F.lit(24)).cast("double").alias("crash_hour"),
    )
    year = F.col("VEH_MOD_YEAR")
    unit_side = units.groupBy("CRASH_ID").agg(
        rows().cast("double").alias("n_units"),
        count_if(F.col("UNIT_DESC_ID") == "PEDESTRIAN").cast("double").alias("n_pedestrians"),
        count_if(L.is_two_wheeler(F.col("VEH_BODY_STYL_ID"), F.col("UNIT_DESC_ID"))).cast("double").alias("n_two_wheelers"),
        count_if(_factor_mentions("ALCOHOL")).cast("double").alias("n_alcohol_factor"),
        count_if(_factor_mentions("SPEED")).cast("double").alias("n_speed_factor"),
        F.greatest(
            F.max(L.damage_level(F.col("VEH_DMAG_SCL_1_ID"))), F.max(L.damage_level(F.col("VEH_DMAG_SCL_2_ID")))
        ).cast("double").alias("max_damage_level"),
        F.avg(F.when(year >= 1900, year)).alias("mean_model_year"),
        F.sum("TOT_INJRY_CNT").cast("double").alias("unit_injuries"),
        F.sum("DEATH_CNT").cast("double").alias("unit_deaths"),
    )
    age = F.col("PRSN_AGE")
    person_side = persons.groupBy("CRASH_ID").agg(
        rows().cast("double").alias("n_persons"),
        count_if(F.upper(F.col("PRSN_ALC_RSLT_ID")) == "POSITIVE").cast("double").alias("n_alcohol_positive"),
        count_if(L.is_licensed(F.col("DRVR_LIC_TYPE_ID"))).cast("double").alias("n_licensed"),
        F.avg(F.when((age >= 1) & (age <= 110), age)).alias("mean_age"),
        *[
            count_if(F.col("PRSN_INJRY_SEV_ID") == level)
            .cast("double")
            .alias(f"n_person_{level.lower().replace(' ', '_')}")
            for level in SEVERITY_LEVELS
        ],
    )
    joined = current.join(unit_side, "CRASH_ID", "left").join(person_side, "CRASH_ID", "left")
    flagged = joined.withColumns({f"{c}_missing": F.isnull(c).cast("double") for c in MEASURED})
    return flagged.fillna(0.0, subset=[c for c in RISK_FEATURES + OUTCOME_FEATURES if c not in MEASURED])


def _with_means(features: DataFrame) -> DataFrame:
    """Fill unknown measurements with their mean over the crashes used in
    training, or 0 where none is known."""
    means = features.where(~_is_test()).agg(*[F.avg(c).alias(c) for c in MEASURED]).first()
    return features.fillna({c: means[c] or 0.0 for c in MEASURED})


def _materialised(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and read it from
    there: fitting makes several passes, and scoring one more, over the
    same features, which would otherwise be rebuilt from the raw tables
    each time."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def _is_test(crash_id: str = "CRASH_ID", test_share: int = 20) -> F.Column:
    """A stable held-out share (percent) chosen by a hash of the crash id."""
    return F.pmod(F.xxhash64(F.col(crash_id)), F.lit(100)) < test_share


@reads("crashes", "units", "primary_person")
def crash_severity_classifier(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, max_iter: int = 100
) -> DataFrame:
    """Train a multinomial logistic regression of current severity on crash
    features (held-out 20% by crash-id hash) and score every crash.

    Columns: CRASH_ID, CRASH_SEV_ID, predicted_severity, confidence,
    held_out (true for crashes not used in training).
    """
    features = _with_means(_materialised(crash_features(crashes, units, persons).withColumn("held_out", _is_test())))
    labelled = features.where(F.col("CRASH_SEV_ID").isin(*SEVERITY_LEVELS))
    indexer = StringIndexer(inputCol="CRASH_SEV_ID", outputCol="label", stringOrderType="alphabetAsc")
    pipeline = Pipeline(
        stages=[
            indexer,
            VectorAssembler(inputCols=RISK_FEATURES + OUTCOME_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=max_iter, family="multinomial", regParam=0.001),
        ]
    )
    model = pipeline.fit(labelled.where(~F.col("held_out")))
    index_model = model.stages[0]
    names = F.array(*[F.lit(x) for x in index_model.labels])
    scored = model.stages[1].transform(features)
    scored = model.stages[2].transform(scored)
    scored = model.stages[3].transform(scored)
    return scored.select(
        "CRASH_ID",
        "CRASH_SEV_ID",
        names[F.col("prediction").cast("int")].alias("predicted_severity"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "held_out",
    )


@reads("crashes", "units", "primary_person")
def fatal_crash_risk_scores(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, max_iter: int = 100
) -> DataFrame:
    """Learn P(crash is fatal) from vehicles, drivers and contributing factors
    only (no injury or death counts), and score every crash.

    Columns: CRASH_ID, is_fatal (current severity is KILLED; NULL when the
    severity is unknown), fatal_probability, held_out.
    """
    features = _with_means(_materialised(crash_features(crashes, units, persons))).select(
        "CRASH_ID",
        F.when(F.col("CRASH_SEV_ID").isin(*SEVERITY_LEVELS), F.col("CRASH_SEV_ID") == "KILLED").alias("is_fatal"),
        *RISK_FEATURES,
        _is_test().alias("held_out"),
    )
    training = features.where(F.col("is_fatal").isNotNull() & ~F.col("held_out")).withColumn(
        "label", F.col("is_fatal").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=0.001),
        ]
    )
    model = pipeline.fit(training)
    return model.transform(features).select(
        "CRASH_ID",
        "is_fatal",
        vector_to_array("probability")[1].alias("fatal_probability"),
        "held_out",
    )


@reads("crashes")
def crash_hotspot_clusters(crashes: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster current crash locations into ``k`` hotspots with k-means.

    Locations that are NULL or exactly (0, 0) are left out. One row per
    cluster: cluster_id, center_latitude, center_longitude, crash_count.
    """
    located = current_reports(crashes).where(
        F.col("LATITUDE").isNotNull()
        & F.col("LONGITUDE").isNotNull()
        & ~((F.col("LATITUDE") == 0) & (F.col("LONGITUDE") == 0))
    )
    points = _materialised(
        VectorAssembler(inputCols=["LATITUDE", "LONGITUDE"], outputCol="features").transform(located)
    )
    model = KMeans(k=k, seed=seed, maxIter=40).fit(points)
    centres = model.clusterCenters()
    spark = crashes.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster_id int, center_latitude double, center_longitude double",
    )
    counts = (
        model.transform(points)
        .groupBy(F.col("prediction").cast("int").alias("cluster_id"))
        .agg(rows().alias("crash_count"))
    )
    return centre_rows.join(F.broadcast(counts), "cluster_id")
