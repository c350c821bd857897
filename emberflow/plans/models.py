"""Learned estimates over incidents: casualty risk, geographic hotspots, missing losses.

Training and scoring run on Spark ML (distributed logistic regression and
k-means), and imputation is a set of grouped quantile sketches, so all three
scale with the data. Only model parameters (coefficients, k centres) pass
through the driver.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.numeric import LOSS_SCALE, strict_sum
from emberflow.plans.ingest import write_table
from emberflow.plans.marts import PERSONNEL, UNITS
from emberflow.plans.staging import stage
from emberflow.schema import CASUALTY_COLUMNS
from emberflow.sources.tables import read_incidents
from emberflow.storage import new_run_dir

# ------------------------------------------------------------- casualty risk

RISK_CUTOFF = dt.date(2024, 1, 1)
RISK_CATEGORIES = [
    "primary_situation_id", "property_use_id", "battalion", "structure_type_id", "fire_spread_id",
    "area_of_fire_origin_id", "heat_source_id", "ignition_cause_id", "detectors_present_id",
    "action_taken_primary_id",
]
# Places that categories are hashed to; codes are free text, so their number has no bound.
RISK_PLACES = 1 << 12


def casualty_label() -> Column:
    """1 when any of the four casualty counts is above 0, else 0."""
    return (F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in CASUALTY_COLUMNS]) > 0).cast("double")


def risk_features(staged: DataFrame) -> DataFrame:
    """Numeric and categorical features, excluding casualty counts, ids and load stamps."""
    minutes = F.timestamp_diff("SECOND", F.col("alarm_dttm"), F.col("arrival_dttm")) / 60.0
    duration = F.timestamp_diff("SECOND", F.col("alarm_dttm"), F.col("close_dttm")) / 3600.0
    numeric = {
        "alarms": F.coalesce(F.col("number_of_alarms"), F.lit(1)).cast("double"),
        "units": F.coalesce(strict_sum(*UNITS), F.lit(0)).cast("double"),
        "personnel": F.coalesce(strict_sum(*PERSONNEL), F.lit(0)).cast("double"),
        "log_loss": F.log1p(F.greatest(
            F.coalesce(F.col("estimated_property_loss"), F.lit(0)).cast("double")
            + F.coalesce(F.col("estimated_contents_loss"), F.lit(0)).cast("double"), F.lit(0.0))),
        "response_min": F.least(F.greatest(F.coalesce(minutes, F.lit(0.0)), F.lit(0.0)), F.lit(120.0)),
        "open_hours": F.least(F.greatest(F.coalesce(duration, F.lit(0.0)), F.lit(0.0)), F.lit(48.0)),
        "alarm_hour": F.coalesce(F.hour("alarm_dttm"), F.lit(12)).cast("double"),
        "floors_damaged": F.coalesce(F.col("number_of_floors_with_heavy_damage"), F.lit(0)).cast("double")
        + F.coalesce(F.col("number_of_floors_with_extreme_damage"), F.lit(0)).cast("double"),
    }
    return staged.select(
        "id", "incident_date", casualty_label().alias("label"),
        *[e.alias(n) for n, e in numeric.items()],
        *[F.when(F.col(c).isNull(), "(none)").when(F.trim(c) == "", "(blank)").otherwise(F.col(c)).alias(c)
          for c in RISK_CATEGORIES],
    )


def casualty_risk(staged: DataFrame, cutoff: dt.date = RISK_CUTOFF) -> DataFrame:
    """Train on incidents before ``cutoff``; score every incident on or after it: (id, probability)."""
    features = risk_features(staged)
    numeric = [c for c in features.columns if c not in ("id", "incident_date", "label", *RISK_CATEGORIES)]
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=RISK_CATEGORIES, outputCol="categories", numFeatures=RISK_PLACES),
        VectorAssembler(inputCols=[*numeric, "categories"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = features.where(F.col("incident_date") < F.lit(cutoff))
    scored = features.where(F.col("incident_date") >= F.lit(cutoff))
    # A fresh model keeps a summary of its training with the session in it, which cannot be sent to tasks once
    # the session has observed a query. The stored model holds only what scoring needs.
    path = os.path.join(new_run_dir(staged.sparkSession, "casualty-risk"), "model")
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path).transform(scored).select("id", vector_to_array("probability")[1].alias("probability"))


# ---------------------------------------------------------------- hotspots

HOTSPOTS = 12
KM_PER_DEGREE = 111.195


def incident_hotspots(staged: DataFrame, k: int = HOTSPOTS, seed: int = 7) -> DataFrame:
    """k-means over located incidents, iterated until the centres move less than the tolerance.

    One row per hotspot: centre, incidents, mean distance to the centre in
    kilometres and the busiest neighborhood. Degrees of longitude are scaled
    to their length at the incidents' mean latitude. The located incidents are
    stored first: training and the figures read them several times, and their
    coordinates would be taken out of the point texts each time.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    located = write_table(staged.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))).select(
        "neighborhood_district", lat.cast("double").alias("lat"), lon.cast("double").alias("lon")), new_run_dir(staged.sparkSession, "located"))
    east_km = KM_PER_DEGREE * math.cos(math.radians(located.agg(F.avg("lat")).first()[0] or 0.0))
    placed = located.withColumns({"north": F.col("lat") * KM_PER_DEGREE, "east": F.col("lon") * east_km})
    points = VectorAssembler(inputCols=["north", "east"], outputCol="features").transform(placed)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-5, initMode="k-means||").fit(points)
    assigned = model.transform(points).withColumnRenamed("prediction", "hotspot")
    centres = F.array(*[F.array(F.lit(float(c[0])), F.lit(float(c[1]))) for c in model.clusterCenters()])
    centre = centres[F.col("hotspot")]
    dist = F.hypot(F.col("north") - centre[0], F.col("east") - centre[1])
    per_neighborhood = assigned.groupBy("hotspot", "neighborhood_district").agg(F.count(F.lit(1)).alias("n"))
    top = per_neighborhood.where(F.col("neighborhood_district").isNotNull()).groupBy("hotspot").agg(
        F.max_by("neighborhood_district", F.struct("n", F.col("neighborhood_district"))).alias("main_neighborhood"))
    return (
        assigned.groupBy("hotspot")
        .agg(F.count(F.lit(1)).alias("incidents"), F.avg(dist).alias("mean_distance_km"),
             F.first(centre[0] / KM_PER_DEGREE).alias("centre_latitude"),
             F.first(centre[1] / east_km).alias("centre_longitude"))
        .join(top, "hotspot", "left")
        .select("hotspot", "centre_latitude", "centre_longitude", "incidents", "mean_distance_km", "main_neighborhood")
    )


# -------------------------------------------------------------- imputation

FIRE_CODE = r"\A1[0-9]{2}\z"
IMPUTATION_LEVELS = [
    ("situation_use_alarms", ["primary_situation_id", "property_use_id", "number_of_alarms"]),
    ("situation_use", ["primary_situation_id", "property_use_id"]),
    ("situation", ["primary_situation_id"]),
    ("all_fires", []),
]
MIN_DONORS = 5


def fires_only(staged: DataFrame) -> DataFrame:
    """Incidents whose primary situation is a fire (codes 100-199)."""
    return staged.where(F.col("primary_situation_id").rlike(FIRE_CODE))


def impute_losses(staged: DataFrame) -> DataFrame:
    """Estimated property and contents losses for fire incidents without any recorded loss.

    The two losses are estimated apart, each as the median over fires that
    recorded it in the most specific group -- same situation, property use
    and alarm level, then coarser -- with at least ``MIN_DONORS`` of them.
    ``property_basis`` and ``contents_basis`` name the group; a loss that no
    fire recorded stays NULL.
    """
    fires = fires_only(staged)
    recorded = F.col("estimated_property_loss").isNotNull() | F.col("estimated_contents_loss").isNotNull()
    group = ["primary_situation_id", "property_use_id", "number_of_alarms"]
    losses = ["property", "contents"]
    donors = fires.where(recorded).select(
        *group, *[(F.col(f"estimated_{x}_loss") * 10**LOSS_SCALE).cast("long").alias(x) for x in losses])
    out = fires.where(~recorded).select("id", *group)
    for level, keys in IMPUTATION_LEVELS:
        medians = donors.groupBy(*keys).agg(*[
            F.when(F.count(x) >= (MIN_DONORS if keys else 1), F.percentile_approx(x, 0.5, 10_000)).alias(f"{level}_{x}")
            for x in losses])
        if keys:
            out = out.join(medians, keys, "left")
        else:
            overall = medians.first()
            out = out.withColumns({c: F.lit(overall[c]).cast("long") for c in medians.columns})
    levels = [level for level, _ in IMPUTATION_LEVELS]
    amount = lambda x: F.coalesce(*[F.col(f"{level}_{x}") for level in levels]).cast("decimal(38,0)")
    return out.select(
        "id", *group,
        *[F.coalesce(*[F.when(F.col(f"{level}_{x}").isNotNull(), level) for level in levels]).alias(f"{x}_basis") for x in losses],
        *[(amount(x) / F.lit(10**LOSS_SCALE)).cast("decimal(18,4)").alias(f"imputed_{x}_loss") for x in losses])


def casualty_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casualty_risk(stage(read_incidents(spark, tables_dir)))


def incident_hotspot_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_hotspots(stage(read_incidents(spark, tables_dir)))


def missing_loss_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_losses(stage(read_incidents(spark, tables_dir)))
