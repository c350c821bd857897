"""Learned estimates: held-out accuracy of the risk model, hotspot coverage, imputation."""

from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from emberflow.plans import models
from emberflow.plans.staging import stage
from emberflow.sources.tables import read_incidents


def test_casualty_risk_held_out_auc(spark, sf001):
    staged = stage(read_incidents(spark, sf001))
    scores = models.casualty_risk(staged)
    scored_ids = staged.where(F.col("incident_date") >= F.lit(models.RISK_CUTOFF)).select("id")
    assert scores.count() == scored_ids.count() == scores.select("id").distinct().count()
    joined = scores.join(staged.select("id", models.casualty_label().alias("label")), "id")
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_casualty_risk_scores_after_an_observed_query(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert models.casualty_risk(stage(read_incidents(spark, sf0001))).where("probability BETWEEN 0 AND 1").count() > 0


def test_hotspots_cover_located_incidents(spark, sf001):
    staged = stage(read_incidents(spark, sf001))
    spots = models.incident_hotspots(staged, k=6)
    located = staged.where("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)")
    assert spots.count() == 6
    assert spots.agg(F.sum("incidents")).first()[0] == located.count()


def test_hotspots_read_each_point_text_once(spark, sf0001):
    spots = models.incident_hotspots(stage(read_incidents(spark, sf0001)), k=2)
    assert "incidents.parquet" not in "".join(spots.inputFiles())


def test_imputation_fills_every_unrecorded_fire(spark, sf001):
    staged = stage(read_incidents(spark, sf001))
    imputed = models.impute_losses(staged)
    fires = models.fires_only(staged).where(
        "estimated_property_loss IS NULL AND estimated_contents_loss IS NULL")
    assert imputed.count() == fires.count()
    assert imputed.where("imputed_property_loss IS NULL OR imputed_contents_loss IS NULL").count() == 0


def test_imputed_losses_lie_within_donor_range(spark, sf01):
    staged = stage(read_incidents(spark, sf01))
    imputed = models.impute_losses(staged)
    donors = models.fires_only(staged).where(
        "estimated_property_loss IS NOT NULL OR estimated_contents_loss IS NOT NULL")
    lo, hi = donors.agg(F.min(F.coalesce("estimated_property_loss", F.lit(0))),
                        F.max(F.coalesce("estimated_property_loss", F.lit(0)))).first()
    assert imputed.where((F.col("imputed_property_loss") < lo) | (F.col("imputed_property_loss") > hi)).count() == 0


def test_imputation_beats_a_global_median_on_held_out_losses(spark):
    # Made-up fires whose losses depend on property use (plus noise); a fifth are held out.
    import random

    from emberflow.schema import RAW_COLUMN_NAMES, RAW_SCHEMA
    rng = random.Random(3)
    scale = {"419 - Residential": 2_000, "500 - Mercantile": 40_000, "700 - Manufacturing": 400_000}
    rows, held = [], {}
    for i in range(900):
        use = list(scale)[i % 3]
        loss = round(scale[use] * rng.uniform(0.5, 1.5), 2)
        hidden = i % 5 == 0
        row = {c: None for c in RAW_COLUMN_NAMES}
        row.update(id=f"f{i:04d}", primary_situation="111 - Building fire", property_use=use, number_of_alarms=1 + i % 2,
                   estimated_property_loss=None if hidden else Decimal(str(loss)), estimated_contents_loss=None)
        if hidden:
            held[row["id"]] = loss
        rows.append(tuple(row[c] for c in RAW_COLUMN_NAMES))
    staged = stage(spark.createDataFrame(rows, RAW_SCHEMA))
    imputed = {r.id: float(r.imputed_property_loss) for r in models.impute_losses(staged).collect()}
    assert set(imputed) == set(held)
    known = sorted(v for i, v in enumerate(rows) if f"f{i:04d}" not in held for v in [float(v[21])])
    global_median = known[len(known) // 2]
    model_err = sorted(abs(imputed[k] - v) for k, v in held.items())[len(held) // 2]
    base_err = sorted(abs(global_median - v) for v in held.values())[len(held) // 2]
    assert model_err < 0.5 * base_err


def test_losses_are_learnt_only_from_fires_that_recorded_them(spark):
    # Made-up fires: most record only one of the two losses, which says nothing about the other.
    from emberflow.schema import RAW_COLUMN_NAMES, RAW_SCHEMA
    losses = [(Decimal(1000), None)] * 9 + [(None, Decimal(300))] * 8 + [(None, None)]
    rows = []
    for i, (building, contents) in enumerate(losses):
        row = dict.fromkeys(RAW_COLUMN_NAMES) | {
            "id": f"f{i}", "primary_situation": "111 - Building fire", "property_use": "419 - Residential", "number_of_alarms": 1,
            "estimated_property_loss": building, "estimated_contents_loss": contents}
        rows.append(tuple(row[c] for c in RAW_COLUMN_NAMES))
    found = models.impute_losses(stage(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    assert [(r.id, r.imputed_property_loss, r.imputed_contents_loss) for r in found] == [("f17", 1000, 300)]
