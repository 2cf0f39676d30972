"""Planning models: the trend fit against numpy, held-out accuracy and segments."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from stockflow.plans import planning
from stockflow.sources.tables import load_tables
from tests.conftest import data_dir


def test_trend_fit_equals_least_squares_with_zero_weeks(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    weekly = planning.weekly_units(t)
    last = weekly.agg(F.max("week")).first()[0]
    fit = {r["configuration_id"]: r for r in
           planning.trend_fit(weekly, F.lit(last), 26).collect()}
    rows = weekly.collect()
    weeks = max((last - r["week"]).days // 7 for r in rows) + 1
    series = {}
    for r in rows:
        age = (last - r["week"]).days // 7
        series.setdefault(r["configuration_id"], np.zeros(weeks))[age] = r["units"]
    ages = np.arange(weeks)
    assert fit.keys() == series.keys()
    for cid in list(series)[:50]:
        # polyfit squares its weights.
        slope, intercept = np.polyfit(-ages, series[cid], 1, w=0.5 ** (ages / 52))
        assert abs(fit[cid]["slope"] - slope) < 1e-6
        at_last_week = fit[cid]["mean_units"] + fit[cid]["slope"] * fit[cid]["mean_age"]
        assert abs(at_last_week - intercept) < 1e-6


def test_every_configuration_of_the_catalog_has_a_forecast(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    forecast = planning.forecast_configuration_demand(t, horizon=2)
    configurations = t["product_configurations"].select("id").distinct().count()
    assert forecast.select("configuration_id").distinct().count() == configurations
    assert forecast.count() == 2 * configurations
    assert forecast.where("week IS NULL OR forecast_units IS NULL").isEmpty()


def test_forecast_beats_naive_on_held_out_weeks(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    weekly = planning.weekly_units(t)
    last = weekly.agg(F.max("week")).first()[0]
    cutoff = last - dt.timedelta(weeks=4)
    fc = (planning.forecast_configuration_demand(t, horizon=4, last_week=F.lit(cutoff))
          .groupBy("configuration_id").agg(F.sum("forecast_units").alias("f")))
    actual = (weekly.where(F.col("week") > F.lit(cutoff)).groupBy("configuration_id")
              .agg(F.sum("units").alias("a")))
    # Naive: the last four weeks before the cutoff repeat.
    naive = (weekly.where((F.col("week") <= F.lit(cutoff))
                          & (F.col("week") > F.lit(cutoff - dt.timedelta(weeks=4))))
             .groupBy("configuration_id").agg(F.sum("units").alias("n")))
    j = (fc.join(actual, "configuration_id", "full").join(naive, "configuration_id", "full")
         .fillna({"f": 0.0, "a": 0, "n": 0}))
    err = j.agg(F.avg(F.abs(F.col("f") - F.col("a"))).alias("model"),
                F.avg(F.abs(F.col("n") - F.col("a"))).alias("naive"),
                F.avg(F.col("a")).alias("zero")).first()
    assert err["model"] < err["naive"] and err["model"] < err["zero"]


def test_segments_cover_every_client(spark):
    t = load_tables(spark, data_dir("odd"))
    seg = planning.segment_clients(t)
    assert seg.count() == t["client_accounts"].count()
    assert seg.where(F.col("segment").isNull()).count() == 0
    scores = seg.where(F.col("frequency") > 0).agg(F.min("r_score"), F.max("r_score")).first()
    assert scores[0] >= 1 and scores[1] <= 5


def test_defect_model_holds_up_on_held_out_jobs(spark):
    from pyspark.ml.functions import vector_to_array

    from stockflow.functions.expr import has_status
    t = load_tables(spark, data_dir("sf0.1"))
    feats = planning.job_features(t).where(has_status("status", "made"))
    train, test = feats.randomSplit([0.7, 0.3], seed=3)
    model = planning.train_defect_model(train)
    scored = model.transform(test).select(
        "label", vector_to_array(F.col("probability"))[1].alias("p"))
    base = train.agg(F.avg("label")).first()[0]
    eps = 1e-9

    def logloss(col):
        return F.avg(-(F.col("label") * F.log(col + eps)
                       + (1 - F.col("label")) * F.log(1 - col + eps)))

    r = scored.agg(logloss(F.col("p")).alias("model"), logloss(F.lit(base)).alias("const"),
                   F.avg("p").alias("mean_p"), F.avg("label").alias("rate")).first()
    assert r["model"] <= r["const"] * 1.02
    assert abs(r["mean_p"] - r["rate"]) < 0.03


def test_defect_scores_single_out_later_jobs_at_risk(spark):
    from pyspark.ml.functions import vector_to_array

    from stockflow.functions.expr import has_status
    feats = planning.job_features(load_tables(spark, data_dir("sf0.1"))).where(has_status("status", "made"))
    cut = feats.agg(F.percentile_approx(F.unix_seconds("started_at"), 0.6)).first()[0]
    earlier = F.unix_seconds("started_at") < cut
    model = planning.train_defect_model(feats.where(earlier))
    scored = (model.transform(feats.where(~earlier))
              .select("job_id", "label", vector_to_array("probability")[1].alias("p"))
              .orderBy(F.desc("p"), "job_id").toPandas())
    highest = scored["label"][:len(scored) * 3 // 100]
    assert highest.mean() >= 2 * scored["label"].mean()


def test_defects_count_as_earlier_or_later_by_the_start_of_the_job(spark):
    def day(n):
        return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)

    jobs = [(1, 7, day(1)), (2, 7, day(3)), (3, 7, day(5)), (4, 7, day(6)), (5, 8, day(3)), (6, None, day(3))]
    t = {
        "manufacturing_items": spark.createDataFrame(
            [(*j, "made", 4) for j in jobs], "id long, product_item_id long, created_at timestamp, status string, count int"),
        "product_items": spark.createDataFrame(
            [(7, 1, 1, 5), (8, 1, 1, 5)], "id long, configuration_id long, storage_field_id long, stock int"),
        "defected_products": spark.createDataFrame(
            [(7, day(3)), (7, day(5))], "product_item_id long, created_at timestamp"),
        "manufacturing_used_materials": spark.createDataFrame(
            [], "manufacturing_item_id long, raw_material_id long, count int, entry_seq long, recorded_at timestamp"),
    }
    got = {r["job_id"]: (r["earlier_defect"], r["label"]) for r in planning.job_features(t).collect()}
    assert got == {1: (0, 1), 2: (0, 1), 3: (1, 1), 4: (1, 0), 5: (0, 0), 6: (0, 0)}
