"""Planning models: demand forecasts, defect risk and client segments.

* ``forecast_configuration_demand``: the weekly mean per configuration, with
  recent weeks weighing more, plus a damped least-squares trend, fitted from
  grouped sums.  Weeks without sales count as zero without being materialized:
  they add only to sums that are the same for every configuration.
* ``predict_job_defects``: logistic regression (Spark MLlib) over job,
  batch, warehouse and material features, among them whether the batch was
  defective before the job; finished jobs whose batch has a defect record from
  their start on are the positives, and open jobs are scored.
* ``segment_clients``: recency / frequency / value scores from distributed
  quantile sketches, mapped to named segments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expr import has_status, not_cancelled, whole_days
from stockflow.operators.lines import sold_lines
from stockflow.plans.changes import resolve_used_materials
from stockflow.schema import MONEY_SUM

Tables = Mapping[str, DataFrame]

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def weekly_units(t: Tables) -> DataFrame:
    """Units sold per configuration and week (Monday start, UTC), weeks with sales only."""
    return (sold_lines(t).groupBy("configuration_id",
                                  F.date_trunc("week", "order_date").alias("week"))
            .agg(F.sum("quantity").cast("long").alias("units")))


WEEK_SECONDS = 7 * 86400


def trend_fit(weekly: DataFrame, last_week, half_life: float) -> DataFrame:
    """Weighted least-squares line of weekly units over the whole history up to ``last_week``.

    A week's weight halves with every ``half_life`` weeks of age, so old weeks
    fade and none is cut off.  Weeks without sales, from the first week of the
    history on, are zeros.  Returns per configuration with sales: slope (units
    per week), mean_units (weighted) and mean_age (weeks before ``last_week``).
    """
    age = F.floor((F.unix_seconds(last_week) - F.unix_seconds("week")) / WEEK_SECONDS)
    aged = weekly.select("configuration_id", "units", age.cast("double").alias("age")) \
        .where("age >= 0")
    weeks = int(aged.agg(F.coalesce(F.max("age"), F.lit(0.0))).first()[0]) + 1
    ages = np.arange(weeks)
    weights = 0.5 ** (ages / half_life)
    w, wa, waa = (float((weights * ages**k).sum()) for k in range(3))
    weight = F.pow(F.lit(0.5), F.col("age") / half_life)
    sums = aged.groupBy("configuration_id").agg(
        F.sum(weight * F.col("units")).alias("wy"),
        F.sum(weight * F.col("age") * F.col("units")).alias("way"))
    spread = w * waa - wa * wa  # zero for a history of one week, which has no trend
    slope = (F.lit(wa) * F.col("wy") - F.lit(w) * F.col("way")) / spread if spread > 0 else F.lit(0.0)
    return sums.select("configuration_id", slope.alias("slope"),
                       (F.col("wy") / w).alias("mean_units"), F.lit(wa / w).alias("mean_age"))


def forecast_configuration_demand(t: Tables, horizon: int = 4, half_life: float = 26,
                                  damping: float = 0.25, last_week=None) -> DataFrame:
    """Weekly units per configuration for the ``horizon`` weeks after the last week of history.

    The forecast is the mean of all weeks, weighted by age, plus the trend
    damped by ``damping`` (0 gives the flat mean, 1 the full trend).  Sales of
    single configurations are intermittent, so an undamped trend overshoots on
    held-out weeks.  One row per configuration of the catalog and future week:
    configuration_id, week, forecast_units (never below zero; zero without any
    sale), trend_slope and recent_mean.
    """
    weekly = weekly_units(t)
    if last_week is None:
        last_week = weekly.agg(F.max("week")).scalar()
    catalog = t["product_configurations"].select(F.col("id").alias("configuration_id")).distinct()
    fit = (catalog.join(trend_fit(weekly, last_week, half_life), "configuration_id", "left")
           .fillna(0.0, ["slope", "mean_units", "mean_age"]))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    week = F.timestamp_add("DAY", F.col("h") * 7, last_week)
    value = F.col("mean_units") + F.lit(damping) * F.col("slope") * (F.col("mean_age") + F.col("h"))
    return steps.select(
        "configuration_id", week.alias("week"),
        F.greatest(value, F.lit(0.0)).alias("forecast_units"),
        F.col("slope").alias("trend_slope"), F.col("mean_units").alias("recent_mean"))


def job_features(t: Tables) -> DataFrame:
    """Per production job: status flags, size, batch, warehouse and material features.

    ``label`` is 1.0 when the job's batch has a defect record from the job's
    start on (known for finished jobs), ``earlier_defect`` when it has one from
    before.  Configuration and warehouse defect rates are computed over batches
    other than the job's own, so a job's label does not leak into its features.
    """
    jobs = t["manufacturing_items"].select(
        F.col("id").alias("job_id"), "product_item_id", "status", F.col("count").alias("units"),
        F.col("created_at").alias("started_at"))
    batches = t["product_items"].select(F.col("id").alias("product_item_id"),
                                        "configuration_id", "storage_field_id",
                                        F.col("stock").alias("batch_stock"))
    defective = (t["defected_products"].groupBy("product_item_id")
                 .agg(F.lit(1.0).alias("has_defect"), F.min("created_at").alias("first_defect"),
                      F.max("created_at").alias("last_defect")))
    b = batches.join(defective, "product_item_id", "left").fillna({"has_defect": 0.0})

    def rate(key: str, name: str) -> DataFrame:
        g = b.groupBy(key).agg(F.sum("has_defect").alias(f"{name}_d"),
                               F.count("*").alias(f"{name}_n"))
        return g

    usage = (resolve_used_materials(t).groupBy("manufacturing_item_id")
             .agg(F.count("*").alias("materials"),
                  F.sum("count").cast("double").alias("material_units"))
             .withColumnRenamed("manufacturing_item_id", "job_id"))
    j = (jobs.join(b, "product_item_id", "left")
         .join(rate("configuration_id", "cfg"), "configuration_id", "left")
         .join(rate("storage_field_id", "wh"), "storage_field_id", "left")
         .join(usage, "job_id", "left"))
    own = F.coalesce(F.col("has_defect"), F.lit(0.0))

    def rate_of_others(name: str) -> Column:
        """Without the job's own batch, but with a pseudo batch of rate 0.1, so the divisor is never 0."""
        defects = F.coalesce(F.col(f"{name}_d"), F.lit(0.0)) - own + F.lit(0.1)
        return defects / F.greatest(F.coalesce(F.col(f"{name}_n"), F.lit(0)), F.lit(1))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition.cast("double"), F.lit(0.0))

    return j.select(
        "job_id", "status", "started_at", flag(F.col("last_defect") >= F.col("started_at")).alias("label"),
        flag(F.col("first_defect") < F.col("started_at")).alias("earlier_defect"),
        F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.col("batch_stock"), F.lit(0)).cast("double").alias("batch_stock"),
        F.greatest(rate_of_others("cfg"), F.lit(0.0)).alias("config_defect_rate"),
        F.greatest(rate_of_others("wh"), F.lit(0.0)).alias("warehouse_defect_rate"),
        F.coalesce(F.col("materials"), F.lit(0)).cast("double").alias("materials"),
        F.coalesce(F.col("material_units"), F.lit(0.0)).alias("material_units"),
        F.col("configuration_id").isNull().cast("double").alias("batch_missing"))


FEATURES = ["earlier_defect", "units", "batch_stock", "config_defect_rate", "warehouse_defect_rate",
            "materials", "material_units", "batch_missing"]


def train_defect_model(features: DataFrame):
    """Fit a logistic regression on finished jobs (status made)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    train = features.where(has_status("status", "made"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipe.fit(train)


def predict_job_defects(t: Tables) -> DataFrame:
    """Probability that an open (new or producing) job's batch has a defect from the job's start on."""
    from pyspark.ml.functions import vector_to_array
    feats = job_features(t)
    model = train_defect_model(feats)
    open_jobs = feats.where(has_status("status", "new", "producing"))
    scored = model.transform(open_jobs)
    return scored.select("job_id", "status", vector_to_array("probability")[1]
                         .alias("defect_probability"), *FEATURES)


SEGMENTS = (
    # (name, rule on r, f, m scores 1..5)
    ("champions", lambda r, f, m: (r >= 4) & (f >= 4)),
    ("loyal", lambda r, f, m: (f >= 4)),
    ("new", lambda r, f, m: (r >= 4) & (f <= 1)),
    ("promising", lambda r, f, m: (r >= 3)),
    ("at_risk", lambda r, f, m: (r <= 2) & ((f >= 3) | (m >= 3))),
    ("hibernating", lambda r, f, m: F.lit(True)),
)


def segment_clients(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recency, frequency and value scores (1..5, quintiles) and a segment per client.

    Clients without counted orders form the segment ``no_orders``.  Quintile
    cut points come from one ``percentile_approx`` aggregation and are
    applied as a scalar subquery, so no global sort or single-task window.
    """
    orders = t["order_headers"].where(not_cancelled("status"))
    per = orders.groupBy("client_id").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("frequency"),
        F.sum("total_price").cast(MONEY_SUM).alias("monetary"))
    per = per.withColumn("recency_days", whole_days("last_order", F.lit(as_of).cast("timestamp")))
    qs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(
        F.percentile_approx("recency_days", qs, 10000).alias("r"),
        F.percentile_approx("frequency", qs, 10000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), qs, 10000).alias("m"))

    def score(col: str, cut: str, low_is_good: bool):
        arr = cuts.select(cut).scalar()
        s = F.lit(1)
        for i in range(4):
            s = s + F.when(F.col(col) > arr[i], 1).otherwise(0)
        return (F.lit(6) - s) if low_is_good else s

    scored = per.select("client_id", "recency_days", "frequency", "monetary",
                        score("recency_days", "r", True).alias("r_score"),
                        score("frequency", "f", False).alias("f_score"),
                        score("monetary", "m", False).alias("m_score"))
    seg = F.lit(None).cast("string")
    for name, rule in reversed(SEGMENTS):
        seg = F.when(rule(F.col("r_score"), F.col("f_score"), F.col("m_score")), name) \
            .otherwise(seg)
    scored = scored.withColumn("segment", seg)
    clients = t["client_accounts"].select(F.col("id").alias("client_id"))
    out = clients.join(scored, "client_id", "left")
    return out.select("client_id", "recency_days",
                      F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
                      F.coalesce("monetary", F.lit(0)).cast(MONEY_SUM).alias("monetary"),
                      "r_score", "f_score", "m_score",
                      F.coalesce("segment", F.lit("no_orders")).alias("segment"))



def material_reorder_plan(t: Tables, horizon: int = 4) -> DataFrame:
    """Raw materials to reorder for open jobs and the forecast demand of the coming weeks.

    need_open_jobs: material reported by open (new or producing) jobs, the
    latest report per job and material.  need_forecast: forecast units of
    each configuration over ``horizon`` weeks times the material it used per
    finished unit so far.  reorder = max(0, both needs minus stock).
    """
    from stockflow.plans.operations import material_usage_per_unit
    open_jobs = (t["manufacturing_items"].where(has_status("status", "new", "producing"))
                 .select(F.col("id").alias("manufacturing_item_id")))
    open_need = (resolve_used_materials(t).join(open_jobs, "manufacturing_item_id", "left_semi")
                 .groupBy("raw_material_id").agg(F.sum("count").cast("double")
                                                 .alias("need_open_jobs")))
    demand = (forecast_configuration_demand(t, horizon=horizon)
              .groupBy("configuration_id").agg(F.sum("forecast_units").alias("units")))
    bom = material_usage_per_unit(t).select("configuration_id", "raw_material_id", "per_unit")
    forecast_need = (demand.join(bom, "configuration_id")
                     .groupBy("raw_material_id")
                     .agg(F.sum(F.col("units") * F.col("per_unit")).alias("need_forecast")))
    mats = t["raw_materials"].select(F.col("id").alias("raw_material_id"), "stock")
    j = (mats.join(open_need, "raw_material_id", "left")
         .join(forecast_need, "raw_material_id", "left"))
    need = F.coalesce("need_open_jobs", F.lit(0.0)) + F.coalesce("need_forecast", F.lit(0.0))
    return j.select("raw_material_id", "stock",
                    F.coalesce("need_open_jobs", F.lit(0.0)).alias("need_open_jobs"),
                    F.coalesce("need_forecast", F.lit(0.0)).alias("need_forecast"),
                    F.greatest(need - F.col("stock"), F.lit(0.0)).alias("reorder"))
