"""Approximate and model-based analyses for cheap monitoring on the full log:
sketch-based distinct counts and quantiles, a cookie-sampled funnel, and a
logistic model of what predicts reaching a product detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators import funnel as fn
from funnelkit.plans.study import facts
from funnelkit.sources.export import ExportTables

QUANTILE_LEVELS = (0.5, 0.9, 0.99)


def approx_daily_cookies(t: ExportTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cookies per event day (relative error ``rsd``)."""
    return (t.events.where(F.col("user_pseudo_id").isNotNull())
            .groupBy("event_date")
            .agg(F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("cookies_est")))


def approx_depth_quantiles(t: ExportTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate depth quantiles (0.5, 0.9, 0.99) per behaviour class (rank error 1/accuracy)."""
    levels = list(QUANTILE_LEVELS)
    q = facts(t).groupBy("fail_type").agg(
        F.percentile_approx("depth", levels, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("level"), F.col("q").alias("depth"))
    return q.select("fail_type", F.inline(pairs)).select(
        "fail_type", F.col("level").cast("double"), F.col("depth").cast("long"))


def approx_category_sessions(t: ExportTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sessions per (class, page category), from a sketch per pair."""
    f = facts(t, categories=True)
    key = F.concat_ws("\u0001", F.col("user_pseudo_id"), F.col("ga_session_id").cast("string"))
    return (f.select("fail_type", F.explode("categories").alias("category"), key.alias("s"))
             .groupBy("fail_type", "category")
             .agg(F.approx_count_distinct("s", rsd).cast("double").alias("session_est")))


def sampled_funnel(t: ExportTables, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Closed funnel counts from a fixed-rate hash sample of cookies, scaled by 1/rate.

    Whole cookies are kept or dropped by a hash of their id, so every session of a
    sampled cookie is complete. Columns: ``step, stage, sampled_cnt, est_cnt``.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col("user_pseudo_id"), F.lit(seed)), F.lit(buckets))
    sample = facts(t).where(h < F.lit(int(rate * buckets)))
    counts = fn.stage_counts(sample, "closed")
    return counts.select("step", "stage", F.col("cnt").alias("sampled_cnt"),
                         (F.col("cnt") / F.lit(rate)).alias("est_cnt"))


def reach_factor_model(t: ExportTables, max_iter: int = 50) -> DataFrame:
    """Logistic regression of reaching a product detail on visit type, device and channel.

    One row per model term: ``feature`` (``factor=value`` or ``intercept``),
    ``coefficient`` (log-odds, relative to each factor's dropped baseline value)
    and ``odds_ratio``. Fitted with Spark ML on all sessions, counted per combination of
    factors and outcome, so the fit reads a few weighted rows instead of the log. A factor
    with a single value explains nothing and is left out; if none varies, the intercept
    stands alone, and a log without sessions gives no rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cols = ["visit_type", "device", "channel"]
    data = (facts(t).groupBy(*cols, F.col("reached").cast("double").alias("label"))
                    .agg(F.count(F.lit(1)).cast("double").alias("sessions")).persist())
    values = data.agg(*[F.count_distinct(c).alias(c) for c in cols]).first()
    cols = [c for c in cols if values[c] > 1]
    if not cols:
        # Nothing explains the outcome: the intercept is its log-odds, infinite if all sessions agree.
        reached = F.sum(F.when(F.col("label") == 1, F.col("sessions")).otherwise(0.0))
        missed = F.sum(F.when(F.col("label") == 0, F.col("sessions")).otherwise(0.0))
        odds = F.when(missed > 0, reached / missed).when(reached > 0, float("inf"))
        alone = data.agg(odds.alias("odds_ratio")).where("odds_ratio is not null")
        data.unpersist()
        coefficient = F.when(F.col("odds_ratio") > 0, F.log("odds_ratio")).otherwise(float("-inf"))
        return alone.select(F.lit("intercept").alias("feature"), coefficient.alias("coefficient"), "odds_ratio")
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", stringOrderType="alphabetAsc") for c in cols]
    # dropLast leaves each factor's alphabetically last value as its baseline.
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cols], outputCols=[f"{c}_v" for c in cols], dropLast=True)
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cols], outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=0.0, labelCol="label", featuresCol="features",
                            weightCol="sessions")
    model = Pipeline(stages=[*idx, enc, vec, lr]).fit(data)
    data.unpersist()
    spark = data.sparkSession
    names = []
    for c, m in zip(cols, model.stages[:len(cols)]):
        names += [f"{c}={v}" for v in list(m.labels)[:-1]]
    coef = list(model.stages[-1].coefficients.toArray())
    names = names[:len(coef)]
    rows = [("intercept", float(model.stages[-1].intercept))] + list(zip(names, map(float, coef)))
    out = spark.createDataFrame(rows, "feature string, coefficient double")
    return out.withColumn("odds_ratio", F.exp("coefficient"))
