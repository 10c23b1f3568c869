"""Learned and forecast values: experience from skills, skill clusters, next-month hours.

The models are Spark ML estimators, trained with distributed aggregations
over the employees; features are built from the normalised skill lists.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.functions import profiles
from workledger.plans.assignment_log import current, monthly_effort
from workledger.sources.tables import read_table


def skill_features(spark: SparkSession, base: str) -> DataFrame:
    """(emp_id, experience, skills, features): one binary vector of all skills per employee."""
    emps = read_table(spark, base, "employees")
    parsed = profiles.parse_profile("profilejson")
    rows = emps.select(
        "emp_id",
        parsed["experience"].alias("experience"),
        F.coalesce(profiles.normalized_skills(parsed["skills"]), F.array().cast("array<string>")).alias("skills"),
    )
    vectorizer = CountVectorizer(inputCol="skills", outputCol="features", binary=True, minDF=1.0, vocabSize=2**31 - 1)
    return vectorizer.fit(rows).transform(rows)


def experience_from_skills_model(spark: SparkSession, base: str, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Predict years of experience from skills and fill in missing typed values.

    A ridge-regularised linear model is trained on employees whose typed
    experience is known (holding out a share for evaluation) and applied to
    everyone.  The regularisation strength is chosen on a validation split of
    the training rows, so weak skill signals shrink towards the mean instead
    of overfitting.  ``filled_experience`` keeps the known value and uses the
    rounded, non-negative prediction where it is missing; ``split`` tells
    which rows trained the model, which were held out and which were filled.
    """
    feats = skill_features(spark, base)
    known = feats.where(F.col("experience").isNotNull())
    train, test = known.randomSplit([1 - holdout, holdout], seed=seed)
    ridge = LinearRegression(featuresCol="features", labelCol="experience", elasticNetParam=0.0)
    search = TrainValidationSplit(
        estimator=ridge,
        estimatorParamMaps=ParamGridBuilder().addGrid(ridge.regParam, [0.01, 0.1, 1.0, 10.0, 100.0]).build(),
        evaluator=RegressionEvaluator(labelCol="experience", metricName="rmse"),
        trainRatio=0.8,
        seed=seed,
    )
    model = search.fit(train.withColumn("experience", F.col("experience").cast("double"))).bestModel
    test_ids = test.select("emp_id", F.lit("holdout").alias("split"))
    train_ids = train.select("emp_id", F.lit("train").alias("split"))
    scored = model.transform(feats).join(train_ids.unionByName(test_ids), "emp_id", "left")
    prediction = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select(
        "emp_id",
        "experience",
        prediction.alias("predicted_experience"),
        F.coalesce(F.col("experience"), F.round(prediction).cast("int")).alias("filled_experience"),
        F.coalesce(F.col("split"), F.lit("filled")).alias("split"),
    )


def employee_skill_clusters(spark: SparkSession, base: str, k: int = 8, seed: int = 11) -> DataFrame:
    """Cluster employees with skills by their skill sets (k-means, cosine distance).

    Returns each employee's cluster with the cluster's size and its three
    most held skills, to staff by skill profile.
    """
    feats = skill_features(spark, base).where(F.size("skills") > 0)
    model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, distanceMeasure="cosine").fit(feats)
    assigned = model.transform(feats).select("emp_id", F.col("cluster").cast("int").alias("cluster"), "skills")
    held = assigned.select("cluster", F.explode("skills").alias("skill")).groupBy("cluster", "skill").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = held.withColumn("r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("n").desc(), "skill")))
    top = ranked.where(F.col("r") <= 3).groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "skill"))), lambda s: s["skill"]).alias("top_skills")
    )
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster").join(top, "cluster", "left").select(
        "emp_id", "cluster", "cluster_size", "top_skills", F.size("skills").cast("int").alias("n_skills")
    )


def project_hours_forecast(spark: SparkSession, base: str, window_months: int = 12) -> DataFrame:
    """Forecast next month's booked hours per project from a linear trend.

    The history is the last ``window_months`` months up to the latest month
    with bookings; a month without bookings counts as 0 hours.  The least
    squares line through (month index, hours) is computed from per-project
    sums only, so months without rows never have to be materialised, and the
    line is extended one month.  Forecasts are floored at 0, and a project whose
    bookings are all older than the history is forecast at 0.
    """
    m = monthly_effort(current(spark, base)).withColumn(
        "idx", (F.year(F.to_date(F.concat("month", F.lit("-01")))) * 12 + F.month(F.to_date(F.concat("month", F.lit("-01"))))).cast("long")
    )
    last = m.agg(F.max("idx").alias("last_idx"))
    w = float(window_months)
    # Months before the history keep their project in the result with 0 hours.
    recent = F.col("idx") > F.col("last_idx") - window_months
    history = m.crossJoin(F.broadcast(last)).withColumn(
        "x", (F.col("idx") - (F.col("last_idx") - window_months + 1)).cast("double")
    ).withColumn("y", F.when(recent, F.coalesce(F.col("total_hours"), F.lit(0))).otherwise(0).cast("double"))
    sums = history.groupBy("proj_id", "last_idx").agg(
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"), F.count_if(recent).alias("months_booked")
    )
    sx = w * (w - 1) / 2
    sxx = (w - 1) * w * (2 * w - 1) / 6
    slope = (F.lit(w) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(w * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(w)
    nxt = F.col("last_idx") + 1
    month = F.format_string("%04d-%02d", F.floor((nxt - 1) / 12).cast("int"), (F.pmod(nxt - 1, F.lit(12)) + 1).cast("int"))
    return sums.select(
        "proj_id",
        month.alias("forecast_month"),
        F.greatest(intercept + slope * F.lit(w), F.lit(0.0)).alias("forecast_hours"),
        slope.alias("trend_per_month"),
        (F.col("sy") / F.lit(w)).alias("mean_hours"),
        "months_booked",
    )
