"""A readmission risk model over cohort features (Spark ML logistic regression).

Features are built with DataFrame expressions from the cohort and the
patient's history; training and scoring run as distributed Spark ML jobs.
Patients, not rows, are split into training and held-out sets by a stable hash
of the patient id, so no patient's encounters appear on both sides and the
held-out score measures generalization to new patients. Cross-fitting gives
every row such a score: patients fall into folds, and each fold is scored by a
model of the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.temporal import hours_between
from cohortkit.session import reliable_checkpoint

FEATURES = [
    "age_at_visit",
    "count_current_meds",
    "current_opioid_ind",
    "death_at_visit_ind",
    "stay_hours",
    "stay_missing",
]


def features(cohort: DataFrame) -> DataFrame:
    """Model inputs per cohort row; the label is the 90-day readmission flag."""
    stay = hours_between("encounter_stop_timestamp", "encounter_start_timestamp")
    return cohort.select(
        "patient_id",
        "encounter_id",
        "encounter_start_timestamp",
        F.col("age_at_visit").cast("double").alias("age_at_visit"),
        F.col("count_current_meds").cast("double").alias("count_current_meds"),
        F.col("current_opioid_ind").cast("double").alias("current_opioid_ind"),
        F.col("death_at_visit_ind").cast("double").alias("death_at_visit_ind"),
        F.coalesce(stay, F.lit(0.0)).cast("double").alias("stay_hours"),
        stay.isNull().cast("double").alias("stay_missing"),
        F.col("readmission_90_day_ind").cast("double").alias("label"),
    )


def split_column(holdout_share: float = 0.2, seed: int = 17):
    """'test' for a stable ``holdout_share`` of patients, else 'train'."""
    h = F.pmod(F.xxhash64(F.col("patient_id"), F.lit(seed)), F.lit(10_000)) / F.lit(10_000.0)
    return F.when(h < holdout_share, "test").otherwise("train")


def _pipeline(reg: float) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )


def train_and_score(cohort: DataFrame, holdout_share: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Fit on the training patients and score every cohort row.

    Returns patient_id, encounter_id, encounter_start_timestamp, split, label
    (the observed 90-day flag), score (predicted probability) and
    ``holdout_auc``, the area under the ROC curve on the held-out patients
    (null when they hold only one class).
    """
    data = reliable_checkpoint(features(cohort).withColumn("split", split_column(holdout_share)))
    train = data.where(F.col("split") == "train")
    pipe = _pipeline(reg)
    model = pipe.fit(train)
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    test = scored.where(F.col("split") == "test")
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
    return scored.select(
        "patient_id",
        "encounter_id",
        "encounter_start_timestamp",
        "split",
        F.col("label").cast("int").alias("label"),
        F.col("score").cast("double").alias("score"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def held_out_scores(cohort: DataFrame, folds: int = 5, reg: float = 0.01, seed: int = 17) -> DataFrame:
    """(patient_id, encounter_id, year, label, score): every cohort row scored by a model that saw no row of its patient.

    Where no other fold has rows to learn from, the score is 0.5. Rows of an
    unknown patient share a fold.
    """
    fold = F.pmod(F.xxhash64(F.col("patient_id"), F.lit(seed)), F.lit(folds)).cast("int")
    data = reliable_checkpoint(features(cohort).withColumn("fold", fold))
    rows = {r.fold: r["count"] for r in data.groupBy("fold").count().collect()}
    scored = None
    for k in sorted(rows):
        mine = data.where(F.col("fold") == k)
        if len(rows) > 1:
            model = _pipeline(reg).fit(data.where(F.col("fold") != k))
            mine = model.transform(mine).withColumn("score", vector_to_array("probability")[1])
        else:
            mine = mine.withColumn("score", F.lit(0.5))
        mine = mine.select("patient_id", "encounter_id", F.year("encounter_start_timestamp").alias("year"), F.col("label").cast("int"), "score")
        scored = mine if scored is None else scored.unionByName(mine)
    if scored is None:
        return data.select("patient_id", "encounter_id", F.lit(0).alias("year"), F.col("label").cast("int"), F.lit(0.5).alias("score"))
    return scored


def auc_by(scores: DataFrame, group: str, stretches: int = 128) -> DataFrame:
    """(group, auc): the chance that a row with label 1 scores higher than one with label 0, ties counting half.

    Exact at any size. Rows are first counted per distinct score. Scores are then
    cut into ``stretches`` of similar numbers of rows, and the rows with label 0
    below a score are those in the stretches before its own plus those before it
    there. So no task sorts more than one stretch of a group. Null where a group
    lacks either label.
    """
    cuts = scores.groupBy(group).agg(F.percentile_approx("score", [k / stretches for k in range(1, stretches)], 10_000).alias("cuts"))
    counts = scores.groupBy(group, "score").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    at = F.size(F.filter("cuts", lambda c: c < F.col("score")))
    counts = reliable_checkpoint(counts.join(cuts, group).select(group, "score", "ones", "zeros", at.alias("stretch")))

    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy(group, "stretch").agg(F.sum("zeros").alias("zeros"))
    before = before.select(group, "stretch", F.coalesce(F.sum("zeros").over(earlier), F.lit(0)).alias("before"))
    lower = Window.partitionBy(group, "stretch").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce(F.sum("zeros").over(lower), F.lit(0)) + F.col("zeros") / 2
    won = counts.join(before, [group, "stretch"]).select(group, "ones", "zeros", (F.col("ones") * below).alias("won"))
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return won.groupBy(group).agg(F.try_divide(F.sum("won"), pairs).alias("auc"))


def yearly_metrics(scores: DataFrame) -> DataFrame:
    """How well scores rank and calibrate per year."""
    observed, mean = F.sum("label") / F.count(F.lit(1)), F.avg("score")
    years = scores.groupBy("year").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("label").cast("long").alias("readmissions"),
        observed.alias("observed_rate"),
        mean.alias("mean_score"),
        (mean - observed).alias("calibration_gap"),
    )
    return years.join(auc_by(scores, "year"), "year")
