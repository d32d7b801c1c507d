"""Predict whether an incident has at least one person killed.

The model is a Spark ML pipeline, a logistic regression over features from
the incident's state, city, date and injured count.  Everything it does is a
distributed Spark job.  States and cities are hashed into one fixed-size
vector, so the feature width does not grow with the number of places and no
vocabulary pass over the data is needed; the regression reads the training
rows once into its own cache and each optimisation step is one tree-aggregate
over them.  The fitted model is a few thousand coefficients whatever the size
of the data.

Training and evaluation rows are split by a hash of ``incident_id``: about one
incident in five is held out.  The split is deterministic and keeps every
version of an incident on the same side, so revisions of a held-out incident
never leak into training.  Every incident is scored, held out or not; rows
without a killed count are scored but take no part in training.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One incident in HOLDOUT_BUCKETS is held out for evaluation.
HOLDOUT_BUCKETS = 5

# Category name for a missing state or city.
UNKNOWN = "(unknown)"

_FEATURES = "features"
_LABEL = "label"


def _nominal(values: int) -> dict:
    """Column metadata declaring a category index with ``values`` categories.

    With it, the one-hot encoder knows each vector's width without a pass
    over the data to find the largest index.
    """
    return {"ml_attr": {"type": "nominal", "num_vals": values}}


def _key(col: str) -> Column:
    return F.lower(F.trim(F.col(col)))


def is_holdout(incident_id: Column) -> Column:
    """True for the incidents held out from training (about one in five)."""
    return F.pmod(F.xxhash64(incident_id), F.lit(HOLDOUT_BUCKETS)) == 0


def feature_frame(incidents: DataFrame, max_injured: int = 20) -> DataFrame:
    """The incidents with their label and the raw model inputs added.

    ``label`` is 1.0 when ``n_killed`` is at least one, 0.0 when it is zero
    or negative and NULL when the count is unknown.  Missing inputs get their
    own values: an unknown state is its own category, an unknown date sets
    ``date_missing`` and the calendar one-hots to index 0, an unknown or
    negative injured count its own bucket.  Injured counts above ``max_injured``
    share a bucket; their size still counts through ``injured_log``.
    """
    ts = F.col("incident_ts")
    injured = F.col("n_injured")
    injured_bucket = (
        F.when(injured.isNull(), F.lit(max_injured + 2))
        .when(injured < 0, F.lit(max_injured + 1))
        .otherwise(F.least(injured, F.lit(max_injured)))
    )
    return incidents.select(
        "*",
        F.when(F.col("n_killed").isNull(), F.lit(None).cast("double"))
        .otherwise((F.col("n_killed") >= 1).cast("double"))
        .alias(_LABEL),
        F.coalesce(_key("state"), F.lit(UNKNOWN)).alias("state_key"),
        F.concat_ws(
            "|", F.coalesce(_key("state"), F.lit(UNKNOWN)), F.coalesce(_key("city"), F.lit(UNKNOWN))
        ).alias("city_key"),
        F.coalesce((F.year(ts) - 2020) / 10.0, F.lit(0.0)).alias("year_offset"),
        ts.isNull().cast("double").alias("date_missing"),
        F.coalesce(F.month(ts), F.lit(0))
        .cast("double")
        .alias("month_idx", metadata=_nominal(13)),
        F.coalesce(F.dayofweek(ts), F.lit(0))
        .cast("double")
        .alias("weekday_idx", metadata=_nominal(8)),
        injured_bucket.cast("double").alias(
            "injured_bucket", metadata=_nominal(max_injured + 3)
        ),
        F.log1p(F.greatest(F.coalesce(injured, F.lit(0)), F.lit(0)).cast("double"))
        .alias("injured_log"),
        is_holdout(F.col("incident_id")).alias("held_out"),
    )


def build_pipeline(
    reg_param: float = 0.01, max_iter: int = 200, place_features: int = 1 << 12
) -> Pipeline:
    """One-hot calendar and injured buckets, hashed places, the logistic regression.

    States and cities are hashed to ``place_features`` places.
    """
    one_hot = OneHotEncoder(
        inputCols=["month_idx", "weekday_idx", "injured_bucket"],
        outputCols=["month_vec", "weekday_vec", "injured_vec"],
        dropLast=False,
        handleInvalid="keep",
    )
    place_hash = FeatureHasher(
        inputCols=["state_key", "city_key"],
        outputCol="place_vec",
        numFeatures=place_features,
        categoricalCols=["state_key", "city_key"],
    )
    assemble = VectorAssembler(
        inputCols=[
            "place_vec",
            "month_vec",
            "weekday_vec",
            "injured_vec",
            "year_offset",
            "date_missing",
            "injured_log",
        ],
        outputCol=_FEATURES,
    )
    model = LogisticRegression(
        featuresCol=_FEATURES,
        labelCol=_LABEL,
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=1e-5,
        standardization=False,
    )
    return Pipeline(stages=[one_hot, place_hash, assemble, model])


def train(
    features: DataFrame, reg_param: float = 0.01, max_iter: int = 200, place_features: int = 1 << 12
) -> PipelineModel:
    """Fit the pipeline on the labelled rows that are not held out.

    Training ends when the loss hardly changes; a warning tells if ``max_iter`` ended it.
    """
    training = features.where(F.col(_LABEL).isNotNull() & ~F.col("held_out"))
    model = build_pipeline(reg_param, max_iter, place_features).fit(training)
    if model.stages[-1].summary.totalIterations >= max_iter:
        warnings.warn(f"training stopped after {max_iter} iterations, before it converged")
    return model


def score(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every incident with its label, fatality probability and prediction."""
    scored = model.transform(features)
    p_killed = vector_to_array("probability")[1]
    return scored.select(
        "incident_id",
        "incident_ts",
        "state",
        "city",
        "n_injured",
        F.col(_LABEL).cast("boolean").alias("killed"),
        p_killed.alias("p_killed"),
        (p_killed >= threshold).alias("predicted_killed"),
        F.when(F.col("held_out"), "holdout").otherwise("train").alias("split"),
    )


def fatality_classifier(
    incidents: DataFrame,
    reg_param: float = 0.01,
    max_iter: int = 200,
    threshold: float = 0.5,
    max_injured: int = 20,
    place_features: int = 1 << 12,
) -> DataFrame:
    """Train on the incidents and return every incident scored.

    Columns: ``incident_id, incident_ts, state, city, n_injured, killed,
    p_killed, predicted_killed, split`` where ``split`` is ``train`` or
    ``holdout``.  Training runs when this is called; the returned frame
    applies the fitted model lazily.
    """
    features = feature_frame(incidents, max_injured)
    model = train(features, reg_param, max_iter, place_features)
    return score(model, features, threshold)


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """One row: held-out rows, base rate, accuracy and the majority-class accuracy."""
    held = scored.where((F.col("split") == "holdout") & F.col("killed").isNotNull())
    killed = F.col("killed").cast("double")
    return held.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg(killed).alias("base_rate"),
        F.avg((F.col("predicted_killed") == F.col("killed")).cast("double")).alias("accuracy"),
    ).withColumn("majority_accuracy", F.greatest("base_rate", 1 - F.col("base_rate")))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_killed`` on the labelled held-out rows."""
    held = scored.where((F.col("split") == "holdout") & F.col("killed").isNotNull()).select(
        F.col("p_killed").alias("rawPrediction"), F.col("killed").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
