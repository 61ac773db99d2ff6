"""Approximate statistics and the satisfaction-score model.

Quantiles and distinct counts use Spark's sketch aggregates
(``percentile_approx``, ``approx_count_distinct``): mergeable partial states
per task, one small shuffle, no sorting of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: relative rank error 1/accuracy = 0.01%.
QUANTILE_ACCURACY = 10000
# approx_count_distinct relative standard deviation (HyperLogLog++).
DISTINCT_RSD = 0.01


def response_time_quantiles(fact: DataFrame, canales: DataFrame) -> DataFrame:
    """Per channel (NULL for missing/unmatched ids): ticket count and the
    approximate median and 90th percentile of response minutes."""
    minutes = (
        F.timestamp_diff("SECOND", F.col("issue_reported_at"), F.col("issue_responded")).cast("double") / 60.0
    )
    timed = fact.where(F.col("issue_reported_at").isNotNull() & F.col("issue_responded").isNotNull())
    labelled = timed.select("id_canal", minutes.alias("minutes")).join(
        canales.select("id_canal", "channel_name"), "id_canal", "left"
    )
    q = F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return labelled.groupBy("channel_name").agg(
        F.count(F.lit(1)).cast("long").alias("tickets"), q.alias("_q")
    ).select(
        "channel_name", "tickets",
        F.col("_q")[0].cast("double").alias("p50_minutes"),
        F.col("_q")[1].cast("double").alias("p90_minutes"),
    )


def distinct_orders_approx(fact: DataFrame, categorias: DataFrame) -> DataFrame:
    """Per (order month, category): exact ticket count and approximate number
    of distinct order ids."""
    rows = fact.where(F.col("order_date_time").isNotNull()).select(
        F.trunc(F.to_date("order_date_time"), "month").alias("order_month"), "id_categoria", "order_id"
    )
    labelled = rows.join(categorias.select("id_categoria", "category"), "id_categoria", "left")
    return labelled.groupBy("order_month", "category").agg(
        F.count(F.lit(1)).cast("long").alias("tickets"),
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("long").alias("distinct_orders"),
    )


NUMERIC_FEATURES = ["item_price", "connected_handling_time"]
ID_FEATURES = ["id_agente", "id_cliente", "id_producto", "id_categoria", "id_canal"]


def _features(fact: DataFrame) -> DataFrame:
    """Model inputs from fact columns (no ids of the ticket itself, no order
    id, no score): dimension ids as categories, shift, prices, times."""
    minutes = F.timestamp_diff("MINUTE", F.col("issue_reported_at"), F.col("issue_responded"))
    return fact.select(
        "id_ticket",
        "csat_score",
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in ID_FEATURES],
        F.coalesce(F.col("agent_shift"), F.lit("(none)")).alias("agent_shift"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC_FEATURES],
        F.coalesce(minutes.cast("double"), F.lit(-1e6)).alias("response_minutes"),
        F.coalesce(F.hour("order_date_time").cast("double"), F.lit(-1.0)).alias("order_hour"),
        F.coalesce(F.dayofweek("order_date_time").cast("double"), F.lit(-1.0)).alias("order_weekday"),
    )


def csat_prediction(fact: DataFrame, seed: int = 42, holdout: float = 0.2) -> tuple[DataFrame, dict]:
    """Predict the score of tickets without one.

    A random forest (Spark ML, trained on the executors) is fitted on
    tickets with a 1-5 score but for a share held out by a hash of their ids, so
    that the split doesn't depend on partitions. Returns (predictions, metrics
    with the held-out accuracy and that of the most frequent score)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    data = _features(fact)
    scored = data.where(F.col("csat_score").between(1, 5)).withColumn("label", F.col("csat_score").cast("double"))
    place = F.pmod(F.xxhash64(F.lit(seed), "id_ticket"), F.lit(1000))
    train, held = scored.where(place >= holdout * 1000), scored.where(place < holdout * 1000)

    stages = [
        StringIndexer(inputCol="agent_shift", outputCol="shift_ix", handleInvalid="keep"),
        VectorAssembler(
            inputCols=ID_FEATURES + ["shift_ix"] + NUMERIC_FEATURES + ["response_minutes", "order_hour", "order_weekday"],
            outputCol="features",
            handleInvalid="keep",
        ),
        RandomForestClassifier(
            labelCol="label", featuresCol="features", numTrees=30, maxDepth=8, maxBins=128,
            minInstancesPerNode=20, seed=seed,
        ),
    ]
    majority = int(train.groupBy("csat_score").count().orderBy(F.desc("count"), "csat_score").first()[0])

    def accuracy(df: DataFrame, pred: str) -> float:
        row = df.agg(F.avg((F.col(pred) == F.col("label")).cast("double"))).first()[0]
        return float(row or 0.0)

    model = Pipeline(stages=stages).fit(train)
    held_pred = model.transform(held).withColumn("_maj", F.lit(float(majority)))
    metrics = {
        "model": "random_forest",
        "majority_score": majority,
        "holdout_accuracy": accuracy(held_pred, "prediction"),
        "baseline_accuracy": accuracy(held_pred, "_maj"),
    }
    missing = data.where(F.col("csat_score").isNull())
    out = model.transform(missing).select(
        "id_ticket", F.greatest(F.lit(1), F.least(F.lit(5), F.col("prediction").cast("int"))).alias("predicted_csat")
    )
    return out, metrics
