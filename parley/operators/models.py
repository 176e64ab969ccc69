"""Predictive models over conversations, trained and scored with Spark MLlib.

Both models learn from signals available early in a conversation: the
city, who started it (by flag), the first message's sender app and shown
stage, and the UTC hour and weekday of the first message. Conversations are
split into training and held-out sets by a hash of the order id, so the
split is stable across runs and partitionings. The jobs return the held-out
conversations with the actual and predicted values.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import roles
from parley.operators import summary as S
from parley.operators.sketches import order_draw

TS = "messageSentTime"
CATEGORICAL = ["city", "starter", "first_sender", "first_stage"]
HELD_OUT = 0.2
SPLIT_SEED = 17
#: Training keeps rows in memory at well over a kilobyte each, so a task gets about this many.
ROWS_PER_TASK = 100_000


def _category(c) -> F.Column:
    """Category text for one-hot encoding: null becomes '?', empty text '(empty)'."""
    return F.when(c.isNull(), F.lit("?")).when(c == "", F.lit("(empty)")).otherwise(c)


def _platform(sender) -> F.Column:
    """Platform named in a sender text: a fixed set, however many spellings the senders have."""
    low = F.lower(sender)
    return F.when(low.contains("android"), "android").when(low.contains("ios"), "ios").when(low.contains("web"), "web").otherwise("other")


def early_features(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per summary key with early-conversation features and both targets.

    The first message is taken with ``min(struct(time, ...))`` inside the
    per-order aggregation, so no window over a whole conversation is needed.
    """
    first = messages.where(F.col(TS).isNotNull()).groupBy("orderId").agg(
        F.min(F.struct(F.col(TS).alias("t"), F.col("senderAppType").alias("s"), F.col("orderStage").alias("g"))).alias(
            "first"
        )
    )
    summary = S.summarize(messages, orders)
    x = summary.join(first, summary["order_id"] == first["orderId"], "left").drop("orderId")
    t = F.col("first.t")
    return x.select(
        "order_id",
        "city_code",
        _category(F.col("city_code")).alias("city"),
        roles.side(F.col("first.s")).alias("starter"),
        _platform(F.col("first.s")).alias("first_sender"),
        _category(F.col("first.g")).alias("first_stage"),
        F.coalesce(F.pmod(F.floor(F.unix_micros(t) / 3_600_000_000), F.lit(24)), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.pmod(F.floor(F.unix_micros(t) / 86_400_000_000) + 4, F.lit(7)) + 1, F.lit(0)).cast("double").alias("weekday"),
        F.col("first_responsetime_delay_seconds").alias("delay"),
        F.coalesce(F.col("last_message_order_stage").isin("CANCELLED", "FAILED"), F.lit(False)).cast("double").alias(
            "bad_end"
        ),
        (order_draw("order_id", SPLIT_SEED) < F.lit(HELD_OUT)).alias("held_out"),
    )


def _encoder():
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["hour", "weekday"], outputCol="features")
    return idx + [ohe, vec]


def _spread(rows: DataFrame) -> DataFrame:
    """Training ``rows`` in enough partitions for tasks of a bounded size.

    Spark sizes partitions by their bytes in the shuffle, which are few next
    to what the encoded rows take. Up to a task's share for every slot, its
    partitions are small enough and stay as they are.
    """
    parts = -(-rows.count() // ROWS_PER_TASK)
    slots = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parts, "order_id", "city_code") if parts > slots else rows


def response_delay_model(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Gradient-boosted trees on log(1 + delay); held-out rows with actual and predicted delay.

    Delays are heavy-tailed (device clocks can be years off), so the model
    fits log(1 + delay) with small steps, shallow trees, a minimum leaf
    size and row subsampling, which keeps it from chasing outliers.
    """
    data = early_features(messages, orders).where(F.col("delay").isNotNull()).withColumn(
        "label", F.log1p(F.col("delay").cast("double"))
    )
    model = Pipeline(stages=_encoder() + [GBTRegressor(
        labelCol="label", maxIter=40, maxDepth=3, stepSize=0.05, minInstancesPerNode=20, subsamplingRate=0.8,
        seed=SPLIT_SEED)]).fit(
        _spread(data.where(~F.col("held_out")))
    )
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(
        "order_id", "city_code", F.col("delay").alias("actual_delay_seconds"),
        F.expm1(F.col("prediction")).alias("predicted_delay_seconds"),
    )


def cancellation_risk_model(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Logistic regression for ending CANCELLED or FAILED; held-out rows with the risk score."""
    data = early_features(messages, orders).withColumn("label", F.col("bad_end"))
    model = Pipeline(stages=_encoder() + [LogisticRegression(labelCol="label", maxIter=50, regParam=0.01)]).fit(
        _spread(data.where(~F.col("held_out")))
    )
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(
        "order_id", "city_code", F.col("label").cast("boolean").alias("ended_bad"),
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )
