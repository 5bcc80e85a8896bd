"""Drift in how features relate to each other, found by a model that tells two sets of rows apart."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.modeling import split_by_customer
from ledgerlens.operators.quantiles import prefix_sums
from ledgerlens.session import checkpoint_root


def rank_features(rows: DataFrame, features: list[str], seed: int = 42) -> DataFrame:
    """``rows`` (with columns row, current, customer_id) with every feature replaced by its rank
    within its set, from above -0.5 to 0.5.

    Nulls come first and equal values in an order drawn from ``seed``, so every feature has
    the same even distribution in both sets. All features are ranked in one distributed
    sort of (set, feature, value).
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                 for f in features])).alias("v")
    drawn = F.xxhash64("row", "v.feature", F.lit(seed))
    long = rows.select("row", "current", "customer_id", values).select(
        "current", "v.feature", F.struct("v.value", drawn.alias("drawn"), "row", "customer_id").alias("place"),
        F.lit(1).alias("one"))
    ranked = prefix_sums(long, ["current", "feature"], "place", ["one"])
    rank = (F.col("one_before") + 1) / F.col("one_total") - 0.5
    return (ranked.groupBy("place.row", "place.customer_id", "current").pivot("feature", features)
            .agg(F.first(rank)))


def joint_drift(baseline: DataFrame, current: DataFrame, features: list[str], seed: int = 42) -> DataFrame:
    """One row: the sizes of both sets and how well a model tells held-out rows apart (``auc``).

    0.5 means that features relate to each other as before. A shift of a single feature has
    no effect, because only ranks are compared. The model is a logistic regression on all
    products of two ranks, which is what a changed correlation moves. Half of the customers
    are held out with all their rows. ``auc`` is null if those lack one of the sets, and
    0.5 if the other half does, since nothing can be learned then.
    """
    checkpoint_root(baseline.sparkSession)
    both = (baseline.select("customer_id", *features).withColumn("current", F.lit(0.0))
            .unionByName(current.select("customer_id", *features).withColumn("current", F.lit(1.0))))
    # Row numbers depend on how the rows were read, so they are stored before use.
    rows = both.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranked = rank_features(rows, features, seed).checkpoint(eager=True)
    train, test = split_by_customer(ranked.withColumn("customer_id", F.coalesce("customer_id", F.lit(""))), 0.5, seed)
    size = {(held_out, r.current): r["count"] for held_out, part in ((False, train), (True, test))
            for r in part.groupBy("current").count().collect()}
    n_baseline, n_current = (size.get((False, s), 0) + size.get((True, s), 0) for s in (0.0, 1.0))
    n_test = size.get((True, 0.0), 0) + size.get((True, 1.0), 0)
    auc = None
    if (True, 0.0) in size and (True, 1.0) in size:
        auc = 0.5
        if (False, 0.0) in size and (False, 1.0) in size:
            model = Pipeline(stages=[
                VectorAssembler(inputCols=features, outputCol="ranks"),
                PolynomialExpansion(degree=2, inputCol="ranks", outputCol="products"),
                LogisticRegression(featuresCol="products", labelCol="current", regParam=0.001)]).fit(train)
            # Without bins the area is exact and ties count half.
            auc = BinaryClassificationEvaluator(labelCol="current", numBins=0).evaluate(model.transform(test))
    return baseline.sparkSession.createDataFrame(
        [(n_baseline, n_current, n_test, auc)], "n_baseline bigint, n_current bigint, n_test bigint, auc double")
