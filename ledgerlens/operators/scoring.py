"""Scoring: model inputs from transactions, payload validation, logistic scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import payload as PL
from ledgerlens.functions.text import MODEL_KEYWORDS, clean_text, keyword_match
from ledgerlens.sources.schemas import MODEL_INPUTS


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model over the nine scoring inputs, in ``MODEL_INPUTS`` order."""

    intercept: float
    weights: tuple[float, ...]
    threshold: float = 0.5

    def __post_init__(self):
        if len(self.weights) != len(MODEL_INPUTS):
            raise ValueError(f"need {len(MODEL_INPUTS)} weights, got {len(self.weights)}")


def require_model(model: LogisticModel | None) -> LogisticModel:
    if model is None:
        raise ValueError("scoring needs a supplied model (intercept and nine weights)")
    return model


def logistic_probability(inputs: list[Column], model: LogisticModel) -> Column:
    """1 / (1 + exp(-(b + sum w_i x_i))); null when any input is null."""
    z = F.lit(float(model.intercept))
    for w, x in zip(model.weights, inputs):
        z = z + F.lit(float(w)) * x.cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def classify(probability: Column, threshold: float = 0.5) -> Column:
    """1 at or above the threshold (0.5 itself is class 1), 0 below, null when null."""
    return F.when(probability >= F.lit(threshold), 1).when(probability.isNotNull(), 0)


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Each request with ``valid``, ``error`` and the nine typed inputs.

    The JSON is parsed once, then each input's variant and JSON type are
    projected once, and only then are the rules applied.
    """
    base = ["request_id", "customer_id", "payload"]
    parsed = requests.select(*base, PL.parse_object(F.col("payload")).alias("_json"))
    extracted = parsed.select(*base, "_json", *[PL.field(F.col("_json"), n).alias(f"_v_{n}")
                                                for n in MODEL_INPUTS])
    typed = extracted.select("*", *[PL.json_type(F.col(f"_v_{n}")).alias(f"_t_{n}")
                                    for n in MODEL_INPUTS])
    fields = {n: (F.col(f"_v_{n}"), F.col(f"_t_{n}")) for n in MODEL_INPUTS}
    valid, error, values = PL.payload_checks(F.col("payload"), F.col("_json"), fields)
    checked = typed.select("request_id", "customer_id", valid.alias("valid"),
                           error.alias("error"),
                           *[values[n].alias(f"_x_{n}") for n in MODEL_INPUTS])
    return checked.select("request_id", "customer_id", "valid", "error",
                          *[F.when(F.col("valid"), F.col(f"_x_{n}")).alias(n)
                            for n in MODEL_INPUTS])


def score_valid(validated: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Probability and class for valid requests; invalid requests are dropped."""
    model = require_model(model)
    p = logistic_probability([F.col(c) for c in MODEL_INPUTS], model)
    return (validated.filter(F.col("valid"))
            .select("request_id", "customer_id", p.alias("probability"))
            .withColumn("prediction", classify(F.col("probability"), model.threshold)))


def model_input_features(tx: DataFrame, keywords=MODEL_KEYWORDS) -> DataFrame:
    """Per customer, the nine scoring inputs built from transactions.

    Counts and sums follow the training features (debits stay negative);
    ``kw_<word>`` is 1 when any of the customer's descriptions holds the word.
    One aggregate by customer, partially aggregated before the shuffle.
    """
    amt = F.col("amount")
    rows = (tx.filter(F.col("customer_id").isNotNull())
            .select("customer_id", "transaction_id", "amount",
                    clean_text("description").alias("_clean")))
    flags = [F.max(F.when(keyword_match("_clean", [w]), 1).otherwise(0)).alias(f"kw_{w}")
             for w in keywords]
    agg = rows.groupBy("customer_id").agg(
        F.count("transaction_id").alias("_n"),
        F.sum(F.when(amt < 0, amt)).alias("_debit"),
        F.sum(F.when(amt > 0, amt)).alias("_credit"),
        F.sum(amt).alias("_sum"), F.count(amt).alias("_cnt"), *flags)
    return agg.select(
        "customer_id", F.col("_n").cast("double").alias("txn_count"),
        F.coalesce(F.col("_debit"), F.lit(0)).cast("double").alias("total_debit"),
        F.coalesce(F.col("_credit"), F.lit(0)).cast("double").alias("total_credit"),
        F.try_divide(F.col("_sum").cast("double"), F.col("_cnt")).alias("avg_amount"),
        *[F.col(f"kw_{w}").cast("int") for w in keywords])


def score_customers(tx: DataFrame, model: LogisticModel | None) -> DataFrame:
    model = require_model(model)
    inputs = model_input_features(tx)
    p = logistic_probability([F.col(c) for c in MODEL_INPUTS], model)
    return inputs.select("customer_id", p.alias("probability")).withColumn(
        "prediction", classify(F.col("probability"), model.threshold))


def explain_scores(inputs: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Nine rows per customer: what each model input adds to the score against the average customer.

    ``contribution`` is the input's weight times its distance from the mean over customers
    with all inputs, so a customer's contributions add up to its log-odds less those of the
    average. ``reason_rank`` 1 raises the score most; ties go by name. A customer with a
    missing input has no score and so no reasons. ``inputs`` is read twice: store it first.
    """
    model = require_model(model)
    means = inputs.dropna(subset=MODEL_INPUTS).agg(*[F.avg(c).alias(c) for c in MODEL_INPUTS]).first()
    probability = logistic_probability([F.col(c) for c in MODEL_INPUTS], model)
    reasons = []
    for name, weight in zip(MODEL_INPUTS, model.weights):
        value = F.col(name).cast("double")
        added = F.when(F.col("probability").isNotNull(), F.lit(float(weight)) * (value - F.lit(means[name])))
        reasons.append(F.struct((-added).alias("lowers"), F.lit(name).alias("feature"), value.alias("value"),
                                added.alias("contribution")))
    ranked = inputs.withColumn("probability", probability).select(
        "customer_id", "probability", F.posexplode(F.sort_array(F.array(*reasons))).alias("place", "reason"))
    rank = F.when(F.col("probability").isNotNull(), F.col("place") + 1)
    return ranked.select("customer_id", "reason.feature", "reason.value", "reason.contribution",
                         rank.alias("reason_rank"), "probability")


def score_changes(before: DataFrame, after: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Customers whose model inputs differ between two tables of them, with both scores.

    ``change`` is new, gone or changed; two nulls are equal; the score of a side without
    the customer is null.
    """
    model = require_model(model)

    def side(inputs: DataFrame, name: str) -> DataFrame:
        p = logistic_probability([F.col(c) for c in MODEL_INPUTS], model)
        return inputs.select("customer_id", F.struct(*MODEL_INPUTS).alias(f"inputs_{name}"), p.alias(f"probability_{name}")) \
            .withColumn(f"prediction_{name}", classify(F.col(f"probability_{name}"), model.threshold))

    old, new = F.col("inputs_before"), F.col("inputs_after")
    change = F.when(old.isNull(), "new").when(new.isNull(), "gone").otherwise("changed")
    return (side(before, "before").join(side(after, "after"), "customer_id", "full").filter(~old.eqNullSafe(new))
            .select("customer_id", change.alias("change"), "probability_before", "prediction_before",
                    "probability_after", "prediction_after"))


def payload_feature_skew(validated: DataFrame, built: DataFrame) -> DataFrame:
    """Each valid request against the inputs built from its customer's transactions.

    A left join on customer_id (exact text): requests for customers without
    transactions keep ``has_features`` false and null differences.
    """
    req = validated.filter(F.col("valid")).select(
        "request_id", "customer_id", *[F.col(c).alias(f"req_{c}") for c in MODEL_INPUTS])
    b = built.select("customer_id", F.lit(True).alias("_has"),
                     *[F.col(c).alias(f"built_{c}") for c in MODEL_INPUTS])
    # Requests without a customer match nothing; they stay out of the join, where one task would get them all.
    known = F.col("customer_id").isNotNull()
    j = req.filter(known).join(b, "customer_id", "left").unionByName(req.filter(~known), allowMissingColumns=True)
    diffs = [(F.col(f"req_{c}") - F.col(f"built_{c}")).alias(f"diff_{c}")
             for c in MODEL_INPUTS[:4]]
    mismatch = sum((F.when(F.col(f"req_{c}") != F.col(f"built_{c}"), 1).otherwise(0)
                    for c in MODEL_INPUTS[4:]), F.lit(0))
    return j.select("request_id", "customer_id",
                    F.coalesce(F.col("_has"), F.lit(False)).alias("has_features"), *diffs,
                    F.when(F.col("_has"), mismatch).cast("int").alias("kw_mismatches"))
