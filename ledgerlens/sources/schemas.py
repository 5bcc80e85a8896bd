"""Declared schemas of the input and output tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

BANK_TXNS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_timestamp", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("txn_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The six data columns of a transaction line, as they arrive in text.
TXN_TEXT_COLUMNS = ["transaction_id", "customer_id", "txn_timestamp", "amount",
                    "txn_type", "description"]

TXN_LANDING = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TXN_TEXT_COLUMNS])

PARSED_LANDING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_timestamp", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("txn_type", T.StringType()),
    T.StructField("description", T.StringType()),
])

CREDIT_LABELS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("defaulted_within_90d", T.IntegerType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("payload", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
    T.StructField("model_version", T.StringType()),
])

# Feature columns of a training row, in order, between customer_id and the label.
FEATURE_COLUMNS = [
    "txn_count", "total_debit", "total_credit", "avg_amount", "debit_to_credit_ratio",
    "days_since_last_credit", "income_stability_ratio", "flag_consistent_salary",
    "flag_risky_spend", "flag_rent_mortgage", "flag_subscription",
]
CONTINUOUS_FEATURES = FEATURE_COLUMNS[:7]
FLAG_FEATURES = FEATURE_COLUMNS[7:]
LABEL = "defaulted_within_90d"
TRAINING_COLUMNS = ["customer_id", *FEATURE_COLUMNS, LABEL]

# Inputs of the scoring model, in the order the model reads them.
MODEL_INPUTS = ["txn_count", "total_debit", "total_credit", "avg_amount",
                "kw_rent", "kw_netflix", "kw_tesco", "kw_payroll", "kw_bonus"]
