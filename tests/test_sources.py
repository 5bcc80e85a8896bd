"""CSV sources and sinks round-trip; columns are found by header name."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.functions import parsing as P
from ledgerlens.plans.features import training_rows
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import TRAINING_COLUMNS
from ledgerlens.sources.sinks import read_table, write_table
from tests.oracle import same_rows


def test_transactions_csv_round_trip(spark, data_root, scratch):
    d = str(data_root / "odd")
    tx = tables.read_bank_txns(spark, d).drop("loaded_at")
    # Columns written in another order: the reader must pick them by header name.
    shuffled = tx.select("description", "amount", "customer_id", "txn_type", "txn_timestamp",
                         "transaction_id")
    out = f"{scratch}/tx_csv"
    (shuffled.withColumn("txn_timestamp", F.date_format("txn_timestamp", "yyyy-MM-dd'T'HH:mm:ss"))
     .withColumn("amount", F.col("amount").cast("string"))
     .write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = tables.read_transactions_csv(spark, out)
    assert back.columns == tx.columns
    # Text that is exactly a missing marker (such as N/A or empty) reads back as null.
    expected = tx.select(*[P.null_if_missing(F.col(c)).alias(c)
                           if c in ("transaction_id", "customer_id", "txn_type", "description")
                           else F.col(c) for c in tx.columns])
    same_rows(back, expected)


def test_labels_csv(spark, scratch):
    path = f"{scratch}/labels.csv"
    with open(path, "w") as fh:
        fh.write("defaulted_within_90d,customer_id\n1,A\n0,B\nx,C\n,D\n2,E\n")
    got = {r.customer_id: r.defaulted_within_90d for r in tables.read_labels_csv(spark, path).collect()}
    assert got == {"A": 1, "B": 0, "C": None, "D": None, "E": 2}


def test_a_large_csv_of_one_line_rows_is_split(spark, scratch):
    path = f"{scratch}/labels.csv"
    with open(path, "w") as fh:
        fh.write("customer_id,defaulted_within_90d\n" + "".join(f'"C{i}, x",{i % 2}\n' for i in range(50_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, split = tables.read_labels_csv(spark, path), tables.read_labels_csv(spark, path, one_line_rows=True)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.count() == 50_000 and whole.exceptAll(split).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_training_set_csv_sink(spark, data_root, scratch):
    d = str(data_root / "sf0.001")
    rows = training_rows(spark, d)
    write_table(rows, f"{scratch}/ts", fmt="csv")
    back = read_table(spark, f"{scratch}/ts", fmt="csv")
    assert back.columns == TRAINING_COLUMNS
    assert back.count() == rows.count()
