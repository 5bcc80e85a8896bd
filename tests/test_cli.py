"""The batch jobs run from the command line given input and output locations."""

from __future__ import annotations

from ledgerlens import cli


def test_training_set_and_audit_from_cli(spark, sf_small, scratch, capsys):
    cli.main(["training-set", "--data", sf_small, "--out", f"{scratch}/ts"])
    cli.main(["training-set", "--data", sf_small, "--out", f"{scratch}/ts"])
    cli.main(["audit", "--landing", f"{sf_small}/txn_landing.parquet",
              "--labels", f"{sf_small}/credit_labels.parquet", "--out", f"{scratch}/audit"])
    out = capsys.readouterr().out
    assert "training-set:" in out and "audit:" in out
    assert spark.read.parquet(f"{scratch}/ts").count() > 0
    assert spark.read.parquet(f"{scratch}/audit").count() > 0


def test_csv_files_score_and_streams_that_go_on(spark, sf_small, scratch, capsys):
    # Invented files; the second transaction has a time that does not exist.
    (tx, labels) = f"{scratch}/tx.csv", f"{scratch}/labels.csv"
    with open(tx, "w") as f:
        f.write("amount,transaction_id,customer_id,txn_timestamp,txn_type,description\n"
                "100.00,T1,C1,2025-01-02T10:00:00,credit,SALARY\n-5.00,T2,C1,2025-02-30T10:00:00,debit,\"a,\nb\"\n")
    with open(labels, "w") as f:
        f.write("customer_id,defaulted_within_90d\nC1,1\n")
    cli.main(["prepare-csv", "--transactions", tx, "--labels", labels, "--out", f"{scratch}/csv"])
    row = spark.read.option("header", True).csv(f"{scratch}/csv/training_set").first()
    assert (row.customer_id, row.txn_count, row.defaulted_within_90d) == ("C1", "2", "1")
    assert spark.read.parquet(f"{scratch}/csv/audit").count() >= 1

    cli.main(["train", "--data", sf_small, "--models", f"{scratch}/models", "--version", "v1"])
    cli.main(["score", "--data", sf_small, "--models", f"{scratch}/models", "--version", "v1", "--out", f"{scratch}/s"])
    assert spark.read.parquet(f"{scratch}/s").filter("prediction in (0, 1)").count() > 0

    cli.main(["activate", "--models", f"{scratch}/models", "--version", "v1"])
    cli.main(["risk-report", "--data", sf_small, "--models", f"{scratch}/models", "--out", f"{scratch}/risk"])
    assert spark.read.parquet(f"{scratch}/risk").count() == spark.read.parquet(f"{scratch}/s").count()

    landed = spark.read.parquet(f"{sf_small}/txn_landing.parquet")
    capsys.readouterr()
    counts = []
    for day in range(2):  # the second run takes only what landed since the first
        landed.filter(f"line_no % 2 = {day}").write.mode("append").parquet(f"{scratch}/landed")
        cli.main(["ingest", "--source", f"{scratch}/landed", "--root", f"{scratch}/ingested"])
        counts.append(int(capsys.readouterr().out.split(":")[1].split()[0]))
    assert 0 < counts[0] < counts[1] <= landed.count()
