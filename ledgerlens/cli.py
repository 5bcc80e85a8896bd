"""Command-line entry for the batch jobs, for schedulers and spark-submit.

    python -m ledgerlens.cli training-set --data DIR --out PATH
    python -m ledgerlens.cli audit --landing PATH --labels PATH --out PATH [--as-of ISO]
    python -m ledgerlens.cli publish --data DIR --root PATH --version v1.0
    python -m ledgerlens.cli upsert --posted PATH --landing PATH --out PATH --quarantine PATH
    python -m ledgerlens.cli train --data DIR --models PATH --version v1 [--seed 42]
"""

from __future__ import annotations

import argparse
import datetime as dt

from ledgerlens.operators.modeling import activate, active_version
from ledgerlens.plans import alerts, audit, cleaning, delivery, features, landing, modeling, scoring
from ledgerlens.session import build_session
from ledgerlens.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("training-set", help="build and write the training set")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p = sub.add_parser("audit", help="audit landed lines and labels, write the report")
    p.add_argument("--landing", required=True)
    p.add_argument("--labels", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", default="2025-07-08T00:00:00")
    p = sub.add_parser("publish", help="publish the training set as a new version")
    p.add_argument("--data", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--version", required=True)
    p = sub.add_parser("upsert", help="merge landed lines into the posted table")
    p.add_argument("--posted", required=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("train", help="train and save a default model")
    p.add_argument("--data", required=True)
    p.add_argument("--models", required=True)
    p.add_argument("--version", required=True)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("prepare-csv", help="audit CSV files and write their training set as CSV")
    p.add_argument("--transactions", required=True)
    p.add_argument("--labels", required=True)
    p.add_argument("--one-line-rows", action="store_true", help="no text holds a line break: split large files")
    p.add_argument("--out", required=True)
    p = sub.add_parser("score", help="score all customers with a saved model, write the scores")
    p.add_argument("--data", required=True)
    p.add_argument("--models", required=True)
    p.add_argument("--version", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("clean", help="repair posted transactions, write them with a quarantine and a report")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("clean-training-set", help="write the training set of repaired transactions and undisputed labels")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("alerts", help="check all limits and add new alerts to the alert table")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("refresh", help="take new landed files and bring the training set up to date; "
                                       "run again with the same root, it goes on where it stopped")
    p.add_argument("--posted", required=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--labels", required=True)
    p.add_argument("--root", required=True)
    p = sub.add_parser("risk-report", help="write scores, risk bands and missing-value flags of all customers")
    p.add_argument("--data", required=True)
    p.add_argument("--models", required=True)
    p.add_argument("--version", help="default: the active version")
    p.add_argument("--out", required=True)
    p = sub.add_parser("retrain", help="train a new version, make it active if it is better than the active one")
    p.add_argument("--data", required=True)
    p.add_argument("--models", required=True)
    p.add_argument("--version", required=True)
    p = sub.add_parser("activate", help="make a saved model version the active one, also to roll back")
    p.add_argument("--models", required=True)
    p.add_argument("--version", required=True)
    for name, what in (("ingest", "take newly landed transaction lines"),
                       ("update-features", "bring customer features up to date with new transactions")):
        p = sub.add_parser(name, help=f"{what}; run again with the same root, it goes on where it stopped")
        p.add_argument("--source", required=True)
        p.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"ledgerlens-{args.job}")
    if args.job == "training-set":
        out = features.build_training_set_to(spark, args.data, args.out, args.format)
    elif args.job == "audit":
        out = audit.audit_to(spark, args.landing, args.labels, args.out,
                             dt.datetime.fromisoformat(args.as_of))
    elif args.job == "publish":
        out = landing.publish_version(spark, args.data, args.root, args.version)
    elif args.job == "upsert":
        out = landing.upsert_to(spark, args.posted, args.landing, args.out, args.quarantine)
    elif args.job == "prepare-csv":
        out = delivery.prepare_from_csv(spark, args.transactions, args.labels, args.out, args.one_line_rows)
    elif args.job == "score":
        out = modeling.score_with_model(spark, args.data, args.models, args.version, args.out)
    elif args.job == "clean":
        out = cleaning.clean_transactions_to(spark, args.data, args.out)
    elif args.job == "clean-training-set":
        out = cleaning.clean_training_set_to(spark, args.data, args.out)
    elif args.job == "alerts":
        out = alerts.raise_alerts_to(spark, args.data, args.out)
    elif args.job == "refresh":
        out = landing.refresh_to(spark, args.posted, args.landing, args.labels, args.root)
    elif args.job == "risk-report":
        version = args.version or active_version(spark, args.models)
        out = scoring.customer_risk_report(spark, args.data, args.out, model_root=args.models, version=version)
    elif args.job == "retrain":
        out = modeling.retrain_and_promote(spark, args.data, args.models, args.version)
    elif args.job == "activate":
        activate(spark, args.models, args.version)
        return print(f"active: {args.version}")
    elif args.job == "ingest":
        out = jobs.ingest_landing(spark, args.source, args.root)
    elif args.job == "update-features":
        out = jobs.incremental_features(spark, args.source, args.root)
    else:
        out = modeling.train_model_to(spark, args.data, args.models, args.version, args.seed)
    print(f"{args.job}: {out.count()} rows")


if __name__ == "__main__":
    main()
