"""ledgerlens: customer default-risk analytics on Spark.

Turns bank transactions into per-customer signals of 90-day default risk:
input audits and profiles, missing-value repair, keyword and spending
features, training sets, model training and scoring (batch and stream),
and monitoring of inputs, predictions and the scoring service.

Layout:

- ``sources``   readers and writers for the transaction, label, landing,
                request and request-log tables, with declared schemas.
- ``functions`` ``Column`` builders: text cleaning, keyword matching, strict
                parsing of landed text, whole-day arithmetic, JSON payload
                validation, logistic scoring.
- ``operators`` ``DataFrame -> DataFrame`` building blocks: features, quality
                checks, profiles, cleaning, scoring, request-log analytics,
                monitoring, exact and approximate quantiles, modelling.
- ``plans``     runnable jobs: each takes a Spark session and the folder that
                holds the tables, reads them and returns the result.
- ``streaming`` Structured Streaming jobs: landing ingest, incremental
                features, request scoring and windowed latency percentiles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
