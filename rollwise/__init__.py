"""rollwise: relational feature engineering and model validation on Spark.

The package turns an entity table and its one-to-many histories (applicants with
their reported loans, monthly balances, earlier applications and payments) into
model-ready tables with declarative aggregates, multi-level rollups, event gaps,
recency-weighted scores and categorical encoders, then profiles, prunes and
cross-validates them. Every step is a lazy DataFrame transformation.

Layout:
    functions/  Column expressions (ratios, flags, row statistics).
    operators/  Generic DataFrame operators (encoders, aggregates, ordered scans,
                profiles, folds, metrics, models).
    sources/    Table readers and sinks (Parquet, header CSV, zipped CSV).
    plans/      The concrete feature and scoring jobs built from the operators.
    streaming/  Incremental versions of the rollups on Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
