"""Incremental maintenance of feature tables as rows arrive.

Each job reads a folder of delivered Parquet files with Structured Streaming.
Progress and operator state live in the stream's checkpoint; results are
upserted into a keyed store (see :mod:`rollwise.sources.store`), and every
micro-batch is applied idempotently, so a restart from the checkpoint neither
loses nor double counts a row.
"""
