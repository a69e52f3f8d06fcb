"""Structured Streaming jobs that read from Parquet file sources.

Payments can arrive months late and idle keys never expire, so no watermark could bound the state of
these jobs without dropping rows. State is persisted in tables instead, where it is columnar,
queryable, and not subject to a state store's per-key size limit.

Each job stores its tables and its checkpoint under one output path, and resumes from there.
Without ``every_seconds`` it processes all available data and stops; with it, it keeps running.
"""
