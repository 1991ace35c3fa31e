"""Structured Streaming jobs that keep sales tables current as export lines
or landed files arrive.

Each stream checkpoints its progress and state, and its sink is idempotent
per micro-batch (a replayed batch rewrites the same partitions with the same
values), so a restart after a stop neither loses nor double-counts rows.
No watermark is set: restatements may arrive months late and must still
count, so aggregation state is kept per key (company-month, or invoice-day).
"""
