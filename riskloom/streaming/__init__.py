"""Structured Streaming jobs: per-client aggregates over arriving history rows, file
ingestion, scoring of new applications and a continuously maintained feature table.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off; results land in committed tables, so a micro-batch replayed
after a failure is recognised and never counted twice.
"""
