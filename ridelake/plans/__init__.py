"""Composed lake jobs: landing, processing, backfills, recovery and mart refresh."""
