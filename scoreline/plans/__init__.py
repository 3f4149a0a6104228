"""Composed batch jobs: the silver (match) load, the raw (first-seen) load,
the gold refresh and the daily job."""
