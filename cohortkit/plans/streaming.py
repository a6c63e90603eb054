"""Streaming jobs over a dataset root, as (spark, root) callables."""

from __future__ import annotations

from cohortkit.streaming.cohort import stream_overdose_cohort
from cohortkit.streaming.encounters import (
    stream_daily_overdose_counts,
    stream_normalize_encounters,
    stream_prior_overdose_alerts,
)

__all__ = [
    "stream_daily_overdose_counts",
    "stream_normalize_encounters",
    "stream_overdose_cohort",
    "stream_prior_overdose_alerts",
]
