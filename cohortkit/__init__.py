"""cohortkit: build and audit clinical event cohorts with Spark DataFrames.

The library loads a raw clinical extract (patients, encounters, medications,
allergies, procedures), normalizes it into typed relations, selects index
encounters by reason, date and birthday-accurate age, derives per-encounter
features (active medications, keyword-matched drug exposure, death during the
visit, 30- and 90-day readmission), checks the result with reconciliation, key
and consistency rules that return the offending rows, profiles the sources and
exports the cohort.
"""

from cohortkit.spec import OVERDOSE_STUDY, CohortSpec

__version__ = "0.1.0"

__all__ = ["CohortSpec", "OVERDOSE_STUDY", "__version__"]
