"""Study parameters.

The overdose study is one preset of :class:`CohortSpec`; every operator takes
its thresholds from a spec instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CohortSpec:
    # Exact, case-sensitive encounter reason that selects index events.
    reason: str = "Drug overdose"
    # Earliest admissible encounter start (inclusive), as wall-clock text.
    cutoff: str = "1999-07-16 00:00:00"
    # Inclusive age band of index encounters; the follow-up pool keeps only the lower bound.
    min_age: int = 18
    max_age: int = 35
    # Lower-cased substrings that mark an opioid medication description.
    keywords: tuple[str, ...] = ("hydromorphone", "fentanyl", "oxycodone-acetaminophen")
    # Readmission window after the index stop, and the short window, in days of 24 hours.
    long_window_days: int = 90
    short_window_days: int = 30
    # Whether the short window is measured from the index "start" or "stop".
    short_window_anchor: str = "start"
    # Whether an encounter may count as its own readmission (possible when its stop precedes its start).
    exclude_self: bool = False

    def with_(self, **changes) -> CohortSpec:
        return replace(self, **changes)


OVERDOSE_STUDY = CohortSpec()
OPIOID_ABUSE_STUDY = CohortSpec(
    reason="Opioid abuse (disorder)", min_age=15, max_age=64, keywords=("Buprenorphine", "methadone", "naloxone")
)
