"""Reporting policies that configure dataset classification, freshness and release compliance."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from hashlib import sha256

# Release status values as they appear in the tracker.
RELEASED = "Released"
SCHEDULED = "Scheduled for release"
UNDER_REVIEW = "Under Review"
REMOVED_FROM_PORTAL = "Removed from the portal"

# Report labels for rows with no agency and for the catalog-wide scope.
NO_AGENCY = "Not filled out"
WHOLE_CATALOG = "Citywide"

# Corrections for known typos in the "date made public" field.
DATE_REPAIRS = {"August 9, 2-019": "August 9, 2019"}

# Date formats commonly used by other systems. They are accepted only if a policy lists them.
COMMON_DATE_FORMATS = (
    "yyyy-MM-dd'T'HH:mm",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy/MM/dd",
    "MM/dd/yyyy hh:mm:ss a",
    "dd MMM yyyy",
)

# Inventory IDs of the two source tables, mapped to their labels in the recency report.
SOURCE_LABELS = {
    "meta-inv1": "2. Published Asset Inventory",
    "meta-trk1": "3. Open Plan Tracker",
}

_HOURS_PER_DAY = 24

# Update frequency -> (production, dev) age limits in hours; None means that the policy does not evaluate
# that frequency. Three labels have a trailing space. Production gives two of them a limit so high that
# they are always fresh. A cadence_rules table in the input folder overrides these defaults.
STANDARD_CADENCE_RULES = {
    "Hourly": (25, 25),
    "Several times per day": (25, 25),
    "Daily": (25, 25),
    "Every weekday": (2 * _HOURS_PER_DAY, None),
    "Biweekly ": (None, 4 * _HOURS_PER_DAY),
    "Weekdays": (None, 5 * _HOURS_PER_DAY),
    "Weekly": (7 * _HOURS_PER_DAY, 7 * _HOURS_PER_DAY),
    "Every 2 weeks": (14 * _HOURS_PER_DAY, None),
    "Monthly": (31 * _HOURS_PER_DAY, 31 * _HOURS_PER_DAY),
    "Every 2 months": (62 * _HOURS_PER_DAY, None),
    "Bimonthly ": (50_000 * _HOURS_PER_DAY, None),
    "Quarterly": (92 * _HOURS_PER_DAY, 92 * _HOURS_PER_DAY),
    "Every 4 months": (122 * _HOURS_PER_DAY, None),
    "Triannually": (182 * _HOURS_PER_DAY, 122 * _HOURS_PER_DAY),
    "2 to 4 times per year": (182 * _HOURS_PER_DAY, 182 * _HOURS_PER_DAY),
    "Every 6 months": (182 * _HOURS_PER_DAY, None),
    "Biannually ": (50_000 * _HOURS_PER_DAY, 182 * _HOURS_PER_DAY),
    "Annually": (366 * _HOURS_PER_DAY, 365 * _HOURS_PER_DAY),
    "Every 2 years": (731 * _HOURS_PER_DAY, None),
    "Every 3 years": (1096 * _HOURS_PER_DAY, None),
    "Every 4 years": (1461 * _HOURS_PER_DAY, None),
    "Every four years": (None, 1460 * _HOURS_PER_DAY),
    "Every 5 years": (1827 * _HOURS_PER_DAY, None),
    "Every 10 years": (3652 * _HOURS_PER_DAY, None),
}


@dataclass(frozen=True)
class Policy:
    """A set of reporting rules. Derive variants with `dataclasses.replace`.

    Attributes:
        name: Recorded with all output published under this policy.
        limit_column: The column of the cadence rules that holds the age limits.
        irregular_frequencies: Frequencies reported as "No regular updates".
        undated_is_fresh: Whether a measurable dataset with no last update date counts as fresh.
        trust_automation: Whether automated datasets count as fresh regardless of age.
        asset_types: The asset types that may count as datasets.
        live_statuses: The tracker statuses included in compliance reporting.
        grace_days: A release is on time if it occurs fewer than this many days after its deadline.
        window_days: The compliance lookback window for deadlines, in days up to the report date.
        date_repairs: Exact-match replacements for "date made public" values.
        date_formats: Additional formats accepted for last update, deadline and release dates.
        free_form_made_public: Whether to parse "date made public" from free-form text.
        source_labels: Inventory IDs of the source tables, mapped to their labels in the recency report.
    """

    name: str
    limit_column: str
    irregular_frequencies: tuple[str, ...]
    undated_is_fresh: bool
    trust_automation: bool
    asset_types: tuple[str, ...] = ("dataset", "filter", "map")
    live_statuses: tuple[str, ...] = (RELEASED, SCHEDULED, UNDER_REVIEW)
    grace_days: int = 14
    window_days: int = 365
    date_repairs: Mapping[str, str] = field(default_factory=DATE_REPAIRS.copy)
    date_formats: tuple[str, ...] = ()
    free_form_made_public: bool = False
    source_labels: Mapping[str, str] = field(default_factory=SOURCE_LABELS.copy)

    @property
    def fingerprint(self) -> str:
        """A short hash of all fields."""
        return sha256(json.dumps(asdict(self), sort_keys=True).encode()).hexdigest()[
            :12
        ]

    @property
    def label(self) -> str:
        """The identifier recorded in an edition: the name, plus the fingerprint for a non-standard policy."""
        is_standard = (
            self.name in POLICIES
            and POLICIES[self.name].fingerprint == self.fingerprint
        )
        return self.name if is_standard else f"{self.name}+{self.fingerprint}"


PRODUCTION = Policy(
    name="prod",
    limit_column="prod_limit_hours",
    irregular_frequencies=("Historical data", "As needed"),
    undated_is_fresh=True,
    trust_automation=False,
)

DEV = Policy(
    name="dev",
    limit_column="dev_limit_hours",
    irregular_frequencies=("Historical Data", "As needed"),
    undated_is_fresh=False,
    trust_automation=True,
)

POLICIES = {policy.name: policy for policy in (PRODUCTION, DEV)}
