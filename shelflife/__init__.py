"""Shelflife measures the health of a data catalog with Spark.

From an inventory of published assets and a tracker of planned releases, it computes how much each
agency publishes, whether datasets meet their stated update frequency, and whether releases are on time.
"""

from shelflife.policy import DEV, PRODUCTION, Policy
from shelflife.pull import Pull
from shelflife.sources.catalog import Catalog
from shelflife.sources.output import OutputFolder

__all__ = ["DEV", "PRODUCTION", "Catalog", "OutputFolder", "Policy", "Pull"]
