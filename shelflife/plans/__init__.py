"""Named queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Each subpackage defines its queries in `queries.py`. The adjacent `.sql` files are simple reference
implementations that the tests compare against; see `definitions`.

Queries that write tables take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Date-dependent queries take `as_of`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from shelflife.sources.output import OutputFolder
from shelflife.sources.scratch import new_folder

# Default query dates for the current pull, the raw exports, the end of the change feed and the end of the later
# uploads. They are fixed to keep results reproducible; the CLI passes the current date.
REPORT_DAY = date(2024, 6, 30)
EXPORT_DAY = date(2024, 6, 26)
FEED_END_DAY = date(2024, 7, 14)
LOG_END_DAY = date(2024, 8, 4)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> OutputFolder:
    """Return an `OutputFolder` for `output_dir`, defaulting to a new directory in the cluster's shared storage."""
    return OutputFolder(spark, output_dir or new_folder(spark))
