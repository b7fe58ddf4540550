"""Detect bad loads: uploads that reduce a dataset's row count by 50% or more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.uploads import without_redeliveries
from shelflife.scaling.ordering import with_preceding_aggregates
from shelflife.scaling.search import find_next_at_least
from shelflife.sources.scratch import materialize_observing

# Ignore datasets below this row count, where a 50% drop can be normal variation.
MIN_ROWS_BEFORE_DROP = 100


def row_count_drops(uploads: DataFrame) -> DataFrame:
    """Return each row count drop, with the previous count and the time the dataset first recovered to that count.

    This is the only upload log analysis that cannot use daily aggregates. Both the previous-row lookup and the
    recovery search therefore distribute a high-volume asset's uploads across tasks to avoid skew.
    """
    row_count = F.col("row_count")
    previous_rows = F.col("previous_rows")
    valid_uploads = without_redeliveries(uploads.filter(row_count.isNotNull())).select(
        "update_id", "uid", "updated_at", row_count
    )
    ordered = with_preceding_aggregates(
        valid_uploads,
        by=["uid"],
        order=["updated_at", "update_id"],
        position=(F.sum, F.lit(1)),
        previous_rows=(F.max, F.struct("updated_at", "update_id", row_count)),
    ).withColumn("previous_rows", previous_rows["row_count"])
    is_drop = (previous_rows >= MIN_ROWS_BEFORE_DROP) & (
        row_count <= F.shiftright(previous_rows, 1)
    )
    # The upload before a recovery is still below the pre-drop count, so a recovery must increase the row count.
    is_recovery_candidate = (row_count > previous_rows) & (
        row_count >= MIN_ROWS_BEFORE_DROP
    )
    candidates, metrics = materialize_observing(
        ordered.filter(is_drop | is_recovery_candidate), last=F.max("position")
    )

    drops = find_next_at_least(
        candidates.filter(is_drop).withColumn("needed", previous_rows),
        candidates.filter(is_recovery_candidate).withColumns(
            {"value": row_count, "label": F.col("updated_at")}
        ),
        key="uid",
        last_position=metrics["last"] or 0,
    )
    return drops.select(
        *valid_uploads.columns, previous_rows, F.col("found").alias("recovered_at")
    )
