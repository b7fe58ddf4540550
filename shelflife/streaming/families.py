"""An index for looking up the assets related to a batch of changes without a full inventory scan.

Whether an asset is counted depends only on its parent and siblings. The `families` table indexes each asset by its
own ID and its parent's, partitioned by a hash bucket of that `family_id`. A batch reads and rewrites only the
affected buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.scaling.joins import lookup_join, deduplicate_by_key, union_all
from shelflife.sources.output import Draft
from shelflife.sources.scratch import materialize

FAMILIES = "families"

# Inventory columns needed to compute the agency metrics.
MEMBER_COLUMNS = (
    "uid",
    "datasetinformation_agency",
    "update_automation",
    "update_updatefrequency",
    "last_data_updated_date",
    "type",
    "row_count",
    "derived_view",
    "parent_uid",
)

# The bucket count is set on each full rebuild of the index and stored in the edition's notes.
MIN_BUCKETS = 256
ASSETS_PER_BUCKET = 100_000

_BUCKET, _N_BUCKETS = "bucket", "n_family_buckets"


def _explode_family_ids(assets_df: DataFrame) -> DataFrame:
    family_ids = F.array_distinct(F.array_compact(F.array("uid", "parent_uid")))
    return assets_df.select(F.explode(family_ids).alias("family_id"), *MEMBER_COLUMNS)


def _bucket_id(draft: Draft) -> Column:
    return F.pmod(F.xxhash64("family_id"), F.lit(draft.notes[_N_BUCKETS]))


def _read_buckets(buckets: Sequence[int], draft: Draft) -> DataFrame:
    return draft.read_partitions(FAMILIES, _BUCKET, buckets).drop(_BUCKET)


def _store(entries_df: DataFrame, buckets: Sequence[int], draft: Draft) -> None:
    # Rebalance to limit the files per bucket while splitting skewed buckets (very large families) across tasks.
    bucketed_df = entries_df.withColumn(_BUCKET, _bucket_id(draft)).hint(
        "rebalance", _BUCKET
    )
    draft.replace_partitions(FAMILIES, bucketed_df, _BUCKET, buckets)


def _read_families_by_id(
    ids_df: DataFrame, draft: Draft
) -> tuple[DataFrame, list[int]]:
    """Return the index rows whose `family_id` is in `ids_df`, and the buckets those IDs hash to."""
    ids_df = materialize(ids_df.select("family_id").distinct())
    buckets = [
        bucket for (bucket,) in ids_df.select(_bucket_id(draft)).distinct().collect()
    ]
    return (
        lookup_join(
            _read_buckets(buckets, draft),
            ids_df,
            on=["family_id"],
            spread_by=["uid"],
            how="inner",
        ),
        buckets,
    )


def store_families(inventory_df: DataFrame, draft: Draft) -> None:
    """Rebuild the family index from a full inventory, replacing any existing index."""
    draft.notes[_N_BUCKETS] = max(
        MIN_BUCKETS, inventory_df.count() // ASSETS_PER_BUCKET + 1
    )
    draft.tables.pop(FAMILIES, None)
    _store(_explode_family_ids(inventory_df), range(draft.notes[_N_BUCKETS]), draft)


def apply_family_changes(
    changed_ids: DataFrame, upserts_df: DataFrame, draft: Draft
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of changes to the index, and return the related assets before and after the changes.

    These are the changed assets, their children, and their old and new parents and siblings. This covers every
    asset whose assessment the batch can change, along with the rows that assessment depends on. Any other asset
    is assessed the same before and after.

    Args:
        changed_ids: The `uid` of each changed or deleted asset.
        upserts_df: The inventory rows of the changed assets that were not deleted.
    """
    families_df, _ = _read_families_by_id(
        changed_ids.select(F.col("uid").alias("family_id")), draft
    )
    old_entries = _explode_family_ids(families_df.filter("family_id = uid"))
    new_entries = _explode_family_ids(upserts_df)
    related_df, buckets = _read_families_by_id(
        union_all(old_entries, new_entries), draft
    )
    before_df = materialize(
        deduplicate_by_key(related_df.select(*MEMBER_COLUMNS), ["uid"])
    )
    after_df = materialize(
        before_df.join(changed_ids, "uid", "left_anti").unionByName(
            upserts_df.select(*MEMBER_COLUMNS)
        )
    )
    _store(
        new_entries.unionByName(
            _read_buckets(buckets, draft).join(changed_ids, "uid", "left_anti")
        ),
        buckets,
        draft,
    )
    return before_df, after_df
