"""Clean inventory entries and determine which ones count as datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.dates import date_parse_status, parse_date, parse_timestamp
from shelflife.functions.free_form_dates import parse_free_form_date
from shelflife.functions.text import agency_label, is_blank, replace_values
from shelflife.operators.pulls import (
    is_archived,
    pull_key_columns,
    pull_scope_columns,
    deduplicate_inventory,
)
from shelflife.policy import PRODUCTION, Policy
from shelflife.scaling.joins import fits_broadcast, lookup_join


def is_view() -> Column:
    """Return whether the asset is a derived view, treating null as false."""
    return F.col("derived_view").eqNullSafe(True)


def made_public_text(policy: Policy = PRODUCTION) -> Column:
    """Return the manually entered made-public date string with known typos corrected."""
    return replace_values(F.col("update_datemadepublic"), policy.date_repairs)


def _parse_made_public_date(policy: Policy) -> Column:
    text = made_public_text(policy)
    return (
        F.coalesce(parse_date(text), parse_free_form_date(text)["day"])
        if policy.free_form_made_public
        else parse_date(text)
    )


def is_candidate(policy: Policy = PRODUCTION) -> Column:
    """Return whether the inventory entry's type is eligible to count as a dataset."""
    return F.isnotnull("type") & F.col("type").isin(*policy.asset_types)


def get_published_parent_ids(
    inventory: DataFrame, policy: Policy = PRODUCTION, of: DataFrame | None = None
) -> DataFrame:
    """Return the distinct IDs of candidates that are the parent of a candidate view, as `parent_uid`.

    Each candidate emits its own ID and, if it is a view, its parent's ID. Aggregating these takes a single
    scan and, unlike a self-join, combines hot parent keys and duplicate rows before the shuffle.

    Args:
        of: Entries whose parents are the only ones needed. If small enough to broadcast, they are used to
            filter out all other IDs before the shuffle.
    """
    key_columns = pull_key_columns(inventory, "parent_uid")
    ids = F.array("uid", F.when(F.col("derived_view"), F.col("parent_uid")))
    id_refs = (
        inventory.filter(is_candidate(policy))
        .select(
            *pull_scope_columns(inventory),
            F.posexplode(ids).alias("role", "parent_uid"),
        )
        .filter(F.isnotnull("parent_uid"))
    )
    if of is not None and fits_broadcast(of):
        id_refs = id_refs.join(
            F.broadcast(of.select(*key_columns).distinct()), key_columns, "left_semi"
        )
    in_both_roles = (F.min("role") < F.max("role")).alias("in_both_roles")
    return (
        id_refs.groupBy(*key_columns)
        .agg(in_both_roles)
        .filter("in_both_roles")
        .select(*key_columns)
    )


def mark_counted(
    entries: DataFrame, parent_ids: DataFrame, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return one row per inventory entry, with `is_candidate` and `is_counted` flags.

    To avoid double counting, a candidate is not counted if its parent is in `parent_ids`, the output of
    `get_published_parent_ids`. This also excludes a view's siblings, even if they are not views themselves.
    """
    join_keys = pull_key_columns(entries, "parent_uid")
    parents = parent_ids.withColumn("has_published_parent", F.lit(True))
    if is_archived(entries):
        # Deduplication already shuffles the full rows by ID, so shuffle only the child-parent links by parent.
        parent_links = entries.select("uid", *join_keys).dropna().distinct()
        excluded = lookup_join(
            parent_links, parents, join_keys, spread_by=["uid"], how="inner"
        ).drop("parent_uid")
        flagged = deduplicate_inventory(entries).join(
            excluded, pull_key_columns(entries, "uid"), "left"
        )
    else:
        flagged = lookup_join(entries, parents, join_keys, spread_by=["uid"])
    return (
        flagged.withColumn("is_candidate", is_candidate(policy))
        .withColumn(
            "is_counted", F.col("is_candidate") & F.isnull("has_published_parent")
        )
        .drop("has_published_parent")
    )


def classify_assets(
    inventory: DataFrame, policy: Policy = PRODUCTION, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one cleaned row per asset, with the flags from `mark_counted`.

    `agency` is the reporting name and `listed_agency` is the raw value. Unparseable dates become null.

    Args:
        keep: Additional inventory columns to pass through unchanged.
    """
    return mark_counted(
        inventory, get_published_parent_ids(inventory, policy), policy
    ).select(
        *pull_scope_columns(inventory),
        "uid",
        agency_label(F.col("datasetinformation_agency")).alias("agency"),
        F.col("datasetinformation_agency").alias("listed_agency"),
        "name",
        "url",
        F.col("type").alias("asset_type"),
        _parse_made_public_date(policy).alias("made_public"),
        parse_date(F.col("last_data_updated_date"), policy.date_formats).alias(
            "last_updated"
        ),
        "row_count",
        F.col("update_automation").alias("automation"),
        F.col("update_updatefrequency").alias("frequency"),
        "derived_view",
        "parent_uid",
        "is_candidate",
        "is_counted",
        *keep,
    )


def get_counted_assets(inventory: DataFrame, policy: Policy = PRODUCTION) -> DataFrame:
    """Return the rows from `classify_assets` that count as datasets."""
    return classify_assets(inventory, policy).filter("is_counted")


def classify_inventory_dates(
    inventory: DataFrame, policy: Policy = PRODUCTION
) -> DataFrame:
    """Parse each entry's made-public and last-updated dates and label them as missing, readable or unreadable."""
    made_public = made_public_text(policy)
    last_updated = F.col("last_data_updated_date")
    return inventory.select(
        "uid",
        parse_date(made_public).alias("made_public"),
        date_parse_status(made_public).alias("made_public_state"),
        parse_timestamp(last_updated, policy.date_formats).alias("last_updated_at"),
        date_parse_status(last_updated, policy.date_formats).alias(
            "last_updated_state"
        ),
    )


def recover_made_public_dates(inventory: DataFrame) -> DataFrame:
    """Parse each entry's made-public date, falling back to conservative free-form parsing.

    `state` is "readable" for standard formats, "recovered" if only `parse_free_form_date` finds a date, and
    otherwise "missing" or "unreadable". The expensive fallback runs only on non-blank text that fails to parse.
    """
    text = F.col("update_datemadepublic")
    standard = F.col("standard")
    recovered = F.col("recovered")
    needs_fallback = standard.isNull() & ~is_blank(text)
    state = (
        F.when(standard.isNotNull(), "readable")
        .when(recovered.isNotNull(), "recovered")
        .when(is_blank(text), "missing")
        .otherwise("unreadable")
    )
    return (
        inventory.withColumn("standard", parse_date(text))
        .withColumn("recovered", F.when(needs_fallback, parse_free_form_date(text)))
        .select(
            "uid",
            text.alias("date_text"),
            F.coalesce(standard, recovered["day"]).alias("made_public"),
            F.when(standard.isNotNull(), "day")
            .otherwise(recovered["precision"])
            .alias("precision"),
            state.alias("state"),
        )
    )
