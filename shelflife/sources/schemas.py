"""Schemas of the input tables. Manually entered dates remain strings until a job parses them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG = BooleanType()
_DAY, _MOMENT = DateType(), TimestampNTZType()

_INVENTORY_FIELDS = {
    "uid": _TEXT,
    "datasetinformation_agency": _TEXT,
    "name": _TEXT,
    "url": _TEXT,
    "update_datemadepublic": _TEXT,
    "update_automation": _TEXT,
    "update_updatefrequency": _TEXT,
    "last_data_updated_date": _TEXT,
    "type": _TEXT,
    "row_count": _LONG,
    "derived_view": _FLAG,
    "parent_uid": _TEXT,
}

_TRACKER_FIELDS = {
    "u_id": _TEXT,
    "agency": _TEXT,
    "dataset": _TEXT,
    "dataset_description": _TEXT,
    "original_plan_date": _TEXT,
    "latest_plan_date": _TEXT,
    "release_date": _TEXT,
    "release_status": _TEXT,
    "url1": _TEXT,
}

_UPLOAD_FIELDS = {
    "update_id": _LONG,
    "uid": _TEXT,
    "updated_at": _MOMENT,
    "received_at": _MOMENT,
    "row_count": _LONG,
}

INVENTORY_COLUMNS = tuple(_INVENTORY_FIELDS)
TRACKER_COLUMNS = tuple(_TRACKER_FIELDS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "asset_inventory": _build_schema(**_INVENTORY_FIELDS),
    "release_tracker": _build_schema(**_TRACKER_FIELDS),
    "cadence_rules": _build_schema(
        frequency_label=_TEXT, prod_limit_hours=_INT, dev_limit_hours=_INT
    ),
    "pull_manifests": _build_schema(
        snapshot_id=_LONG, as_of=_DAY, pull_status=_TEXT, received_at=_MOMENT
    ),
    "inventory_snapshots": _build_schema(snapshot_id=_LONG, **_INVENTORY_FIELDS),
    "tracker_snapshots": _build_schema(snapshot_id=_LONG, **_TRACKER_FIELDS),
    "inventory_export": _build_schema(
        record_id=_LONG, file_name=_TEXT, file_format=_TEXT, body=_TEXT
    ),
    "tracker_pages": _build_schema(
        fetch_id=_LONG, page_no=_LONG, fetched_at=_MOMENT, http_status=_INT, body=_TEXT
    ),
    "inventory_changes": _build_schema(
        change_id=_LONG,
        changed_at=_MOMENT,
        received_at=_MOMENT,
        is_deleted=_FLAG,
        **_INVENTORY_FIELDS,
    ),
    "asset_updates": _build_schema(**_UPLOAD_FIELDS),
    "typed_inventory": _build_schema(**_INVENTORY_FIELDS),
    "later_updates": _build_schema(**_UPLOAD_FIELDS),
}
