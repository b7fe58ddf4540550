"""A synthetic catalog small enough to verify by hand, with one row per business rule."""

from datetime import date

AS_OF = date(2024, 6, 30)
SCHEDULED = "Scheduled for release"

_ASSET_COLUMNS = (
    "uid",
    "datasetinformation_agency",
    "type",
    "row_count",
    "derived_view",
    "parent_uid",
    "update_updatefrequency",
    "update_automation",
    "last_data_updated_date",
    "update_datemadepublic",
)
_ASSETS = [
    (
        "a1",
        "A",
        "dataset",
        100,
        False,
        None,
        "Daily",
        "No",
        "2024-06-29T00:10:00",
        "August 9, 2-019",
    ),
    (
        "a2",
        "A",
        "dataset",
        200,
        False,
        None,
        "Daily",
        "Yes",
        "2024-06-28T23:50:00",
        "1/5/2020",
    ),
    # Exactly at its age limit.
    ("a3", "A", "map", None, False, None, "Weekly", "No", "2024-06-23", "junk"),
    # A view, its sibling and a nested view are all excluded.
    ("a4", "A", "filter", 10, True, "a1", "Daily", "No", "2024-06-30", None),
    ("a5", "A", "dataset", 20, False, "a1", "Daily", "No", "2024-06-30", None),
    ("a6", "A", "filter", 30, True, "a4", "Daily", "No", "2024-06-30", None),
    # A view of an asset of another type is counted, as is a child with no sibling view.
    ("b1", "B", "filter", 40, True, "h1", "Biannually ", "No", "2020-01-01", None),
    ("b2", "B", "dataset", 50, False, None, "Monthly", "No", None, None),
    (
        "b3",
        "B",
        "dataset",
        60,
        False,
        "b2",
        "Historical data",
        "No",
        "2020-01-01",
        None,
    ),
    ("c1", "C", "map", None, False, None, "Weekdays", "No", "2024-06-27", None),
    ("e1", "", "dataset", 5, False, None, "Biannually", "No", "2024-06-01", None),
    ("e2", None, "dataset", None, None, None, "As needed", None, "2024-06-01", None),
    ("h1", "B", "href", 999, False, None, "Annually", "No", "2024-06-01", None),
    (
        "meta-inv1",
        "A",
        "story",
        None,
        False,
        None,
        None,
        None,
        "2024-06-29T08:00:00",
        None,
    ),
    ("meta-trk1", "A", "story", None, False, None, None, None, "junk", None),
]

_PLAN_COLUMNS = (
    "u_id",
    "agency",
    "release_status",
    "latest_plan_date",
    "release_date",
    "url1",
)
_PLANS = {
    # Day 13 is on time and day 14 is late. Only the earliest release of each asset is kept.
    1: ("a1", "X", "Released", "2024-01-01", "2024-01-14", '{"url":"t/1"}'),
    2: ("a1", "X", "Released", "2024-01-01", "2024-03-01", None),
    3: ("a2", "A", "Released", "2024-01-01", "2024-01-15", None),
    # Deduplication keeps the earlier release, which then falls outside the one-year window.
    4: ("a3", "A", "Released", "2022-01-01", "2022-01-02", None),
    5: ("a3", "A", "Released", "2024-02-01", "2024-02-02", None),
    # 364 days ago is inside the one-year window and 365 is not.
    6: ("b1", "B", "Released", "2023-07-02", "2023-06-01", None),
    7: ("b2", "B", "Released", "2023-07-01", "2023-07-01", None),
    8: ("b3", "X", "Under Review", "2024-03-01", None, None),
    # A delay of 13.75 days that crosses 14 date boundaries.
    9: ("e1", "E", "Released", "2024-03-01T12:00:00", "2024-03-15T06:00:00", None),
    10: ("a4", "A", "Released", "2024-03-01", "2024-03-02", None),
    11: (None, "D", SCHEDULED, "2024-06-30", None, '{"url":"t/11","description":"x"}'),
    12: (None, None, SCHEDULED, "2024-05-01", None, "plain"),
    13: (None, "D", SCHEDULED, "2024-07-01", None, None),
    14: ("h1", "D", SCHEDULED, "2024-04-01", None, None),
    15: ("c1", "D", SCHEDULED, "2024-04-01", None, None),
    16: ("e2", "A", "Removed from the plan", "2024-04-01", None, None),
    17: ("a2", "A", SCHEDULED, "2024-04-01", None, None),
}

INVENTORY = [
    dict(zip(_ASSET_COLUMNS, row), name=f"N-{row[0]}", url=f"inv/{row[0]}")
    for row in _ASSETS
]
TRACKER = [
    dict(
        zip(_PLAN_COLUMNS, row),
        dataset=f"T-{n}",
        dataset_description=f"D-{n}",
        original_plan_date=row[3],
    )
    for n, row in _PLANS.items()
]

EXPECTED_SCORECARD = [
    ("", 0, 0, None, 1.0, 0),
    ("A", 3, 300, 1 / 3, 1 / 2, 0),
    ("B", 3, 150, 1.0, 1.0, 0),
    ("C", 1, 0, None, None, 0),
    ("D", 0, 0, None, 0.0, 3),
    ("Not filled out", 2, 5, None, None, 0),
    ("X", 0, 0, None, 0.0, 0),
]
EXPECTED_DEV_SCORECARD = [
    (*row[:3], {"A": 2 / 3, "B": 0.0, "C": 1.0}.get(row[0]), *row[4:])
    for row in EXPECTED_SCORECARD
]
