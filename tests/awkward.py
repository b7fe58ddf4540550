"""Generate a small catalog of edge cases. All data, including the malformed text, is synthetic.

Values are drawn from short lists, so ties, duplicates and boundary cases are frequent, and every table is
skewed, with one hot key holding about a third of the rows. The input contracts still hold: keys are populated,
and rows that share an id are exact duplicates.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from shelflife.sources.schemas import INVENTORY_COLUMNS, SCHEMAS

TODAY = datetime(2024, 6, 30)

AGENCIES = ["Parks"] * 6 + [
    "parks",
    " Parks  ",
    "Wäter",
    "Zoo",
    "Ｚoo",
    "😀",
    "Not filled out",
    " ",
    "",
    None,
]
TYPES = ["dataset"] * 6 + ["filter", "map", "href", "Dataset", "", None]
STATUSES = ["Released", "Scheduled for release"] * 4 + [
    "Under Review",
    "Removed from the portal",
    "released",
    None,
]
SIZES = [None, -5, 0, 1, 49, 50, 51, 99, 100, 100, 101, 200, 201, 5000, 5000, 2**40]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    ' "quoted", \\N ',
    "\\N",
    "two\nlines\r\n",
    "tab\t\\",
    "#naïve 😀",
    '"',
    ",",
]
WORDS = ["bus", "Bus", "stop", "fares", "café", "cafe", "2020", "by", "ward"]
INVALID_DATES = [
    "TBD",
    "0000-00-00",
    "2/30/2021",
    "9999-12-31",
    "2024-06-01T24:00:00",
    "May 4, 2-021",
    "2024",
]
LINKS = [
    None,
    "",
    "{}",
    "plain",
    '["a"]',
    '{"url":null}',
    '{"url":"a"}',
    '{"url":"a"} and more',
    '{"url":"cut',
    '{"z":"first","a":"second"}',
    '{"url": {"b": [1, true], "a": null}}',
    '{"url":7}',
]
RULES = [
    ("Daily", 25, 25),
    ("Weekly", 168, 168),
    ("Weekly ", 170, None),
    ("Monthly", 744, 24),
    ("Weekdays", None, 120),
    ("Biannually ", 1_200_000, 4368),
    ("At once", 0, 0),
    ("Unset", None, None),
]
FREQUENCIES = [label for label, _, _ in RULES] + [
    "Daily",
    "Weekly",
    "Weekly",
    "As needed",
    "Historical data",
    "Historical Data",
    "WEEKLY\xa0",
    "",
    None,
]


def _format_csv_field(value: object) -> str:
    if value is None:
        return ""
    text = str(value)
    return text if text.isalnum() else '"' + text.replace('"', '""') + '"'


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int, n_assets: int) -> None:
        super().__init__(seed)
        self.uids = [f"a{index}" for index in range(n_assets)] + [
            "meta-inv1",
            "A1",
            " a1",
            "é",
            "😀",
        ]

    def some_uid(self) -> str:
        return self.choices(
            ["a0", self.choice(self.uids), self.choice(["", "new1", "new2", "new3"])],
            [3, 6, 1],
        )[0]

    def title(self) -> str | None:
        if self.random() < 0.2:
            return self.choice(TEXTS)
        return self.choice([" ", ", ", "_"]).join(
            self.sample(WORDS, self.randint(4, 8))
        )

    def date_text(self, junk: bool) -> str | None:
        if self.random() < 0.15:
            return self.choice([None, "", "  "] + (INVALID_DATES if junk else []))
        days_ago = self.choice(
            [
                -91,
                -90,
                -1,
                0,
                0,
                1,
                2,
                6,
                7,
                8,
                13,
                14,
                15,
                30,
                31,
                90,
                273,
                364,
                365,
                366,
                500,
            ]
        )
        timestamp = TODAY - timedelta(days_ago, hours=self.choice([0, 0, 0, 6, -6]))
        date_format = self.choice(
            [
                "%Y-%m-%dT%H:%M:%S.%f",
                "%Y-%m-%d %H:%M:%S",
                " %Y-%m-%d ",
                "%m/%d/%Y",
                "%B %d, %Y",
            ]
        )
        return self.choice([str, str.lower, str.upper])(timestamp.strftime(date_format))

    def asset(self, uid: str) -> dict:
        asset_type = self.choice(TYPES)
        return {
            "uid": uid,
            "datasetinformation_agency": self.choice(AGENCIES),
            "name": self.title(),
            "url": self.choice(TEXTS),
            "update_datemadepublic": self.choice(
                [self.date_text(junk=True)] * 9 + ["August 9, 2-019"]
            ),
            "update_automation": self.choice(["Yes", "No", "yes", "Yes ", None]),
            "update_updatefrequency": self.choice(FREQUENCIES),
            "last_data_updated_date": self.date_text(junk=asset_type == "href"),
            "type": asset_type,
            "row_count": self.choice(SIZES),
            "derived_view": self.choice([True, False, False, None]),
            "parent_uid": self.choices([None, self.some_uid(), uid], [20, 20, 1])[0],
        }

    def plan(self) -> dict:
        status = self.choice(STATUSES)
        return {
            "u_id": self.choice([None, self.some_uid(), self.some_uid()]),
            "agency": self.choice([*AGENCIES, "Planner"]),
            "dataset": self.title(),
            "dataset_description": self.choice(TEXTS),
            "original_plan_date": self.date_text(junk=status is None),
            "latest_plan_date": self.date_text(junk=status is None),
            "release_date": self.choice([None, self.date_text(junk=status is None)]),
            "release_status": status,
            "url1": self.choice(LINKS),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def drifted(self, row: dict, replacement: dict) -> dict:
        """Return `row` with some values from `replacement`. Invalid dates stay on rows that the reports exclude."""
        if self.random() < 0.1:
            return replacement
        mutable_cols = (
            name
            for name in row
            if not name.endswith("date") and name not in ("type", "release_status")
        )
        return row | {
            name: replacement[name] for name in mutable_cols if self.random() < 0.04
        }

    def archive(
        self, inventory: list[dict], tracker: list[dict]
    ) -> dict[str, list[dict]]:
        """Build the snapshot tables: pull 3 failed, 4 has no manifest, 5 and 9 have a blocking date, and 7 is empty."""
        snapshot_days = {1: 4, 2: 7, 3: 9, 5: 14, 6: 12, 7: 20, 8: 24, 9: 29}
        manifests = [
            {
                "snapshot_id": snapshot_id,
                "as_of": date(2024, 6, day),
                "pull_status": "failed" if snapshot_id == 3 else "complete",
                "received_at": TODAY,
            }
            for snapshot_id, day in snapshot_days.items()
        ]
        inventory_snapshots, tracker_snapshots = [], []
        for snapshot_id in (1, 2, 3, 4, 5, 6, 8, 9):
            inventory = [self.drifted(row, self.asset(row["uid"])) for row in inventory]
            tracker = [
                self.drifted(row, self.plan() | {"u_id": row["u_id"]})
                for row in tracker
            ]
            inventory_snapshots += [
                row | {"snapshot_id": snapshot_id}
                for row in inventory
                if self.random() < 0.9
            ]
            tracker_snapshots += [
                row | {"snapshot_id": snapshot_id}
                for row in tracker
                if self.random() < 0.9
            ]
        inventory_snapshots.append(
            {
                "snapshot_id": 5,
                "uid": "bad",
                "type": "map",
                "last_data_updated_date": "TBD",
            }
        )
        tracker_snapshots.append(
            {
                "snapshot_id": 9,
                "release_status": "Under Review",
                "original_plan_date": "soon",
            }
        )
        return {
            "pull_manifests": self.with_copies(manifests),
            "inventory_snapshots": self.with_copies(inventory_snapshots),
            "tracker_snapshots": self.with_copies(tracker_snapshots),
        }

    def damaged(self, body: str) -> str | None:
        corrupt_bodies = [
            None,
            "",
            "null",
            "[]",
            "<html>",
            body[: len(body) // 2],
            body + ",x",
            body + '"',
        ]
        return self.choice(corrupt_bodies) if self.random() < 0.15 else body

    def raw_record(self, record_id: int) -> dict:
        row = self.asset(self.some_uid())
        if self.random() < 0.3:
            row["row_count"] = self.choice(
                ["12", "-007", "", "1.5", " 1", "+1", 2**63, True]
            )
            row["derived_view"] = self.choice(["TRUE", "false", "false", "yes", 1])
        file_format = self.choice(["json"] * 10 + ["csv"] * 10 + ["JSON"])
        if file_format == "csv":
            csv_fields = map(_format_csv_field, row.values())
            body = ",".join(INVENTORY_COLUMNS if self.random() < 0.05 else csv_fields)
        else:
            extra_fields = self.choice(
                [
                    {},
                    {},
                    {"Row_Count": 1},
                    {"owner": {"uid": "inner"}},
                    {"name": [1, {"b": "é"}]},
                ]
            )
            json_fields = {
                name: value
                for name, value in row.items()
                if value is not None or self.random() < 0.5
            }
            body = json.dumps(
                json_fields | extra_fields, ensure_ascii=self.random() < 0.5
            )
        file_name = self.choice(
            ["hot", f"file-{record_id // 9}", f"file-{record_id // 9}"]
        )
        return {
            "record_id": record_id,
            "file_name": file_name,
            "file_format": file_format,
            "body": self.damaged(body),
        }

    def fetch(self, fetch_id: int) -> dict:
        links = [{"z": "1", "url": "2"}, {}, None]
        entries = [
            self.plan() | {"url1": self.choice(links)}
            for _ in range(self.randint(0, 6))
        ]
        return {
            "fetch_id": fetch_id,
            "page_no": self.choice([1, self.randint(2, 30), self.randint(2, 30)]),
            "fetched_at": TODAY,
            "http_status": self.choice([200] * 5 + [429, None]),
            "body": self.damaged(
                json.dumps(entries + self.choice([[]] * 8 + [[None], [3]]))
            ),
        }

    def change(self, change_id: int) -> dict:
        uid = self.some_uid()
        is_deleted = self.random() < 0.25
        changed_at = TODAY + timedelta(self.randint(0, 14))
        unknown_labels = self.choice(
            [
                {},
                {},
                {},
                {"type": "story"},
                {"update_updatefrequency": self.choice(["story", " "])},
            ]
        )
        row = {"uid": uid} if is_deleted else self.asset(uid) | unknown_labels
        return dict(
            row,
            change_id=change_id,
            changed_at=changed_at,
            received_at=changed_at,
            is_deleted=is_deleted,
        )

    def upload(self, update_id: int) -> dict:
        days_ago = self.choice([self.randint(-2, 4), self.randint(0, 125)])
        updated_at = TODAY - timedelta(
            days_ago,
            minutes=15 * self.randint(0, 12),
            microseconds=self.choice([0, 0, 1]),
        )
        return {
            "update_id": update_id,
            "uid": self.some_uid(),
            "updated_at": updated_at,
            "received_at": updated_at
            + timedelta(minutes=self.choice([0, 60, 61, 9000])),
            "row_count": self.choice(SIZES),
        }


def generate_edge_case_tables(seed: int, n_assets: int = 150) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed, n_assets)
    inventory = [generator.asset(uid) for uid in generator.uids]
    for child, parent in ((1, 2), (2, 3), (3, 1)):
        inventory[child]["parent_uid"] = inventory[parent]["uid"]
    tracker = generator.with_copies([generator.plan() for _ in range(2 * n_assets)])
    return {
        "asset_inventory": inventory,
        "release_tracker": tracker,
        "cadence_rules": [
            dict(zip(SCHEMAS["cadence_rules"].names, rule)) for rule in RULES
        ],
        **generator.archive(inventory, tracker),
        "inventory_export": [
            generator.raw_record(record_id) for record_id in range(3 * n_assets)
        ],
        "tracker_pages": [
            generator.fetch(fetch_id) for fetch_id in range(n_assets // 2)
        ],
        "inventory_changes": generator.with_copies(
            [generator.change(change_id) for change_id in range(n_assets)]
        ),
        "asset_updates": generator.with_copies(
            [generator.upload(update_id) for update_id in range(10 * n_assets)]
        ),
    }
