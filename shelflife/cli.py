"""Run the catalog's jobs, streams and queries."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shelflife import Catalog, OutputFolder, Policy, Pull
from shelflife.jobs import archive, history, ingest, merge, publish, sheets
from shelflife.operators.reports import agency_scorecard
from shelflife.plans.directory import discover_queries
from shelflife.policy import POLICIES, PRODUCTION
from shelflife.session import build_session
from shelflife.sources.formats import FILE_FORMATS
from shelflife.sources.readers import LAYOUTS, MissingColumns, TextLayout, WrongLayout
from shelflife.sources.scratch import scratch_space
from shelflife.streaming import inventory, uploads, watches
from shelflife.streaming.ingest import start_export_ingest
from shelflife.streaming.refresh import start_report_refresh

logger = logging.getLogger(__name__)

EXIT_BAD_INPUT = 2
EXIT_REFUSED = 3

STREAMS = {
    "export-ingest": start_export_ingest,
    "inventory": inventory.start_inventory_upserts,
    "agency-figures": inventory.start_agency_figures,
    "daily-uploads": uploads.start_daily_uploads,
    "missed-updates": uploads.start_missed_updates,
    "update-bursts": uploads.start_update_bursts,
    "vocabulary-alerts": watches.start_vocabulary_alerts,
    "release-arrivals": watches.start_release_arrivals,
}

_OPTIONS = {
    "--input": {"required": True, "help": "folder of input tables"},
    "--json-layout": {
        "choices": LAYOUTS,
        "default": TextLayout.json,
        "help": "what holds one JSON record or array",
    },
    "--csv-layout": {
        "choices": LAYOUTS,
        "default": TextLayout.csv,
        "help": "lines, if no CSV value has a line break",
    },
    "--output": {"required": True, "help": "folder of output tables"},
    "--save-to": {
        "help": "output folder to store the result in, instead of printing its first rows"
    },
    "--work-dir": {
        "help": "where a query that writes tables keeps them, so that it can resume"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the report day as yyyy-mm-dd (default: today)",
    },
    "--format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "format of the output files",
    },
    "--rules": {
        "choices": list(POLICIES),
        "default": PRODUCTION.name,
        "help": "the set of reporting rules",
    },
    "--overrides": {
        "type": Path,
        "help": "JSON file with fields of the policy to change",
    },
    "--target": {"help": "subfolder to publish to (default: the name of the rules)"},
    "--keep-editions": {
        "type": int,
        "default": publish.RETAINED_EDITIONS,
        "help": "editions of the reports to keep",
    },
    "--keep-days": {
        "type": int,
        "default": archive.RETENTION_DAYS,
        "help": "days for which every pull is kept",
    },
    "--snapshot-id": {
        "type": int,
        "help": "id of the new snapshot (default: the next one)",
    },
    "--redo": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "snapshots to work out again",
    },
    "--every": {"default": "1 hour", "help": "time between batches (default: 1 hour)"},
    "--once": {
        "dest": "every",
        "action": "store_const",
        "help": "work off what has arrived, then stop",
    },
}


class Commands:
    """One method per command; the first line of its docstring is the command's help."""

    def __init__(self, args: Namespace) -> None:
        self.args = args
        self.as_of = getattr(args, "as_of", None) or date.today()

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def layout(self) -> TextLayout:
        return TextLayout(self.args.json_layout, self.args.csv_layout)

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.args.input, layout=self.layout)

    @property
    def output(self) -> OutputFolder:
        return OutputFolder(self.spark, self.args.output)

    @property
    def policy(self) -> Policy:
        overrides = (
            json.loads(self.args.overrides.read_text()) if self.args.overrides else {}
        )
        return replace(POLICIES[self.args.rules], **overrides)

    def _options_for(self, function: Callable) -> dict:
        """The day and the policy, as far as the function depends on them."""
        parameters = inspect.signature(function).parameters
        if "policy" not in parameters and self.policy != PRODUCTION:
            raise SystemExit(f"{self.args.name} does not take other rules.")
        return {
            name: getattr(self, name)
            for name in ("as_of", "policy")
            if name in parameters
        }

    def publish(self) -> None:
        """Validate the current pull and publish the five report tables."""
        args = self.args
        publish.run_reports(
            self.spark,
            args.input,
            args.output,
            self.as_of,
            args.format,
            self.policy,
            args.target,
            self.layout,
        )

    def publish_archive(self) -> None:
        """Publish each good pull of an archive in turn, keeping only the newest editions."""
        publish.publish_archive(
            self.catalog,
            self.output,
            self.args.keep_editions,
            self.args.format,
            self.policy,
        )

    def sheets(self) -> None:
        """Validate the current pull and export the five reports as the display's CSV sheets."""
        sheets.export_sheets(
            Pull.current(self.catalog, self.as_of, self.policy), self.output
        )

    def refresh(self) -> None:
        """Follow an archive, and republish the reports when it has a newer valid pull."""
        options = (self.args.format, self.args.every, self.args.keep_editions)
        start_report_refresh(
            self.catalog, self.output, self.policy, *options
        ).awaitTermination()

    def ingest(self) -> None:
        """Load a raw pull into typed tables and a quarantine."""
        ingest.ingest_pull(self.catalog, self.output)

    def ingest_records(self) -> None:
        """Load the raw inventory records, repeated assets included, into a typed table and a quarantine."""
        ingest.ingest_inventory(self.catalog.table("inventory_export"), self.output)

    def replay_quarantine(self) -> None:
        """Move the quarantined records that can be mended to the typed table of records."""
        ingest.replay_quarantine(self.catalog.inventory, self.output)

    def publish_exports(self) -> None:
        """Load a raw pull and publish its reports."""
        ingest.ingest_and_publish(
            self.catalog, self.output, self.as_of, self.args.format, self.policy
        )

    def archive(self) -> None:
        """Add the current pull to an archive, and print its snapshot id."""
        print(
            archive.archive_pull(
                self.catalog, self.output, self.as_of, self.args.snapshot_id
            )
        )

    def thin_archive(self) -> None:
        """Take old pulls out of an archive, and print the folders that can then be removed, in a safe order."""
        with scratch_space(self.spark):
            _, leftovers = archive.thin_archive(
                self.output, self.as_of, self.args.keep_days, self.policy
            )
        for folder in leftovers:
            print(folder)

    def backfill(self) -> None:
        """Store the scorecard of every good pull in an archive."""
        history.backfill_scorecards(
            self.catalog, self.output, self.policy, self.args.redo
        )

    def asset_history(self) -> None:
        """Bring the stored asset versions up to an archive's newest pull."""
        history.update_asset_history(self.catalog, self.output)

    def date_rejects(self) -> None:
        """Store the unreadable dates of an archive."""
        history.write_date_rejects(self.catalog, self.output, self.policy)

    def merge_changes(self) -> None:
        """Store the inventory as it is after a batch of changes."""
        merge.merge_inventory_changes(self.catalog, self.output)

    def upsert_scorecard(self) -> None:
        """Merge the current scorecard into the stored one, and log what changed."""
        tallies = Pull.current(self.catalog, self.as_of, self.policy).tallies()
        merge.upsert_scorecard(agency_scorecard(tallies), self.output)

    def stream(self) -> None:
        """Keep a stored table current from a feed."""
        start = STREAMS[self.args.name]
        start(
            self.catalog, self.output, every=self.args.every, **self._options_for(start)
        ).awaitTermination()

    def compact(self) -> None:
        """Write a stopped stream's table in one piece at its fixed place, where other tools can read it."""
        with self.output.next_edition() as draft:
            draft.compact(self.args.name)

    def query(self) -> None:
        """Run a named query."""
        query = discover_queries()[self.args.name]
        options = self._options_for(query)
        if "output_dir" in inspect.signature(query).parameters:
            options["output_dir"] = self.args.work_dir
        with scratch_space(self.spark):
            result = query(self.spark, self.args.input, **options)
            if self.args.save_to:
                with OutputFolder(self.spark, self.args.save_to).next_edition(
                    as_of=str(self.as_of)
                ) as draft:
                    draft.replace(self.args.name, result, self.args.format)
            else:
                result.show(truncate=40)

    def queries(self) -> None:
        """List the named queries."""
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")

    def status(self) -> None:
        """Print an output folder's current edition as JSON, and the folders that it no longer needs."""
        edition = self.output.current()
        status = {
            "edition": edition.number,
            "notes": edition.notes,
            "tables": {name: edition.folders(name) for name in edition.tables},
            "superseded": edition.superseded_folders(),
        }
        print(json.dumps(status, indent=2))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelflife", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[[Commands], None], *options: str) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    folders = ("--input", "--json-layout", "--csv-layout", "--output")
    rules = ("--rules", "--overrides")
    schedule = ("--every", "--once")
    add(Commands.publish, *folders, "--as-of", "--format", *rules, "--target")
    add(Commands.publish_archive, *folders, "--format", *rules, "--keep-editions")
    add(Commands.sheets, *folders, "--as-of", *rules)
    add(Commands.refresh, *folders, "--format", *rules, *schedule, "--keep-editions")
    add(Commands.ingest, *folders)
    add(Commands.ingest_records, *folders)
    add(Commands.replay_quarantine, *folders)
    add(Commands.publish_exports, *folders, "--as-of", "--format", *rules)
    add(Commands.archive, *folders, "--as-of", "--snapshot-id")
    add(Commands.thin_archive, "--output", "--as-of", "--keep-days", *rules)
    add(Commands.backfill, *folders, *rules, "--redo")
    add(Commands.asset_history, *folders)
    add(Commands.date_rejects, *folders, *rules)
    add(Commands.merge_changes, *folders)
    add(Commands.upsert_scorecard, *folders, "--as-of", *rules)
    add(Commands.stream, *folders, "--as-of", *rules, *schedule).add_argument(
        "name", choices=list(STREAMS)
    )
    add(Commands.compact, "--output").add_argument("name", help="the table")
    query = add(
        Commands.query,
        "--input",
        "--save-to",
        "--format",
        "--work-dir",
        "--as-of",
        *rules,
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the command queries",
    )
    add(Commands.queries)
    add(Commands.status, "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status: 0, `EXIT_BAD_INPUT` or `EXIT_REFUSED`."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    try:
        args.run(Commands(args))
    except (FileNotFoundError, MissingColumns, WrongLayout) as fault:
        logger.error("%s", fault)
        return EXIT_BAD_INPUT
    except publish.PullRefused as refusal:
        logger.error("%s", refusal)
        return EXIT_REFUSED
    return 0
