"""File readers that enforce a declared schema, so rows and columns are never silently lost."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelflife.functions.json_text import parse_json_maps, parse_json_records
from shelflife.scaling.joins import union_all
from shelflife.sources.files import SharedPath
from shelflife.sources.formats import read_options

LAYOUTS = ("lines", "file")

# Read up to this many Parquet footers on the driver, which is faster than launching a Spark job.
MAX_DIRECT_FOOTERS = 32

# Check this many records for JSON keys first; fall back to a full scan only if a key is not found.
_KEY_PROBE_RECORDS = 1000

# Per type: a sentinel value that is unlikely to occur in the data, and whether footer statistics can prune on it.
_SENTINEL_DEFAULTS = {
    "string": ("'\U0010ffff'", True),
    "bigint": (f"{1 - 2**63}L", True),
    "int": (f"{1 - 2**31}", True),
    "date": ("DATE '9999-12-30'", True),
    "timestamp_ntz": ("TIMESTAMP_NTZ '9999-12-30 00:00:00'", False),
    "boolean": ("true", False),
}


class MissingColumns(ValueError):
    """An input is missing columns from its declared schema."""


class WrongLayout(ValueError):
    """A text file does not match its declared layout."""


@dataclass(frozen=True)
class TextLayout:
    """The record layout of text files. "lines" is splittable across tasks; "file" uses one task per file.

    Attributes:
        json: "lines" if each line is one record or one array of records; "file" if each file is.
        csv: "file" if values may contain line breaks; "lines" otherwise.
    """

    json: str = "lines"
    csv: str = "file"

    def __post_init__(self) -> None:
        if not {self.json, self.csv} <= set(LAYOUTS):
            raise ValueError(f"A layout is one of {LAYOUTS}.")


def _raise_if_missing_columns(path: str, missing: Sequence[str]) -> None:
    if missing:
        raise MissingColumns(f"{path} lacks the columns {', '.join(missing)}")


def _find_missing_columns_on_executors(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> list[str]:
    """Return the columns missing from any Parquet or ORC file, using one job that reads mostly footers.

    Spark fills a missing column with its declared default. A column is therefore missing from some file if more
    rows match a sentinel value when it is set as the default than when no default is set.
    """

    def scan_sentinels(fields: list[StructField], as_default: bool) -> DataFrame:
        sentinels = {
            field.name: _SENTINEL_DEFAULTS[field.dataType.simpleString()][0]
            for field in fields
        }
        defaults = {
            name: {"EXISTS_DEFAULT": value} if as_default else {}
            for name, value in sentinels.items()
        }
        probe_schema = StructType(
            [StructField(f.name, f.dataType, metadata=defaults[f.name]) for f in fields]
        )
        is_sentinel = {
            name: F.col(name) == F.expr(value) for name, value in sentinels.items()
        }
        df = spark.read.load(path, file_format, probe_schema).filter(
            reduce(or_, is_sentinel.values())
        )
        return df.select(
            *(
                F.when(cond, 1 if as_default else -1).alias(name)
                for name, cond in is_sentinel.items()
            )
        )

    groups = (
        [
            f
            for f in schema
            if _SENTINEL_DEFAULTS[f.dataType.simpleString()][1] == prunable
        ]
        for prunable in (True, False)
    )
    matches_df = union_all(
        *(
            scan_sentinels(fields, default)
            for fields in groups
            if fields
            for default in (True, False)
        )
    )
    count_diffs = matches_df.agg(
        *(F.sum(name).alias(name) for name in schema.names)
    ).first()
    return [name for name in schema.names if count_diffs[name]]


def _find_missing_columns_in_footers(
    spark: SparkSession, path: str, files: Sequence[str], schema: StructType
) -> list[str]:
    """Return the columns missing from any of a small set of Parquet files.

    Partition columns are inferred only from folders under `path`.
    """
    normalize_case = (
        str
        if spark.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )
    table_depth = SharedPath(spark, path).depth()

    def get_columns(location: str) -> set[str]:
        file = SharedPath(spark, location)
        folders = location.split("/")[-file.depth() :][table_depth:-1]
        partition_columns = (
            folder.partition("=")[0] for folder in folders if "=" in folder
        )
        return set(map(normalize_case, [*file.parquet_columns(), *partition_columns]))

    columns_per_file = [get_columns(unquote(file)) for file in files]
    return [
        name
        for name in schema.names
        if any(normalize_case(name) not in columns for columns in columns_per_file)
    ]


def check_columns(
    spark: SparkSession,
    path: str,
    files: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> None:
    """Raise `MissingColumns` if any of the given Parquet or ORC files under `path` is missing a column."""
    if file_format == "parquet" and len(files) <= MAX_DIRECT_FOOTERS:
        _raise_if_missing_columns(
            path, _find_missing_columns_in_footers(spark, path, files, schema)
        )
    else:
        _raise_if_missing_columns(
            path, _find_missing_columns_on_executors(spark, path, schema, file_format)
        )


def _read_json(
    spark: SparkSession, path: str, schema: StructType, layout: str
) -> DataFrame:
    """Read JSON values as strings. Exports omit nulls, so a column is missing only if no record has its key."""
    text = F.regexp_replace("value", r"\A[\s\ufeff]+", "")
    raw_df = spark.read.text(path, wholetext=layout == "file").filter(text != "")
    json_array = F.when(text.startswith("["), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    error_msg = F.concat(
        F.col("_metadata.file_path"),
        F.lit(f' is damaged, or its JSON layout is not "{layout}"'),
    )

    def explode_records(parsed: Column) -> DataFrame:
        return raw_df.select(
            F.explode(F.coalesce(parsed, F.raise_error(error_msg))).alias("record")
        )

    def find_missing_keys(df: DataFrame, names: Sequence[str]) -> list[str]:
        key_presence = df.agg(
            *(F.bool_or(F.map_contains_key("record", name)) for name in names)
        ).first()
        return [
            name for name, is_present in zip(names, key_presence) if is_present is False
        ]

    maps_df = explode_records(parse_json_maps(json_array))
    if missing_in_sample := find_missing_keys(
        maps_df.limit(_KEY_PROBE_RECORDS), schema.names
    ):
        _raise_if_missing_columns(path, find_missing_keys(maps_df, missing_in_sample))
    return explode_records(parse_json_records(json_array, schema.names)).select(
        "record.*"
    )


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, layout: str
) -> DataFrame:
    if layout == "lines":
        has_open_quote = F.regexp_count("value", F.lit('"')) % 2 == 1
        if (
            bad_file := spark.read.text(path)
            .filter(has_open_quote)
            .agg(F.min("_metadata.file_path"))
            .first()[0]
        ):
            raise WrongLayout(
                f'{bad_file} has a record that does not end with its line; its layout is "file"'
            )
    options = read_options("csv") | {
        "multiLine": layout == "file",
        "enforceSchema": False,
    }
    df = spark.read.load(path, "csv", **options)
    _raise_if_missing_columns(
        path, [name for name in schema.names if name not in df.columns]
    )
    return df


def _strict_cast(path: str, field: StructField) -> Column:
    """Cast a string column to its declared type, failing on invalid values.

    With ANSI mode off, a plain cast would silently turn them into nulls.
    """
    raw = F.col(field.name)
    if field.dataType == StringType():
        return raw
    error_msg = F.concat(
        F.lit(
            f"{path} has a {field.name} that is no {field.dataType.simpleString()}: "
        ),
        raw,
    )
    return F.coalesce(
        raw.try_cast(field.dataType), F.when(raw.isNotNull(), F.raise_error(error_msg))
    ).alias(field.name)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    layout: TextLayout = TextLayout(),
) -> DataFrame:
    """Read a file or folder with `schema`, matching columns by name. Extra columns are ignored.

    JSON and CSV (with a header) are read as strings and then cast, so numbers and booleans may be quoted or not,
    and nested JSON keeps its original order. The read fails on a malformed record, a value of the wrong type,
    content that does not match `layout`, or inconsistent CSV headers. Use `shelflife.jobs.ingest` for raw exports
    that may have these problems.

    Raises:
        MissingColumns: A declared column is missing, even from one file. Spark would otherwise fill it with nulls.
    """
    if file_format == "json":
        raw_df = _read_json(spark, path, schema, layout.json)
    elif file_format == "csv":
        raw_df = _read_csv(spark, path, schema, layout.csv)
    else:
        df = spark.read.load(path, file_format, schema)
        check_columns(spark, path, df._jdf.inputFiles(), schema, file_format)
        return df.select(*schema.names)
    return raw_df.select(*(_strict_cast(path, field) for field in schema))
