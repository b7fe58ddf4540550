"""Find the next entry that meets a threshold in a series of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.scaling.joins import lookup_join
from shelflife.sources.scratch import materialize

# A block holds at most 2**8 entries.
BLOCK_BITS = 8


def find_next_at_least(
    queries: DataFrame, series: DataFrame, key: str, last_position: int
) -> DataFrame:
    """Add `found`: the label of the first entry after each query's position with `value >= needed`.

    Joining each query to all later entries would be quadratic for a hot key. Instead, the series is split
    into blocks of bounded size, and each query scans its own block. If there is no match, a recursive search
    over the block maxima, a series 256 times shorter, identifies the one additional block to scan.

    Args:
        queries: `key`, `position`, `needed` and any other columns.
        series: `key`, `position` (0-based, unique within a key), `value` and a non-null `label`.
        last_position: An inclusive upper bound on `position`.
    """

    def search(pending_df: DataFrame, entries: DataFrame, shift_bits: int) -> DataFrame:
        query_position = F.shiftright("position", shift_bits)
        blocks = materialize(
            entries.groupBy(
                key, F.shiftright("position", BLOCK_BITS).alias("block")
            ).agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "value", "label"))
                ).alias("entries"),
                F.max("value").alias("value"),
            )
        )

        def scan_block(df: DataFrame, block_id: Column) -> DataFrame:
            df = lookup_join(
                df.withColumn("block", block_id),
                blocks.drop("value"),
                [key, "block"],
                ["position"],
            )
            matches = F.filter(
                "entries",
                lambda e: (e["position"] > query_position)
                & (e["value"] >= F.col("needed")),
            )
            return df.withColumn("found", F.get(matches, 0)["label"]).drop(
                "block", "entries"
            )

        scanned_df = scan_block(pending_df, F.shiftright(query_position, BLOCK_BITS))
        if last_position >> (shift_bits + BLOCK_BITS) == 0:
            return scanned_df
        scanned_df = materialize(scanned_df)
        maxima = blocks.filter("block > 0").withColumns(
            {"position": F.col("block"), "label": F.col("block")}
        )
        next_block_df = materialize(
            search(
                scanned_df.filter(F.isnull("found")).drop("found"),
                maxima,
                shift_bits + BLOCK_BITS,
            )
        )
        return scanned_df.filter(F.isnotnull("found")).unionByName(
            scan_block(next_block_df, F.col("found"))
        )

    return search(queries, series, 0)
