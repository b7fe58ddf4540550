"""Corpus sampling that matches target token weights by source, language and topic simultaneously.

Tokens are counted per *cell*, a combination of one value from each dimension. Iterative proportional fitting (raking)
then finds a factor for each value, such that sampling each cell at the product of its factors meets all targets.
Documents are sampled with these probabilities by hashing their ID. If the cell table can be broadcast, the texts are
read twice and never shuffled; otherwise, the probabilities are attached to the documents with a salted join.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.binding import bind_once, evaluate_once
from shelflife.llm.corpus import (
    deduplicate_by_id,
    unused_column_name,
    text_or_empty,
    words,
)
from shelflife.scaling.joins import lookup_join
from shelflife.sources.scratch import materialize, materialize_observing

Weights = Mapping[str | None, float]

DIMENSIONS = ("source", "lang", "topic")

_MAX_PASSES, _TOLERANCE = 1000, 1e-7
_MIN_TOPIC_WORD_BYTES = 6

# Cell tables up to this size are raked in NumPy to avoid many small Spark jobs. Both paths give the same result.
MAX_NUMPY_BYTES = 32 * 2**20
_BYTES_PER_CELL = 32


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target data mixture.

    Attributes:
        targets: Relative weight of each value, for any of the `DIMENSIONS`. The key None covers null and all
            unlisted values as one group; without it, they are excluded from the mixture.
        exponent: Smoothing exponent for dimensions without targets. Each value is weighted by its token share
            raised to this power. Every value, including null and rare values, gets its own target.
        keep_share: Sample size as a fraction of all tokens.
        topic_column: Column of topic labels. By default, documents are assigned to `n_topics` buckets by vocabulary.
    """

    targets: Mapping[str, Weights] = field(default_factory=dict)
    exponent: float = 0.5
    keep_share: float = 0.5
    topic_column: str | None = None
    n_topics: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.keep_share <= 1:
            raise ValueError("keep_share must be above 0 and at most 1")
        for name, weights in self.targets.items():
            if (
                name not in DIMENSIONS
                or min(weights.values(), default=0) < 0
                or not any(weights.values())
            ):
                raise ValueError(
                    f"Targets are for {DIMENSIONS}, with weights that are not negative and not all zero."
                )


def vocabulary_topic(tokens: Column, n_topics: int) -> Column:
    """Derive a proxy topic label by bucketing the MinHash of the long words, or null if there are none.

    Two texts select the same word with probability equal to the Jaccard similarity of their long words, so related
    texts tend to share a bucket.
    """
    hashes = F.transform(
        tokens,
        lambda word: F.when(
            F.octet_length(word) >= _MIN_TOPIC_WORD_BYTES, F.xxhash64(word)
        ),
    )
    return F.concat(
        F.lit("topic"), F.pmod(F.array_min(hashes), F.lit(n_topics)).cast("string")
    )


def _allocate_tokens(
    weights: np.ndarray, supply: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` tokens by weight, capping each value at its supply and redistributing the shortfall."""
    is_capped = supply == 0
    while True:
        uncapped_weight = weights[~is_capped].sum()
        allocation = np.where(
            is_capped,
            supply,
            weights * (total - supply[is_capped].sum()) / (uncapped_weight or 1),
        )
        if not (allocation > supply).any():
            return allocation
        is_capped |= allocation > supply


def _warn_if_targets_unmet(gap: float) -> None:
    if gap > 0.001:
        warnings.warn(
            f"The targets cannot all be met; one is missed by {gap:.1%} of the sample.",
            stacklevel=3,
        )


def rake(
    token_counts: np.ndarray,
    codes: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    total: float,
) -> np.ndarray:
    """Fit per-cell sampling probabilities so that a sample of `total` tokens matches every dimension's weights.

    Probabilities are capped at 1. If the targets conflict, a warning is issued and the first dimension fits best.

    Args:
        token_counts: Number of tokens in each cell.
        codes: For each dimension, each cell's value as an index into that dimension's `weights`.
    """
    is_eligible = np.all(
        [weight[code] > 0 for code, weight in zip(codes, weights)], axis=0
    )
    supply = token_counts * is_eligible
    total = min(total, supply.sum())
    if total == 0:
        return np.zeros(len(token_counts))
    margins = [
        (code, _allocate_tokens(weight, np.bincount(code, supply, len(weight)), total))
        for code, weight in zip(codes, weights)
    ]
    log_factors = np.where(is_eligible, np.log(total / supply.sum()), -np.inf)
    # Start first-dimension values that need their full supply at probability 1; iteration would converge there slowly.
    code, target = margins[0]
    log_factors[
        is_eligible
        & ((target > 0) & (target >= np.bincount(code, supply, len(target))))[code]
    ] = np.inf
    for _ in range(_MAX_PASSES):
        gap = 0.0
        for code, target in reversed(margins):
            current = np.bincount(
                code, supply * np.exp(np.minimum(log_factors, 0)), len(target)
            )
            gap = max(gap, np.abs(current - target).max() / total)
            is_adjustable = (target > 0) & (current > 0)
            log_factors += np.log(
                np.divide(
                    target, current, out=np.ones(len(target)), where=is_adjustable
                )
            )[code]
        if gap < _TOLERANCE:
            break
    _warn_if_targets_unmet(gap)
    return np.exp(np.minimum(log_factors, 0))


def _cell_key(profile: Column, config: MixtureConfig) -> Column:
    """Build a struct of non-null dimension keys: "=<value>", or "" for nulls and values the targets do not list."""

    def build_dimension_key(name: str) -> Column:
        value = profile[name]
        if name in config.targets:
            value = F.when(
                value.isin(
                    [str(label) for label in config.targets[name] if label is not None]
                ),
                value,
            )
        return F.coalesce(F.concat(F.lit("="), value), F.lit("")).alias(name)

    return F.struct(*map(build_dimension_key, DIMENSIONS))


def _dimension_weights(
    cells: DataFrame, name: str, n_tokens: int, config: MixtureConfig
) -> DataFrame:
    """Return the relative `weight` of each key of dimension `name` present in `cells`."""
    shares = cells.groupBy(name).agg((F.sum("n_tokens") / n_tokens).alias("share"))
    if name not in config.targets:
        # A value with no tokens is allocated none at any weight, but a zero weight would exclude its documents.
        share = F.col("share")
        return shares.select(
            name,
            F.when(share > 0, share**config.exponent).otherwise(1.0).alias("weight"),
        )
    targets = config.targets[name]
    keys = ["" if value is None else f"={value}" for value in targets]
    target_weights = cells.sparkSession.createDataFrame(
        pa.table({name: keys, "weight": list(map(float, targets.values()))})
    )
    return shares.join(target_weights, name, "left").select(
        name, F.zeroifnull("weight").alias("weight")
    )


def _rake_in_numpy(
    cells: DataFrame, weights: Mapping[str, DataFrame], total: float
) -> DataFrame:
    """Collect the cells to the driver and add the `probability` column fitted by `rake`."""
    cell_table = cells.toArrow().sort_by([(name, "ascending") for name in DIMENSIONS])
    weight_tables = {name: weights[name].toArrow().sort_by(name) for name in DIMENSIONS}
    codes = [
        pc.index_in(cell_table[name], weight_tables[name][name]).to_numpy()
        for name in DIMENSIONS
    ]
    probabilities = rake(
        cell_table["n_tokens"].to_numpy(),
        codes,
        [table["weight"].to_numpy() for table in weight_tables.values()],
        total,
    )
    return cells.sparkSession.createDataFrame(
        cell_table.append_column("probability", pa.array(probabilities))
    )


def _join_dimension(cells: DataFrame, dimension_df: DataFrame, name: str) -> DataFrame:
    """Join the cells to a materialized lookup table with one row per dimension key."""
    return lookup_join(
        cells, dimension_df, on=[name], spread_by=DIMENSIONS, how="inner"
    )


def _allocate_tokens_in_spark(cells: DataFrame, name: str, total: float) -> DataFrame:
    """Return each dimension key's token allocation and whether it uses the key's full supply.

    This is the Spark equivalent of `_allocate_tokens`, for materialized cells.
    """
    supply, weight = F.col("supply"), F.col("weight")
    agg_exprs = F.sum(supply).alias("supply"), F.max(f"{name}_weight").alias("weight")
    dimension_df = materialize(cells.groupBy(name).agg(*agg_exprs))
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (supply == 0) | (weight * scale > supply)
        n_capped, capped_supply, uncapped_weight = dimension_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, supply)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            allocation = F.least(weight * scale, supply)
            uses_full_supply = (allocation > 0) & (allocation >= supply)
            return dimension_df.select(
                name,
                allocation.alias(f"{name}_wanted"),
                uses_full_supply.alias(f"{name}_gives_all"),
            )
        scale = max(scale, (total - (capped_supply or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _rake_in_spark(
    cells: DataFrame, weights: Mapping[str, DataFrame], total: float
) -> DataFrame:
    """Fit each cell's `probability` with the `rake` algorithm on materialized tables, collecting only aggregates."""
    for name in DIMENSIONS:
        dimension_df = materialize(
            weights[name].withColumnRenamed("weight", f"{name}_weight")
        )
        cells = materialize(_join_dimension(cells, dimension_df, name))
    is_eligible = F.least(*(f"{name}_weight" for name in DIMENSIONS)) > 0
    cells = cells.withColumn(
        "supply", F.when(is_eligible, F.col("n_tokens")).otherwise(0)
    )
    total_supply = cells.agg(F.sum("supply")).first()[0]
    total = min(total, total_supply)
    if total == 0:
        return cells.withColumn("probability", F.lit(0.0))
    for name in DIMENSIONS:
        cells = materialize(
            _join_dimension(cells, _allocate_tokens_in_spark(cells, name, total), name)
        )

    initial_log_factor = F.when(~is_eligible, -math.inf).when(
        F.col(f"{DIMENSIONS[0]}_gives_all"), math.inf
    )
    fixed_columns = [*DIMENSIONS, "supply", *(f"{name}_wanted" for name in DIMENSIONS)]
    cells = cells.select(
        *fixed_columns,
        initial_log_factor.otherwise(math.log(total / total_supply)).alias(
            "log_factor"
        ),
    )
    probability = F.exp(F.least("log_factor", F.lit(0.0)))
    target = F.col("wanted")
    current = F.col("reached")
    updated_log_factor = F.col("log_factor") + F.when(
        (target > 0) & (current > 0), F.log(target / current)
    ).otherwise(0.0)
    for _ in range(_MAX_PASSES):
        gap = 0.0
        for name in reversed(DIMENSIONS):
            agg_exprs = F.max(f"{name}_wanted").alias("wanted"), F.sum(
                F.col("supply") * probability
            ).alias("reached")
            margin, metrics = materialize_observing(
                cells.groupBy(name).agg(*agg_exprs), gap=F.max(F.abs(current - target))
            )
            gap = max(gap, metrics["gap"] / total)
            cells = materialize(
                _join_dimension(cells, margin, name).select(
                    *fixed_columns, updated_log_factor.alias("log_factor")
                )
            )
        if gap < _TOLERANCE:
            break
    _warn_if_targets_unmet(gap)
    return cells.withColumn("probability", probability)


def _calibrate(cell_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each cell's sampling `probability` from its keys and `n_tokens`. Scales to any number of cells."""
    n_bytes = sum(map(F.octet_length, DIMENSIONS), F.lit(_BYTES_PER_CELL))
    cells, metrics = materialize_observing(
        cell_counts, n_tokens=F.sum("n_tokens"), n_bytes=F.sum(n_bytes)
    )
    if not metrics["n_tokens"]:
        return cells.withColumn("probability", F.lit(0.0))
    weights = {
        name: _dimension_weights(cells, name, metrics["n_tokens"], config)
        for name in DIMENSIONS
    }
    rake_fn = (
        _rake_in_numpy if metrics["n_bytes"] <= MAX_NUMPY_BYTES else _rake_in_spark
    )
    return rake_fn(cells, weights, config.keep_share * metrics["n_tokens"])


def _with_sampling_struct(
    docs: DataFrame, config: MixtureConfig, output_col: str
) -> DataFrame:
    """Add `output_col`, a struct of `topic`, `n_tokens`, `probability` and `sampled`."""

    def build_profile(tokens: Column) -> Column:
        topic = (
            F.col(config.topic_column)
            if config.topic_column
            else vocabulary_topic(tokens, config.n_topics)
        )
        dimension_values = zip(DIMENSIONS, [F.col("source"), F.col("lang"), topic])
        n_tokens = F.size(tokens).cast("long").alias("n_tokens")
        return F.struct(
            *(value.cast("string").alias(name) for name, value in dimension_values),
            n_tokens,
        )

    profile = F.col(output_col)
    profiled = deduplicate_by_id(docs).withColumn(
        output_col, evaluate_once(bind_once(words(text_or_empty()), build_profile))
    )
    cell_col = unused_column_name(profiled, "cell")
    probability_col = unused_column_name(profiled, "fit")
    keyed = profiled.withColumn(cell_col, _cell_key(profile, config))
    token_counts = keyed.select(f"{cell_col}.*", f"{output_col}.n_tokens")
    cells = _calibrate(
        token_counts.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")),
        config,
    )
    cell_probabilities = materialize(
        cells.select(
            F.struct(*DIMENSIONS).alias(cell_col),
            F.col("probability").alias(probability_col),
        )
    )

    probability = F.col(probability_col)
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(f"mix {config.seed}")), 11
    ) / float(2**53)
    sampling_struct = F.struct(
        *(profile[name].alias(name) for name in ("topic", "n_tokens")),
        probability.alias("probability"),
        (uniform_hash < probability).alias("sampled"),
    )
    joined = lookup_join(
        keyed, cell_probabilities, on=[cell_col], spread_by=["doc_id"], how="inner"
    )
    return joined.withColumn(output_col, sampling_struct).drop(
        cell_col, probability_col
    )


def with_sampling(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add each document's `topic`, `n_tokens` (word count), calibrated `probability` and `sampled` flag.

    Sampling is without replacement and depends only on the ID, seed and probability. A null source, language or topic
    is treated as a regular value, or grouped with the unlisted values if the dimension has targets. Null or empty
    text has no tokens; if the corpus has no tokens, nothing is sampled. Rows with a null ID are dropped, and the rest
    are deduplicated by ID. Input columns with the same names as the four added columns are overwritten.
    """
    sampling_col = unused_column_name(docs, "draw")
    field_names = ("topic", "n_tokens", "probability", "sampled")
    return (
        _with_sampling_struct(docs, config, sampling_col)
        .withColumns({name: F.col(sampling_col)[name] for name in field_names})
        .drop(sampling_col)
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents that `with_sampling` marks as sampled, preserving the input schema."""
    sampling_col = unused_column_name(docs, "draw")
    return (
        _with_sampling_struct(docs, config, sampling_col)
        .filter(F.col(sampling_col)["sampled"])
        .drop(sampling_col)
    )
