"""Convert raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns. Null text is treated as empty and rejected by the first stage. Later stages
drop rows with a null `doc_id` and treat rows with the same `doc_id` as one document. Empty input gives empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <token folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.corpus import read_corpus_table
from shelflife.llm.decontamination import drop_contaminated
from shelflife.llm.mixing import sample_mixture
from shelflife.llm.near_duplicates import drop_near_duplicates
from shelflife.llm.quality import clean_documents
from shelflife.llm.token_files import build_token_manifest, write_token_files
from shelflife.session import build_session
from shelflife.sources.scratch import materialize, new_folder, scratch_space


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip menus, boilerplate and unpunctuated lines, and drop documents that fail the quality rules."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half of the tokens, rebalancing sources, languages and topics."""
    return sample_mixture(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to `output_dir` (default: under the cluster's shared directory) and return the manifest."""
    token_dir = output_dir or new_folder(spark)
    write_token_files(docs, token_dir)
    return build_token_manifest(spark, token_dir)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_output) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_output(spark, docs, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        manifest = run(spark, args.input, args.output)
        manifest.agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()


if __name__ == "__main__":
    main()
