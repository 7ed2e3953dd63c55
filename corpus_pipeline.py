"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate, mask and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Stage outputs are checkpointed as Parquet in the shared directory `spark.checkpoint.dir`, so losing
an executor never requires recomputing more than one stage.

The first stage drops null and empty texts, and the second deduplicates rows, keeping the lowest ID.
Nulls in other columns, duplicate IDs and very long texts need no special handling. Extra columns
pass through unless their names collide with those added by the last stage, and empty input yields
empty output. When run alone, each stage handles edge cases as documented by its operator.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidemark.llm.decontamination import remove_contaminated
from tidemark.llm.fertility import drop_low_quality
from tidemark.llm.personal_data import mask_personal_data
from tidemark.llm.pieces import sample_pieces
from tidemark.llm.queries import read_table
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import build_session, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those with out-of-range tokenizer fertility."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece IDs, checked by round-trip decoding."""
    return sample_pieces(docs).drop("text")


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("sentence_pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in the directory `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the encoded documents."""
    parser = argparse.ArgumentParser(description="From raw documents to training ids.")
    parser.add_argument(
        "--inputs", required=True, help="folder of `documents` and `benchmark`"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
