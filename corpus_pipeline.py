"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus tables. All stages
process texts without truncation, treat null text as empty, and return an empty table for empty input. Every stage
except the last preserves the input columns, regardless of their names.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.execution import materialize, repartition_small_scan
from ballast.llm.bpe import ByteLevelBpe, encode
from ballast.llm.decontamination import drop_contaminated
from ballast.llm.near_duplicates import drop_near_duplicates
from ballast.llm.quality import fit_quality, score_quality
from ballast.llm.queries import (
    BYTE_PAIR_FILE,
    MIN_QUALITY,
    read_table,
    tokenizer_file,
    training_labels,
    with_digests,
)
from ballast.llm.tables import unique_column_name
from ballast.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a rule ensemble fitted on labelled documents. Without labels, keep all rows."""
    score_col = unique_column_name(docs, "_quality")
    scored_df = score_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir)), to=score_col
    )
    return scored_df.where(col(score_col) >= MIN_QUALITY).drop(score_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster (nulls last)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Rows with duplicate ids are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded text."""
    tokenizer = ByteLevelBpe.from_file(tokenizer_file(BYTE_PAIR_FILE))
    return with_digests(encode(docs, tokenizer, round_trip=True))


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or spark-submit, and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the encoded documents")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    run(
        SparkSession.getActiveSession() or build_session(args.master), args.tables
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
