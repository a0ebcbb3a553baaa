"""From raw documents to a store of token ids for training a language model.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage reads the output of the previous one. All stages except the last preserve the input schema
and the values of retained rows, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from foldwright.llm import mixing, queries
from foldwright.llm.decontamination import drop_contaminated
from foldwright.llm.documents import get_storage_sort_keys
from foldwright.llm.near_duplicates import drop_near_duplicates
from foldwright.llm.tasks import write_table
from foldwright.runtime import new_scratch_path
from foldwright.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop low-quality and blank texts."""
    return queries.fit_quality_classifier(spark, sf_dir).keep_good(
        docs, queries.MIN_QUALITY_SCORE
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, even a lightly reworded one."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the large ones."""
    return mixing.mix(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store and return each document's position, length and checksum.

    Documents are written in the order of their Parquet table, so a sequential read of the store
    preserves the source mixing order. A DataFrame with no storage order is sorted by id.
    """
    return queries.write_and_list_tokens(docs, store, get_storage_sort_keys(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the token store manifest.

    Each stage writes to ``output_dir/<stage name>``, which the next stage reads. ``output_dir``
    defaults to a new shared scratch directory. The token store is ``output_dir/tokens``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"store": f"{output_dir}/tokens"} if stage is write_tokens else {}
        docs = write_table(
            stage(spark, docs, sf_dir, **options), f"{output_dir}/{name}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder that all executors can reach")
    args = parser.parse_args()
    manifest_df = run(build_session("corpus-pipeline"), args.tables, args.output)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
