"""From raw documents to a training mix: detoxify, deduplicate, decontaminate, mask and sample.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
output is written to Parquet and read back, so a failure never recomputes an earlier stage.
Null text is treated as empty, extra columns pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.decontamination import drop_contaminated
from panelwise.llm.mixing import add_token_count_and_topic, sample_mixture
from panelwise.llm.near_duplicates import drop_near_duplicates
from panelwise.llm.personal_data import mask_personal_data
from panelwise.llm.queries import (
    MIX_TARGETS,
    TOXICITY_HOLDOUT,
    TOXICITY_THRESHOLD,
    read_training_labels,
)
from panelwise.llm.tables import read_corpus_table
from panelwise.llm.toxicity import drop_toxic, fit_toxicity
from panelwise.session import build_session
from panelwise.sources.folders import FileSystem
from panelwise.sources.scratch import resolve_output_folder
from panelwise.sources.sinks import write_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop flagged documents. Keep empty texts."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, TOXICITY_HOLDOUT))
    return drop_toxic(docs, model, threshold=TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster. Duplicate rows share a cluster, as do empty texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere. Keep empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, which is null for null text."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw a balanced sample with ``n_tokens``, ``topic`` and ``probability``. Drop empty texts."""
    return (
        sample_mixture(add_token_count_and_topic(docs), MIX_TARGETS)
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", mask_people),
    ("source_mixing", sample_mix),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new shared
    directory. With ``resume``, stages already completed there by an interrupted run are skipped.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        resume = resume and FileSystem(spark, path).exists(f"{path}/_SUCCESS")
        if resume:
            docs = spark.read.parquet(path)
        else:
            docs = write_result(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with each table as <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder in which to write each stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the completed stages"
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        arguments.data,
        arguments.output,
        arguments.resume,
    )
