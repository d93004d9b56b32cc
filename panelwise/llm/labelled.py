"""Prepare labelled training data for the model-based operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.columns import sanitize_text
from panelwise.operators.skew import join_lookup
from panelwise.sources.scratch import checkpoint


@dataclass(frozen=True)
class Fold:
    """Hash-based split of the documents where ``crc32(string(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return whether each row's ``doc_id`` is in this fold. Null IDs belong to no fold."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` full texts, each with its ``label`` and a pseudo-random ``draw``.

    ``labels`` must contain ``doc_id`` and the binary (0/1) column named by ``label_col``. Null and
    non-binary labels are ignored, and IDs with conflicting labels are excluded. Rows with duplicate
    IDs are deduplicated to one text. Sampling depends only on the IDs, so it is deterministic
    across runs and partitionings.
    """
    consistent_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).cast("int").alias("highest"),
        )
        .filter("label = highest")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidates = matched_labels.select(
        "doc_id", "label", F.xxhash64("doc_id").alias("draw")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sampled_docs = join_lookup(
        texts, candidates.orderBy("draw").limit(max_rows), ["doc_id"]
    )
    return checkpoint(
        sampled_docs.groupBy("draw", "label").agg(F.min("text").alias("text"))
    )
