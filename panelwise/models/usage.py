"""Age and gender models trained on historical traffic and saved to score later months."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.domain import LABELS_BY_ATTRIBUTE
from panelwise.models.features import damped
from panelwise.models.naive_bayes import BundleClassifier
from panelwise.operators.skew import join_lookup
from panelwise.sources.scratch import checkpoint
from panelwise.sources.sinks import write_result

_IDF_SCHEMA = "bundle STRING, idf DOUBLE"
_TFIDF_EXPR = "tf * idf AS tfidf"


@dataclass(frozen=True)
class UsageModels:
    """Per-bundle ``idf`` weights and one classifier per attribute, trained on TF-IDF features."""

    idf: DataFrame
    classifiers: Mapping[str, BundleClassifier]

    @classmethod
    def fit(cls, records: DataFrame, ground_truth: DataFrame) -> Self:
        """Compute IDF over all users in ``records``, then train on those in ``ground_truth``."""
        usage = checkpoint(
            records.groupBy("uid", "bundle").agg(F.expr("count(*) AS tf"))
        )
        users = checkpoint(usage.select("uid").distinct())
        idf = F.expr(f"ln({users.count() + 1} / (count(*) + 1)) AS idf")
        bundle_idf = checkpoint(usage.groupBy("bundle").agg(idf))

        weighted = join_lookup(usage, bundle_idf, ["bundle"]).selectExpr(
            "*", _TFIDF_EXPR
        )
        features = damped(weighted, "tfidf").select("uid", "bundle", "value")
        features = features.withColumn("is_first", F.lit(False))
        # Add one sentinel row with a null bundle per user so that classifiers can count users.
        sentinel_rows = users.selectExpr("uid", "NULL", "0D", "true")
        examples = checkpoint(features.union(sentinel_rows).join(ground_truth, "uid"))
        classifiers = {
            attribute: BundleClassifier.fit(examples, f"actual_{attribute}", labels)
            for attribute, labels in LABELS_BY_ATTRIBUTE.items()
        }
        return cls(bundle_idf, classifiers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the models written by :meth:`save`."""
        classifiers = {
            name: BundleClassifier.load(spark, f"{path}/{name}")
            for name in LABELS_BY_ATTRIBUTE
        }
        return cls(
            spark.read.schema(_IDF_SCHEMA).parquet(f"{path}/bundle_idf"), classifiers
        )

    def save(self, path: str) -> None:
        """Write ``bundle_idf`` and one directory per attribute under ``path``."""
        write_result(self.idf, f"{path}/bundle_idf")
        for attribute, classifier in self.classifiers.items():
            classifier.save(f"{path}/{attribute}")

    def predict(self, records: DataFrame) -> DataFrame:
        """Return ``tfidf_sum``, ``unseen_bundles`` and each ``p<label>`` per ``period`` and ``uid``.

        Both models are applied in one join and one aggregation.
        """
        lookup = self.idf
        for classifier in self.classifiers.values():
            lookup = lookup.join(classifier.weights, "bundle", "left")
        usage = records.groupBy("period", "uid", "bundle").agg(F.expr("count(*) AS tf"))
        weighted = join_lookup(usage, lookup, ["bundle"], "left").selectExpr(
            "*", _TFIDF_EXPR
        )
        scored = (
            damped(weighted, "tfidf")
            .groupBy("period", "uid")
            .agg(
                F.expr("nvl(sum(tfidf), 0) AS tfidf_sum"),
                F.expr("count_if(idf IS NULL) AS unseen_bundles"),
                *(
                    logit
                    for classifier in self.classifiers.values()
                    for logit in classifier.logits()
                ),
            )
        )
        for classifier in self.classifiers.values():
            scored = classifier.softmax(scored)
        return scored
