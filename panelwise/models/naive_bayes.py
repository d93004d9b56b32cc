"""A multinomial naive Bayes classifier whose weights are a table keyed by bundle.

Training is one aggregation and scoring is one join, so neither needs multiple passes, an in-memory
vocabulary, or feature hashing that would cause collisions between bundles.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.literals import to_sql_literal
from panelwise.operators.skew import join_lookup
from panelwise.sources.inline import inline_table
from panelwise.sources.scratch import checkpoint
from panelwise.sources.sinks import write_result

# Pseudocount added to every bundle, in proportion to the overall label distribution, to shrink the
# weights of rare bundles towards zero.
SMOOTHING = 10.0

_PRIORS_SCHEMA = "place INT, label STRING, log_prior DOUBLE"


@dataclass(frozen=True)
class BundleClassifier:
    """A naive Bayes model with a log prior per label and weights ``w<label>`` per bundle.

    A weight is the log ratio of the bundle's usage among the label's users to its usage overall.
    Bundles not seen in training do not affect the score.
    """

    log_priors: dict[str, float]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        target: str,
        labels: Sequence[str],
        smoothing: float = SMOOTHING,
    ) -> Self:
        """Fit on the feature rows whose ``target`` is not null.

        Values are normalized by their mean, so a bundle of average value counts as one observation
        regardless of feature scale.
        """
        agg_exprs = ["count(bundle) AS entries"]
        for label in labels:
            agg_exprs.append(f"sum(IF({target} = '{label}', value, 0D)) AS use{label}")
            agg_exprs.append(
                f"count_if({target} = '{label}' AND is_first) AS users{label}"
            )
        examples = features.filter(f"{target} IS NOT NULL")
        counts = checkpoint(examples.groupBy("bundle").agg(*map(F.expr, agg_exprs)))
        totals = counts.selectExpr(
            *(f"nvl(sum({name}), 0D) AS {name}" for name in counts.columns[1:])
        ).first()

        usage = {label: totals[f"use{label}"] for label in labels}
        mean_value = (
            sum(usage.values()) / totals.entries if any(usage.values()) else 1.0
        )
        pseudocount = to_sql_literal(smoothing * mean_value)
        total_usage = " + ".join(f"use{label}" for label in labels)
        weight_exprs = [
            f"ln((use{label} / {to_sql_literal(share)} + {pseudocount}) / ({total_usage} + {pseudocount})) "
            f"/ {to_sql_literal(mean_value)} AS w{label}"
            for label, share in _smoothed_shares(usage).items()
        ]
        priors = _smoothed_shares({label: totals[f"users{label}"] for label in labels})
        log_priors = {label: math.log(prior) for label, prior in priors.items()}
        return cls(log_priors, counts.selectExpr("bundle", *weight_exprs))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        priors = sorted(
            spark.read.schema(_PRIORS_SCHEMA).parquet(f"{path}/priors").collect()
        )
        schema = ", ".join(
            ["bundle STRING", *(f"w{row.label} DOUBLE" for row in priors)]
        )
        weights = spark.read.schema(schema).parquet(f"{path}/weights")
        return cls({row.label: row.log_prior for row in priors}, weights)

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables under ``path``."""
        rows = [(index, *prior) for index, prior in enumerate(self.log_priors.items())]
        write_result(
            inline_table(self.weights.sparkSession, rows, _PRIORS_SCHEMA),
            f"{path}/priors",
        )
        write_result(self.weights, f"{path}/weights")

    def predict(
        self, features: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per user with ``passthrough_cols`` and the probabilities ``p<label>``."""
        keys = ["uid", *passthrough_cols]
        usage = features.select(*keys, "bundle", "value")
        weighted = join_lookup(usage, self.weights, ["bundle"], "left")
        return self.softmax(weighted.groupBy(keys).agg(*self.logits()))

    def logits(self) -> list[Column]:
        """Return the ``z<label>`` aggregates over a user's features joined to the weights."""
        # Sum in fixed point so that scores are deterministic regardless of row order.
        sum_template = "nvl(sum(bigint(value * w{} * 1e9)), 0) / 1e9"
        return [
            (prior + F.expr(sum_template.format(label))).alias(f"z{label}")
            for label, prior in self.log_priors.items()
        ]

    def softmax(self, users: DataFrame) -> DataFrame:
        """Replace the :meth:`logits` columns with the probabilities ``p<label>``."""
        logits = {label: f"z{label}" for label in self.log_priors}
        other_cols = users.drop(*logits.values()).columns
        max_logit = F.greatest(*logits.values())
        exp_logits = users.select(
            *other_cols,
            *(F.exp(F.col(z) - max_logit).alias(z) for z in logits.values()),
        )
        total = " + ".join(logits.values())
        return exp_logits.selectExpr(
            *other_cols,
            *(f"{z} / ({total}) AS p{label}" for label, z in logits.items()),
        )


def _smoothed_shares(counts: dict[str, float]) -> dict[str, float]:
    """Return Laplace-smoothed proportions, so labels without examples get nonzero probability."""
    total = sum(counts.values()) + len(counts)
    return {label: (count + 1) / total for label, count in counts.items()}
