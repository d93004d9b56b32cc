"""Run each operator on a folder of corpus tables to build a flat report with one row per document."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.decontamination import find_leaks
from panelwise.llm.labelled import Fold
from panelwise.llm.license_templates import FAMILY_NAMES
from panelwise.llm.licenses import scan_licenses
from panelwise.llm.mixing import add_token_count_and_topic, sample_mixture
from panelwise.llm.near_duplicates import near_duplicate_groups
from panelwise.llm.personal_data import find_personal_data
from panelwise.llm.quality_model import fit_quality, score_quality
from panelwise.llm.quality_rules import apply_quality_rules
from panelwise.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    get_top_identifier_words,
)
from panelwise.llm.tables import read_corpus_table
from panelwise.llm.toxicity import fit_toxicity, score_toxicity
from panelwise.sources.scratch import checkpoint

# Holdout fold (excluded from training) and decision threshold for each classifier.
TOXICITY_HOLDOUT = Fold(modulus=5, remainder=0)
TOXICITY_THRESHOLD = 0.5
QUALITY_HOLDOUT = Fold(modulus=4, remainder=2)
QUALITY_THRESHOLD = 0.7
# Weight sources equally, and languages and topics by the square root of their size.
MIX_TARGETS = {"source": 0.0, "lang": 0.5, "topic": 0.5}


def read_training_labels(spark: SparkSession, folder: str, holdout: Fold) -> DataFrame:
    """Read the labels of the documents outside the ``holdout`` fold."""
    return read_corpus_table(spark, folder, "labels").filter(~holdout.holds())


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe name matches for the four
    main license families. ``labels`` covers all templates, and ``score`` is the highest match score.
    """
    licenses_df = scan_licenses(_read_documents(spark, folder))
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(FAMILY_NAMES)
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    return licenses_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start_word").alias("first_word"),
        F.array_max("base.start_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("licenses.label").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four main kinds."""
    pii_df = find_personal_data(_read_documents(spark, folder))
    return pii_df.select(
        "doc_id",
        *_span_summary_columns("personal_data", ["email", "ip", "card", "phone"]),
        F.coalesce(F.array_max("personal_data.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score from a model trained without the ``held_out`` labels."""
    docs = _read_documents(spark, folder)
    model = fit_toxicity(docs, read_training_labels(spark, folder, TOXICITY_HOLDOUT))
    prediction_cols = _prediction_columns(TOXICITY_HOLDOUT, TOXICITY_THRESHOLD)
    return score_toxicity(docs, model).select(
        *prediction_cols, "n_hits", "n_misspelled", "n_quoted"
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum similarity."""
    leaks_df = find_leaks(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics and whether it passes the rules for its language and source."""
    return apply_quality_rules(_read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            F.array_join("broken_rules", ",").alias("broken_rules"),
        ),
    )


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's inclusion probability and flag for a balanced sample of half the tokens."""
    enriched_df = add_token_count_and_topic(_read_documents(spark, folder))
    metadata_df = enriched_df.select("doc_id", "source", "lang", "topic", "n_tokens")
    return sample_mixture(checkpoint(metadata_df), MIX_TARGETS)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for known-pattern matches."""
    docs = _read_documents(spark, folder)
    return find_secrets(docs, get_top_identifier_words(docs)).select(
        "doc_id",
        *_span_summary_columns("secrets", [kind for kind, _, _ in SECRET_PATTERNS]),
        F.coalesce(F.array_max("secrets.novelty"), F.lit(0.0)).alias("novelty"),
    )


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score from a model trained without the ``held_out`` labels."""
    docs = _read_documents(spark, folder)
    model = fit_quality(docs, read_training_labels(spark, folder, QUALITY_HOLDOUT))
    return score_quality(docs, model).select(
        *_prediction_columns(QUALITY_HOLDOUT, QUALITY_THRESHOLD)
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _prediction_columns(holdout: Fold, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", holdout.holds().alias("held_out"), "score", predicted]


def _span_summary_columns(spans_col: str, kinds: list[str]) -> list[Column]:
    """Return a span count for each of ``kinds``, a SHA-256 of those spans, and all spans as text."""

    def filter_by_kind(selected_kinds: Iterable[str]) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    counts = [
        F.size(filter_by_kind([kind])).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(kinds)), 256)
    return [
        *counts,
        digest.alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
