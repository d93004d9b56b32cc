"""Score texts for toxicity using fuzzy lexicon matching and context weighting.

A word is a hit if its Levenshtein automaton accepts a lexicon term, including words obfuscated
with symbols. A hit is upweighted if second-person words appear nearby, and downweighted if it is
in quoted or reported speech. A logistic curve maps the summed weights and the text length to the
score.

The default model needs no labels. :func:`fit_toxicity` adapts it to a corpus: it adds terms in any
language, learns which fuzzy matches are false positives, and fits the curve.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass, replace
from functools import cached_property
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.llm.columns import iter_chunks, map_texts, with_struct_fields
from panelwise.llm.fuzzy_lexicon import MAX_EDITS, MAX_TERM_LETTERS, LexiconTrie
from panelwise.llm.labelled import sample_labelled_docs
from panelwise.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    normalize_texts,
    plain_words,
    split_words,
    utf8_bytes,
)
from panelwise.sources.inline import inline_table
from panelwise.sources.scratch import checkpoint
from panelwise.sources.sinks import write_result

# Common English insults used to seed every lexicon.
SEED_TERMS = """
    asshole bastard bitch cretin dickhead dimwit disgusting douchebag dumbass idiot imbecile jackass
    loser moron pathetic scum scumbag slut stupid wanker whore worthless
""".split()
# Benign English words within the allowed edit distance of a seed term.
FUZZY_MATCH_ALLOWLIST = """
    aesthetic apathetic banker batch birch botch bustard butch canker chore closer cum discussing
    disguising ditch empathetic hanker hitch idiom itch laser loner looser lose loses lover lower
    maroon mormon pitch poser scam scrum shore slot slum shut sum swum tanker walker wander where
    whole whose witch wore wordless
""".split()
# Context cues: words that address someone directly, and words that report speech or mention a term.
SECOND_PERSON_WORDS = (
    "you your youre yourself u ur du dich dein tu toi vous eres usted".split()
)
REPORTED_SPEECH_WORDS = """
    said says wrote writes called quote quoted quoting reported word words term slur insult
    sagte schrieb nannte wort dit écrit mot dijo escribió llamó palabra
""".split()
# Maps symbols used to evade filters to the letters they replace. An asterisk can be any letter, so
# it maps to a digit and costs one edit.
CHAR_SUBSTITUTIONS = str.maketrans("$@!*", "sai0")

CONTEXT_WORDS = 5
# Maximum distance between two quotation marks for a hit between them to count as quoted.
QUOTE_BYTES = 400
SECOND_PERSON_FACTOR = 2.5
QUOTE_FACTOR = 0.3
REPORTED_SPEECH_FACTOR = 0.3

SCORES_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "n_words": pa.int64(),
        "n_hits": pa.int64(),
        "n_misspelled": pa.int64(),
        "n_quoted": pa.int64(),
    }
)

_MODEL_SCHEMA = (
    "terms map<string, array<double>>, harmless array<string>, curve array<double>"
)
_MASK_PATTERN = "[$@!*]{1,2}"
_MASKED_WORD = re.compile(rf"\b\w++(?:{_MASK_PATTERN}\w++)++")
# Default weight multiplier per edit, also used as the prior when training on labels.
_EDIT_FACTOR = 0.8
# Matches below this weight are ignored, as they would only add noise in long texts.
_MIN_WEIGHT = 0.25
# Fraction of the required evidence a word needs by itself; spelling variants may supply the rest.
_OWN_EVIDENCE = 1 / 3
# Per-coefficient L2 penalty towards the default curve; the length feature has the largest scale.
_CURVE_REGULARIZATION = np.array([0.5, 0.5, 25.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic curve for scoring toxicity.

    ``terms`` maps each lower-case term to its weights at edit distances 0, 1 and 2. ``harmless``
    words are excluded from fuzzy matching. ``curve`` holds the intercept and the coefficients of
    ``ln(1 + evidence)`` and ``ln(1 + n_words)``.
    """

    terms: Mapping[str, tuple[float, ...]]
    harmless: tuple[str, ...] = tuple(FUZZY_MATCH_ALLOWLIST)
    curve: tuple[float, float, float] = (-3.5, 7.0, -0.7)

    @classmethod
    def from_terms(cls, terms: list[str]) -> Self:
        """Build an untrained model that weights all ``terms`` equally."""
        return cls(
            dict.fromkeys(
                terms, tuple(_EDIT_FACTOR**edits for edits in range(MAX_EDITS + 1))
            )
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a :data:`SCORES_TYPE` struct for each text."""
        texts = self._unmasked(
            normalize_texts(pc.replace_substring_regex(texts, r"«\pZ|[“”„«»]", '"'))
        )
        words = split_words(texts, ALPHANUMERIC)
        weights, is_exact = self._word_weights(words.vocabulary)
        hits = np.flatnonzero((weights > 0)[words.ids])

        is_quoted = _in_quotes(texts, words, hits)
        is_reported = _has_cue_in_context(words, hits, REPORTED_SPEECH_WORDS)
        is_second_person = (
            _has_cue_in_context(words, hits, SECOND_PERSON_WORDS) & ~is_quoted
        )
        context_factors = (
            QUOTE_FACTOR**is_quoted
            * REPORTED_SPEECH_FACTOR**is_reported
            * SECOND_PERSON_FACTOR**is_second_person
        )

        def sum_by_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(words.owners[hits], values, len(texts))

        evidence = sum_by_text(weights[words.ids[hits]] * context_factors)
        # Avoid a matrix product, whose rounding would make a text's score depend on its batch.
        logits = (_build_design_matrix(evidence, words.counts) * self.curve).sum(axis=1)
        score = _sigmoid(logits) * (evidence > 0)
        counts = (
            sum_by_text(None),
            sum_by_text(~is_exact[words.ids[hits]]),
            sum_by_text(is_quoted | is_reported),
        )
        columns = zip(
            (score, evidence, words.counts, *counts), SCORES_TYPE, strict=True
        )
        arrays = [pa.array(values).cast(field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=list(SCORES_TYPE))

    @cached_property
    def _trie(self) -> LexiconTrie:
        return LexiconTrie(list(self.terms))

    def _unmasked(self, texts: pa.Array) -> pa.Array:
        """Apply :data:`CHAR_SUBSTITUTIONS` where it yields a hit; other symbols stay delimiters."""
        has_mask = pc.match_substring_regex(texts, rf"[\pL\pN]{_MASK_PATTERN}[\pL\pN]")
        rows = texts.filter(has_mask).to_pylist()
        masked_words = [set(_MASKED_WORD.findall(text)) for text in rows]
        unmasked = {
            word: word.translate(CHAR_SUBSTITUTIONS)
            for word in set().union(*masked_words)
        }
        weights, _ = self._word_weights(pa.array(unmasked.values(), pa.large_string()))
        hits = {word: unmasked[word] for word in compress(unmasked, weights)}
        for i, words in enumerate(masked_words):
            if words & hits.keys():
                rows[i] = _MASKED_WORD.sub(
                    lambda match: hits.get(match[0], match[0]), rows[i]
                )
        return (
            pc.replace_with_mask(texts, has_mask, pa.array(rows, texts.type))
            if hits
            else texts
        )

    def _word_weights(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's highest match weight and whether it matches a term exactly."""
        word_ids, term_ids, edits = self._trie.matches(vocabulary)
        is_allowlisted = _is_in(vocabulary.take(word_ids), self.harmless) & (edits > 0)
        term_weights = np.array(list(self.terms.values())).reshape(-1, MAX_EDITS + 1)
        weights = np.zeros(len(vocabulary))
        is_exact = np.zeros(len(vocabulary), bool)
        np.maximum.at(
            weights, word_ids, term_weights[term_ids, edits] * ~is_allowlisted
        )
        is_exact[word_ids[edits == 0]] = True
        return weights, is_exact


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its supporting metrics, based only on ``text``.

    ``evidence`` sums the weights of the ``n_hits`` among ``n_words``. Of the hits, ``n_misspelled``
    are fuzzy matches and ``n_quoted`` are quoted or reported. Every row is kept and scored
    independently, regardless of length. Texts without a hit, including null and empty ones, score 0.
    """
    model = model or ToxicityModel.from_terms(SEED_TERMS)
    return with_struct_fields(docs, map_texts(model.score, SCORES_TYPE))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that :func:`score_toxicity` scores below ``threshold``."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, label: str = "toxic", max_rows: int = 16_000
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents from :func:`sample_labelled_docs`.

    The seed terms are extended with every word that is significantly associated with toxic texts,
    alone or pooled with its spelling variants. The sample's vocabulary therefore bounds the model
    size. Returns the default model unless both classes are present.
    """
    sample = sample_labelled_docs(docs, labels, label, max_rows)
    counts = checkpoint(_count_docs_by_word(sample))
    toxic_total, clean_total, n_tested = counts.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean >= 2)"
    ).first()
    if not toxic_total or not clean_total:
        return ToxicityModel.from_terms(SEED_TERMS)

    # Correct for multiple testing: about the highest log-likelihood ratio expected by chance
    # among this many words is used as the threshold.
    base_rate = toxic_total / (toxic_total + clean_total)
    min_llr = math.log(1 + n_tested)
    llr = _log_likelihood_ratio(base_rate)
    eligible = counts.filter(
        f"toxic >= greatest(2, clean) AND length(word) <= {MAX_TERM_LETTERS}"
    )
    candidate_rows = (
        eligible.filter(llr >= _OWN_EVIDENCE * min_llr).select("word").collect()
    )
    candidates = sorted({*SEED_TERMS, *(row.word for row in candidate_rows)})

    variants = checkpoint(_match_spelling_variants(counts, candidates))
    terms = dict(ToxicityModel.from_terms(SEED_TERMS).terms)
    for row in _evidence_by_term(variants, llr).collect():
        if row.surprise >= min_llr or row.term in SEED_TERMS:
            terms[row.term] = _term_weights(row.term, row.by_edits)
    benign = variants.filter(
        F.col("term").isin(*terms) & F.expr("edits > 0 AND clean >= toxic")
    )
    clean_counts = dict(benign.select("word", "clean").distinct().collect())

    def build_model(min_clean_docs: int) -> ToxicityModel:
        allowlist = {
            *FUZZY_MATCH_ALLOWLIST,
            *(word for word in clean_counts if clean_counts[word] >= min_clean_docs),
        }
        return ToxicityModel(dict(sorted(terms.items())), tuple(sorted(allowlist)))

    # When fitting the curve, leave words seen in only one clean text off the allowlist to simulate
    # the unseen words in new clean texts.
    return replace(
        build_model(1),
        curve=_fit_logistic_curve(score_toxicity(sample, build_model(2))),
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model as a single-row Parquet table."""
    write_result(inline_table(spark, [astuple(model)], _MODEL_SCHEMA), path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by :func:`save_toxicity_model`."""
    terms, allowlist, curve = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    weights = {term: tuple(by_edits) for term, by_edits in terms.items()}
    return ToxicityModel(weights, tuple(allowlist), tuple(curve))


def _is_in(words: pa.Array, values: list[str] | tuple[str, ...]) -> np.ndarray:
    return pc.is_in(words, pa.array(values, words.type)).to_numpy(zero_copy_only=False)


def _has_cue_in_context(
    words: TokenizedTexts, hits: np.ndarray, cues: list[str]
) -> np.ndarray:
    """Return whether each hit's context window contains any of ``cues``."""
    text_ids = words.owners[hits, None]
    window = hits[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    window = window.clip(words.bounds[text_ids], words.bounds[text_ids + 1] - 1)
    return _is_in(words.vocabulary, cues)[words.ids[window]].any(axis=1)


def _in_quotes(texts: pa.Array, words: TokenizedTexts, hits: np.ndarray) -> np.ndarray:
    """Return whether each hit is in quotes. The opening quote must directly precede a word."""
    data, offsets = utf8_bytes(texts)
    quote_offsets = np.concatenate(
        [[-1], np.flatnonzero(data == ord('"')), [len(data)]]
    )
    next_quote = quote_offsets.searchsorted(words.starts[hits])
    text_ids = words.owners[hits]
    quote_start = quote_offsets[next_quote - 1]
    quote_end = quote_offsets[next_quote]
    is_opening = (
        words.starts[words.starts.searchsorted(quote_start + 1)] == quote_start + 1
    )
    in_same_text = (quote_start >= offsets[text_ids]) & (
        quote_end < offsets[text_ids + 1]
    )
    return is_opening & in_same_text & (quote_end - quote_start <= QUOTE_BYTES)


def _build_design_matrix(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words)], axis=1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_curve(scored: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression on texts with hits, regularized towards the default curve."""
    rows = (
        scored.filter("evidence > 0")
        .select("draw", "evidence", "n_words", "label")
        .toArrow()
    )
    _, evidence, n_words, label = (
        column.to_numpy() for column in rows.sort_by("draw").columns
    )
    features = _build_design_matrix(evidence, n_words)
    coefs = np.array(ToxicityModel.curve)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (probs - label) + _CURVE_REGULARIZATION * (
            coefs - ToxicityModel.curve
        )
        hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(
            _CURVE_REGULARIZATION
        )
        step = np.linalg.solve(hessian, gradient)
        # Damp the Newton step so that no logit changes by more than 1, to avoid overshooting.
        coefs -= step / np.abs(features @ step).max(initial=1)
    return tuple(coefs.round(6).tolist())


def _count_docs_by_word(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each ``word``.

    Toxic documents in which a word has the same adjacent word are counted once in total. Otherwise
    every rare word in a heavily duplicated toxic document would look like an insult.
    """
    schema = "word string, before bigint, after bigint, texts bigint"
    contexts = (
        sample.filter("label = 1")
        .select("text")
        .mapInArrow(_iter_first_occurrences, schema)
    )
    contexts = contexts.groupBy("word", "before", "after").agg(
        F.sum("texts").alias("texts")
    )
    bigram_counts = (
        F.sum("texts").over(Window.partitionBy("word", side))
        for side in ("before", "after")
    )
    toxic = contexts.select(
        "word", (F.col("texts") / F.greatest(*bigram_counts)).alias("toxic")
    )
    clean = sample.filter("label = 0").select("text")
    clean = clean.mapInArrow(_iter_doc_frequencies, "word string, clean bigint")
    return (
        toxic.unionByName(clean, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.expr("round(nvl(sum(toxic), 0), 6) AS toxic"),
            F.expr("nvl(sum(clean), 0) AS clean"),
        )
    )


def _iter_first_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    """Yield each tokenized chunk with the position of each word's first occurrence per text."""
    for batch in batches:
        for words in map(plain_words, iter_chunks(batch["text"])):
            keys = words.owners * len(words.vocabulary) + words.ids
            yield words, np.unique(keys, return_index=True)[1]


def _iter_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words, positions in _iter_first_positions(batches):
        hashes = words.vocabulary_hashes.view(np.int64)[words.ids]
        text_ids = words.owners[positions]
        yield pa.record_batch(
            {
                "word": words.vocabulary.take(words.ids[positions]).cast("string"),
                "before": hashes[np.maximum(positions - 1, words.bounds[text_ids])],
                "after": hashes[
                    np.minimum(positions + 1, words.bounds[text_ids + 1] - 1)
                ],
                "texts": np.ones_like(positions),
            }
        )


def _iter_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words, positions in _iter_first_positions(batches):
        doc_counts = np.bincount(words.ids[positions])
        yield pa.record_batch(
            {"word": words.vocabulary.cast("string"), "clean": doc_counts}
        )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the one-sided log-likelihood ratio of ``toxic`` and ``clean`` versus ``base_rate``."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(count: Column, rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((toxic + clean) * rate))
        ).otherwise(0)

    llr = F.when(
        toxic > (toxic + clean) * base_rate,
        llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate),
    )
    return F.round(llr.otherwise(0), 6).alias("surprise")


def _match_spelling_variants(counts: DataFrame, terms: list[str]) -> DataFrame:
    """Return the rows of ``counts`` whose word matches a ``term``, with the number of ``edits``."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = LexiconTrie(terms)
        for batch in batches:
            word_ids, term_ids, edits = trie.matches(batch["word"])
            matched = batch.take(word_ids).append_column(
                "term", pa.array(terms).take(term_ids)
            )
            yield matched.append_column("edits", pa.array(edits))

    schema = "word string, toxic double, clean bigint, term string, edits bigint"
    return counts.mapInArrow(match_batches, schema)


def _evidence_by_term(variants: DataFrame, llr: Column) -> DataFrame:
    """Return each term's counts by edit distance and its highest ``llr`` at any distance cutoff."""
    by_edits = variants.groupBy("term", "edits").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.count("*").alias("spellings"),
        F.expr("count_if(toxic > clean)").alias("toxic_spellings"),
    )
    window = Window.partitionBy("term").orderBy("edits")
    cumulative = by_edits.withColumn("own", F.struct("*")).withColumns(
        {name: F.sum(name).over(window) for name in ("toxic", "clean")}
    )
    return cumulative.groupBy("term").agg(
        F.max(F.when(F.expr("toxic >= clean"), llr).otherwise(0)).alias("surprise"),
        F.collect_list("own").alias("by_edits"),
    )


def _term_weights(term: str, by_edits: list[Row]) -> tuple[float, ...]:
    """Return a term's smoothed precision, scaled by its share of toxic variants per distance."""
    stats = {row.edits: row for row in by_edits}
    toxic, clean = (stats[0].toxic, stats[0].clean) if 0 in stats else (0, 0)
    weights = [(toxic + (1 if term in SEED_TERMS else 0.5)) / (toxic + clean + 1)]
    for edits in range(1, MAX_EDITS + 1):
        n_toxic, n_variants = (
            (stats[edits].toxic_spellings, stats[edits].spellings)
            if edits in stats
            else (0, 0)
        )
        weights.append(weights[0] * (n_toxic + _EDIT_FACTOR**edits) / (n_variants + 1))
    return tuple(
        round(weight, 4) if weight >= _MIN_WEIGHT else 0.0 for weight in weights
    )
