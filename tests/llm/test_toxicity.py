"""Tests for toxicity scoring. All abusive sentences are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelwise.llm.queries import toxicity_report
from panelwise.llm.toxicity import (
    SEED_TERMS,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    load_toxicity_model,
    save_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)
from tests.support import make_df, fixture_tables_path

DEFAULT_MODEL = ToxicityModel.from_terms(SEED_TERMS)
INSULTS = ["grulthax", "snorchel", "wrytch"]


def score_texts(*texts: str, model: ToxicityModel = DEFAULT_MODEL) -> list[dict]:
    return model.score(pa.array(texts)).to_pylist()


@pytest.mark.parametrize(
    "text, misspelled",
    [("You are an idiot.", 0), ("u id1ot", 1), ("what a PATHETHIK, wrthles post", 2)],
)
def test_detects_abuse_including_misspellings(text, misspelled):
    [row] = score_texts(text)
    assert row["score"] > 0.5 and row["n_misspelled"] == misspelled


def test_symbols_are_treated_as_letters_only_in_lexicon_matches():
    expected = {
        "so st*pid": (2, 1, 1),
        "plain words": (2, 0, 0),
        "B!tch, a$$hole and p@th*t*c b@st@rd": (5, 4, 1),
        "stupid!idiot": (2, 2, 0),
        "a **moron** wrote": (3, 1, 0),
        "mail someone@example.org about 2*3 and wh*re": (9, 1, 1),
        "an id!om": (3, 0, 0),
    }
    rows = score_texts(*expected)
    assert [(r["n_words"], r["n_hits"], r["n_misspelled"]) for r in rows] == list(
        expected.values()
    )
    assert rows == [score_texts(text)[0] for text in expected]


@pytest.mark.parametrize(
    "text",
    [
        'The note read "you stupid idiot" and was taken down.',
        "Der Satz „du idiot“ wurde gelöscht.",
        "Elle a lu « pathetic loser » hier.",
        "The word moron once was a medical term.",
    ],
)
def test_quoted_and_mentioned_terms_are_not_toxic(text):
    [row] = score_texts(text)
    assert row["score"] < 0.5 and row["n_quoted"] == row["n_hits"] > 0


def test_quote_context_does_not_leak_across_texts_or_past_closing_quotes():
    rows = score_texts(
        'he said "so', "stupid idiot", 'and" you', '"Fine", stupid idiot, "bye"'
    )
    assert [(row["evidence"], row["n_quoted"]) for row in rows] == [
        (0, 0),
        (2, 0),
        (0, 0),
        (2, 0),
    ]


def test_benign_words_similar_to_toxic_terms_do_not_match():
    assert (
        score_texts("You came closer to the shore where the whole idiom began")[0][
            "n_hits"
        ]
        == 0
    )


def test_fit_learns_terms_and_benign_spellings_without_overfitting_near_duplicates(
    spark, tmp_path
):
    rng = random.Random(0)

    def generate_with_terms(seed: int, terms: list[str]) -> str:
        words = generate_text(seed, 60).split()
        for term in terms:
            words.insert(rng.randrange(60), term)
        return " ".join(words)

    toxic = [generate_with_terms(seed, rng.choices(INSULTS, k=3)) for seed in range(40)]
    toxic += [f"{toxic[0]} passenger aboard {n}" for n in range(50)]
    clean = [
        generate_with_terms(seed, ["snorkel"] * (seed % 9 == 0))
        for seed in range(100, 500)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels = make_df(spark, labels, "doc_id bigint, toxic int")
    model = fit_toxicity(documents(spark, toxic + clean), labels)
    assert model.terms.keys() - set(SEED_TERMS) == set(INSULTS)
    save_toxicity_model(spark, model, str(tmp_path))
    assert load_toxicity_model(spark, str(tmp_path)) == model

    texts = [
        generate_with_terms(900, ["grulthaks", "wrytsh", "snorchel"]),
        generate_with_terms(901, ["snorkel"] * 3),
    ]
    filtered_docs = drop_toxic(documents(spark, [*texts, *EDGE_CASE_TEXTS]), model)
    assert [row.text for row in collect_by_doc_id(filtered_docs)] == [
        texts[1],
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, None)], [(0, 0), (1, 0), (1, 1), (None, 1)]]
)
def test_fit_falls_back_to_default_model_when_a_class_is_missing(spark, labels):
    docs = documents(spark, ["one text", "another text"])
    assert (
        fit_toxicity(docs, make_df(spark, labels, "doc_id bigint, toxic int"))
        == DEFAULT_MODEL
    )


def test_classifier_is_accurate_on_held_out_documents(spark):
    data_dir = fixture_tables_path("sf0.1")
    rows = toxicity_report(spark, data_dir).toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    holdout = rows[rows.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.9
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.005
