"""Tests that a text's score is bit-identical regardless of the other texts in its batch."""

import numpy as np
import pyarrow as pa
import pytest

from panelwise.llm.quality_model import QualityModel
from panelwise.llm.toxicity import SEED_TERMS, ToxicityModel
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

MODELS = {
    "toxicity": ToxicityModel.from_terms(SEED_TERMS),
    "quality": QualityModel(
        np.random.default_rng(0).normal(size=(1026, 8)).astype(np.float32)
    ),
}


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
@pytest.mark.parametrize("size", [1, 7])
def test_scores_are_independent_of_batch_size(model, size):
    # The insults are synthetic test data.
    texts = [
        f"{generate_text(n, 3 * n)} {'st*pid idiot ' * (n % 4)}" for n in range(40)
    ]
    texts = pa.array(texts + [text or "" for text in EDGE_CASE_TEXTS])
    batch_scores = [
        model.score(texts[start : start + size]) for start in range(0, len(texts), size)
    ]
    assert pa.concat_arrays(batch_scores).to_pylist() == model.score(texts).to_pylist()
