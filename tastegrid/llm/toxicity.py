"""Score toxicity with a factorization machine over hashed terms.

Individual terms have linear weights, and pairs of terms interact through latent factors. The model can therefore
learn that an insult combined with a group name is toxic even when neither is alone, which a linear model cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastegrid.functions.arrays import run_positions
from tastegrid.llm.examples import (
    MAX_SAMPLE_VALUES,
    collect_examples,
    prior_logit,
    sigmoid,
)
from tastegrid.llm.factorization import (
    FactorizationMachine,
    FactorizationSettings,
    TermSets,
    fit_factorization_machine,
)
from tastegrid.llm.hashing import combine_hashes, count_per_row, hash_slices
from tastegrid.llm.texts import CASE_FOLD_TABLE, Words, counts_to_offsets

# Word prefixes of these byte lengths serve as stems, so inflected and compound forms share features.
STEM_BYTES = (4, 6)

# A term's second occurrence in a text is a separate feature. Further occurrences are ignored.
MAX_TERM_COUNT = 2
MIN_DOC_FREQUENCY = 2

# Without labels, documents default to non-toxic.
TOXICITY_PRIOR = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``vocabulary`` holds the term hash of each factorization machine feature."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls, terms: pa.ListArray, labels: np.ndarray, settings: FactorizationSettings
    ) -> ToxicityModel:
        """Fit on each example's hashed terms, then prune terms whose weight and factors are all zero."""
        hashes, counts = np.unique(terms.flatten().to_numpy(), return_counts=True)
        vocabulary = hashes[counts >= MIN_DOC_FREQUENCY]
        bias = prior_logit(labels, TOXICITY_PRIOR)
        model = fit_factorization_machine(
            _index_terms(terms, vocabulary), len(vocabulary), labels, bias, settings
        )
        active_indices = np.union1d(
            np.flatnonzero(model.weights), np.flatnonzero(model.factors.any(axis=0))
        )
        weights = model.weights[active_indices]
        factors = model.factors[:, active_indices]
        return cls(
            vocabulary[active_indices],
            FactorizationMachine(model.bias, weights, factors),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.machine.logits(_index_terms(hashed_terms(texts), self.vocabulary))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = MAX_SAMPLE_VALUES,
    settings: FactorizationSettings = FactorizationSettings(),
) -> ToxicityModel:
    """Fit a model on a uniform sample of whole documents. ``labels`` holds ``(doc_id, label)``, with 1 for toxic.

    The sample is capped at ``max_rows`` documents and ``max_terms`` total terms. Null and empty texts have no
    terms and are scored by the bias alone. With a single class, no labels or empty input, the model gives every
    text the same score. A long text needs tens of times its size in memory.
    """
    return ToxicityModel.fit(
        *collect_examples(docs, labels, hashed_terms, "int", max_rows, max_terms),
        settings,
    )


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return 32-bit hashes of each text's words and stems, after ASCII case folding."""
    words = Words.of(texts, CASE_FOLD_TABLE)
    rows, hashes = [words.rows()], [words.hashes()]
    for length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= length)
        rows.append(rows[0][word_indices])
        hashes.append(
            ~hash_slices(
                words.data,
                words.starts[word_indices],
                np.full(len(word_indices), length),
            )
        )
    term_rows, terms, counts = count_per_row(
        np.concatenate(rows), np.concatenate(hashes)
    )
    capped = np.minimum(counts, MAX_TERM_COUNT)
    term_rows = np.repeat(term_rows, capped)
    terms = combine_hashes(np.repeat(terms, capped), run_positions(capped))
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(term_rows, minlength=len(texts))),
        terms.astype(np.int32),
    )


def _index_terms(terms: pa.ListArray, vocabulary: np.ndarray) -> TermSets:
    term_ids = (
        pc.index_in(terms.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    sizes = terms.value_lengths().to_numpy()
    return TermSets(
        np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), term_ids, sizes
    ).only(term_ids >= 0)
