"""Train the word-level CRF from document-level language labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.llm.common.arrays import sizes_to_offsets, parent_indices, concat_ranges
from metricmill.llm.common.frames import training_sample
from metricmill.llm.common.lbfgs import minimize
from metricmill.llm.language.chain_crf import Chains, forward_backward
from metricmill.llm.language.features import (
    Features,
    LetterWords,
    tokenize_vocabulary,
    n_slots,
    word_features,
    word_scores,
)
from metricmill.storage.workspace import materialize

TRAINING_DOCS = 2000
TRAINING_CHAINS = 1600

# Minimum number of occurrences in the sample for a word to be included in the lexicon.
MIN_LEXICON_COUNT = 3

# Splits a whole text into runs, at whitespace where possible. Training chains concatenate runs.
RUN_PATTERN = r"(?s).{1,120}(?:\s|\z)|.{120}"
RUNS_PER_CHAIN = 4
L2_PENALTY = 10.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF with ``weights[slot, language]`` and log-space ``transitions[from, to]``."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_docs: int = TRAINING_DOCS,
    max_chains: int = TRAINING_CHAINS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Documents have no annotated language switches, so transitions are learned from synthetic chains:
    texts are split into runs of words, and runs from different documents are concatenated. The
    sample has at most ``max_chains`` chains from at most ``max_docs`` documents, stratified evenly
    by language. Raises a ``ValueError`` if the number of languages exceeds the sample size.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    sample_hash = F.xxhash64(F.lit(seed), "text")
    labelled = docs.select(
        F.col("lang").cast("string"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    ).filter(F.col("lang").isNotNull() & has_letter)
    run_col = F.explode(F.regexp_extract_all("text", F.lit(RUN_PATTERN), 0)).alias(
        "text"
    )
    runs = training_sample(labelled, sample_hash, max_docs, by="lang").select(
        "lang", run_col
    )
    runs = materialize(runs.filter(has_letter).distinct())
    sample = training_sample(
        runs, sample_hash, max_chains * RUNS_PER_CHAIN, by="lang"
    ).toArrow()
    return _fit(sample.sort_by([("lang", "ascending"), ("text", "ascending")]), seed)


def _fit(sample: pa.Table, seed: int) -> LanguageModel:
    encoded = sample["lang"].combine_chunks().dictionary_encode()
    languages = encoded.dictionary.to_pylist()
    n = len(encoded.dictionary)
    letter_words = LetterWords(sample["text"])
    if not len(letter_words.codes):
        lexicon = np.zeros(0, np.uint64)
        return LanguageModel(
            languages, lexicon, np.zeros((n_slots(lexicon), n)), np.zeros((n, n))
        )

    is_frequent = (
        np.bincount(letter_words.codes, minlength=len(letter_words.vocabulary))
        >= MIN_LEXICON_COUNT
    )
    lexicon = np.unique(
        tokenize_vocabulary(letter_words.vocabulary).hashes()[is_frequent]
    )
    features = word_features(letter_words.vocabulary, lexicon)
    used_slots = np.unique(np.concatenate([slots for slots, _ in features]))
    compact_features = [
        (np.searchsorted(used_slots, slots), counts) for slots, counts in features
    ]

    word_indices, chains = _build_training_chains(
        letter_words.counts, np.random.default_rng(seed)
    )
    labels = np.repeat(encoded.indices.to_numpy(), letter_words.counts)[word_indices]
    weights = np.zeros((n_slots(lexicon), n), np.float32)
    weights[used_slots], transitions = _maximize_likelihood(
        chains,
        letter_words.codes[word_indices],
        labels,
        compact_features,
        (len(used_slots), n),
    )
    return LanguageModel(languages, lexicon, weights, transitions)


def _build_training_chains(
    run_lengths: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, Chains]:
    """Randomly group runs into chains; return the word indices in packed order and the chains."""
    run_order = rng.permutation(len(run_lengths))
    sizes = run_lengths[run_order]
    starts = sizes_to_offsets(run_lengths)[run_order]
    chains = Chains(
        np.diff(sizes_to_offsets(sizes)[:-1:RUNS_PER_CHAIN], append=sizes.sum())
    )
    return concat_ranges(sizes, starts)[chains.order], chains


def _maximize_likelihood(
    chains: Chains,
    codes: np.ndarray,
    labels: np.ndarray,
    features: list[Features],
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights of the given shape and transition weights, with L2 regularization."""
    n_features, n = shape
    observed_transitions = np.zeros((n, n))
    for prev_step, step in chains.links():
        np.add.at(observed_transitions, (labels[prev_step], labels[step]), 1)
    all_slots = np.concatenate([slots for slots, _ in features])
    word_indices = np.concatenate([parent_indices(counts) for _, counts in features])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(parameters.reshape(-1, n), [n_features])
        scores = word_scores(features, weights)
        scores -= scores.max(axis=1, keepdims=True)
        residuals, expected_transitions, log_partition = forward_backward(
            chains, np.exp(scores).take(codes, axis=0), np.exp(transitions)
        )
        observed_score = (
            scores[codes, labels].sum() + (observed_transitions * transitions).sum()
        )
        residuals[np.arange(len(labels)), labels] -= 1
        word_grads = (
            np.bincount(codes, residual, len(scores)) for residual in residuals.T
        )
        feature_grads = [
            np.bincount(all_slots, grad[word_indices], n_features)
            for grad in word_grads
        ]
        gradient = np.vstack(
            [
                np.stack(feature_grads, axis=1),
                expected_transitions - observed_transitions,
            ]
        )
        penalty = L2_PENALTY * parameters @ parameters / 2
        return (
            log_partition - observed_score + penalty,
            gradient.ravel() + L2_PENALTY * parameters,
        )

    fitted = minimize(loss_and_gradient, (n_features + n) * n, tolerance=1e-3)
    return np.split(fitted.reshape(-1, n), [n_features])
