"""Predict the language of each word and the dominant language of each text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.llm.common.arrays import parent_indices, find_runs
from metricmill.llm.common.batches import to_list_array, map_texts, to_struct_array
from metricmill.llm.common.frames import pack_rows, unpack_rows
from metricmill.llm.language.chain_crf import Chains, forward_backward
from metricmill.llm.language.features import LetterWords, word_features, word_scores
from metricmill.llm.language.training import LanguageModel

UNDETERMINED = "und"

# A model takes about a megabyte per language in each Python worker.
MAX_MODEL_BYTES = 256 << 20

# Budget per inference chunk: bytes of text multiplied by the number of languages.
CHUNK_BYTES_BY_LANGUAGES = 1 << 23

RESULT_TYPE = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<lang: string, start: long, end: long>>>"
)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to each row, based only on its ``text``.

    Forward-backward gives each word a probability for each language. ``lang_pred`` is the language
    with the highest mean probability, with ties broken alphabetically, and ``score`` is that mean.
    ``spans`` holds runs of words with the same top language, as half-open code point ranges.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Each text is a single chain regardless of length. Duplicate rows are
    each labelled in place, and empty input gives empty output. Other columns are preserved unless
    an output column has the same name. A model larger than ``MAX_MODEL_BYTES`` raises a
    ``ValueError`` instead of being broadcast.
    """
    if model.weights.nbytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(model.languages)} languages is too large to broadcast"
        )
    if model.languages:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
        result = map_texts(
            F.make_valid_utf8(F.col("text").cast("string")),
            lambda texts: _predict_languages(
                texts, LanguageModel(**broadcast_model.value)
            ),
            RESULT_TYPE,
            CHUNK_BYTES_BY_LANGUAGES // max(len(model.languages), 4),
        )
    else:
        result = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(RESULT_TYPE)
    labelled = pack_rows(docs, result.alias("result"))
    return unpack_rows(
        labelled, {name: f"result.{name}" for name in ("lang_pred", "score", "spans")}
    )


def _word_marginals(letter_words: LetterWords, model: LanguageModel) -> np.ndarray:
    scores = word_scores(
        word_features(letter_words.vocabulary, model.lexicon), model.weights
    )
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    chains = Chains(letter_words.counts)
    packed_marginals, _, _ = forward_backward(
        chains,
        emissions.take(letter_words.codes[chains.order], axis=0),
        np.exp(model.transitions).astype(emissions.dtype),
    )
    marginals = np.empty_like(packed_marginals)
    marginals[chains.order] = packed_marginals
    return marginals


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    letter_words = LetterWords(texts)
    marginals = _word_marginals(letter_words, model)
    text_indices = parent_indices(letter_words.counts)
    sums = np.stack(
        [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T], axis=1
    )
    languages = pa.array([*model.languages, UNDETERMINED])

    word_labels = marginals.argmax(axis=1)
    starts, sizes = find_runs(text_indices, word_labels)
    spans = letter_words.words.char_spans(
        letter_words.places[starts], letter_words.places[starts + sizes - 1] + 1
    )
    return to_struct_array(
        {
            "lang_pred": languages.take(
                np.where(letter_words.counts, sums.argmax(axis=1), len(languages) - 1)
            ),
            "score": np.minimum(
                sums.max(axis=1) / np.maximum(letter_words.counts, 1), 1.0
            ),
            "spans": to_list_array(
                to_struct_array({"lang": languages.take(word_labels[starts])} | spans),
                np.bincount(text_indices[starts], minlength=len(texts)),
            ),
        }
    )
