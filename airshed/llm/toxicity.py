"""Compression-based toxicity scoring: the bytes saved by compressing a text with a toxic Zstandard dictionary.

Texts are compressed in windows. Each word is encoded as an 8-byte word hash and an 8-byte stem hash, so that
dictionaries match only whole words and stems. Stems let the model recognise unseen inflections of an insult.

One dictionary is trained on windows from toxic texts and one on windows from non-toxic texts. Most of a toxic
text is non-toxic too, so much of the difference between the two is noise. A second, sharpened pair reduces it:
both use the non-toxic dictionary as a base, and only one adds the tokens that discriminate toxic texts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import text_or_empty
from airshed.llm.frames import stored, add_result_columns
from airshed.llm.words import hash_shingles, hash_stems, normalize_text, slice_batches
from airshed.models.solvers import ridge_logistic

THRESHOLD = 0.3
MAX_CLASS_ROWS = 5_000
MAX_CLASS_BYTES = 16 * 2**20
WINDOW_WORDS = 64
STEM_LENGTH = 5
WORD, STEM = 0, 1  # Column indices of an encoded text.
DICTIONARY_BYTES = 8_192
FOLDS = 4
MIN_LIFT = 10
MIN_EVIDENCE = 10
# Zstandard leaves input uncompressed unless it saves enough space, and skips match search in the trailing bytes.
PADDING = b"-" * 64
# The trainer requires at least this many samples, so these are appended to every training set.
PADDING_SAMPLES = [PADDING] * 8
N_FEATURES = 5


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of a toxic and a non-toxic dictionary, used to compare compressed sizes."""

    toxic: bytes = b""
    ordinary: bytes = b""


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionary pairs and the logistic regression weights that map their savings to a probability."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    by_class: DictionaryPair = DictionaryPair()
    sharpened: DictionaryPair = DictionaryPair()


def _encode_texts(texts: pa.Array) -> list[np.ndarray]:
    return hash_stems(normalize_text(texts), STEM_LENGTH)


def _split_windows(words: np.ndarray) -> list[bytes]:
    return [
        words[start : start + WINDOW_WORDS].tobytes()
        for start in range(0, len(words), WINDOW_WORDS)
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=16,
        hash_log=17,
        chain_log=16,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_savings_scorer(dictionaries: DictionaryPair) -> Callable[[bytes], int]:
    compress_toxic = _build_compressor(dictionaries.toxic).compress
    compress_nontoxic = _build_compressor(dictionaries.ordinary).compress
    return lambda window: len(compress_nontoxic(window)) - len(compress_toxic(window))


def _extract_features(
    texts: Sequence[np.ndarray], by_class: DictionaryPair, sharpened: DictionaryPair
) -> np.ndarray:
    """Return the bytes saved by the toxic dictionaries for each text, on a signed log scale.

    The features are the maximum and mean savings per window for both pairs, plus the total for the sharpened pair.
    """
    class_scorer = _build_savings_scorer(by_class)
    sharpened_scorer = _build_savings_scorer(sharpened)
    features = []
    for words in texts:
        windows, n_windows = [
            window + PADDING for window in _split_windows(words)
        ], max(len(words) / WINDOW_WORDS, 1)
        class_savings = list(map(class_scorer, windows))
        sharp_savings = [max(sharpened_scorer(window), 0) for window in windows]
        features += [
            max(class_savings, default=0),
            sum(class_savings) / n_windows,
            max(sharp_savings, default=0),
            sum(sharp_savings) / n_windows,
            sum(sharp_savings),
        ]
    savings = np.reshape(features, (-1, N_FEATURES))
    return np.sign(savings) * np.log1p(np.abs(savings))


def _mark_novel_words(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Flag words that both end and start a previously unseen 4-gram, to deduplicate passages for training."""
    padding = np.zeros(3, np.uint64)
    shingles = hash_shingles(
        np.concatenate([padding, *(text[:, WORD] for text in texts), padding]), 4
    )
    order = shingles.argsort(kind="stable")
    shingles.sort()
    is_new = np.empty(len(shingles), bool)
    is_new[order] = np.r_[True, shingles[1:] != shingles[:-1]]
    return np.split(
        is_new[:-3] & is_new[3:], np.cumsum([len(text) for text in texts])[:-1]
    )


def _select_discriminative_codes(toxic: np.ndarray, nontoxic: np.ndarray) -> np.ndarray:
    """Filter the toxic token hashes to those that meet both the lift and the significance threshold."""
    unique_codes, toxic_counts = np.unique(toxic, return_counts=True)
    nontoxic = np.sort(nontoxic)
    nontoxic_counts = np.searchsorted(
        nontoxic, unique_codes, "right"
    ) - np.searchsorted(nontoxic, unique_codes)
    toxic_rate = (len(toxic) + 1) / (len(toxic) + len(nontoxic) + 2)
    totals = toxic_counts + nontoxic_counts
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_counts / totals / toxic_rate
    ) + nontoxic_counts * np.log(
        np.maximum(nontoxic_counts, 1) / totals / (1 - toxic_rate)
    )
    is_discriminative = (log_likelihood_ratio >= MIN_EVIDENCE) & (
        toxic_counts / toxic_rate >= MIN_LIFT * nontoxic_counts / (1 - toxic_rate)
    )
    return toxic[np.asarray(pc.is_in(toxic, pa.array(unique_codes[is_discriminative])))]


def _train_dictionary(words: np.ndarray) -> bytes:
    samples = _split_windows(words) + PADDING_SAMPLES
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=16, d=8, split_point=1.0
    ).as_bytes()


def _train_dictionaries(
    texts: Sequence[np.ndarray],
    novel_masks: Sequence[np.ndarray],
    is_toxic: np.ndarray,
    is_nontoxic: np.ndarray,
) -> tuple[DictionaryPair, DictionaryPair]:
    """Train the per-class and sharpened dictionary pairs on the novel words of the selected texts."""

    def select_novel_words(is_selected: np.ndarray) -> np.ndarray:
        parts = (
            text[mask] for text, mask in compress(zip(texts, novel_masks), is_selected)
        )
        return np.concatenate([np.empty((0, 2), np.uint64), *parts])

    toxic = select_novel_words(is_toxic)
    nontoxic = select_novel_words(is_nontoxic)
    by_class = DictionaryPair(_train_dictionary(toxic), _train_dictionary(nontoxic))
    discriminative = b"".join(
        _train_dictionary(
            _select_discriminative_codes(toxic[:, column], nontoxic[:, column])
        )
        for column in (WORD, STEM)
    )
    # Zstandard tunes its search to the dictionary size. Equalise the sizes with reversed bytes, which match no word.
    return by_class, DictionaryPair(
        discriminative + by_class.ordinary, discriminative[::-1] + by_class.ordinary
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample deduplicated, untruncated texts in deterministic hash order, within per-class row and byte limits."""
    toxic, nontoxic = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        for label in (True, False)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(nontoxic)), "doc_id"
    )
    deduped = texts.groupBy(F.make_valid_utf8(text_or_empty()).alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    candidates = stored(
        deduped.filter(F.octet_length("text") <= max_bytes).withColumn(
            "draw", F.xxhash64("text")
        )
    )

    within_limits = F.lit(False)
    for label in (True, False):
        in_class = F.col("toxic") == label
        sizes = (
            candidates.filter(in_class)
            .select("draw", F.octet_length("text"))
            .orderBy("draw")
            .limit(max_rows)
            .collect()
        )
        if count := np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_bytes, "right"
        ):
            within_limits |= in_class & (F.col("draw") <= sizes[count - 1]["draw"])
    return candidates.filter(within_limits).repartition(1).sortWithinPartitions("draw")


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the dictionaries and logistic weights, adjusted to balanced classes. Yield nothing if a class is missing."""
    texts, is_toxic = [], np.empty(0, bool)
    for batch in batches:
        texts += [
            words
            for chunk in slice_batches([batch["text"]])
            for words in _encode_texts(chunk)
        ]
        is_toxic = np.append(is_toxic, batch["toxic"].to_numpy(zero_copy_only=False))
    if is_toxic.all() or not is_toxic.any():
        return
    novel_masks = _mark_novel_words(texts)

    features = np.empty((len(texts), N_FEATURES))
    for fold in range(FOLDS):
        is_held_out = np.arange(len(texts)) % FOLDS == fold
        fold_pairs = _train_dictionaries(
            texts, novel_masks, is_toxic & ~is_held_out, ~is_toxic & ~is_held_out
        )
        features[is_held_out] = _extract_features(
            list(compress(texts, is_held_out)), *fold_pairs
        )
    weights = ridge_logistic(features, is_toxic.astype(float))
    weights[0] -= math.log(is_toxic.sum() / (~is_toxic).sum())
    pairs = [
        [pair.toxic, pair.ordinary]
        for pair in _train_dictionaries(texts, novel_masks, is_toxic, ~is_toxic)
    ]
    yield pa.record_batch({"pairs": [pairs], "weights": [weights]})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_class_rows: int = MAX_CLASS_ROWS,
    max_class_bytes: int = MAX_CLASS_BYTES,
) -> ToxicityModel:
    """Train the dictionaries and calibrate them on a sample of the labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic``. The sample holds at most ``max_class_rows`` untruncated
    texts and ``max_class_bytes`` per class, and is fitted in a single task. Calibration uses out-of-fold features
    and is adjusted to the class prior of the full label set. Label rows with nulls are dropped, and conflicting
    labels resolve to toxic. If the sample lacks either class, the model always predicts the smoothed toxic rate.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = stored(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    n_toxic, n_nontoxic = doc_labels.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    prior = math.log((n_toxic + 0.1) / (n_nontoxic + 0.9))

    sample = _sample_training_data(docs, doc_labels, max_class_rows, max_class_bytes)
    fits = sample.mapInArrow(
        _fit_sample, "pairs array<array<binary>>, weights array<double>"
    ).collect()
    if not fits:
        return ToxicityModel(prior)
    pairs, (intercept, *weights) = fits[0]
    return ToxicityModel(
        intercept + prior,
        tuple(weights),
        *(DictionaryPair(*map(bytes, pair)) for pair in pairs),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` probability and an ``is_toxic`` flag for scores at or above ``threshold``.

    Scores depend only on the text, not on the document id. Null or empty texts get all-zero features.
    Texts are compressed window by window and are never truncated.
    """

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            features = _extract_features(
                _encode_texts(texts), model.by_class, model.sharpened
            )
            log_odds = model.intercept + (features * model.weights).sum(axis=1)
            yield pa.array((1 + np.tanh(log_odds / 2)) / 2)

    score = predict_probability(F.make_valid_utf8(text_or_empty()))
    return add_result_columns(
        docs, score, lambda value: {"toxicity": value, "is_toxic": value >= threshold}
    )
