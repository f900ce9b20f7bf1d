"""A convolutional text classifier (Kim, 2014) implemented in NumPy.

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so
the model generalizes to unseen forms of a known stem. The vectors pass through convolution filters
of several widths, global max pooling, and a logistic output unit.

Max pooling propagates the gradient to only one position per filter, so a randomly initialized model
would rarely find the few informative words in a long text. Each vector therefore also has static
channels holding polarity scores, which measure how confidently the word and its stems of several
lengths are associated with the positive class.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablesync.llm.arrays import HashIndex, expand_segments, mix64
from tablesync.llm.words import Words, tokenize_alphanumeric

Weights = dict[str, np.ndarray]
Inputs = tuple[np.ndarray, np.ndarray]

_STEM_BYTES = (4, 5, 6, 7)
_FIXED_CHANNELS = 1 + len(_STEM_BYTES)
_WORDS_PER_BLOCK = 8192
_TEXTS_PER_BATCH = 256
_DENSE_PARAMETERS = ("filters", "filter_bias", "output", "output_bias")


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters.

    Small datasets are trained beyond ``epochs``, up to ``max_epochs``, to reach ``min_steps``.
    """

    buckets: int = 1 << 17
    dimensions: int = 6
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    min_steps: int = 300
    max_epochs: int = 50
    batch_texts: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


class Classifier:
    """A trained CNN text classifier."""

    def __init__(self, config: NetworkConfig, weights: Weights):
        self._network, self._weights = config, weights
        self._leaning = HashIndex(weights["leaning_hashes"])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        inputs = _encode_inputs(
            tokenize_alphanumeric(texts), self._network, self._known_leanings
        )
        pooled = (
            _max_pool(self._weights, _build_windows(self._weights, *example))[0]
            for example in inputs
        )
        return np.array(
            [_output_probability(self._weights, activations) for activations in pooled]
        )

    def _known_leanings(self, hashes: np.ndarray) -> np.ndarray:
        polarities = np.zeros(len(hashes), np.float32)
        found, indices = self._leaning.find(hashes)
        polarities[found] = self._weights["leanings"][indices]
        return polarities


def train(
    texts: Sequence[str], labels: Sequence[int], config: NetworkConfig
) -> Weights:
    """Train the network by gradient descent on class-balanced mini-batches.

    If either class is missing, training is skipped and the model scores every text as 0.
    """
    rng, labels = np.random.default_rng(config.seed), np.array(labels, np.int64)
    weights, filter_mask = _initialize_weights(config, rng)
    if not 0 < labels.sum() < len(labels):
        return weights | {"output_bias": np.array([-np.inf], np.float32)}
    examples, polarity_table = _build_training_examples(texts, labels, config)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = {
        name: np.zeros((2, *weights[name].shape), np.float32)
        for name in _DENSE_PARAMETERS
    }
    num_batches = len(labels) // config.batch_texts + 1
    num_steps = max(
        config.epochs * num_batches,
        min(config.min_steps, config.max_epochs * num_batches),
    )
    for step in range(1, num_steps + 1):
        lr_decay = 1 - step / (num_steps + 1)
        gradients = {name: np.zeros_like(weights[name]) for name in _DENSE_PARAMETERS}
        for label in np.arange(config.batch_texts) % 2:
            example = examples[rng.choice(indices_by_label[label])]
            _backpropagate(
                weights, gradients, *example, label, config.embedding_rate * lr_decay
            )
        gradients["filters"] *= filter_mask
        for name in _DENSE_PARAMETERS:
            update = _adam_step(
                moments[name], gradients[name] / config.batch_texts, step
            )
            weights[name] -= config.learning_rate * lr_decay * update
    return weights | polarity_table


def _word_and_stem_hashes(words: Words) -> Iterator[np.ndarray]:
    """Yield the full-word hashes, followed by the stem hashes for each stem length."""
    yield words.hashes()
    for length in _STEM_BYTES:
        # Salt the hash so a truncated prefix differs from a complete word with the same bytes.
        yield words.hashes(length) + (2 * length + (words.lengths > length)).view(
            np.uint64
        )


def _encode_inputs(
    words: Words,
    config: NetworkConfig,
    get_polarities: Callable[[np.ndarray], np.ndarray],
) -> list[Inputs]:
    """Encode each text as two embedding bucket indices and the static channels for each word."""
    term_hashes = list(_word_and_stem_hashes(words))
    buckets = (np.column_stack(term_hashes[:2]) % config.buckets).astype(np.int32)
    polarities = np.column_stack([get_polarities(hashes) for hashes in term_hashes])
    split_indices = words.bounds[1:-1]
    return list(
        zip(np.split(buckets, split_indices), np.split(polarities, split_indices))
    )


def _initialize_weights(
    config: NetworkConfig, rng: np.random.Generator
) -> tuple[Weights, np.ndarray]:
    """Return random initial weights and a mask that restricts each filter to its width."""
    channels = config.dimensions + _FIXED_CHANNELS
    max_width = max(config.widths)
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = np.arange(max_width * channels) // channels < widths[:, None]
    filters = rng.normal(0, 0.1, (len(widths), max_width, channels))
    filters[:, :, :_FIXED_CHANNELS] = rng.uniform(
        0, 1, (len(widths), max_width, _FIXED_CHANNELS)
    )
    weights = {
        "embeddings": rng.normal(0, 0.01, (config.buckets, config.dimensions)),
        "filters": filters.reshape(len(widths), -1) * filter_mask,
        "filter_bias": np.zeros(len(widths)),
        "output": np.full(len(widths), 0.1),
        "output_bias": np.array([-2.0]),
        "leanings": np.zeros(0),
    }
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    return weights | {"leaning_hashes": np.zeros(0, np.uint64)}, filter_mask


def _build_training_examples(
    texts: Sequence[str], labels: np.ndarray, config: NetworkConfig
) -> tuple[list[Inputs], Weights]:
    """Return the encoded training examples and the polarity lookup table used for inference.

    Training polarities use leave-one-out counts to avoid target leakage, since a text's own label
    is not available at inference time.
    """
    vocab, doc_freqs, positive_freqs = _count_document_frequencies(texts, labels)
    base_rate = positive_freqs.sum() / max(doc_freqs.sum(), 1)
    loo_positive_freqs = np.array(
        [np.clip(positive_freqs - label, 0, doc_freqs - 1) for label in (0, 1)]
    )
    loo_polarities = _leaning(loo_positive_freqs, doc_freqs - 1, base_rate)

    def encode_batch(words: Words, text_indices: np.ndarray) -> list[Inputs]:
        word_labels = labels[text_indices]
        return _encode_inputs(
            words,
            config,
            lambda hashes: loo_polarities[word_labels, vocab.searchsorted(hashes)],
        )

    examples = [
        example
        for batch in _iter_word_batches(texts)
        for example in encode_batch(*batch)
    ]
    polarities = _leaning(positive_freqs, doc_freqs, base_rate)
    return examples, {
        "leaning_hashes": vocab[polarities > 0],
        "leanings": polarities[polarities > 0],
    }


def _iter_word_batches(texts: Sequence[str]) -> Iterator[tuple[Words, np.ndarray]]:
    """Tokenize texts in batches, yielding the words and the index of each word's source text."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        words = tokenize_alphanumeric(pa.array(texts[start : start + _TEXTS_PER_BATCH]))
        yield words, start + expand_segments(words.counts)[0]


def _count_document_frequencies(
    texts: Sequence[str], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted word and stem hashes with their total and positive document frequencies."""
    vocab = np.zeros(0, np.uint64)
    doc_freqs = np.zeros(0)
    positive_freqs = np.zeros(0)
    for words, text_indices in _iter_word_batches(texts):
        parts = [(vocab, doc_freqs, positive_freqs)]
        for hashes in _word_and_stem_hashes(words):
            first_indices = np.unique(
                mix64(hashes) + text_indices.view(np.uint64), return_index=True
            )[1]
            parts.append(
                (
                    hashes[first_indices],
                    np.ones(len(first_indices)),
                    labels[text_indices[first_indices]],
                )
            )
        vocab, *counts = map(np.concatenate, zip(*parts))
        vocab, inverse_indices = np.unique(vocab, return_inverse=True)
        doc_freqs, positive_freqs = (
            np.bincount(inverse_indices, count) for count in counts
        )
    return vocab, doc_freqs.astype(np.float32), positive_freqs.astype(np.float32)


def _leaning(
    positive_freqs: np.ndarray, doc_freqs: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each term's polarity: how far its positive rate exceeds the base rate, from 0 to 1.

    The positive rate is estimated by the lower bound of its Wilson score interval with z = 2.
    """
    margin = 2 * np.sqrt(
        positive_freqs * (doc_freqs - positive_freqs) / np.maximum(doc_freqs, 1) + 1
    )
    lower_bound = (positive_freqs + 2 - margin) / (doc_freqs + 4)
    return np.maximum((lower_bound - base_rate) / max(1 - base_rate, 1e-9), 0).astype(
        np.float32
    )


def _build_windows(
    weights: Weights, buckets: np.ndarray, polarities: np.ndarray
) -> np.ndarray:
    """Return one sliding window of word vectors per word, zero-padded past the end of the text.

    An empty text produces a single all-zero window.
    """
    embeddings = weights["embeddings"]
    channels = embeddings.shape[1] + _FIXED_CHANNELS
    window_size = weights["filters"].shape[1]
    vectors = np.zeros(
        (max(len(buckets), 1) + window_size // channels - 1, channels), np.float32
    )
    embedded = embeddings.take(buckets[:, 0], axis=0) + embeddings.take(
        buckets[:, 1], axis=0
    )
    np.concatenate([polarities, embedded], axis=1, out=vectors[: len(buckets)])
    return sliding_window_view(vectors.ravel(), window_size)[::channels]


def _max_pool(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum ReLU activation and the word position where it occurs."""
    filter_indices = np.arange(len(weights["filters"]))
    pooled = np.zeros(len(filter_indices), np.float32)
    positions = np.zeros(len(filter_indices), np.int64)
    for start in range(0, len(windows), _WORDS_PER_BLOCK):
        block = np.ascontiguousarray(windows[start : start + _WORDS_PER_BLOCK])
        feature_maps = weights["filters"] @ block.T
        block_argmax = feature_maps.argmax(axis=1)
        block_max = feature_maps[filter_indices, block_argmax] + weights["filter_bias"]
        positions = np.where(block_max > pooled, start + block_argmax, positions)
        pooled = np.maximum(block_max, pooled)
    return pooled, positions


def _output_probability(weights: Weights, pooled: np.ndarray) -> float:
    logit = float(pooled @ weights["output"] + weights["output_bias"][0])
    return float(np.exp(-np.logaddexp(0, -logit)))


def _backpropagate(
    weights: Weights,
    gradients: Weights,
    buckets: np.ndarray,
    polarities: np.ndarray,
    label: int,
    embedding_lr: float,
) -> None:
    """Accumulate one example's log-loss gradients and update its embeddings immediately."""
    windows = _build_windows(weights, buckets, polarities)
    pooled, positions = _max_pool(weights, windows)
    error = _output_probability(weights, pooled) - label
    conv_grads = error * weights["output"] * (pooled > 0)
    gradients["output_bias"] += error
    gradients["output"] += error * pooled
    gradients["filter_bias"] += conv_grads
    gradients["filters"] += conv_grads[:, None] * windows[positions]

    channels = weights["embeddings"].shape[1] + _FIXED_CHANNELS
    vector_grads = (conv_grads[:, None] * weights["filters"]).reshape(
        len(positions), -1, channels
    )
    word_indices = positions[:, None] + np.arange(vector_grads.shape[1])
    in_bounds = word_indices < len(buckets)
    updates = embedding_lr * vector_grads[in_bounds][:, None, _FIXED_CHANNELS:]
    np.subtract.at(weights["embeddings"], buckets[word_indices[in_bounds]], updates)


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Return the Adam update direction (Kingma and Ba, 2015), updating ``moments`` in place."""
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.001 * (gradient**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    )
