"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

A word's embedding is the sum of two rows of a hashed embedding table, one for the word and one for its prefix (stem).
Convolution filters of several widths run over the whole text, followed by global max pooling and a logistic output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coopwatch.llm.arrays import (
    Ragged,
    TokenizedWords,
    lengths_to_bounds,
    hash_slices,
    is_alphanumeric,
    lower_ascii,
    mix64,
    concat_ranges,
    row_slices,
)

_STEM_BYTES = 5
_UNKNOWN_INDEX = 0
_EXPECTED_MARKERS = 50
_MARKER_PRECISION = 0.95
_ATTRIBUTION_STEPS = 4
_WORDS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class TextCnnSettings:
    table_rows: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts: int = 3
    epochs: int = 4
    min_steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.02
    word_dropout: float = 0.1
    seed: int = 0


def hash_words(texts: pa.Array) -> Ragged:
    """Return the word hash and stem hash for each word of each text. Short words get a stem hash of 0."""
    words = TokenizedWords(lower_ascii(Ragged.of_bytes(texts)), is_alphanumeric)
    stem_hashes = mix64(
        hash_slices(
            words.texts.values, words.starts, np.full(len(words.starts), _STEM_BYTES)
        )
    )
    stem_hashes[words.ends - words.starts <= _STEM_BYTES] = 0
    return Ragged(np.column_stack([words.hashes(), stem_hashes]), words.bounds)


@dataclass
class TextCnn:
    """Text CNN with hashed embeddings. ``owners`` stores the hash each row of ``table`` was trained for. Colliding
    hashes are treated as unknown, since under max pooling one collision in a long text could determine its score.

    ``filters[k]`` holds the weights for the k-th word of a window, and is zero for filters too narrow to cover it.
    """

    owners: np.ndarray
    table: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def rows_of(self, texts: Ragged) -> Ragged:
        token_ids = np.empty(texts.values.shape, np.int32)
        for start in range(0, len(token_ids), _WORDS_PER_BATCH):
            hashes = texts.values[start : start + _WORDS_PER_BATCH]
            rows = _embedding_indices(hashes, len(self.owners))
            token_ids[start : start + _WORDS_PER_BATCH] = np.where(
                self.owners[rows] == hashes, rows, _UNKNOWN_INDEX
            )
        return Ragged(token_ids, texts.bounds)

    def scores(self, texts: Ragged) -> np.ndarray:
        """Return the probability of label 1 for texts encoded with :func:`hash_words`."""
        pooled, _ = self.pool(self.padded(self.rows_of(texts)))
        return _sigmoid(
            (pooled * self.weights).sum(axis=1, dtype=float) + self.intercept
        )

    def padded(self, token_ids: Ragged) -> Ragged:
        """Right-pad each text with unknown tokens so that no window contains words from two texts."""
        bounds = lengths_to_bounds(token_ids.lengths + len(self.filters))
        values = np.full((bounds[-1] + len(self.filters), 2), _UNKNOWN_INDEX, np.int32)
        values[concat_ranges(bounds[:-1], token_ids.lengths)] = token_ids.values
        return Ragged(values, bounds)

    def windows(self, padded: Ragged, starts: np.ndarray) -> np.ndarray:
        """Return the embedding indices of the windows at ``starts``. The last two axes are word and hash."""
        return padded.values[starts[..., None] + np.arange(len(self.filters))]

    def pool(self, padded: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the max ReLU activation and its position per text and filter. Long texts are processed in chunks."""
        max_width = len(self.filters)
        n_filters = len(self.biases)
        n_windows = padded.lengths - max_width + 1
        n_chunks = -(-n_windows // _WORDS_PER_BATCH)
        text_ids = np.repeat(np.arange(len(padded)), n_chunks)
        starts = (
            padded.bounds[text_ids]
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * _WORDS_PER_BATCH
        )
        stops = np.minimum(
            starts + _WORDS_PER_BATCH, (padded.bounds[:-1] + n_windows)[text_ids]
        )

        max_values = np.full((len(padded), n_filters), -np.inf, np.float32)
        max_positions = np.zeros((len(padded), n_filters), np.int64)
        filter_ids = np.arange(n_filters)
        for chunks in row_slices(lengths_to_bounds(stops - starts), _WORDS_PER_BATCH):
            offset, end = starts[chunks][0], stops[chunks][-1]
            feature_maps = self._responses(padded.values[offset : end + max_width - 1])
            for text_id, start, stop in zip(
                text_ids[chunks], starts[chunks], stops[chunks]
            ):
                positions = start + feature_maps[
                    :, start - offset : stop - offset
                ].argmax(axis=1)
                values = feature_maps[filter_ids, positions - offset]
                np.copyto(
                    max_positions[text_id],
                    positions,
                    where=values > max_values[text_id],
                )
                np.maximum(max_values[text_id], values, out=max_values[text_id])
        return np.maximum(max_values + self.biases, 0), max_positions

    def _responses(self, token_ids: np.ndarray) -> np.ndarray:
        embeddings = self.table.take(token_ids[:, 0], axis=0) + self.table.take(
            token_ids[:, 1], axis=0
        )
        n_windows = len(token_ids) - len(self.filters) + 1
        return sum(
            weights.T @ embeddings[k : k + n_windows].T
            for k, weights in enumerate(self.filters)
        )


def train(texts: Ragged, labels: np.ndarray, settings: TextCnnSettings) -> TextCnn:
    """Train a model on texts encoded with :func:`hash_words` and their 0/1 labels.

    If only one class is present, the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(settings.seed)
    model, filter_mask = _initialize_model(texts, labels, settings, rng)
    if len(np.unique(labels)) < 2:
        model.weights[:], model.intercept[:] = 0, np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        )
        return model

    token_ids = model.rows_of(texts)
    n_steps = max(
        settings.epochs * len(labels) // settings.batch_texts, settings.min_steps
    )
    n_epochs = -(-n_steps * settings.batch_texts // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    optimizers = {
        name: _Adam(getattr(model, name))
        for name in ("filters", "biases", "weights", "intercept")
    }
    squared_grad_sums = np.full(len(model.table), 1e-4, np.float32)
    for step, batch_idx in enumerate(
        order[: n_steps * settings.batch_texts].reshape(n_steps, -1)
    ):
        batch = model.padded(token_ids.take(batch_idx))
        batch.values[
            rng.random(batch.values.shape, np.float32) < settings.word_dropout
        ] = _UNKNOWN_INDEX
        dense_grads, active_rows, embedding_grads = compute_gradients(
            model, batch, labels[batch_idx]
        )
        dense_grads["filters"] *= filter_mask
        learning_rate = settings.learning_rate * (1 - step / n_steps)
        for name, optimizer in optimizers.items():
            optimizer.step(dense_grads[name], learning_rate)
        squared_grad_sums[active_rows] += np.square(embedding_grads).sum(axis=1)
        model.table[active_rows] -= (
            10
            * learning_rate
            * embedding_grads
            / np.sqrt(squared_grad_sums[active_rows, None])
        )
    return model


def compute_gradients(
    model: TextCnn, padded: Ragged, labels: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the mean log loss gradients as (dense gradients by name, embedding indices, embedding gradients).

    Gradients flow only through the window that max pooling selected for each filter.
    """
    pooled, max_positions = model.pool(padded)
    logit_grads = (_sigmoid(pooled @ model.weights + model.intercept) - labels) / len(
        labels
    )
    conv_grads = logit_grads[:, None] * model.weights * (pooled > 0)
    windows = model.windows(padded, max_positions)
    dense_grads = {
        "filters": np.einsum(
            "tf,tfkd->kdf", conv_grads, model.table[windows].sum(axis=3)
        ),
        "biases": conv_grads.sum(axis=0),
        "weights": logit_grads @ pooled,
        "intercept": logit_grads.sum(keepdims=True),
    }
    active_rows, inverse_idx = np.unique(windows, return_inverse=True)
    embedding_grads = np.zeros((len(active_rows), model.table.shape[1]))
    np.add.at(
        embedding_grads,
        inverse_idx,
        np.einsum("tf,kdf->tfkd", conv_grads, model.filters)[:, :, :, None],
    )
    return (
        dense_grads,
        active_rows[active_rows != _UNKNOWN_INDEX],
        embedding_grads[active_rows != _UNKNOWN_INDEX],
    )


def _initialize_model(
    texts: Ragged,
    labels: np.ndarray,
    settings: TextCnnSettings,
    rng: np.random.Generator,
) -> tuple[TextCnn, np.ndarray]:
    """Return a model initialized to detect predictive words, and the mask of valid filter weights.

    With random initialization, max pooling would seldom select the rare predictive words. The first dimension of
    each embedding is therefore set to its hash's marker score for label 1, and all filters respond to that dimension.
    """
    hashes, marker_scores = _score_markers(texts, labels, settings.min_texts)
    score_order = np.argsort(-marker_scores, kind="stable")
    rows, first_idx = np.unique(
        _embedding_indices(hashes[score_order], settings.table_rows), return_index=True
    )
    row_hashes = np.zeros(settings.table_rows, np.uint64)
    embeddings = np.zeros((settings.table_rows, settings.dimensions), np.float32)
    row_hashes[rows] = hashes[score_order[first_idx]]
    embeddings[rows] = rng.normal(0, 0.01, (len(rows), settings.dimensions))
    embeddings[rows, 0] = marker_scores[score_order[first_idx]]

    widths = np.repeat(settings.widths, settings.filters_per_width)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]
    filters = rng.normal(0, 0.1, (widths.max(), settings.dimensions, len(widths)))
    filters[:, 0] += 1 / np.sqrt(widths)
    biases = -rng.uniform(0, 0.5, len(widths))
    weights = np.full(len(widths), 4 / len(widths))
    dense_params = filters * filter_mask, biases, weights, np.full(1, -2.0)
    return (
        TextCnn(
            row_hashes,
            embeddings,
            *(param.astype(np.float32) for param in dense_params)
        ),
        filter_mask,
    )


def _score_markers(
    texts: Ragged, labels: np.ndarray, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes found in at least ``min_texts`` texts, each scored from 0 to 1 as a marker of label 1.

    A marker occurs almost only in positive texts; markers are rare, so the prior discounts a few chance occurrences.
    It must also be needed to explain some text's label, which rules out benign words in heavily duplicated texts.
    """
    doc_hashes = [np.unique(texts[row]) for row in range(len(texts))]
    positive_docs = [doc for doc, label in zip(doc_hashes, labels) if label]
    empty = [np.empty(0, np.uint64)]
    hashes, n_texts = np.unique(np.concatenate(doc_hashes + empty), return_counts=True)
    hash_idx = np.searchsorted(hashes, np.concatenate(positive_docs + empty))
    doc_idx = np.repeat(
        np.arange(len(positive_docs)), [len(doc) for doc in positive_docs]
    )

    is_frequent = n_texts >= min_texts
    n_positive = np.bincount(hash_idx, minlength=len(hashes))
    base_rate = (len(hash_idx) + 1) / (n_texts.sum() + 2)
    posterior = is_frequent * _sigmoid(
        np.log(_EXPECTED_MARKERS / (is_frequent.sum() + 1))
        + n_positive * np.log(_MARKER_PRECISION / base_rate)
        + (n_texts - n_positive) * np.log((1 - _MARKER_PRECISION) / (1 - base_rate))
    )
    # Distribute up to one unit of attribution per positive text across its hashes, weighted by their current scores.
    attribution = n_positive
    for _ in range(_ATTRIBUTION_STEPS):
        weights = (posterior * attribution)[hash_idx]
        attribution = np.bincount(
            hash_idx,
            weights / (np.bincount(doc_idx, weights)[doc_idx] + 1),
            len(hashes),
        )
    return hashes[is_frequent], (posterior * np.minimum(attribution, 1))[is_frequent]


def _embedding_indices(hashes: np.ndarray, table_rows: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(table_rows - 1) >> 32).view(np.int64) + 1


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _Adam:
    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * np.square(gradient)
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-6
        self._values -= learning_rate * self._mean / (1 - 0.9**self._steps) / scale
