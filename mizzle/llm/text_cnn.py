"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's vector is the sum of the embeddings of its *pieces*: hashes of the word and its prefixes.
Filters of several widths are convolved over the words and max-pooled, and a linear layer maps the
pooled activations to a logit.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from mizzle.llm.arrays import (
    GOLDEN_RATIO_64,
    dictionary,
    distinct,
    lookup_sorted,
    sigmoid,
)
from mizzle.llm.texts import Texts, iter_slices

STEM_BYTES = (4, 5, 6, 7)
# Trained weights are rounded to multiples of this step. Sums of their products are then exact in
# single precision, so a text's score does not depend on its batch.
QUANTISATION_STEP = 2.0**-7
WORDS_PER_STEP = 2**14

_SLICE_BYTES = 2**21
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Priors for weight initialisation: one piece in a thousand is a marker of the positive class, and
# texts that contain a marker are _MARKER_STRENGTH times more likely to be positive.
_MARKER_LOG_ODDS = -7.0
_MARKER_STRENGTH = 200.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    dimensions: int = 16
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class WordRuns:
    """Texts as sequences of word ids. ``pieces[word_id]`` holds a word's hashes, zero-padded."""

    runs: list[np.ndarray]
    pieces: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, pad_width: int) -> "WordRuns":
        """Split texts into lower-cased words, padding both ends with ``pad_width`` zero ids."""
        hash_chunks = [np.zeros(1, np.uint64)]
        piece_tables = [np.zeros((1, len(STEM_BYTES) + 1), np.uint32)]
        sequences, id_offset = [], 1
        for batch in iter_slices(strings, _SLICE_BYTES):
            normalised = pc.replace_substring_regex(
                pc.utf8_lower(batch), _WIDE_PUNCTUATION, " "
            )
            texts = Texts.of(normalised)
            words = texts.words(_SEPARATORS)
            hashes, codes = dictionary(texts.hashes(words.starts, words.ends))
            representatives = np.empty(len(hashes), np.intp)
            representatives[codes] = np.arange(len(codes))
            stems = _hash_stems(
                texts, words.starts[representatives], words.ends[representatives]
            )
            hash_chunks.append(hashes)
            piece_tables.append(
                (np.column_stack([hashes, *stems]) >> 32).astype(np.uint32)
            )
            sequences += np.split(
                (codes + id_offset).astype(np.int32), words.offsets[1:-1]
            )
            id_offset += len(hashes)
        hashes, word_ids = dictionary(np.concatenate(hash_chunks))
        pieces = np.empty((len(hashes), len(STEM_BYTES) + 1), np.uint32)
        pieces[word_ids] = np.concatenate(piece_tables)
        word_ids, padding = word_ids.astype(np.int32), np.zeros(pad_width, np.int32)
        return cls(
            [
                np.concatenate([padding, word_ids.take(seq), padding])
                for seq in sequences
            ],
            pieces,
        )


@dataclass
class TextCnn:
    """Text CNN classifier. Hashes not seen in training map to the zero embedding in row 0."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    """Shape ``(n_filters, max_width, dimensions)``. Narrower filters are right-padded with zeros."""
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, strings: pa.Array, labels: np.ndarray, config: TrainingConfig
    ) -> "TextCnn":
        """Train on roughly class-balanced mini-batches. Both classes must be present."""
        rng = np.random.default_rng(config.seed)
        words = WordRuns.of(strings, max(config.widths))
        network = _init_network(words, labels, config, rng)
        piece_rows = network.rows_of(words.pieces)
        dense_params = [
            network.filters,
            network.filter_bias,
            network.output,
            network.output_bias,
        ]
        optimiser = _Adam(dense_params)
        filter_mask = network.filters != 0
        sampling_probs = 0.5 / np.bincount(labels)[labels]
        for step in range(config.steps):
            batch = rng.choice(len(labels), config.batch_size, p=sampling_probs)
            windows = network.strongest_windows(
                [words.runs[row] for row in batch], piece_rows
            )
            vector_grads, filter_grads, *other_grads = network.gradients(
                windows, labels[batch]
            )
            learning_rate = config.learning_rate * (1.0 - step / config.steps)
            optimiser.step([filter_grads * filter_mask, *other_grads], learning_rate)
            network.move_embeddings(
                windows, -learning_rate * config.batch_size * vector_grads
            )
        for weights in [network.embeddings, *dense_params]:
            weights[...] = np.round(weights / QUANTISATION_STEP) * QUANTISATION_STEP
        return network

    def logits(self, strings: pa.Array) -> np.ndarray:
        """Return one logit per text, without truncating the input."""
        words = WordRuns.of(strings, self.filters.shape[1])
        return self.forward(
            self.strongest_windows(words.runs, self.rows_of(words.pieces))
        )[2]

    def rows_of(self, pieces: np.ndarray) -> np.ndarray:
        """Look up the ``embeddings`` row index of each piece."""
        unique_pieces, inverse = np.unique(pieces, return_inverse=True)
        is_known, known_indices = lookup_sorted(self.hashes, unique_pieces)
        rows = np.zeros(len(unique_pieces), np.intp)
        rows[is_known] = known_indices + 1
        return rows[inverse].reshape(pieces.shape)

    def strongest_windows(
        self, sequences: Sequence[np.ndarray], piece_rows: np.ndarray
    ) -> np.ndarray:
        """Return the embedding rows of the window selected by max pooling, per text and filter."""
        word_ids, codes = dictionary(np.concatenate(sequences))
        vectors = sum(
            self.embeddings.take(rows, axis=0) for rows in piece_rows[word_ids].T
        )
        n_filters, width, _ = self.filters.shape
        kernels = self.filters.reshape(n_filters, -1)
        windows = sliding_window_view(codes, width)

        def select_max_windows(candidates: np.ndarray) -> np.ndarray:
            activations = (
                kernels
                @ vectors.take(candidates, axis=0).reshape(len(candidates), -1).T
            )
            return candidates[activations.argmax(axis=1)]

        max_windows, start = [], 0
        for seq in sequences:
            text_windows = windows[start : start + len(seq) - width + 1]
            start = start + len(seq)
            if len(text_windows) > WORDS_PER_STEP:
                chunks = np.split(
                    text_windows,
                    range(WORDS_PER_STEP, len(text_windows), WORDS_PER_STEP),
                )
                text_windows = np.concatenate(
                    [select_max_windows(chunk) for chunk in chunks]
                )
            max_windows.append(select_max_windows(text_windows))
        return piece_rows[word_ids[np.array(max_windows)]]

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word vectors, pooled activations and logits for the selected windows."""
        vectors = self.embeddings[windows].sum(axis=3)
        pre_activations = (
            np.einsum("tfwd,fwd->tf", vectors, self.filters) + self.filter_bias
        )
        pooled = np.maximum(pre_activations, 0.0).astype(float)
        return vectors, pooled, pooled @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss.

        The order is word vectors, filters, filter bias, output weights, output bias.
        """
        vectors, pooled, logits = self.forward(windows)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        pre_activation_grads = logit_grads[:, None] * self.output * (pooled > 0)
        return [
            pre_activation_grads[..., None, None] * self.filters,
            np.einsum("tf,tfwd->fwd", pre_activation_grads, vectors),
            pre_activation_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]

    def move_embeddings(self, windows: np.ndarray, updates: np.ndarray) -> None:
        """Add each word's update to the embeddings of all its known pieces."""
        dimensions = self.embeddings.shape[1]
        flat_indices = windows[..., None] * dimensions + np.arange(dimensions)
        updates = np.broadcast_to(updates[..., None, :], flat_indices.shape).astype(
            np.float32
        )
        np.add.at(self.embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        self.embeddings[0] = 0.0


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given parameters in place."""

    def __init__(self, params: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros(param.shape), np.zeros(param.shape)) for param in params
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1.0 - 0.999**self._steps) / (1.0 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _hash_stems(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    return [
        texts.hashes(starts, np.minimum(starts + size, ends))
        * GOLDEN_RATIO_64
        * (starts + size <= ends)
        for size in STEM_BYTES
    ]


def _init_network(
    words: WordRuns,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise small random weights, seeding one embedding dimension from the labels.

    That dimension encodes how likely a piece is to be a marker of class 1. Max pooling propagates
    gradients only to the selected windows, so without this seeding a predictive word among
    thousands would rarely receive one.
    """
    pieces_per_text = [distinct(words.pieces[seq].ravel())[1:] for seq in words.runs]
    hashes, doc_freq = np.unique(np.concatenate(pieces_per_text), return_counts=True)
    hashes = hashes[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    positive_pieces = np.concatenate(
        [pieces_per_text[row] for row in np.flatnonzero(labels)]
    )
    n_positive = np.bincount(
        lookup_sorted(hashes, np.sort(positive_pieces))[1], minlength=len(hashes)
    )
    log_normaliser = np.log1p(labels.mean() * (_MARKER_STRENGTH - 1.0))
    log_likelihood_ratio = (
        n_positive * np.log(_MARKER_STRENGTH) - doc_freq * log_normaliser
    )

    def init_weights(*shape: int) -> np.ndarray:
        return 0.05 * rng.standard_normal(shape, np.float32)

    embeddings = init_weights(len(hashes) + 1, config.dimensions)
    embeddings[0], embeddings[1:, 0] = 0.0, 2.0 * sigmoid(
        _MARKER_LOG_ODDS + log_likelihood_ratio
    )
    widths = np.repeat(config.widths, config.filters_per_width)
    filters = init_weights(len(widths), widths.max(), config.dimensions)
    output = init_weights(len(widths))
    marker_filters = slice(None, None, config.filters_per_width)
    filters[marker_filters, :, 0], output[marker_filters] = 1.0, 0.5
    filters[np.arange(widths.max()) >= widths[:, None]] = 0.0
    return TextCnn(
        hashes,
        embeddings,
        filters,
        init_weights(len(widths)),
        output,
        init_weights(1) - 2.0,
    )
