"""A byte-level quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. The byte embeddings of each chunk are convolved,
max-pooled and passed through a hidden layer. The hidden activations are then mean- and max-pooled
over the whole text to predict one probability. The model needs no tokenizer and is language-agnostic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from askloom.llm.arrays import lengths_to_offsets, lengths_to_sequence_ids
from askloom.llm.tasks import materialize, sanitize_utf8, with_computed_columns
from askloom.llm.texts import encode_utf8

CHUNK, OVERLAP = 256, 16
FILTER_WIDTH = 8
EMBEDDING = 8
FILTERS = 32
HIDDEN = 16

_PADDING = b"\xff"  # never occurs in valid UTF-8
_BLOCK = 16  # chunks convolved at a time, so that their windows fit in the CPU cache
_GRADIENT_BLOCK = 512
_BATCH = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def chunks_of(text: bytes) -> np.ndarray:
    """Split the text into evenly spaced rows of `CHUNK` bytes that overlap by at least `OVERLAP` bytes."""
    data = np.frombuffer(text.ljust(CHUNK, _PADDING), np.uint8)
    last_start = len(data) - CHUNK
    n_chunks = 1 + -(-last_start // (CHUNK - OVERLAP))
    return data[
        (np.arange(n_chunks) * last_start // max(n_chunks - 1, 1))[:, None]
        + np.arange(CHUNK)
    ]


@dataclass
class QualityNetwork:
    """The network's weights, with its forward and backward passes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float) -> QualityNetwork:
        """Initialize a network with random weights and an output layer that predicts `prior` for every text."""
        weights = (
            rng.normal(0, 0.3, (256, EMBEDDING)),
            rng.normal(
                0,
                (FILTER_WIDTH * EMBEDDING) ** -0.5,
                (FILTER_WIDTH * EMBEDDING, FILTERS),
            ),
            np.full(FILTERS, -0.5),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(2 * HIDDEN),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output for each chunk, position and filter."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING
        ]
        return (np.ascontiguousarray(windows) @ self.filters).reshape(
            len(chunks), -1, FILTERS
        )

    def _pooled(self, chunks: np.ndarray, pool_fn) -> np.ndarray:
        blocks = (
            chunks[start : start + _BLOCK] for start in range(0, len(chunks), _BLOCK)
        )
        return np.concatenate(
            [pool_fn(self._responses(block), axis=1) for block in blocks]
        )

    def _head(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the classification head. Return chunk features, hidden activations, text features and scores."""
        chunk_features = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        activations = np.tanh(chunk_features @ self.hidden + self.hidden_bias)
        starts = lengths_to_offsets(chunk_counts)[:-1]
        means = np.add.reduceat(activations, starts) / chunk_counts[:, None]
        maxima = np.maximum.reduceat(activations, starts)
        text_features = np.hstack((means, maxima))
        return (
            chunk_features,
            activations,
            text_features,
            1 / (1 + np.exp(-(text_features @ self.output + self.output_bias))),
        )

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text, given as an array of chunks."""
        return self._head(
            self._pooled(np.concatenate(texts), np.max),
            np.array([len(text) for text in texts]),
        )[-1]

    def _best_windows(
        self, chunks: np.ndarray, max_positions: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield bounded slices of the chunks, with the bytes and embeddings of each filter's argmax window."""
        for start in range(0, len(chunks), _GRADIENT_BLOCK):
            block = slice(start, start + _GRADIENT_BLOCK)
            window_bytes = chunks[
                np.arange(len(chunks))[block, None, None],
                max_positions[block, :, None] + np.arange(FILTER_WIDTH),
            ]
            yield block, window_bytes, self.embedding.take(
                window_bytes, axis=0
            ).reshape(len(window_bytes), FILTERS, -1)

    def gradient(self, texts: list[np.ndarray], labels: np.ndarray) -> QualityNetwork:
        """Compute the mean cross-entropy gradient. Max pooling passes it only to each filter's argmax window."""
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        max_positions = self._pooled(chunks, np.argmax)
        pooled = [
            np.einsum("cfw,wf->cf", windows, self.filters)
            for _, _, windows in self._best_windows(chunks, max_positions)
        ]
        chunk_features, activations, text_features, scores = self._head(
            np.concatenate(pooled), chunk_counts
        )

        text_ids = lengths_to_sequence_ids(chunk_counts)
        grad_logits = (scores - labels) / len(labels)
        is_max = activations == text_features[text_ids, HIDDEN:]
        max_pool_weights = (
            is_max
            / np.add.reduceat(
                is_max, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int64
            )[text_ids]
        )
        logit_jacobian = (
            self.output[:HIDDEN] / chunk_counts[text_ids, None]
            + self.output[HIDDEN:] * max_pool_weights
        )
        grad_hidden = (
            grad_logits[text_ids, None] * logit_jacobian * (1 - activations**2)
        )
        grad_pooled = ((grad_hidden @ self.hidden.T) * (chunk_features > 0)).astype(
            self.filters.dtype
        )
        grad_embedding = np.zeros(self.embedding.shape)
        grad_filters = np.zeros(self.filters.shape)
        for block, window_bytes, windows in self._best_windows(chunks, max_positions):
            grad_windows = (grad_pooled[block, :, None] * self.filters.T).reshape(
                -1, EMBEDDING
            )
            grad_embedding += np.stack(
                [
                    np.bincount(window_bytes.ravel(), column, 256)
                    for column in grad_windows.T
                ],
                axis=1,
            )
            grad_filters += np.einsum("cfw,cf->wf", windows, grad_pooled[block])
        return QualityNetwork(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            chunk_features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )


def _train(
    texts: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> QualityNetwork:
    """Train on random mini-batches using Adam with decoupled weight decay (AdamW) and learning rate decay."""
    rng = np.random.default_rng(seed)
    network = QualityNetwork.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(network).items()
    }
    for step in range(1, steps + 1 if texts else 0):
        batch_indices = rng.integers(len(texts), size=_BATCH)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for name, grad in vars(
            network.gradient([texts[i] for i in batch_indices], labels[batch_indices])
        ).items():
            weights, (first_moment, second_moment) = (
                getattr(network, name),
                moments[name],
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (
                update + (_WEIGHT_DECAY * weights if weights.ndim > 1 else 0)
            )
    return network


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 4_000,
    max_sample_bytes: int = 64 << 20,
    steps: int = 400,
    seed: int = 0,
) -> QualityNetwork:
    """Train on the documents labeled 0 or 1 in `labels`. Other labels and null keys are ignored.

    The sample is limited to the `max_examples` keys with the lowest hashes, skipping any text that would
    push its size over `max_sample_bytes`. Sampled texts are never truncated. Keys are sampled from the
    labels, so the corpus is scanned once and not shuffled. Duplicate keys are reduced to their minimum
    label and minimum text. Null text is treated as empty. With no examples, the network always predicts 0.5.
    """
    numeric_labels = labels.select(
        col(key).alias("key"), col(label).try_cast("double").alias("label")
    )
    valid_labels = (
        numeric_labels.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    hash_order = xxhash64("key", lit(seed)), "key"
    sampled_labels = valid_labels.orderBy(*hash_order).limit(max_examples)
    keyed_docs = docs.select(
        col(key).alias("key"), coalesce(sanitize_utf8(text), lit("")).alias("text")
    )
    examples = materialize(
        keyed_docs.join(broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
    )
    remaining_bytes = max_sample_bytes
    skipped_keys = []
    for example_key, n_bytes in (
        examples.orderBy(*hash_order)
        .select("key", octet_length("text"))
        .take(max_examples)
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
        else:
            skipped_keys.append(example_key)
    sample = examples.filter(~col("key").isin(skipped_keys)).toArrow().sort_by("key")
    texts = list(map(chunks_of, encode_utf8(sample["text"])))
    return _train(texts, sample["label"].to_numpy(), steps, seed)


def score_quality(
    docs: DataFrame, network: QualityNetwork, text: str = "text"
) -> DataFrame:
    """Add a `score` column with the predicted probability of label 1, computed over the full text.

    Null or empty text is scored as a single chunk of padding. Duplicate rows are scored individually,
    an existing `score` column is replaced, and no shuffle is required.
    """

    def score_batch(texts: pa.Array) -> dict[str, object]:
        return {
            "score": network.probabilities(
                [chunks_of(text) for text in encode_utf8(texts)]
            ).round(6)
        }

    return with_computed_columns(
        docs, lambda: score_batch, "score double", sanitize_utf8(text)
    )
