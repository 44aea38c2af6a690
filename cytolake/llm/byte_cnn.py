"""A small byte-level CNN for binary text classification.

Each text is split into overlapping chunks. Each chunk goes through a byte embedding, a convolution, max pooling
and a hidden layer. The hidden activations are averaged over the text's chunks to predict a single probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cytolake.functions.arrays import concatenated_ranges
from cytolake.llm.texts import Texts, batched, sizes_to_offsets

CHUNK_BYTES = 256
FILTER_BYTES = 8
EMBEDDING_SIZE = 6
N_FILTERS = 32
N_HIDDEN = 32
PADDING = 256
# Number of chunks convolved at a time, kept small to fit in the CPU cache.
CHUNKS_PER_BLOCK = 8
# Gradients are accumulated over micro-batches of this many chunks to limit memory use on long texts.
CHUNKS_PER_PASS = 2048

BATCH_TEXTS = 32
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.01


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return the chunks, one per row, and the chunk count per text.

    Every window of ``FILTER_BYTES`` bytes falls within some chunk. A short or empty text yields one padded chunk.
    """
    sizes = np.diff(texts.offsets)
    stride = CHUNK_BYTES - FILTER_BYTES + 1
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_start // stride) + 1
    starts = np.minimum(
        concatenated_ranges(0, counts) * stride, np.repeat(last_start, counts)
    )
    windows = sliding_window_view(
        np.frombuffer(texts.data + bytes(CHUNK_BYTES), np.uint8), CHUNK_BYTES
    )
    chunks = windows[starts + np.repeat(texts.offsets[:-1], counts)].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(sizes, counts)[:, None]] = PADDING
    return chunks, counts


def predict(network: Network, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    pooled = np.concatenate(
        [_convolve(network, block).max(axis=2).T for block in _split_blocks(chunks)]
    )
    return _forward_head(network, pooled.astype(np.float64), counts)[-1]


def train(examples: Iterator[tuple[bytes, float]], n_steps: int, seed: int) -> Network:
    """Minimise the log loss with Adam and learning rate decay. Each step loads only one mini-batch into memory."""
    network = init_network(np.random.default_rng(seed))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = list(islice(examples, BATCH_TEXTS))
        grads = [np.zeros_like(weights) for weights in network]
        for micro_batch in batched(
            batch, lambda example: len(example[0]) // CHUNK_BYTES + 1, CHUNKS_PER_PASS
        ):
            texts, labels = zip(*micro_batch)
            for grad, micro_grad in zip(
                grads,
                compute_gradients(
                    network, *chunk_texts(Texts.of(texts)), np.array(labels)
                ),
            ):
                grad += micro_grad * (len(micro_batch) / len(batch))
        learning_rate = LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / n_steps))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network


def compute_gradients(
    network: Network, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean log loss. Only the byte windows selected by max pooling contribute."""
    max_positions = np.concatenate(
        [_convolve(network, block).argmax(axis=2).T for block in _split_blocks(chunks)]
    )
    byte_ids = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
        np.arange(len(chunks))[:, None], max_positions
    ]
    batches = [
        slice(start, start + CHUNKS_PER_PASS)
        for start in range(0, len(chunks), CHUNKS_PER_PASS)
    ]

    def embed_windows(batch: slice) -> np.ndarray:
        return network.embedding.take(byte_ids[batch], axis=0).reshape(
            -1, *network.filters.shape
        )

    pooled = np.concatenate(
        [
            np.einsum("cfi,fi->cf", embed_windows(batch), network.filters)
            for batch in batches
        ]
    )
    activations, text_features, probabilities = _forward_head(network, pooled, counts)

    grad_logits = ((probabilities - labels) / len(labels)).astype(pooled.dtype)
    grad_hidden = (
        np.repeat(grad_logits / counts.astype(pooled.dtype), counts)[:, None]
        * network.output
        * (activations > 0)
    )
    grad_pooled = _centred(grad_hidden @ network.hidden.T)

    def compute_embedding_grad(batch: slice) -> np.ndarray:
        grad_inputs = (grad_pooled[batch, :, None] * network.filters).reshape(
            -1, EMBEDDING_SIZE
        )
        return np.column_stack(
            [
                np.bincount(byte_ids[batch].ravel(), column, PADDING + 1)
                for column in grad_inputs.T
            ]
        )

    return Network(
        embedding=sum(compute_embedding_grad(batch) for batch in batches),
        filters=sum(
            np.einsum("cf,cfi->fi", grad_pooled[batch], embed_windows(batch))
            for batch in batches
        ),
        hidden=_centred(pooled).T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logits @ text_features,
        output_bias=grad_logits.sum(keepdims=True),
    )


def init_network(rng: np.random.Generator) -> Network:
    """Initialise a network with random weights and a zero output layer, so that it initially predicts 0.5."""
    n_inputs = FILTER_BYTES * EMBEDDING_SIZE
    network = Network(
        embedding=rng.normal(0, 0.5, (PADDING + 1, EMBEDDING_SIZE)),
        filters=rng.normal(0, n_inputs**-0.5, (N_FILTERS, n_inputs)),
        hidden=rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        hidden_bias=np.zeros(N_HIDDEN),
        output=np.zeros(N_HIDDEN),
        output_bias=np.zeros(1),
    )
    return Network(*(weights.astype(np.float32) for weights in network))


def _split_blocks(chunks: np.ndarray) -> list[np.ndarray]:
    return np.split(chunks, range(CHUNKS_PER_BLOCK, len(chunks), CHUNKS_PER_BLOCK))


def _convolve(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return the feature maps, indexed by (filter, chunk, position)."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    flat = np.ascontiguousarray(windows).reshape(-1, windows.shape[-1])
    return (network.filters @ flat.T).reshape(N_FILTERS, len(chunks), -1)


def _centred(pooled: np.ndarray) -> np.ndarray:
    return pooled - pooled.mean(axis=1, keepdims=True)


def _forward_head(
    network: Network, pooled: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations per chunk, their mean per text, and the predicted probability per text."""
    activations = np.maximum(_centred(pooled) @ network.hidden + network.hidden_bias, 0)
    text_features = (
        np.add.reduceat(activations, sizes_to_offsets(counts)[:-1]) / counts[:, None]
    )
    return (
        activations,
        text_features,
        0.5
        + 0.5 * np.tanh(0.5 * (text_features @ network.output + network.output_bias)),
    )
