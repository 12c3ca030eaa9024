"""A CNN text classifier (Kim, 2014), implemented in numpy.

Each word is case-folded and embedded by hashing it and two stems that it shares with its inflections. Filters of
several widths are convolved over the embeddings, and each filter's top activations feed a logistic output unit. K-max
pooling (Kalchbrenner et al., 2014) lets the model distinguish a single isolated match from several.

Max pooling propagates gradients to only a few words per text, too few to learn rare predictive words from a random
initialization. One dimension of each embedding is therefore a count-based target encoding, the "evidence" that the word
is associated with the label. It is the median over three hashed counters, since hash collisions would otherwise make
any long text a false positive. During training, a text's own contribution to the counts is excluded (leave-one-out).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from railtally.llm.words import (
    SLICE_BYTES,
    WITHOUT_PUNCTUATION,
    TokenizedTexts,
    mix64,
    mark_run_starts,
    iter_text_slices,
)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
COUNTER_BITS = 21
TABLE_ROWS = 1 << 18
ROW_SIZE = 7
POOLING_TOP_K = 3
# Each word has two stems: a fixed-length prefix, and the word with a fixed-length suffix removed.
STEM_BYTES = 5
ENDING_BYTES = 2

EPOCHS = 1
MIN_STEPS = 300
BATCH_SIZE = 32
LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.02

_PADDING = max(FILTER_WIDTHS) - 1
_COUNTERS = 1 << COUNTER_BITS
# One evidence value and one embedding table row each for the word and its two stems.
_EMBEDDING_SIZE = 3 * (1 + ROW_SIZE)
_POSITIONS_AT_ONCE = 8192
# Z-score used to shrink the evidence. Set high to account for multiple comparisons across millions of slots.
_EVIDENCE_SHRINKAGE = 2.5


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, *parameters: np.ndarray) -> None:
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        for (parameter, mean, mean_sq), gradient in zip(self._state, gradients):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            parameter -= (
                rate
                * mean
                / (1 - 0.9**self._steps)
                / (np.sqrt(mean_sq / (1 - 0.99**self._steps)) + 1e-4)
            )


@dataclass
class TextCnn:
    """Binary text classifier. ``filters`` has one row per filter, right-padded with zeros to the maximum width.

    ``weights`` has one row per pooling rank: the filters' highest activations, their second highest, and so on.
    """

    evidence: np.ndarray
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCnn:
        """Train on texts labelled 0 or 1. If either class is missing, the model predicts the smoothed positive rate."""
        rng = np.random.default_rng(seed)
        labels = labels.astype(np.int64)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        filter_mask = (
            np.arange((_PADDING + 1) * _EMBEDDING_SIZE)
            < _EMBEDDING_SIZE * widths[:, None]
        )
        filters = rng.normal(0, 0.1, filter_mask.shape)
        evidence_weights = filters[:, :: 1 + ROW_SIZE]
        evidence_weights += rng.uniform(0, 4, evidence_weights.shape) / widths[:, None]
        model = cls(
            evidence=np.zeros(_COUNTERS, np.float32),
            table=np.zeros((TABLE_ROWS, ROW_SIZE), np.float32),
            filters=(filters * filter_mask).astype(np.float32),
            filter_bias=np.zeros(len(widths), np.float32),
            weights=np.zeros((POOLING_TOP_K, len(widths)), np.float32),
            bias=np.log([(labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)]),
        )
        if len(np.unique(labels)) < 2:
            return model

        model.evidence, leave_one_out_evidence = _evidence(texts, labels)
        optimizer = Adam(model.filters, model.filter_bias, model.weights, model.bias)
        steps = max(MIN_STEPS, EPOCHS * len(labels) // BATCH_SIZE)
        for step, batch in enumerate(
            np.resize(rng.permutation(len(labels)), (steps, BATCH_SIZE))
        ):
            slots, offsets = _slots(texts.take(batch))
            position_labels = np.append(
                np.repeat(labels[batch], np.diff(offsets)), [0] * _PADDING
            )
            evidence = leave_one_out_evidence.take(
                position_labels[:, None] * _COUNTERS + slots
            )
            (grad_filters, *dense_grads), row_ids, grad_rows = model.gradients(
                slots, offsets, evidence, labels[batch]
            )
            decay = 1 - step / steps
            optimizer.step(
                LEARNING_RATE * decay, grad_filters * filter_mask, *dense_grads
            )
            # numpy scatter updates are only fast along a single axis and with matching dtypes.
            cells = (row_ids[:, None] * ROW_SIZE + np.arange(ROW_SIZE)).ravel()
            np.subtract.at(
                model.table.ravel(),
                cells,
                (EMBEDDING_RATE * decay * grad_rows).astype(np.float32).ravel(),
            )
            model.table[0] = 0
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, without truncating it."""
        pooled = [
            self._pool(*_slots(texts[chunk]))[0]
            for chunk in iter_text_slices(texts, SLICE_BYTES // 2)
        ]
        return self._probability(np.concatenate(pooled)) if pooled else np.empty(0)

    def gradients(
        self,
        slots: np.ndarray,
        offsets: np.ndarray,
        evidence: np.ndarray,
        labels: np.ndarray,
    ) -> tuple:
        """Backpropagate the mean cross-entropy. Return (dense gradients, embedding row indices, row gradients)."""
        pooled, positions = self._pool(slots, offsets, evidence)
        hidden = np.maximum(pooled + self.filter_bias, 0)
        error = (self._probability(pooled) - labels) / len(labels)
        grad_pool = error[:, None, None] * self.weights * (hidden > 0)
        windows = (positions[..., None] + np.arange(_PADDING + 1)).ravel()
        inputs = self._embed(slots[:, windows], evidence[:, windows]).reshape(
            *positions.shape, -1
        )
        grad_filters = np.einsum("tkf,tkfe->fe", grad_pool, inputs)
        grad_weights = np.einsum("t,tkf->kf", error, hidden)
        dense_grads = (
            grad_filters,
            grad_pool.sum(axis=(0, 1)),
            grad_weights,
            error.sum(),
        )
        grad_rows = (grad_pool[..., None] * self.filters).reshape(-1, 1 + ROW_SIZE)[
            :, 1:
        ]
        return dense_grads, slots[0, windows].ravel() % TABLE_ROWS, grad_rows

    def _embed(self, slots: np.ndarray, evidence: np.ndarray | None) -> np.ndarray:
        first, second, third = (
            self.evidence.take(slots) if evidence is None else evidence
        )
        median = np.clip(third, np.minimum(first, second), np.maximum(first, second))
        learned = self.table.take(slots[0] & (TABLE_ROWS - 1), axis=0)
        return np.concatenate([median[..., None], learned], axis=2).reshape(
            -1, _EMBEDDING_SIZE
        )

    def _pool(
        self, slots: np.ndarray, offsets: np.ndarray, evidence: np.ndarray | None = None
    ) -> tuple:
        """Convolve and k-max pool in chunks. Return the top activations and positions, shaped (text, rank, filter)."""
        pooled = np.full(
            (len(offsets) - 1, *self.weights.shape), -np.inf, self.filters.dtype
        )
        positions = np.zeros(pooled.shape, np.int64)
        taps = np.hsplit(self.filters, _PADDING + 1)
        for start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
            size = min(_POSITIONS_AT_ONCE, offsets[-1] - start)
            chunk = slice(start, start + size + _PADDING)
            embedded = self._embed(
                slots[:, chunk], None if evidence is None else evidence[:, chunk]
            )
            activations = sum(
                tap @ embedded[shift : shift + size].T for shift, tap in enumerate(taps)
            )
            text_ids = np.arange(
                offsets.searchsorted(start, "right") - 1,
                offsets.searchsorted(start + size),
            )
            values, indices = _k_max_pool(
                activations, (offsets[text_ids] - start).clip(min=0), len(self.weights)
            )
            values, indices = np.hstack([pooled[text_ids], values]), np.hstack(
                [positions[text_ids], start + indices]
            )
            top_k = np.argsort(-values, axis=1, kind="stable")[:, : len(self.weights)]
            pooled[text_ids], positions[text_ids] = (
                np.take_along_axis(x, top_k, axis=1) for x in (values, indices)
            )
        return pooled, positions

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        logits = (np.maximum(pooled + self.filter_bias, 0) * self.weights).sum(
            axis=(1, 2)
        ) + self.bias
        return np.exp(-np.logaddexp(0, -logits))


def _k_max_pool(
    activations: np.ndarray, firsts: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` values and their column indices for each row and each segment starting at ``firsts``.

    Both results are shaped (segment, rank, row). Short segments are padded with -inf, and the selected entries of
    ``activations`` are overwritten with -inf.
    """
    lengths = np.diff(firsts, append=activations.shape[1])
    rows = np.arange(len(activations))
    segment_ids = np.repeat(np.arange(len(firsts)), lengths)
    shape = (len(firsts), count, len(rows))
    values = np.empty(shape, activations.dtype)
    columns = np.empty(shape, np.int64)
    for rank in range(count):
        maxima = np.maximum.reduceat(activations, firsts, axis=1)
        row, column = np.divmod(
            np.flatnonzero(activations == np.repeat(maxima, lengths, axis=1)),
            len(segment_ids),
        )
        values[:, rank], columns[segment_ids[column], rank, row] = maxima.T, column
        activations[rows, columns[:, rank]] = -np.inf
    return values, columns


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return three hash slots for each word and stem, and the text offsets. Slot 0 is the padding between texts."""
    # Spark allows invalid UTF-8, which Arrow's case mapping would reject.
    casefolded = [
        text.decode(errors="replace").casefold()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = TokenizedTexts.of(
        pa.array(casefolded, pa.large_string()), WITHOUT_PUNCTUATION
    )
    offsets = words.bounds + _PADDING * np.arange(len(texts) + 1)
    positions = np.arange(len(words)) + _PADDING * (words.owners() + 1)
    form_lengths = (
        words.lengths,
        words.lengths.clip(max=STEM_BYTES),
        (words.lengths - ENDING_BYTES).clip(min=1),
    )
    hashes = np.zeros((offsets[-1] + _PADDING, len(form_lengths)), np.uint64)
    for form, lengths in enumerate(form_lengths):
        hashes[positions, form] = mix64(
            replace(words, lengths=lengths).hashes() + np.uint64(form)
        )
    return (
        np.stack([(hashes >> COUNTER_BITS * i).astype(np.int32) for i in range(3)])
        & (_COUNTERS - 1),
        offsets,
    )


def _evidence(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's positive-class evidence, and its leave-one-out values for a text labelled 0 or 1."""
    counts = np.zeros((2, _COUNTERS), np.float32)
    for chunk in iter_text_slices(texts, SLICE_BYTES // 8):
        slots, offsets = _slots(texts[chunk])
        text_ids = np.repeat(np.arange(chunk.start, chunk.stop), np.diff(offsets))
        text_slot_keys = np.sort(
            text_ids[:, None] * _COUNTERS + slots[:, : offsets[-1]], axis=None
        )
        text_id, slot = np.divmod(
            text_slot_keys[mark_run_starts(text_slot_keys)], _COUNTERS
        )
        np.add.at(counts.reshape(-1), labels[text_id] * _COUNTERS + slot, np.float32(1))
    counts[:, 0] = 0
    neg, pos = counts
    base_rate = float((pos.sum() + 1) / (counts.sum() + 2))

    def score_evidence(neg: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Return the Wilson lower bound of the positive rate, rescaled from [base_rate, 1] to [0, 1] and clipped."""
        margin = _EVIDENCE_SHRINKAGE * np.sqrt(
            pos * neg / np.maximum(pos + neg, 1) + _EVIDENCE_SHRINKAGE**2 / 4
        )
        lower_bound = (pos + _EVIDENCE_SHRINKAGE**2 / 2 - margin) / (
            pos + neg + _EVIDENCE_SHRINKAGE**2
        )
        return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)

    leave_one_out = [
        score_evidence((neg - 1).clip(min=0), pos),
        score_evidence(neg, (pos - 1).clip(min=0)),
    ]
    return score_evidence(neg, pos), np.stack(leave_one_out)
