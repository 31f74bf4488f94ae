"""Static range asymmetric numeral systems (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

Ids are split into blocks that share one frequency table. Within a block, id i belongs to lane i mod ``NUM_LANES``. Each
lane has its own 64-bit state, and all lanes share one stream of 32-bit words. A block's final states and word offset
form a checkpoint from which it can be decoded independently. Each step is vectorized over all lanes and blocks.
"""

import numpy as np

from ontoloom.llm.batches import lengths_to_offsets

NUM_LANES = 32
STEPS_PER_BLOCK = 1024
IDS_PER_BLOCK = NUM_LANES * STEPS_PER_BLOCK
PRECISION_BITS = 20

_TOTAL_FREQUENCY = 1 << PRECISION_BITS
_STATE_LOWER_BOUND = 1 << 31


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Return id frequencies normalized to sum to ``2 ** PRECISION_BITS``. Every id that occurs gets at least 1."""
    alphabet_size = int(ids.max()) + 1
    counts = sum(
        np.bincount(ids[start : start + _TOTAL_FREQUENCY], minlength=alphabet_size)
        for start in range(0, len(ids), _TOTAL_FREQUENCY)
    )
    free_slots = _TOTAL_FREQUENCY - np.count_nonzero(counts)
    if free_slots < 0:
        raise ValueError(
            f"a frequency table holds at most {_TOTAL_FREQUENCY} different ids"
        )
    frequencies = counts * free_slots // len(ids) + (counts > 0)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies.astype(np.uint32)


def encode(
    ids: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Encode ``ids`` into lane states and words for each block. The last block is padded with the most frequent id."""
    padding = np.full(-len(ids) % IDS_PER_BLOCK, frequencies.argmax(), ids.dtype)
    blocks = np.concatenate([ids, padding]).reshape(-1, STEPS_PER_BLOCK, NUM_LANES)
    symbol_freqs = frequencies.astype(np.uint64)
    cumulative_freqs = lengths_to_offsets(frequencies).astype(np.uint64)
    states = np.full((len(blocks), NUM_LANES), _STATE_LOWER_BOUND, np.uint64)
    low_words = np.empty(blocks.shape, np.uint32)
    emitted = np.zeros(blocks.shape, bool)
    last_block_steps = STEPS_PER_BLOCK - len(padding) // NUM_LANES
    # rANS is last-in, first-out, so encode the ids in reverse order.
    for step in reversed(range(STEPS_PER_BLOCK)):
        active_blocks = slice(len(blocks) - (step >= last_block_steps))
        symbols = blocks[active_blocks, step].astype(np.intp)
        state = states[active_blocks]
        freq = symbol_freqs[symbols]
        needs_renorm = state >> (63 - PRECISION_BITS) >= freq
        low_words[active_blocks, step], emitted[active_blocks, step] = (
            state,
            needs_renorm,
        )
        quotient, remainder = np.divmod(
            np.where(needs_renorm, state >> 32, state), freq
        )
        states[active_blocks] = (
            (quotient << PRECISION_BITS) + remainder + cumulative_freqs[symbols]
        )
    return states, [words[mask] for words, mask in zip(low_words, emitted)]


def decode(
    states: np.ndarray, cursors: np.ndarray, words: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Decode ``IDS_PER_BLOCK`` ids per block from its lane ``states``, reading ``words`` from its ``cursors`` offset.

    In a partial block, any values after the encoded ids are undefined.
    """
    symbol_freqs = frequencies.astype(np.uint64)
    cumulative_freqs = lengths_to_offsets(frequencies).astype(np.uint64)
    slot_to_id = np.repeat(
        np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
        frequencies,
    )
    words = np.append(words, np.uint32(0))
    cursors = cursors.astype(np.int64)[:, None] - 1
    blocks = np.empty((len(states), STEPS_PER_BLOCK, NUM_LANES), "<u4")
    for step in range(STEPS_PER_BLOCK):
        slots = states & np.uint64(_TOTAL_FREQUENCY - 1)
        blocks[:, step] = symbols = slot_to_id[slots.view(np.int64)].astype(np.intp)
        states = (
            symbol_freqs[symbols] * (states >> PRECISION_BITS)
            + slots
            - cumulative_freqs[symbols]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        cursors = cursors[:, -1:] + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(cursors, mode="clip"), states
        )
    return blocks.reshape(-1)
