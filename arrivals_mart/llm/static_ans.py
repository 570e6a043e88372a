"""Static range asymmetric numeral system for token ids.

A segment is one byte string that holds many blocks. All blocks of a segment share its frequency
table; apart from that each decodes on its own. Within a block, ids are dealt to interleaved
states, so that numpy codes all states of all blocks at once.

Layout, all little-endian:

    magic "TANS", uint32 version, table bits, lanes, ids per block; uint64 ids in all;
    uint32 distinct ids, uint32 blocks
    distinct ids: uint32 each; their frequencies: uint32 each (they add up to 2**table bits)
    checkpoints, one per block: uint64 first word, uint32 words, uint32 CRC-32 of the block's ids
    final states: uint64 for each lane of each block
    words: uint32 each
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TANS"
VERSION = 1
LANES = 256
BLOCK_IDS = 1 << 16
_HEAD = struct.Struct("<4sIIIIQII")
_POINT = np.dtype([("first", "<u8"), ("words", "<u4"), ("crc", "<u4")])
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Positive integers in proportion to `counts` that add up to 2**bits."""
    total = 1 << bits
    freq = np.maximum(1, np.floor(counts * (total / counts.sum()))).astype(np.int64)
    left = total - int(freq.sum())
    if left > 0:
        freq[np.argmax(freq)] += left
    while left < 0:  # many rare ids were raised to 1: the frequent ones pay for them
        large = np.flatnonzero(freq > 1)
        pay = np.minimum(freq[large] - 1, np.ceil(-left * freq[large] / freq[large].sum()).astype(np.int64))
        pay -= np.maximum(0, np.cumsum(pay) + left).clip(max=pay)
        freq[large] -= pay
        left += int(pay.sum())
    return freq


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in order, each id's place among them, and their counts."""
    if len(ids) and ids.max() < 1 << 20:  # a table over the vocabulary is quicker than sorting
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        places = np.zeros(len(counts), np.int32)
        places[symbols] = np.arange(len(symbols))
        return symbols, places[ids], counts[symbols]
    return np.unique(ids, return_inverse=True, return_counts=True)


def encode(ids: np.ndarray) -> bytes:
    """A segment holding `ids` (unsigned 32-bit), which may be empty."""
    ids = np.ascontiguousarray(ids, "<u4")
    symbols, code, counts = _distinct(ids)
    n = len(ids)
    blocks = -(-n // BLOCK_IDS)
    bits = max(16, len(symbols).bit_length() + 3)
    if not n:
        return _HEAD.pack(MAGIC, VERSION, bits, LANES, BLOCK_IDS, 0, 0, 0)
    freq = scaled_frequencies(counts, bits)
    # The last block is filled up with the most frequent id, which the decoder leaves out again.
    tail_steps = -(-(n - (blocks - 1) * BLOCK_IDS) // LANES)
    steps = BLOCK_IDS // LANES if blocks > 1 else tail_steps
    grid = np.full(blocks * steps * LANES, np.argmax(freq), np.int32)
    grid[:n] = code
    grid = np.ascontiguousarray(grid.reshape(blocks, steps, LANES).transpose(1, 0, 2))
    freq = freq.astype(np.uint64)
    begin = np.cumsum(freq) - freq
    freqs, begins = freq[grid], begin[grid]
    state = np.full((blocks, LANES), _LOW, np.uint64)
    words = np.zeros(grid.shape, np.uint32)
    sent = np.zeros(grid.shape, bool)
    shift, room = np.uint64(bits), np.uint64(63 - bits)
    for step in range(steps - 1, -1, -1):
        live = blocks if step < tail_steps else blocks - 1
        x, f = state[:live], freqs[step, :live]
        full = x >= (f << room)
        words[step, :live] = x
        sent[step, :live] = full
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        state[:live] = (whole << shift) + (x - whole * f) + begins[step, :live]
    words, sent = words.transpose(1, 0, 2), sent.transpose(1, 0, 2)
    points = np.zeros(blocks, _POINT)
    points["words"] = sent.sum(axis=(1, 2))
    points["first"] = np.cumsum(points["words"], dtype=np.uint64) - points["words"]
    points["crc"] = [zlib.crc32(ids[i : i + BLOCK_IDS]) for i in range(0, n, BLOCK_IDS)]
    head = _HEAD.pack(MAGIC, VERSION, bits, LANES, BLOCK_IDS, n, len(symbols), blocks)
    parts = (symbols.astype("<u4"), freq.astype("<u4"), points, state.astype("<u8"), words[sent].astype("<u4"))
    return head + b"".join(p.tobytes() for p in parts)


def decode(segment: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of its blocks from `first_block` up to, not including, `last_block`.

    Raises ValueError if a block's checksum differs.
    """
    magic, version, bits, lanes, block_ids, n, distinct, blocks = _HEAD.unpack_from(segment)
    if magic != MAGIC or version != VERSION:
        raise ValueError("not a segment of token ids")
    last_block = blocks if last_block is None else min(last_block, blocks)
    live_blocks = last_block - first_block
    if live_blocks <= 0:
        return np.zeros(0, np.uint32)
    at = _HEAD.size

    def take(kind, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(segment, kind, count, at)
        at += part.nbytes
        return part

    symbols, freq = take("<u4", distinct), take("<u4", distinct).astype(np.uint64)
    points = take(_POINT, blocks)[first_block:last_block]
    state = take("<u8", blocks * lanes).reshape(blocks, lanes)[first_block:last_block].copy()
    words = np.frombuffer(segment, "<u4", -1, at)
    begin = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(distinct, dtype=np.int32), freq.astype(np.int64))
    stop = min(last_block * block_ids, n)
    tail_steps = -(-(stop - (last_block - 1) * block_ids) // lanes)
    steps = block_ids // lanes if live_blocks > 1 else tail_steps
    out = np.zeros((steps, live_blocks, lanes), np.int32)
    at_word = points["first"].astype(np.int64)
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    for step in range(steps):
        live = live_blocks if step < tail_steps else live_blocks - 1
        x = state[:live]
        slot = x & mask
        now = slots[slot]
        out[step, :live] = now
        x = freq[now] * (x >> shift) + slot - begin[now]
        empty = x < _LOW
        rank = np.cumsum(empty, axis=1)
        where = (at_word[:live, None] + rank - 1)[empty]
        x[empty] = (x[empty] << _WORD) | words[where]
        at_word[:live] += rank[:, -1]
        state[:live] = x
    ids = symbols[out.transpose(1, 0, 2).reshape(-1)[: stop - first_block * block_ids]]
    for i, crc in enumerate(points["crc"]):
        if zlib.crc32(ids[i * block_ids : (i + 1) * block_ids]) != crc:
            raise ValueError(f"block {first_block + i} is damaged")
    return ids
