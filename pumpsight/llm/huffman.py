"""Canonical Huffman codes of limited length, written and read with array operations."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
#: Symbols between two checkpoints. All runs of a block are decoded side by side.
RUN = 64


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths up to ``max_bits`` (package-merge); 0 for symbols without counts."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 2**max_bits:
        raise ValueError(f"{len(used)} symbols don't fit in codes of {max_bits} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    level, from_coin = coins, [np.ones(len(coins), bool)]
    for _ in range(max_bits - 1):
        pairs = len(level) // 2
        merged = np.concatenate([coins, level[0:2 * pairs:2] + level[1:2 * pairs:2]])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        from_coin.append(by_weight < len(coins))
    take = 2 * len(coins) - 2
    for coin in reversed(from_coin):
        taken = int(coin[:take].sum())
        lengths[order[:taken]] += 1
        take = 2 * (take - taken)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    # Each code is the sum of the shares of the code space that come before it.
    share = np.uint64(1) << (np.uint64(32) - lengths[order].astype(np.uint64))
    before = np.cumsum(share) - share
    codes[order] = (before >> (np.uint64(32) - lengths[order].astype(np.uint64))).astype(np.uint32)
    return codes


def decoding_table(lengths: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The symbol and the code length for every value of the next ``max_bits`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = 1 << (max_bits - lengths[order].astype(np.int64))
    symbols, bits = np.zeros(1 << max_bits, np.uint32), np.ones(1 << max_bits, np.uint8)
    symbols[:width.sum()] = np.repeat(order, width)
    bits[:width.sum()] = np.repeat(lengths[order], width)
    return symbols, bits


def encode(symbols: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """The code bits, and the bit length of each run of ``RUN`` symbols."""
    if not len(symbols):
        return b"", b""
    size = lengths[symbols].astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    # A code touches at most two 32-bit words; codes don't overlap, so adding joins them.
    value = codes[symbols].astype(np.uint64) << (64 - (start & 31) - size).astype(np.uint64)
    word = start >> 5
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros((int(end[-1]) >> 5) + 2, np.uint64)
    out[word[heads]] += np.add.reduceat(value >> np.uint64(32), heads)
    out[word[heads] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), heads)
    marks = start[::RUN]
    return out.astype(">u4").tobytes()[:(int(end[-1]) + 7) // 8], np.diff(marks, append=end[-1]).astype("<u2").tobytes()


def decode(bits: bytes, runs: bytes, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """``count`` symbols; each step reads one symbol of every run."""
    raw = np.frombuffer(bits + b"\0" * 4, np.uint8).astype(np.uint32)
    size = np.frombuffer(runs, "<u2").astype(np.int64)
    at = np.cumsum(size) - size
    symbols, lengths = table
    out = np.zeros((len(at), RUN), np.uint32)
    for k in range(min(RUN, count)):
        if k == count - RUN * (len(at) - 1):  # the last run may be shorter
            at = at[:-1]
        byte = at >> 3
        seen = (raw[byte] << np.uint32(16)) | (raw[byte + 1] << np.uint32(8)) | raw[byte + 2]
        code = (seen >> (8 - (at & 7)).astype(np.uint32)) & np.uint32(0xFFFF)
        out[:len(at), k] = symbols[code]
        at = at + lengths[code]
    return out.ravel()[:count]
