"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token i of a block belongs to lane i mod lanes. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words, so advancing all lanes takes a few vectorized operations. The block
layout is (little-endian):

    header       "rANS", CRC-32 of the frequency table, tokens (64 bits), lanes, steps per segment
    checkpoints  per segment: its stream offset (64 bits), CRC-32 of its tokens, lane states
    stream       the words, in decoding order
    trailer      CRC-32 of all preceding bytes

Decoding a block requires only the frequency table, and each segment can be decoded independently.
"""

import math
import struct
import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

MAGIC = b"rANS"
HEADER = struct.Struct("<4sIQII")
TRAILER = struct.Struct("<I")
WORD = TOKEN = np.dtype("<u4")

WORD_BITS = np.uint64(32)
STATE_LOWER_BOUND = np.uint64(2**31)
MIN_PRECISION = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512


class CorruptBlockError(ValueError):
    """A block is damaged or belongs to another frequency table."""


@dataclass(frozen=True, eq=False)
class FrequencyTable:
    """Quantized frequencies (slot counts) per token id, which sum to a power of two."""

    slots: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Allocate slots in proportion to the counts, with at least one per observed token."""
        observed = counts > 0
        total_slots = 2 ** max(MIN_PRECISION, int(observed.sum()).bit_length() + 4)
        probabilities = counts / max(1, counts.sum())
        freqs = (
            np.floor(probabilities * (total_slots - observed.sum())).astype(np.int64)
            + observed
        )
        freqs[np.argmax(counts)] += total_slots - freqs.sum()
        return cls(freqs.astype(np.uint64))

    @cached_property
    def precision(self) -> np.uint64:
        return np.uint64(int(self.slots.sum()).bit_length() - 1)

    @cached_property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.slots) - self.slots

    @cached_property
    def slot_tokens(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.slots), dtype=TOKEN), self.slots.astype(np.int64)
        )

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.slots.astype("<u8"))


def encode(
    tokens: np.ndarray, table: FrequencyTable, segment_steps: int = SEGMENT_STEPS
) -> bytes:
    """Encode tokens as one block. Every token must have a nonzero frequency in the table."""
    lanes = min(MAX_LANES, max(1, math.ceil(len(tokens) / segment_steps)))
    starts = range(0, len(tokens), lanes * segment_steps)
    checkpoints = np.zeros(len(starts), _checkpoint_dtype(lanes))
    states = np.full(lanes, STATE_LOWER_BOUND)
    streams = [b""] * len(starts)
    # rANS is last in, first out, so encode the tokens in reverse order.
    for segment_idx in reversed(range(len(starts))):
        segment = tokens[
            starts[segment_idx] : starts[segment_idx] + starts.step
        ].astype(TOKEN)
        streams[segment_idx] = _encode_segment(segment, states, table).tobytes()
        checkpoints[segment_idx] = 0, zlib.crc32(segment), states
    checkpoints["place"][1:] = np.cumsum(
        [len(words) // WORD.itemsize for words in streams[:-1]]
    )
    header = HEADER.pack(MAGIC, table.checksum, len(tokens), lanes, segment_steps)
    body = b"".join([header, checkpoints.tobytes(), *streams])
    return body + TRAILER.pack(zlib.crc32(body))


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the tokens in ``[start, stop)``, decoding only the segments that contain them."""
    body = memoryview(block)[: -TRAILER.size]
    trailer = block[-TRAILER.size :]
    if len(body) < HEADER.size or TRAILER.pack(zlib.crc32(body)) != trailer:
        raise CorruptBlockError("The block doesn't match its checksum.")
    magic, table_checksum, token_count, lanes, segment_steps = HEADER.unpack_from(body)
    if (magic, table_checksum) != (MAGIC, table.checksum):
        raise CorruptBlockError("The block wasn't written with this frequency table.")
    segment_size = lanes * segment_steps
    stop = token_count if stop is None else min(stop, token_count)
    segment_count = math.ceil(token_count / segment_size)
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(lanes), segment_count, HEADER.size
    )
    stream = np.frombuffer(body[HEADER.size + checkpoints.nbytes :], WORD)

    segments = [np.empty(0, TOKEN)]
    for segment_idx in range(start // segment_size, math.ceil(stop / segment_size)):
        offset, checksum, states = checkpoints[segment_idx]
        tokens = _decode_segment(
            min(segment_size, token_count - segment_idx * segment_size),
            states.copy(),
            stream[offset:],
            table,
        )
        if zlib.crc32(tokens) != checksum:
            raise CorruptBlockError(
                f"The tokens of segment {segment_idx} don't match their checksum."
            )
        segments.append(
            tokens[
                max(0, start - segment_idx * segment_size) : stop
                - segment_idx * segment_size
            ]
        )
    return np.concatenate(segments)


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _encode_segment(
    tokens: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode a segment into ``states`` in place and return the words emitted by renormalization."""
    freqs = table.slots.take(tokens)
    cum_freqs = table.first_slots.take(tokens)
    if not freqs.all():
        raise ValueError("A token has no slot in the frequency table.")
    state_limits = freqs << (np.uint64(63) - table.precision)
    words = []
    for start in reversed(range(0, len(tokens), len(states))):
        step = slice(start, start + len(states))
        active_states = states[: len(tokens) - start]
        renorm_lanes = np.flatnonzero(active_states >= state_limits[step])
        words.append(active_states[renorm_lanes])
        active_states[renorm_lanes] = words[-1] >> WORD_BITS
        quotient, remainder = np.divmod(active_states, freqs[step])
        np.add(
            quotient << table.precision, remainder + cum_freqs[step], out=active_states
        )
    return np.concatenate(words[::-1]).astype(WORD)


def _decode_segment(
    token_count: int, states: np.ndarray, stream: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    tokens = np.empty(token_count, TOKEN)
    mask = np.uint64(len(table.slot_tokens) - 1)
    for start in range(0, token_count, len(states)):
        active_states = states[: token_count - start]
        slot = active_states & mask
        decoded = tokens[start : start + len(states)] = table.slot_tokens.take(
            slot.view(np.int64)
        )
        active_states >>= table.precision
        active_states *= table.slots.take(decoded)
        active_states += slot - table.first_slots.take(decoded)
        renorm_lanes = np.flatnonzero(active_states < STATE_LOWER_BOUND)
        active_states[renorm_lanes] = (
            active_states[renorm_lanes] << WORD_BITS | stream[: len(renorm_lanes)]
        )
        stream = stream[len(renorm_lanes) :]
    return tokens
