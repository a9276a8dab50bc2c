"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# The bits of the first 0 to 8 bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of unsigned 64-bit integers in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The indexes of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each stretch of rows that are equal in all columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def lookup_indices(distinct: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands among `distinct`, or -1."""
    return pd.Index(distinct).get_indexer(values)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit`. A heavier item is a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts that hold about `limit` bytes, which bounds a task's working memory."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of `text`."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], limit):
            yield batch[rows]


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the values between each two offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values between each two offsets as a list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the next eight bytes as a little-endian word. Zeros follow the last byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or one of tab, line feed, vertical tab, form feed and carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def find_words(
    inside: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of bytes that are `inside` a word, and their number in each text."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, offsets))


def hash_spans(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of the bytes that `words` was made from by `eight_bytes`."""
    hashes = (
        mix64(words[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    long = np.flatnonzero(lengths > 8)
    if len(long):
        further = (lengths[long] - 1) >> 3
        span = np.repeat(long, further)
        skipped = concat_ranges(1, further) << 3
        part = (
            words[starts[span] + skipped]
            & BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(mix64(part) + skipped.astype(np.uint64)),
            lengths_to_offsets(further)[:-1],
        )
    return hashes
