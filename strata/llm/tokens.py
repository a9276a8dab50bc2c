"""Token ids of whole texts, from a vocabulary file of the `tokenizers` library."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from strata.llm import arrays

VOCABULARY_FILE = "byte_bpe_50k.json"

# Remembered words take 128 MiB at most, and their ids 32 MiB.
_SLOT_BITS = 22
_REMEMBERED_IDS = 8 << 20
_WORDS_PER_CALL = 256


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder `TOKENIZER_DIR`. Executors must find it under the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places at which the byte-level split pattern always cuts, whatever lies further to the left or right.

    These are the ends of texts, a space or line feed after anything but white space, and a comma or full stop
    after a to z.
    """
    here, before = data[2:], data[1:-1]
    # Multi-byte white space has 80, 81, 9A, A0 or C2 as its last byte but one.
    solid = (before > ord(" ")) & (
        (before < 0x80) | ((data[:-2] > 0xA0) & (data[:-2] != 0xC2))
    )
    cuts = np.zeros(len(data) + 1, bool)
    cuts[2:-1] = solid & ((here == ord(" ")) | (here == ord("\n")))
    cuts[2:-1] |= (before - np.uint8(ord("a")) < 26) & (
        (here == ord(",")) | (here == ord("."))
    )
    cuts[offsets] = True
    return np.flatnonzero(cuts)


class _WordCache:
    """A direct-mapped cache from words of under 24 bytes to their place in `ids`.

    A slot holds the word and its length in three numbers, and in a fourth its first id and their count.
    """

    def __init__(self):
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(
        self,
        data: np.ndarray,
        cuts: np.ndarray,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first id and number of ids of the words between the `cuts`. Those it lacks go through `encode`."""
        eights = arrays.sliding_uint64(data)
        starts = cuts[:-1]
        lengths = np.diff(cuts)
        keys = np.zeros((3, len(starts)), np.uint64)
        long = np.flatnonzero(lengths > 8)
        for part, rows in enumerate([slice(None), long, long[lengths[long] > 16]]):
            masks = arrays.BYTE_MASKS.take(lengths[rows] - 8 * part, mode="clip")
            keys[part, rows] = eights[starts[rows] + 8 * part] & masks
        keys[2] |= lengths.view(np.uint64) << 56
        keys[2, long[lengths[long] >= 24]] = 0xFF << 56
        hashes = (
            (keys[0] ^ keys[0] >> 29) + keys[1] * arrays.GOLDEN + keys[2]
        ) * arrays.GOLDEN
        slot = (hashes >> 64 - _SLOT_BITS).view(np.int64)

        stored = self._slots.take(slot, axis=0).T
        first = stored[3].view(np.int64) >> 8
        counts = stored[3].view(np.int64) & 0xFF
        missing = np.flatnonzero(
            (stored[0] != keys[0]) | (stored[1] != keys[1]) | (stored[2] != keys[2])
        )
        words = arrays.to_binary_array(data, cuts).take(missing).dictionary_encode()
        (ids, offsets), word = encode(words.dictionary), words.indices.to_numpy()
        first[missing], counts[missing] = (
            offsets[word] + len(self.ids),
            np.diff(offsets)[word],
        )
        self.ids = np.concatenate([self.ids, ids])

        new = missing[lengths[missing] < 24]
        self._slots[slot[new]] = np.stack(
            [*keys[:, new], (first[new] << 8 | counts[new]).view(np.uint64)], axis=1
        )
        return first, counts


class Encoder:
    """Gives the ids that the library gives, without added tokens. Names of special tokens are plain text.

    A byte-level vocabulary never merges across words, so each distinct word is encoded once and remembered.
    Any other vocabulary sees whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memory = _WordCache()

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A byte-level token is as long as its name, which shows where each word's ids end."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            some = [strings[start : start + _WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                some, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]),
            arrays.to_byte_buffer(words)[1],
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._memory.ids) > _REMEMBERED_IDS:
            self._memory = _WordCache()
        data, offsets = arrays.to_byte_buffer(texts)
        cuts = _word_offsets(data, offsets)
        first, counts = self._memory.look_up(data, cuts, self._encode_words)
        ids = self._memory.ids.take(arrays.concat_ranges(first, counts))
        return ids, arrays.lengths_to_offsets(counts)[cuts.searchsorted(offsets)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text's followed by `end_id`, and their offsets. Null is empty."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This process's encoder. It uses one core, as a task should."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def get_token_dtype(path: str, end_id: int) -> np.dtype:
    """The narrowest little-endian type that holds every id of a vocabulary."""
    return np.dtype(
        "<u2"
        if max(Tokenizer.from_file(path).get_vocab_size() - 1, end_id) < 1 << 16
        else "<u4"
    )
