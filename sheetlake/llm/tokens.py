"""Token ids of whole text columns by a byte-level BPE tokenizer.

A byte-level BPE never merges across the point before a space that a word
follows, so a text's ids are the ids of its words put together. Texts repeat
words, so each distinct word is encoded once and the ids of a batch are gathered
from these. Words are in turn put together from their letters and the marks after them. Texts that hold special tokens by name, or runs of white space, are encoded
whole. The result equals encoding every text on its own.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 600_000
SLICE_BYTES = 8 << 20  # text whose ids are held as arrays at once
# A space and more white space after it, which one token may hold together.
_SPACE_RUN = r" [\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Lines of letters, each perhaps with ASCII marks after them.
_LETTERS_AND_MARKS = r"^ ?\pL+[[:punct:]]*(\n\pL+[[:punct:]]*)*$"


def _byte_alphabet() -> str:
    """Byte-level BPE's character for each byte: itself if printable, else 256 and up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256))


class TokenCoder:
    """Encodes string arrays with the tokenizer in one file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        # Texts that the tokenizer has to see as a whole.
        self.irregular = "|".join([_SPACE_RUN, *(re.escape(token.content) for token in added)])
        self.words: dict[str, bytes] = {}
        self.alphabet = _byte_alphabet()

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _merged(self, pieces: list[str]) -> list[bytes]:
        """Ids of strings that the tokenizer never splits before merging and that hold no carriage return."""
        spelt = charmap_decode("\r".join(pieces).encode(), "strict", self.alphabet)[0].split(self.alphabet[13])
        merge = self.tokenizer.model.tokenize
        return [array("I", [token.id for token in merge(s)]).tobytes() for s in spelt] if pieces else []

    def _known(self, words: list[str], encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """Ids of distinct words; `encode` gives those that are not held yet."""
        found = list(map(self.words.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, encode([words[i] for i in new])):
            found[i] = ids
        room = CACHED_WORDS - len(self.words)
        self.words.update((words[i], found[i]) for i in new[: max(0, room)])
        return found

    def word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, each with the space before it if it has one, as binary values.

        Letters, marks after them and line ends never merge, so they are encoded apart: far fewer are distinct.
        """
        simple = pc.match_substring_regex(words, _LETTERS_AND_MARKS)
        lines = pc.split_pattern(words.filter(simple), "\n")
        first, text = lines.offsets.to_numpy(), lines.flatten()
        letters = pc.binary_length(pc.ascii_rtrim(text, punctuation)).to_numpy()
        sizes = np.stack([letters, pc.binary_length(text).to_numpy() - letters], axis=1).ravel()
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(ends), text.buffers()[2]]).dictionary_encode()
        distinct = [*_strings(pieces.dictionary), "\n", ""]
        line_end = np.full(len(text), len(distinct) - 2)
        line_end[first[1:] - 1] += 1  # none after the last line of a word
        at = np.column_stack([pieces.indices.to_numpy().reshape(-1, 2), line_end]).ravel()
        _, ends, data = pa.array(self._known(distinct, self._merged), pa.large_binary()).take(pa.array(at)).buffers()
        ends = np.frombuffer(ends, np.int64, len(at) + 1)[first.astype(np.int64) * 3]
        joined = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), data])
        others = pa.array(self._known(_strings(words.filter(pc.invert(simple))), self._ids), pa.large_binary())
        simple = simple.to_numpy(zero_copy_only=False)
        place = np.where(simple, np.cumsum(simple) - 1, len(joined) + np.cumsum(~simple) - 1)
        return pa.concat_arrays([joined, others]).take(pa.array(place))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets (one more than texts) and the ids of all texts; null is empty."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0)).tolist()
        lengths, parts = [], []
        for low, high in zip([0, *cuts], [*cuts, len(texts)]):
            if high > low:
                n, ids = self._encode_slice(texts.slice(low, high - low))
                lengths.append(n)
                parts.append(ids)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *lengths]))])
        return offsets.astype(np.int64), np.concatenate([np.zeros(0, np.uint32), *parts])

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.invert(pc.match_substring_regex(texts, self.irregular)).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(plain), texts, ""), " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        starts = starts - starts[0]
        coded = split.flatten().dictionary_encode()
        heads = split.flatten().take(pa.array(starts[:-1])).dictionary_encode()  # these have no space before them
        words = pa.concat_arrays([pc.binary_join_element_wise("", coded.dictionary, " "), heads.dictionary])
        whole = pa.array(self._ids(_strings(texts.filter(pa.array(~plain)))), pa.large_binary())
        ids = pa.concat_arrays([self.word_ids(words), whole])
        at = coded.indices.to_numpy().astype(np.int64)
        at[starts[:-1]] = np.where(plain, len(coded.dictionary) + heads.indices.to_numpy(), len(words) + np.cumsum(~plain) - 1)
        _, ends, data = ids.take(pa.array(at)).buffers()
        ends = np.frombuffer(ends, np.int64, len(at) + 1) // 4
        return np.diff(ends[starts]), np.frombuffer(data, np.uint32, ends[-1])


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist


@lru_cache(maxsize=1)
def coder(path: str) -> TokenCoder:
    """The tokenizer of this Python worker, kept from batch to batch."""
    return TokenCoder(path)


def encode_documents(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and ids of all texts, each text's ids followed by `end_id`."""
    offsets, ids = coder(path).encode(texts)
    ids = np.insert(ids, offsets[1:], np.uint32(end_id))
    return offsets + np.arange(len(offsets)), ids


def binary_slices(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive runs of ids as little-endian unsigned 32-bit binary values."""
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 4).astype(np.int64)), data]
    ).cast(pa.binary())
