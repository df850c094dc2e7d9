"""Token ids of whole texts from a ``tokenizers`` file.

Both supported kinds of tokenizer treat the words of a text independently of
each other, so each distinct word is encoded once per process and the ids of
texts are put together with array operations.  Texts with unusual white space,
where that doesn't hold, are encoded whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.text import IS_SPACE, buffers, find_words, hash_spans

#: Distinct words kept per process before starting afresh; about 40 bytes each.
MOST_WORDS = 1_000_000
_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, keeps_space: bool) -> TextEncoder:
    """The process's encoder for a tokenizer file, loaded once."""
    if (path, keeps_space) not in _ENCODERS:
        _ENCODERS[path, keeps_space] = TextEncoder(path, keeps_space)
    return _ENCODERS[path, keeps_space]


def _odd_space(data: np.ndarray) -> np.ndarray:
    """Positions of white space beyond ASCII (U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000)."""
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    pad = np.append(data, np.zeros(2, np.uint8))
    a, b, c = data[lead], pad[lead + 1], pad[lead + 2]
    general = (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)) | (b == 0x81) & (c == 0x9F)
    odd = (a == 0xC2) & ((b == 0x85) | (b == 0xA0)) | (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE2) & general | (a == 0xE3) & (b == 0x80) & (c == 0x80)
    return lead[odd]


class TextEncoder:
    """``keeps_space``: white space belongs to the tokens (byte-level BPE);
    else the tokenizer drops it and lower-cases."""

    def __init__(self, path: str, keeps_space: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = keeps_space
        self.separator = "\n" if keeps_space else " \x01 "
        (self.separator_id,) = self._whole(self.separator)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.pool = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans that can be encoded on their own, and each text's first one."""
        words = find_words(data, offsets, lower=True)
        if not self.keeps_space:
            return words.starts, words.ends, words.first
        # A unit is a word with the white space before it; a single line feed before a word, and what ends a text, stand alone.
        space = IS_SPACE[data]
        before = np.concatenate([[True], space[:-1]])[: len(data)]
        cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
        starts = space & ~before
        line = np.flatnonzero(data == 10)
        line = line[(line > 0) & (line + 1 < len(data))]
        starts[line[~space[line - 1] & ~space[line + 1]] + 1] = True
        starts[cuts] = True
        begins = np.flatnonzero(starts)
        return begins, np.append(begins[1:], len(data)), np.searchsorted(begins, offsets)

    def _encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each distinct word; plain words share one call."""
        out: list[np.ndarray | None] = [None] * len(words)
        plain, texts = [], [word.decode() for word in words]
        for k, word in enumerate(texts):
            body = word[1:] if self.keeps_space and word[:1] == " " else word
            if body.split() == [body] and "\x01" not in body:
                plain.append(k)
            else:
                out[k] = np.array(self._whole(word), np.uint32)
        for i in range(0, len(plain), 20_000):
            part = plain[i : i + 20_000]
            text = self.separator.join(texts[k] for k in part)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            cut = np.flatnonzero(ids == self.separator_id)
            for k, a, b in zip(part, np.append(0, cut + 1), np.append(cut, len(ids)), strict=True):
                out[k] = ids[a:b]
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column as uint32, and where each text's begin
        (plus the end).  Null and empty texts have none."""
        data, offsets = buffers(column)
        odd = np.unique(np.searchsorted(offsets, _odd_space(data), "right") - 1) if self.keeps_space else []
        begins, ends, first = self._units(data, offsets)
        hashes, where, which = np.unique(hash_spans(data, begins, ends, lower=not self.keeps_space), return_index=True, return_inverse=True)
        if len(self.keys) > MOST_WORDS:
            self._forget()
        near = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        known = self.keys[near] == hashes if len(self.keys) else np.zeros(len(hashes), bool)
        if not known.all():
            new = where[~known]
            raw = data.tobytes()
            ids = self._encode_words([raw[a:b] for a, b in zip(begins[new], ends[new], strict=True)])
            begin = np.concatenate(self.begin)
            self.begin = [begin, begin[-1] + np.cumsum([len(x) for x in ids])]
            self.pool = [np.concatenate([*self.pool, *ids])]
            keys = np.concatenate([self.keys, hashes[~known]])
            order = np.argsort(keys, kind="stable")
            self.at = np.concatenate([self.at, len(self.at) + np.arange(len(new))])[order]
            self.keys = keys[order]
            near = np.searchsorted(self.keys, hashes)
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        begin, pool = np.concatenate(self.begin), self.pool[0]
        at = self.at[near][which]
        sizes = (begin[at + 1] - begin[at]).astype(np.int64)
        total = np.append(0, np.cumsum(sizes))
        ids = pool[np.repeat(begin[at] - total[:-1], sizes) + np.arange(total[-1])]
        bounds = total[first]
        if len(odd):
            whole = {int(i): np.array(self._whole(bytes(data[offsets[i] : offsets[i + 1]]).decode()), np.uint32) for i in odd}
            texts = [whole[i] if i in whole else ids[bounds[i] : bounds[i + 1]] for i in range(len(offsets) - 1)]
            ids, bounds = np.concatenate(texts), np.append(0, np.cumsum([len(x) for x in texts]))
        return ids, bounds
