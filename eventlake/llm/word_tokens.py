"""Token ids of whole texts from one library call per distinct pre-token.

Works for tokenizers that drop white space and ignore letter case: there the ids
of a text are the ids of its space-separated chunks in order, and a chunk that
starts with letters splits once more before its first ASCII character that is no
letter (``word`` + ``.``). Texts of natural language repeat few distinct pieces of
this kind, so the library sees each of them once per worker and numpy does the rest.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventlake.llm.words import SPACED, DistinctWords, Rows, remembered, text_blocks, word_spans

#: Bytes hashed at once: larger runs repeat more pre-tokens.
_RUN_BYTES = 1 << 20
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_NO_LETTERS_AFTER_C3 = np.isin(np.arange(256), (0x97, 0xB7))  # the multiplication and division signs
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTED = sorted(set(range(256)) - set(_PRINTED))
#: How byte-level vocabularies write each byte: as itself if it prints, else from U+0100 on.
_BYTE_LETTERS = "".join(chr(b if b in _PRINTED else 256 + _UNPRINTED.index(b)) for b in range(256))


def _byte_letters(word: str) -> str | None:
    """A word of Latin-1 letters in lower case, as the vocabulary writes it; None for anything else."""
    if not word.isalpha() or max(word) > "\u00ff":
        return None
    return codecs.charmap_decode(word.lower().encode(), "strict", _BYTE_LETTERS)[0]


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for the file ``path``, with what it remembers."""
    return remembered((WordTokenizer, path), lambda: WordTokenizer(path))


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the pieces whose ids do not depend on their neighbours."""
    starts, ends = word_spans(data, offsets, SPACED)
    letter = _LETTER[data]
    latin = (data[:-1] == 0xC3) & ~_NO_LETTERS_AFTER_C3[data[1:]]
    letter[:-1] |= latin
    letter[1:] |= latin
    other = np.append(np.flatnonzero(~letter), len(data))
    cut = other[np.searchsorted(other, starts)]
    cuts = cut[(cut > starts) & (cut < ends)]
    cuts = cuts[data[cuts] < 0x80]
    return np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))


class WordTokenizer:
    """Ids and counts of tokens, remembered per distinct pre-token."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        whole, parts = self._encode_pieces(["Ab.  cd\n"]), self._encode_pieces(["ab", ".", "cd"])
        if whole[0] != sum(parts, []):
            raise ValueError(f"{path}: this tokenizer keeps white space or letter case")
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        self.words = DistinctWords(self._learn, self._forget, 200_000)
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def _encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """Ids of pieces that stand for several spellings: special strings in them are ordinary text."""
        self.library.encode_special_tokens = True
        try:
            return self._encode(texts)
        finally:
            self.library.encode_special_tokens = False

    def _forget(self) -> None:
        self.counts, self.firsts, self.ids = Rows(np.int64), Rows(np.int64), Rows(np.uint32)

    def _learn(self, texts: list[str]) -> None:
        letters = [_byte_letters(t) for t in texts]
        rest = iter(self._encode_pieces([t for t, own in zip(texts, letters, strict=True) if own is None]))
        tokenize = self.library.model.tokenize  # letters need neither normalizing nor splitting
        found = [next(rest) if own is None else [t.id for t in tokenize(own)] for own in letters]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.counts.add(sizes)
        self.firsts.add(self.ids.used + np.cumsum(sizes) - sizes)
        self.ids.add(np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each pre-token, and the bounds of each text's."""
        starts, ends = pre_tokens(data, offsets)
        return self.words.numbers(data, starts, ends), np.searchsorted(starts, offsets)

    def _special_texts(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Texts that hold a special token's string, which the library must see whole."""
        raw = data.tobytes()
        if not any(s in raw for s in self.special):
            return []
        return [i for i in range(len(offsets) - 1) if any(s in raw[offsets[i] : offsets[i + 1]] for s in self.special)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens per text."""
        out = np.zeros(len(texts), np.int64)
        for first, end, data, offsets in text_blocks(texts, _RUN_BYTES):
            pieces, bounds = self._pieces(data, offsets)
            total = np.concatenate(([0], np.cumsum(self.counts.values[pieces])))
            out[first:end] = total[bounds[1:]] - total[bounds[:-1]]
            for i in self._special_texts(data, offsets):
                out[first + i] = len(self._encode([data[offsets[i] : offsets[i + 1]].tobytes().decode()])[0])
        return out

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, _, data, offsets in text_blocks(texts, _RUN_BYTES):
            pieces, bounds = self._pieces(data, offsets)
            sizes = self.counts.values[pieces]
            total = np.concatenate(([0], np.cumsum(sizes)))
            ids = self.ids.values[np.repeat(self.firsts.values[pieces] - total[:-1], sizes) + np.arange(total[-1])]
            special = set(self._special_texts(data, offsets))
            for i in range(len(offsets) - 1):
                if i in special:
                    text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                    yield np.array(self._encode([text])[0], np.uint32)
                else:
                    yield ids[total[bounds[i]] : total[bounds[i + 1]]]
