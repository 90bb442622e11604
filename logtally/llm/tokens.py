"""Encode texts with a public tokenizer file, each distinct piece of text once.

Texts are cut at boundaries that no token crosses: before a single space or
line break between two visible characters, and between a word and the digits
or punctuation after it. The pieces repeat a lot, so each distinct one is
encoded once and remembered for later batches. Joining the pieces' ids gives
exactly the ids of the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm.texts import buffer_of

#: Distinct pieces that a Python worker remembers; the memory is emptied when full.
REMEMBERED = 800_000
#: Pieces joined into one call of the tokenizer.
JOINED = 1000
#: Bytes of text to encode at once; known pieces are indexed anew each time.
ENCODED_BYTES = 4 << 20

_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_ends(added: list[str]) -> np.ndarray:
    """Marks the ASCII characters before which a word may be cut off.

    These are digits and punctuation, except for characters that follow a
    letter inside an ``added`` token, as ``|`` does in ``<|endoftext|>``.
    """
    ends = ~_LETTER
    ends[:0x21] = ends[0x7F:] = False
    for token in added:
        ends[[ord(b) for a, b in zip(token, token[1:]) if a.isalpha() and b < "\x7f" and not b.isalpha()]] = False
    return ends


def cuts(raw: np.ndarray, offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start: each text's start and its safe boundaries, in order.

    Safe is a space or line feed right after and right before a visible ASCII
    character or a two-byte character from U+00C0 on. White space beyond ASCII
    and characters of three or more bytes never pass that test, so a boundary
    there is just not used. The place between an ASCII letter and a character
    that ``ends`` marks is safe, too.
    """
    plain = (raw > 0x20) & (raw < 0x7F)
    lead = (raw >= 0xC3) & (raw <= 0xDF)
    at = np.flatnonzero((raw == 0x20) | (raw == 0x0A))
    at = at[(at > 1) & (at < len(raw) - 1)]
    at = at[(plain[at - 1] | lead[at - 2]) & (plain[at + 1] | lead[at + 1])]
    starts = np.zeros(len(raw) + 1, bool)
    starts[1:-1] = _LETTER[raw[:-1]] & ends[raw[1:]]
    starts[at] = True
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class Encoder:
    """Ids and counts of whole texts under one tokenizer file, without added tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.word_ends = word_ends(added)
        #: For words at a piece's start and after its space: what the model sees before the letters, and their case.
        self.spelling = None if any(t.strip().isalpha() for t in added) else self._spelling()
        self._forget()

    def _spelling(self) -> dict[bool, tuple[str, bool]] | None:
        """How words of ASCII letters reach the model; None if they do not reach it as one part each."""
        found = {}
        for spaced in (False, True):
            text = " " * spaced + ascii_letters
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if self.tokenizer.pre_tokenizer else []
            lower = ascii_letters.lower() in text
            letters = ascii_letters.lower() if lower else ascii_letters
            if len(parts) != 1 or not parts[0][0].endswith(letters):
                return None
            found[spaced] = parts[0][0].removesuffix(letters), lower
        return found

    def _forget(self) -> None:
        #: All known pieces; piece i has the ids from ends[i] to ends[i + 1].
        self.known = pa.array([], pa.large_binary())
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start and end."""
        pieces, first = self._pieces(texts)
        starts, sizes = self.ends[pieces], self.ends[pieces + 1] - self.ends[pieces]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends[first]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        pieces, first = self._pieces(texts)
        sizes = self.ends[pieces + 1] - self.ends[pieces]
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[first])

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the piece at each position, and each text's first position."""
        raw, offsets = buffer_of(texts)
        starts = cuts(raw, offsets, self.word_ends)
        ends = np.concatenate([starts, [len(raw)]]).astype(np.int64)
        found = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw))]
        )
        at = pc.index_in(found, value_set=self.known)
        new = found.filter(at.is_null()).dictionary_encode()
        if len(self.known) + len(new.dictionary) > REMEMBERED:
            self._forget()
            at, new = pa.nulls(len(found), pa.int32()), found.dictionary_encode()
        numbers = at.fill_null(-1).to_numpy().copy()
        numbers[numbers < 0] = self._learn(new.dictionary)[new.indices.to_numpy()]
        return numbers, np.searchsorted(starts, offsets)

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Encode pieces that are not known yet; gives the number of each."""
        pieces = new.to_pylist()
        # Plain words go right to the model. Others that begin with the boundary's own space can be encoded joined.
        words, joined, alone = [], [], []
        for i, p in enumerate(pieces):
            if self.spelling and (p[1:] if p[:1] == b" " else p).isalpha():
                words.append(i)
            else:
                (joined if p[:1] in b" \n" and len(p) > 1 and self._visible_end(p) else alone).append(i)
        word_ids, word_sizes = self._encode_words([pieces[i].decode() for i in words])
        ids, sizes = [self.ids, word_ids], [word_sizes]
        for i in range(0, len(joined), JOINED):
            texts = [pieces[k].decode() for k in joined[i : i + JOINED]]
            found = self.tokenizer.encode("".join(texts), add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            # The last character of a token lies in the piece that the token belongs to.
            last = np.fromiter((end for _, end in found.offsets), np.int64, len(found))
            upto = np.searchsorted(last, np.cumsum([len(t) for t in texts]), side="right")
            sizes.append(np.diff(upto, prepend=0))
        for i in range(0, len(alone), JOINED):
            for found in self.tokenizer.encode_batch(
                [pieces[k].decode() for k in alone[i : i + JOINED]], add_special_tokens=False
            ):
                ids.append(np.array(found.ids, np.uint32))
                sizes.append(np.array([len(found)]))
        order = np.array(words + joined + alone, np.int64)
        numbers = np.empty(len(new), np.int64)
        numbers[order] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new.take(pa.array(order))])
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        return numbers

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of ASCII letters, each with or without a space before it, and how many each has."""
        tokenize, ids, sizes = self.tokenizer.model.tokenize, [], []
        for word in words:
            before, lower = self.spelling[word[0] == " "]
            found = tokenize(before + (word.lower() if lower else word).lstrip(" "))
            ids += [token.id for token in found]
            sizes.append(len(found))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    @staticmethod
    def _visible_end(piece: bytes) -> bool:
        second = piece[1]
        return (0x20 < piece[-1] < 0x7F or len(piece) > 2 and 0xC3 <= piece[-2] <= 0xDF) and (
            0x20 < second < 0x7F or 0xC3 <= second <= 0xDF
        )


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker for one tokenizer file."""
    return Encoder(path)
