"""Token ids of whole texts, encoding each distinct piece of text once."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: A blank after white space: such gaps are encoded as a whole.
_WIDE_GAP = re.compile(r"\s ")
#: A place between a visible character and a blank.
_EDGE = re.compile(r"(?<=\S)(?= )")
#: Places around punctuation and single line ends next to a word. No token spans them either.
_WORD_END = re.compile(r"(?<=[^\W\d_])(?=[,.;:!?\n#*$%&])|(?<=\S\n)(?=[^\W\d_])")

#: Words that are encoded in one string.
JOINED = 100


class _Known(dict):
    """Ids by piece, encoded when first asked for; once `limit` pieces are known, later ones are not remembered.

    A word with punctuation is put together from the word and what follows it (looked up in `rest`).
    """

    def __init__(self, tokenizer: Tokenizer, before: str, limit: int, rest: _Known | None = None):
        super().__init__()
        self._encode, self._before, self._limit = tokenizer.encode, before, limit
        self._rest = self if rest is None else rest

    def __missing__(self, piece: str) -> bytes:
        word, *rest = _WORD_END.split(piece)
        if rest:
            ids = self[word] + b"".join([self._rest[part] for part in rest])
        else:
            ids = array("I", self._encode(self._before + piece, add_special_tokens=False).ids).tobytes()
        if self.has_room():
            self[piece] = ids
        return ids

    def has_room(self, share: int = 1) -> bool:
        """Whether fewer pieces are known than the limit, or than that share of it."""
        return len(self) * share < self._limit


class _Words:
    """Encodes many words at once, in half the time that one call for each takes.

    The words are joined by `gap`, a blank or a line end, and the ids are cut apart where a token begins with a blank, is a
    line end, or ends a word. A blank belongs to the word after it, a line end does not.
    """

    def __init__(self, tokenizer: Tokenizer, gap: str):
        self._encode, self._gap = tokenizer.encode_batch_fast, gap
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._last, self._skipped = bool(suffix), int(gap == "\n")
        self._marks = np.zeros(tokenizer.get_vocab_size(), bool)
        self._marks[[number for token, number in tokenizer.get_vocab(with_added_tokens=False).items()
                     if (token.endswith(suffix) if suffix else token == "\u010a" if self._skipped else token.startswith("\u0120"))]] = True

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Words of letters with the ids each has after a gap; words that can't be told apart are left out."""
        known = {}
        parts = [words[first : first + JOINED] for first in range(0, len(words), JOINED)]
        texts = [self._gap + self._gap.join(part) for part in parts]
        for part, found in zip(parts, self._encode(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            marked = np.flatnonzero(self._marks[ids])
            # Every word has a mark at least, so with as many marks as words each has one.
            if len(marked) == len(part):
                if self._last:
                    ends = 4 * (marked + 1)
                    starts = np.append(0, ends[:-1])
                else:
                    starts, ends = 4 * (marked + self._skipped), 4 * np.append(marked[1:], len(ids))
                data = ids.tobytes()
                known.update(zip(part, [data[i:j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)], strict=True))
        return known


class Encoder:
    """Encodes texts with a tokenizer file.

    No token of the supported byte-level and word-end vocabularies spans the place between a visible character and a
    blank. Pieces between such places are therefore encoded on their own, and joined they give the text's ids.

    A special token written out in a text, such as an end mark, gives that token's id, as in the tokenizer's own call. With
    `special_as_text` it is read as the characters it is written with, so that no text can end a document.
    """

    def __init__(self, path: str, remembered: int = 1_000_000, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._first = _Known(self._tokenizer, "", remembered // 10)
        self._later = _Known(self._tokenizer, " ", remembered, self._first)
        self._words, self._line_words = _Words(self._tokenizer, " "), _Words(self._tokenizer, "\n")

    @property
    def size(self) -> int:
        """Number of ids in the vocabulary."""
        return self._tokenizer.get_vocab_size()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, without added special tokens."""
        if _WIDE_GAP.search(text):
            return b"".join([self._first[piece] for piece in _EDGE.split(text)])
        first, *later = text.split(" ")
        known = self._later
        found = list(map(known.get, later))
        if None in found:
            unknown = [k for k, ids in enumerate(found) if ids is None]
            for k, ids in zip(unknown, self._encode_new([later[k] for k in unknown]), strict=True):
                found[k] = ids
        return self._first[first] + b"".join(found)

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a blank, each put together from a word and what comes after it."""
        known, first = self._later, self._first
        split = [[piece] if piece.isalpha() else _WORD_END.split(piece) for piece in pieces]
        new = self._words.encode([word for word in {parts[0] for parts in split} if word.isalpha() and word not in known])
        rest = {part for parts in split if len(parts) > 1 for part in parts[1:]}
        new_rest = self._line_words.encode([part for part in rest if part.isalpha() and part not in first])
        for words, more in ((known, new), (first, new_rest)):
            if words.has_room():
                words.update(more)
        found = []
        for piece, (word, *others) in zip(pieces, split, strict=True):
            ids = new.get(word) or known[word]
            if others:
                ids += b"".join([new_rest.get(part) or first[part] for part in others])
                # Only the words themselves take the second half of the room.
                if known.has_room(2):
                    known[piece] = ids
            found.append(ids)
        return found


@cache
def encoder(path: str) -> Encoder:
    """The process's own encoder for a tokenizer file, kept from task to task."""
    return Encoder(path)
