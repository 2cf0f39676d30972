"""Token ids of whole texts by a tokenizer file, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from itertools import compress, filterfalse

import numpy as np
from tokenizers import Tokenizer

from stockflow.llm.pair_index_bpe import PairIndex

#: Words a task remembers, about 200 bytes each; beyond, it starts afresh.
REMEMBERED = 250_000
#: ASCII and the letters of Latin-1, whose lower case and composition are simple; no special tokens.
_PLAIN = re.compile(r"(?:[!-;=-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]++|<(?!\|))++")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^ a-z0-9\u00df-\u00f6\u00f8-\u00ff]+| ")
_MARK = np.array(0xFFFFFFFF, dtype="<u4")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``.

    Operators send this text, of a few megabytes, to their tasks, so only the
    driver needs the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """Content of a binary model file, likewise."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class WordEncoder(dict):
    """Ids of white-space separated words, as little-endian unsigned 32-bit bytes.

    For lower-case tokenizers that drop white space and split words into
    letters, single digits and marks: there a text's ids are those of its
    words.  New words of plain Latin letters are split here and merged together
    through a pair index; the tokenizers library encodes all others.
    """

    def __init__(self, content: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pairs = PairIndex(content)
        trial = "The SEA's 12 (Caf\u00e9), it's a.b##"
        if b"".join(self.encode([trial])) != self._ids(trial):
            raise ValueError("this tokenizer splits words in another way")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        # All words are split in one pass over their joined text; a mark that is
        # no id keeps them apart.
        texts = b" ".join(words).decode().split(" ") if words else []
        plain = list(map(bool, map(_PLAIN.fullmatch, texts)))
        for word, text, simple in zip(words, texts, plain):
            if not simple:
                self[word] = self._ids(text)
        pieces = _PIECES.findall("".join([text + " " for text in compress(texts, plain)]).lower())
        new = list(set(pieces) - {" "})
        known = dict(zip(new, self.pairs.encode([piece.encode() for piece in new])))
        known[" "] = _MARK.tobytes()
        ids = b"".join(map(known.__getitem__, pieces))
        ends = (np.flatnonzero(np.frombuffer(ids, dtype="<u4") == _MARK) * 4).tolist()
        start = 0
        for word, end in zip(compress(words, plain), ends):
            self[word] = ids[start:end]
            start = end + 4

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null as an empty one."""
        if len(self) > REMEMBERED:
            self.clear()
        new: set[bytes] = set()
        for text in texts:  # split twice: all words of many texts would not fit a task
            new.update(filterfalse(self.__contains__, (text or "").encode().split()))
        self._learn(list(new))
        return [b"".join(map(self.__getitem__, (text or "").encode().split())) for text in texts]
