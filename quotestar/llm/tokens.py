"""Token ids of whole texts.

Encoding takes several microseconds for each word, and most words repeat.
Texts are therefore cut where a word ends and white space or punctuation begins,
which is always a boundary for a byte-level tokenizer; each different piece is encoded
once per worker and its ids are looked up from then on.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

# Unicode's White_Space characters.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PUNCTUATION = r"!-/:-@\[-`{-~"
WORD = re.compile(
    f"[{WHITE_SPACE}]*[{LETTER}]++(?![^{WHITE_SPACE}{PUNCTUATION}])|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
)
# When a worker holds this many words, it forgets all but the first third, which are the most frequent.
MOST_WORDS = 1_000_000
TOGETHER = 2_000


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        self.new.append(key)
        return number


def take_runs(flat: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run `n` of `flat` for each `n` in `numbers`, joined, and where each ends in the result; run n is ends[n]:ends[n + 1]."""
    lengths = ends[numbers + 1] - ends[numbers]
    until = np.cumsum(lengths)
    places = np.repeat(ends[numbers] - until + lengths, lengths) + np.arange(until[-1] if len(until) else 0)
    return flat[places], until


class WordEncoder:
    """Encodes texts, each followed by an end id if there is one.

    `encode_words` returns the ids of a list of words, joined, and how many ids each word has.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        end_id: int | None = None,
        most_words: int = MOST_WORDS,
    ):
        self._encode_words, self._most_words = encode_words, most_words
        self._numbers = _Numbers({None: 0})
        self._numbers.new = []
        self._ids = np.array([] if end_id is None else [end_id], np.uint32)
        self._ends = np.array([0, len(self._ids)])

    def _forget(self) -> None:
        self._numbers = _Numbers(islice(self._numbers.items(), 1 + self._most_words // 3))
        self._numbers.new = []
        self._ends = self._ends[: len(self._numbers) + 1]
        self._ids = self._ids[: self._ends[-1]]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids end in it; a null text is empty."""
        if len(self._numbers) > self._most_words:
            self._forget()
        # Words are cut text by text, so those of a whole batch are never held at once; None, number 0, ends a text.
        words = chain.from_iterable(chain(WORD.findall(text or ""), (None,)) for text in texts)
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64)
        if self._numbers.new:
            ids, counts = self._encode_words(self._numbers.new)
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            self._numbers.new = []
        ids, ends = take_runs(self._ids, self._ends, numbers)
        return ids, ends[numbers == 0]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """This worker's encoder; it lives as long as the worker, so later tasks find their words."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for i in range(0, len(words), TOGETHER):
            some = words[i : i + TOGETHER]
            found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
        return np.concatenate(ids), np.concatenate(counts)

    return WordEncoder(encode_words, end_id)
