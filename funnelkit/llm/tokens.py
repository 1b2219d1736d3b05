"""Token ids of whole texts from a word-level BPE tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np

#: Words that a Python worker remembers; bounds its memory.
REMEMBERED_WORDS = 1_200_000


class WordTokenizer:
    """Encodes each distinct word once.

    Only for tokenizers that ignore case, drop white space, encode runs of letters alone
    and mark the end of each run, as ``</w>`` vocabularies do; the ids are then those of
    the whole text. Words are split at ASCII white space only, and what else the tokenizer
    treats as white space stays for it to handle.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._marks = {m: self._encode(m) for m in ".,"}
        self._ids: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a UTF-8 text as 32-bit unsigned integers."""
        if b"<|" in text:  # may name a special token, for which case matters
            return np.frombuffer(self._encode(text.decode()), np.uint32)
        words = text.lower().split()
        new = set(words).difference(self._ids)
        if len(self._ids) + len(new) > REMEMBERED_WORDS:
            # Common words are met first, so the older half is worth keeping.
            self._ids = dict(islice(self._ids.items(), REMEMBERED_WORDS // 2))
            new = set(words).difference(self._ids)
        self._learn(new)
        return np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.uint32)

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Runs of letters, with or without a final mark, are encoded together and told
        apart by their end tokens; other words are encoded one by one."""
        runs: list[tuple[bytes, str, bytes]] = []
        for word in words:
            run, mark = word.decode(), b""
            if run[-1] in self._marks and len(run) > 1:
                run, mark = run[:-1], self._marks[run[-1]]
            if run.isalpha():
                runs.append((word, run, mark))
            else:
                self._ids[word] = self._encode(word.decode())
        for at in range(0, len(runs), 5000):
            some = runs[at:at + 5000]
            ids = np.frombuffer(self._encode(" ".join(r[1] for r in some)), np.uint32)
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(some):
                data, at_byte = ids.tobytes(), [0, *(ends * 4).tolist()]
                self._ids.update((w, data[at_byte[i]:at_byte[i + 1]] + mark) for i, (w, _, mark) in enumerate(some))
            else:  # a letter whose lower case isn't one letter
                self._ids.update((w, self._encode(w.decode())) for w, _, _ in some)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words that earlier tasks met."""
    return WordTokenizer(path)
