"""Token ids of texts, by a byte-level BPE vocabulary of the ``tokenizers`` library.

Byte-level BPE never joins a word to the next, so a text's ids are those of
its words one after another. Each worker therefore remembers the ids of words
it has met and runs BPE only on new ones, which are a small share of a corpus.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Words remembered per worker, about 200 MB; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Longer words are rarely met again.
REMEMBERED_CHARS = 40

#: A space inside a run of white space: BPE may join it to its neighbours, so no cut is made there.
_INNER_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= )")


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's JSON, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.

    It is read once, where the job starts, and sent to the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class TextEncoder(dict):
    """Encodes texts; as a dictionary, the ids of each word that follows a space."""

    def __init__(self, vocabulary: str, plain: bool = False):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = plain
        # A token is written with one character for each of its bytes.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])

    def _encode(self, text: str) -> np.ndarray:
        # The fast form leaves out where in the text each token lies.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _ids(self, text: str) -> bytes:
        return self._encode(text).tobytes()

    def __missing__(self, word: str) -> bytes:
        # Not remembered: too long, or white space, which ``encode`` must see anew in each text.
        return self._ids(" " + word)

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one go. None may be empty or begin with white space, which would join it to its neighbour."""
        if not words:
            return
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
        ids = self._encode(" " + " ".join(words))
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = [0, *(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1).tolist()]
        raw = ids.tobytes()
        self.update((w, raw[4 * a : 4 * b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers. The name of a special token is that token, or text if the encoder is ``plain``."""
        first, *words = text.split(" ")
        ids = list(map(self.get, words))
        if None in ids:
            new = {w for w, known in zip(words, ids) if known is None}
            plain = [w for w in new if w and not w[0].isspace()]
            if len(plain) < len(new) and _INNER_SPACE.search(text):
                first, *words = _BEFORE_WORD.split(text)
                words = [w[1:] for w in words]
            self._learn([w for w in plain if len(w) <= REMEMBERED_CHARS])
            ids = map(self.__getitem__, words)
        return self._ids(first) + b"".join(ids)

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token closes a sentence or a line."""
        n = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(n)]
        # In this kind of vocabulary the newline byte is written as the character U+010A.
        return np.array([t.rstrip("\"')]").endswith((".", "!", "?", "Ċ", "。")) for t in tokens])


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str, plain: bool = False) -> TextEncoder:
    """One encoder per worker process, kept from task to task."""
    return TextEncoder(vocabulary, plain)
