"""Token ids of whole texts, each distinct word encoded once per worker.

Byte-level BPE never merges across the start of a word, so a text may be cut
before any space or line break that follows a visible character and its parts
encoded one by one.  Words repeat, so most parts are looked up, not encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from itertools import accumulate, chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
KEPT_WORDS = 800_000

# Before a space that a visible character follows: a cut that is right in any text.
_SAFE_CUT = re.compile(r"(?= \S)")


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids through a memory of words.

    ``encode_words`` turns a list of strings into a list of id bytes.  At most
    ``keep`` words are remembered between calls; later ones are encoded again.
    """

    def __init__(self, encode_words: Callable[[Sequence[str]], list[bytes]], keep: int = KEPT_WORDS):
        self._encode_words = encode_words
        self._keep = keep
        self._known: dict[str, bytes | None] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        parts = [self._quick_cut(text) for text in texts]
        added = self._learn(parts)
        get = self._known.__getitem__
        out: list[bytes | None] = []
        runs = []
        for i, cut in enumerate(parts):
            try:
                out.append(b"".join(map(get, cut)))
            except TypeError:  # white space in a row: cut it the careful way
                out.append(None)
                runs.append(i)
        if runs:
            careful = [["\0" + part for part in _SAFE_CUT.split(texts[i])] for i in runs]
            added += self._learn(careful)
            for i, cut in zip(runs, careful):
                out[i] = b"".join(map(get, cut))
        if len(self._known) > self._keep:
            for word in added:
                self._known.pop(word, None)
        return out

    @staticmethod
    def _quick_cut(text: str) -> list[str]:
        """Parts without their leading space; ``\\0`` marks a part that has none."""
        if "\0" in text:
            return [""]
        parts = text.replace("\n", " \n").split(" ")
        parts[0] = "\0" + parts[0]
        return parts

    def _learn(self, parts: list[list[str]]) -> list[str]:
        new = list(set().union(*parts).difference(self._known))
        literal, words = [], []
        for part in new:
            if part[:1] == "\0":
                literal.append(part[1:])
            elif not part or part[-1].isspace():
                self._known[part] = None
                continue
            else:
                literal.append(part if part[0] == "\n" else " " + part)
            words.append(part)
        self._known.update(zip(words, self._encode_words(literal)))
        return words


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send the tokenizer file's text (a few MB) to the executors."""
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def new_encoder(definition: str, keep: int = KEPT_WORDS) -> WordEncoder:
    """An encoder on the tokenizers library; its memory of words goes when it does."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: Sequence[str]) -> list[bytes]:
        found = [x.ids for x in tokenizer.encode_batch_fast(list(words), add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = [ID_BYTES * n for n in accumulate(map(len, found))]
        return [flat[begin:end] for begin, end in zip([0, *ends], ends)]

    return WordEncoder(encode_words, keep)


_ENCODERS: dict[int, WordEncoder] = {}


def library_encoder(definition: str) -> WordEncoder:
    """This worker's lasting encoder, made once per definition."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = new_encoder(definition)
    return _ENCODERS[key]
