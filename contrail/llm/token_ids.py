"""Whole texts to token ids, with each distinct word tokenised once.

The vocabulary's tokeniser splits at white space before anything else, so the
ids of a text are the ids of its blank-separated words one after another.
Words repeat, tokenising is slow, so the distinct words of a batch are looked
up in a table that the worker keeps; only new ones go to the tokeniser.
"""

from __future__ import annotations

import itertools
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: File name of the word-based vocabulary within a folder of tokenisers.
WORD_VOCABULARY = "word_bpe_49k.json"
#: Distinct words a worker remembers (about 100 bytes each) before it starts afresh.
REMEMBERED_WORDS = 1_500_000


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokeniser file (a few MB) for all tasks; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY),
              encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordEncoder:
    """Encodes Arrow arrays of texts; made once in each task."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # Letters as the model spells them: printable bytes stand for themselves, the
        # others follow from code point 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.spelling = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 18, np.int64)
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        # Words of lower-case letters only need neither normalising nor splitting.
        plain = [w.isalpha() and w == w.lower() and unicodedata.is_normalized("NFC", w)
                 for w in words]
        others = [w for w, p in zip(words, plain) if not p]
        letters = [w for w, p in zip(words, plain) if p]
        tokenize = self.tokenizer.model.tokenize
        ids = [[t.id for t in tokenize(w if w.isascii() else self._spelt(w))] for w in letters]
        for at in range(0, len(others), 20_000):
            ids += [code.ids for code in self.tokenizer.encode_batch_fast(
                others[at:at + 20_000], add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        known, total = len(self.number), int(sizes.sum())
        self.ids = _with_room(self.ids, self.used + total)
        self.starts = _with_room(self.starts, known + len(ids) + 1)
        self.ids[self.used:self.used + total] = np.fromiter(
            itertools.chain.from_iterable(ids), np.uint32, total)
        self.starts[known + 1:known + len(ids) + 1] = self.used + np.cumsum(sizes)
        self.used += total
        self.number.update(zip(letters + others, range(known, known + len(ids))))

    def _spelt(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.spelling)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one more entry than texts).

        Null texts have no ids.
        """
        # Marks that follow a letter are tokenised apart from it: fewer distinct words.
        plain = pc.replace_substring_regex(
            pc.fill_null(texts, ""), r"([a-zA-Z])([.,;:!?*%$&#])", r"\1 \2")
        split = pc.ascii_split_whitespace(plain)
        if isinstance(split, pa.ChunkedArray):
            split = split.combine_chunks()
        coded = split.flatten().dictionary_encode()
        bounds = split.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
        bounds -= bounds[0]
        words = coded.dictionary.to_pylist()
        if len(self.number) + len(words) > REMEMBERED_WORDS:
            self._forget()
        self._learn([w for w in words if w not in self.number])
        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        each = number[coded.indices.to_numpy(zero_copy_only=False)]
        sizes = self.starts[each + 1] - self.starts[each]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(self.starts[each] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[place], ends[bounds]


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, at least doubled where it is shorter than ``size``."""
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])
