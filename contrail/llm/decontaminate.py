"""Find and remove benchmark text in training documents.

The benchmark's items are indexed in one generalised suffix automaton over
their words.  A document's words are streamed through it; the automaton keeps
the longest run of words, ending at the current one, that stands in some item.
Where the run reaches the window length, its words are benchmark text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shared import letter_words

#: Consecutive item words that make a match; a shorter item counts as a whole.
WINDOW = 10
#: Words of benchmark text in one automaton (some hundred bytes each).
AUTOMATON_WORDS = 500_000

_SPANS = "array<struct<start:long,stop:long>>"
_SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


class SuffixAutomaton:
    """All word sequences of the items, each item added from the start state."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.words: dict[bytes, int] = {}
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words])
                 for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        #: Per state: the ids of items whose window ends there, by window length.
        self.ends: dict[int, dict[int, set]] = {}
        for item, codes in coded:
            size = min(window, len(codes))
            state = matched = 0
            for code in codes:
                state, matched = self.step(state, matched, code)
                if matched >= size:
                    at = self._suffix(state, size)
                    self.ends.setdefault(at, {}).setdefault(size, set()).add(item)
        self.shortest = min((min(window, len(codes)) for _, codes in coded), default=0)
        #: Per state: the nearest state of its suffixes, itself included, where a window ends.
        self.near = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            if state in self.ends:
                self.near[state] = state
            elif self.link[state] >= 0:
                self.near[state] = self.near[self.link[state]]

    def _state(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, before: int, code: int) -> int:
        """The state for exactly the sequences of ``before`` followed by ``code``."""
        target = self.next[before][code]
        if self.length[target] == self.length[before] + 1:
            return target
        copy = self._state(self.length[before] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while before >= 0 and self.next[before].get(code) == target:
            self.next[before][code] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """The state and length of the longest match after one more word."""
        while state and code not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if code in self.next[state]:
            return self.next[state][code], matched + 1
        return 0, 0

    def _suffix(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged [start, stop) word spans inside windows, and the ids of their items."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        if not self.shortest:
            return spans, items
        known = bytes(map(self.words.__contains__, words))
        # Only runs of known words can hold a window; most texts have none.
        for run in re.finditer(b"\x01{%d,}" % self.shortest, known):
            state = matched = 0
            for at in range(run.start(), run.end()):
                state, matched = self.step(state, matched, self.words[words[at]])
                longest = 0
                found = self.near[state]
                while found >= 0:
                    for size, ids in self.ends[found].items():
                        if size <= matched:
                            items |= ids
                            longest = max(longest, size)
                    up = self.link[found]
                    found = self.near[up] if up >= 0 else -1
                if longest:
                    start = at + 1 - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at + 1))
        return spans, items


def automata(benchmark: DataFrame, window: int = WINDOW) -> list[Broadcast]:
    """Broadcast automata of at most about ``AUTOMATON_WORDS`` words each.

    ``benchmark`` has item_id and text; texts without words are left out.  Items
    are dealt to as many automata as their total size asks for.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * AUTOMATON_WORDS)
    out = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = sorted({(r.item_id, r.text) for r in chosen.toLocalIterator()}, key=str)
        out.append(spark.sparkContext.broadcast(
            SuffixAutomaton([(i, letter_words(t)) for i, t in rows], window)))
    return out


def benchmark_matches(docs: DataFrame, indexes: list[Broadcast]) -> DataFrame:
    """doc_id, n_words, spans of benchmark words and the items they come from.

    One row per row of ``docs``; a null text has no words.  The text passes from
    one automaton to the next, so each task holds one of them at a time a worker.
    Items without an id mark words but are not listed.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(_SPANS).alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for number, index in enumerate(indexes, 1):
        last = number == len(indexes)
        schema = f"doc_id long, text string, n_words long, spans {_SPANS}, items array<string>"
        found = found.mapInArrow(_streamed(index, last), schema)
    return found.drop("text")


def _streamed(index: Broadcast, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            earlier = zip(batch["text"], batch["spans"], batch["items"])
            for text, old_spans, old_items in earlier:
                words = letter_words(text.as_py())
                new, ids = index.value.matches(words)
                new = _with_earlier(new, old_spans)
                counts.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in new])
                items.append(sorted({i for i in ids if i is not None} | set(old_items.as_py() or ())))
            text = pa.nulls(batch.num_rows, pa.string()) if last else batch["text"]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], text, pa.array(counts, pa.int64()), pa.array(spans, _SPAN_LIST),
                 pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"])
    return run


def _with_earlier(spans: list[tuple[int, int]], earlier: pa.ListScalar) -> list[tuple[int, int]]:
    """``spans`` merged with those that other automata found in the same text."""
    if not len(earlier):
        return spans
    return merged([(s["start"], s["stop"]) for s in earlier.as_py()] + spans)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


_WORD_CHARS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def decontaminated(docs: DataFrame, indexes: list[Broadcast],
                   max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark text: matched words are cut out of the text.

    A document of which more than ``max_share`` is benchmark text goes as a
    whole.  All columns stay; ``n_chars``, where there is one, follows the text.
    """
    names = docs.columns
    found = docs.select("*", F.array().cast(_SPANS).alias("__benchmark_spans"))
    marked = found.schema

    def mark(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *columns, earlier = batch.columns
                spans = [_with_earlier(index.value.matches(letter_words(text))[0], old)
                         for text, old in zip(batch["text"].to_pylist(), earlier)]
                spans = [[{"start": a, "stop": b} for a, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(spans, _SPAN_LIST)], marked.names)
        return run

    def clean(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, keep = [], []
                for text, old in zip(batch["text"].to_pylist(), batch.columns[-1]):
                    words = letter_words(text)
                    spans = _with_earlier(index.value.matches(words)[0], old)
                    share = sum(b - a for a, b in spans) / max(1, len(words))
                    keep.append(share <= max_share)
                    texts.append(_without(text, spans) if spans and keep[-1] else text)
                columns = [pa.array(texts, pa.string()) if n == "text" else c
                           for n, c in zip(names, batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep, pa.bool_()))
        return run
    # All automata read the whole text; it is cut once, by what they found together.
    *others, last = indexes
    for index in others:
        found = found.mapInArrow(mark(index), marked)
    docs = found.mapInArrow(clean(last), docs.schema)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in names else docs


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    places = [m.span() for m in _WORD_CHARS.finditer(text)]
    parts, at = [], 0
    for start, stop in spans:
        parts.append(text[at:places[start][0]])
        at = places[stop - 1][1]
    return "".join([*parts, text[at:]])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and from how many items."""
    indexes = automata(read_table(spark, tables_dir, "benchmark"))
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), indexes)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
