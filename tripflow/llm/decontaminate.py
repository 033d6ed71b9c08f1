"""Finding passages of benchmark items in documents.

The items go into one Aho-Corasick automaton, cut into short seeds. It reads each document
once, word by word. Every window of an item's words holds a whole seed, so only windows around
a reported seed are looked up. What is found has its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.columns import free_name
from tripflow.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated if at least one word in so many lies in a benchmark window.
ONE_WORD_IN = 20
# Each task needs some 45 bytes of memory for a byte of benchmark text.
MAX_BENCHMARK_BYTES = 16 << 20
# Letters, digits and all bytes beyond ASCII stay, A to Z as a to z; everything else separates words.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class Matcher:
    """The automaton over all items; words are numbered, 0 is any word that no item has.

    Seeds are laid end to end and half as long as a window, which makes one node for each
    word. Windows are found in a sorted array of hashes and compared word by word.
    """

    def __init__(self, items: list[tuple[str, str]], window_words: int) -> None:
        self.size, self.seed = window_words, (window_words + 1) // 2
        self.numbers: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        # Items shorter than a window, by their words; None stands for a seed.
        keys: dict[tuple[int, ...], set[str | None]] = {}
        words, starts, owners = [], [], []
        total = 0
        for owner, (item, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if len(ids) >= window_words:
                for i in range(0, len(ids) - self.seed + 1, self.seed):
                    keys.setdefault(tuple(ids[i:i + self.seed]), set()).add(None)
                starts.append(np.arange(total, total + len(ids) - window_words + 1))
                owners.append(np.full(len(starts[-1]), owner, np.int32))
                words.append(np.array(ids, np.int32))
                total += len(ids)
            elif ids:
                keys.setdefault(tuple(ids), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, of in keys.items():
            self.automaton.add_word(key, (len(key), None in of, frozenset(of - {None})))
        self.automaton.make_automaton()
        self.empty = not keys
        self.factors = np.random.default_rng(0).integers(1 << 63, size=window_words, dtype=np.uint64) | np.uint64(1)
        self.words, self.starts, self.owners = (np.concatenate([np.array([], np.int32), *x]).astype(kind) for x, kind in (
            (words, np.int32), (starts, np.int64), (owners, np.int32)))
        self.hashes = self.hashed(self.words, self.starts)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.starts, self.owners = self.hashes[order], self.starts[order], self.owners[order]
        self.known: dict[bytes, frozenset[str]] = {}

    def hashed(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash of the window at each start."""
        total = np.zeros(len(starts), np.uint64)
        for i, factor in enumerate(self.factors):
            total += words[starts + i].astype(np.uint64) * factor
        return total

    def items_with(self, window: np.ndarray, value: np.uint64) -> frozenset[str]:
        """The items that have exactly these words in a row."""
        key = window.tobytes()
        if key not in self.known:
            a, b = np.searchsorted(self.hashes, value), np.searchsorted(self.hashes, value, "right")
            same = (self.words[self.starts[a:b, None] + np.arange(self.size)] == window).all(1)
            self.known[key] = frozenset(self.items[i] for i in np.unique(self.owners[a:b][same]))
        return self.known[key]

    def find(self, text: str | None) -> tuple[int, int, list[str], list[dict]]:
        """Words, words in windows, items found, and the passages' places (in characters)."""
        words = words_of(text)
        ids = tuple(self.numbers.get(w, 0) for w in words)
        if self.empty or not any(ids):
            return len(words), 0, [], []
        found, around, next_start = set(), [], 0
        # Passages begin where this is positive and end where it is negative.
        edges = np.zeros(len(ids) + 1, np.int64)
        for end, (length, seed, short) in self.automaton.iter(ids):
            if short:
                found |= short
                edges[end - length + 1] += 1
                edges[end + 1] -= 1
            if seed:
                first = max(next_start, end - self.size + 1)
                next_start = max(next_start, min(end - length + 1, len(ids) - self.size) + 1)
                around.extend(range(first, next_start))
        if around:
            own, starts = np.array(ids, np.int32), np.array(around)
            values = self.hashed(own, starts)
            at = np.minimum(np.searchsorted(self.hashes, values), len(self.hashes) - 1)
            for i in np.flatnonzero(self.hashes[at] == values):
                if of := self.items_with(own[starts[i]:starts[i] + self.size], values[i]):
                    found |= of
                    edges[starts[i]] += 1
                    edges[starts[i] + self.size] -= 1
        if not found:
            return len(words), 0, [], []
        hit = np.cumsum(edges) > 0
        turns = np.flatnonzero(np.diff(np.append(False, hit))).reshape(-1, 2)
        data = text.encode()
        places = np.array([m.span() for m in re.finditer(rb"[^ ]+", data.translate(NORMAL))])
        # Bytes that begin a character, counted up to each place.
        begun = np.append(0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))
        spans = [{"start": int(begun[places[a][0]]), "end": int(begun[places[b - 1][1]])} for a, b in turns]
        return len(words), int(hit.sum()), sorted(found), spans


def benchmark_passages(text: str, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       max_benchmark_bytes: int = MAX_BENCHMARK_BYTES) -> Column:
    """A struct with the text's number of words, words in benchmark windows, items and passages.

    ``benchmark`` (item_id, text) goes to every task, so its texts may have
    ``max_benchmark_bytes`` in total; more is an error. Items with fewer words than a window are one window; items without words
    and without an id are left out. Null and empty texts have no words.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text, over the limit of {max_benchmark_bytes}")
    shared = benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(shared.value, window_words)
        for texts in batches:
            yield pa.array([dict(zip(kind.names, matcher.find(t.as_py()))) for t in texts], kind)

    return F.arrow_udf(find, FOUND)(F.col(text))


def is_contaminated(passages: str) -> Column:
    hit = F.col(f"{passages}.n_hit")
    return (hit > 0) & (hit * ONE_WORD_IN >= F.col(f"{passages}.n_words"))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    name = free_name(documents, "passages")
    found = documents.withColumn(name, benchmark_passages("text", benchmark))
    return found.filter(~is_contaminated(name)).drop(name)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    found = documents.select("doc_id", benchmark_passages("text", read_table(spark, root, "benchmark")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated("found").alias("contaminated"), "found.spans")
