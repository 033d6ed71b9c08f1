"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over groups of three characters. A
text's language is the one whose model needs the fewest bits for a character. A text that
needs more than labelled texts of that language and of its length do is rejected.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.columns import free_name
from tripflow.sources.tables import read_table

log = logging.getLogger(__name__)

UNKNOWN = "und"
# Every so many-th labelled text is left out of a trial model, to see what texts that it didn't learn from need.
TRIAL_PARTS = 5
# A text may need so many times what this share of these texts stays below; the rarest aren't among them.
TRIAL_SHARE, MARGIN = 0.999, 1.25
# What a text needs beyond the usual shrinks with its length, up to about so many characters.
STEADY_CHARS = 200
# However few texts a language has, chance alone may add so many standard deviations.
LEAST_DEVIATIONS = 6
# The score weighs the languages as if every text had so many characters.
SCORE_CHARS = 20
# Characters looked at together.
PIECE = 1 << 19


def letter_codes() -> np.ndarray:
    """A code of 1 to 255 for each letter, by code point; 0 for anything else.

    The code is the low byte of the letter in lower case, which keeps the letters of an
    alphabet apart. Three codes are a hash of 24 bits, which bounds a model's size whatever
    the texts hold.
    """
    letters = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else -1 for i in range(sys.maxunicode + 1)]
    points = np.array(letters)
    return np.where(points < 0, 0, points % 255 + 1).astype(np.uint8)


def trigrams(texts: list[str | None], codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all groups of three characters, piece by piece, with the text that each is from.

    Anything between two letters' runs counts as one space, as do a text's start and end.
    """
    def keys(piece: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
        joined = "  ".join(["", *(t for _, t in piece), ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        seen = codes[points].astype(np.uint32)
        owner = np.repeat([i for i, _ in piece], [len(t) + 2 for _, t in piece])
        owner = np.append(owner[:1].repeat(2), owner)
        kept = (seen > 0) | np.append(True, seen[:-1] > 0)
        seen, owner = seen[kept], owner[kept]
        packed = (seen[:-2] << 16) | (seen[1:-1] << 8) | seen[2:]
        # A group that is centred on a space between two texts belongs to neither.
        inner = (owner[:-2] == owner[2:]) | (seen[1:-1] > 0)
        return packed[inner], owner[1:-1][inner]

    piece, size = [], 0
    for i, text in enumerate(texts):
        # A very long text goes in parts that overlap by two characters.
        for at in range(0, len(text or ""), PIECE):
            part = text[max(0, at - 2):at + PIECE]
            piece.append((i, part))
            size += len(part)
            if size >= PIECE:
                yield keys(piece)
                piece, size = [], 0
    if piece:
        yield keys(piece)


def count_trigrams(documents: DataFrame) -> DataFrame:
    """How often each group of three characters occurs in each language: lang, key, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text")
            for lang in set(langs):
                own = texts.filter(pa.array(langs == lang)).to_pylist()
                for keys, _ in trigrams(own, codes):
                    found, n = np.unique(keys, return_counts=True)
                    if lang in totals:
                        before = totals[lang]
                        found, place = np.unique(np.append(before[0], found), return_inverse=True)
                        n = np.bincount(place, np.append(before[1], n)).astype(np.int64)
                    totals[lang] = np.stack([found.astype(np.int64), n])
        for lang, (keys, n) in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()), "key": keys, "n": n})

    labelled = documents.select("lang", "text").dropna()
    return labelled.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def room(length: np.ndarray) -> np.ndarray:
    """How far the bits per character of texts of this length spread, as a factor."""
    return np.sqrt(1 / np.maximum(length, 1) + 1 / STEADY_CHARS)


def _discount(counts: np.ndarray) -> float:
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once and twice else 0.5


class Models:
    """Kneser-Ney models of all languages over one sorted array of keys.

    For each key that any language has, ``seen`` holds its cost (in bits) in every language.
    Other keys cost ``backoff`` of their first two characters plus ``pair`` of their last two.
    A text of a language needs up to ``usual`` plus ``spread`` times its room for a character.
    """

    def __init__(self, counts: dict[str, tuple]) -> None:
        self.langs = sorted(counts)
        self.keys = np.unique(np.concatenate([k for k, *_ in counts.values()])) if counts else np.array([], np.int64)
        size = len(self.langs)
        self.seen = np.zeros((len(self.keys), size), np.float32)
        self.pair, self.backoff = (np.zeros((1 << 16, size), np.float32) for _ in range(2))
        self.usual, self.spread = np.zeros(size), np.zeros(size)
        for i, lang in enumerate(self.langs):
            keys, n, *measured = counts[lang]
            last_two, first_two = keys & 0xFFFF, keys >> 8
            # Lower orders count in how many contexts characters occur, not how often.
            pairs = np.bincount(last_two, minlength=1 << 16).astype(float)
            single = np.bincount(np.flatnonzero(pairs) & 0xFF, minlength=256).astype(float)
            single = (single + 1) / (single.sum() + 256)
            by_first = pairs.reshape(256, 256)
            total = np.maximum(by_first.sum(1, keepdims=True), 1)
            off = _discount(pairs)
            kinds = (by_first > 0).sum(1, keepdims=True)
            rest = np.where(kinds > 0, off * kinds / total, 1.0)
            pair = (np.maximum(by_first - off, 0) / total + rest * single).reshape(-1)
            off = _discount(n)
            context = np.bincount(first_two, n, minlength=1 << 16)
            kinds = np.bincount(first_two, minlength=1 << 16)
            rest = np.where(kinds > 0, off * kinds / np.maximum(context, 1), 1.0)
            p = rest[self.keys >> 8] * pair[self.keys & 0xFFFF]
            own = np.searchsorted(self.keys, keys)
            p[own] += np.maximum(n - off, 0) / context[first_two]
            self.seen[:, i], self.pair[:, i], self.backoff[:, i] = -np.log2(p), -np.log2(pair), -np.log2(rest)
            self.usual[i] = np.average(self.seen[own, i], weights=n)
            deviation = np.sqrt(np.average((self.seen[own, i] - self.usual[i]) ** 2, weights=n))
            self.spread[i] = max(LEAST_DEVIATIONS * deviation, *measured, 0)

    def costs(self, texts: list[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each text takes in each language, and its number of characters."""
        bits, length = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        for keys, owner in trigrams(texts, codes):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            cost = self.seen[at]
            new = np.flatnonzero(self.keys[at] != keys)
            cost[new] = self.backoff[keys[new] >> 8] + self.pair[keys[new] & 0xFFFF]
            length += np.bincount(owner, minlength=len(texts))
            for i in range(len(self.langs)):
                bits[:, i] += np.bincount(owner, cost[:, i], minlength=len(texts))
        return bits, length


def _count(documents: DataFrame) -> dict[str, tuple]:
    rows = count_trigrams(documents).orderBy("lang", "key").toArrow()
    langs = np.array(rows["lang"].to_pylist(), dtype=object)
    keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
    return {lang: (keys[langs == lang], n[langs == lang]) for lang in set(langs)}


def measure_spread(documents: DataFrame, learned: dict[str, tuple]) -> dict[str, float]:
    """How far each language's texts in ``documents`` spread, and some more.

    Texts that another language's model fits better may have a wrong label and don't count.
    """
    shared = documents.sparkSession.sparkContext.broadcast(learned)

    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        models, codes = Models(shared.value), letter_codes()
        place = {lang: i for i, lang in enumerate(models.langs)}
        for langs, texts in batches:
            own = np.array([place[lang] for lang in langs.to_pylist()], dtype=int)
            bits, length = models.costs(texts.to_pylist(), codes)
            rate = bits[np.arange(len(own)), own] / np.maximum(length, 1)
            yield pa.array((rate - models.usual[own]) / room(length), mask=(length == 0) | (bits.argmin(1) != own))

    known = documents.select("lang", "text").dropna().filter(F.col("lang").isin(list(learned)))
    spread = F.percentile_approx(F.arrow_udf(measure, "double")("lang", "text"), TRIAL_SHARE, 10_000)
    return {r.lang: MARGIN * r.spread for r in known.groupBy("lang").agg(spread.alias("spread")).collect() if r.spread is not None}


def train(documents: DataFrame) -> dict[str, tuple]:
    """What Models needs of each language in ``documents`` (lang, text); rows without either don't count.

    A language has at most 2^24 keys, and in an alphabet some ten thousand. How much its texts
    may need is measured on some that a trial model hasn't learned from.
    """
    left_out = F.pmod(F.xxhash64("text"), F.lit(TRIAL_PARTS)) == 0
    trial = _count(documents.filter(~left_out))
    spread = measure_spread(documents.filter(left_out), trial) if trial else {}
    return {lang: (*counts, spread.get(lang, 0.0)) for lang, counts in _count(documents).items()}


def language(text: str, learned: dict[str, tuple], spark: SparkSession) -> Column:
    """A struct with the text's language, a score from 0 to 1, bits per character, and accepted.

    The score is the chosen language's probability for SCORE_CHARS characters at the text's
    average cost in each language. ``accepted`` is false if the text needs more
    bits than nearly all labelled texts of the language would at its length. Texts without a letter, and
    all texts if no language was learned, are ``und`` with score 0 and not accepted.
    """
    shared = spark.sparkContext.broadcast(learned)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models, codes = Models(shared.value), letter_codes()
        for texts in batches:
            texts = texts.to_pylist()
            if not models.langs:
                bits, length = np.zeros((len(texts), 1)), np.zeros(len(texts))
            else:
                bits, length = models.costs(texts, codes)
            rate = bits / np.maximum(length, 1)[:, None]
            best = rate.argmin(1)
            least = rate[np.arange(len(texts)), best]
            known = length > 0
            score = np.where(known, 1 / np.exp2(SCORE_CHARS * (least[:, None] - rate)).sum(1), 0.0)
            most = models.usual[best] + models.spread[best] * room(length) if models.langs else least
            yield pa.StructArray.from_arrays([
                pa.array([models.langs[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array(score), pa.array(least), pa.array(known & (least <= most)),
            ], ["lang", "score", "bits_per_char", "accepted"])

    return F.arrow_udf(judge, "lang string, score double, bits_per_char double, accepted boolean")(F.col(text))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents that are accepted as one of the languages labelled among them.

    Without any labelled text no language is known, so no document is kept; a warning says so.
    """
    name = free_name(documents, "language")
    learned = train(documents)
    if not learned:
        log.warning("no text has a language label, so no document is kept")
    judged = documents.withColumn(name, language("text", learned, documents.sparkSession))
    return judged.filter(F.col(name)["accepted"]).drop(name)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    The quarter left out (held_out) shows how well languages are told apart.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    learned = train(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language("text", learned, spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_char", "found.accepted")
