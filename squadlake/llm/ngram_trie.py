"""Scores texts with a trigram model held in Elias-Fano tries.

A trie has pairs of successive words, and below each pair the words that followed it. Both levels are
rising sequences of numbers, as are the pointers from a pair to its followers, so Elias-Fano coding keeps
them small and searchable. A follower is stored behind the number of its pair, which makes the whole level
one rising sequence: finding a word in its context is one search for the next value. Probabilities are
smoothed by absolute discounting (a fixed part of each count goes to the unseen) and kept in a byte.

Pairs are dealt out over many tries by both their words, so that common words are spread over all of them;
the totals of single words are counted beside the tries. Texts stay in batches: each batch sends every trie
its distinct word sequences once, to learn from and to score, and adds up the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrow_text import arrow_words, batch_parts
from squadlake.llm.text import settled, stored

DISCOUNT = 0.75
PRIOR = 3000.0  # occurrences that single words count for when a pair is scored
CHARS_PER_TRIE = 8_000_000
PART_BYTES = 4_000_000  # of texts that are looked at together; workers keep what memory that takes
WORD_BYTES = 6
PAIR_BYTES = 4  # some two unseen pairs in 10,000 are taken for others of their trie
THIRD_BYTES = 3  # tells apart the followers of one pair only
STEPS = 25  # of a quantised probability, to a power of ten
COUNT_STEPS = 1000  # of a quantised count
MISSING = 255
END_HASH = 0  # stands for the end of a text, before and after its words


def pack(values: np.ndarray, top: int) -> tuple[int, bytes, bytes]:
    """Elias-Fano code of rising ``values`` below ``top``: low bytes as they are, the rest in unary."""
    width = min(8, -(-(int(top) // max(1, len(values))).bit_length() // 8))
    low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    high = (values >> np.uint64(8 * width)).astype(np.int64) if width < 8 else np.zeros(len(values), np.int64)
    bits = np.zeros(int(high[-1]) + len(values) if len(values) else 0, np.uint8)
    bits[high + np.arange(len(values))] = 1
    return width, low.tobytes(), np.packbits(bits).tobytes()


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_N_ONES = _BITS.sum(axis=1, dtype=np.int64)
_ONE_AT = np.argsort(1 - _BITS.astype(np.int8), axis=1, kind="stable")  # place of each one in a byte


class CodedLevel:
    """Searches values as ``pack`` has coded them; only those that a search touches are decoded."""

    def __init__(self, width: int, low: bytes, high: bytes):
        self.width, self.high = int(width), np.frombuffer(high, np.uint8)
        self.ones = np.concatenate([[0], np.cumsum(_N_ONES[self.high])])  # before each byte
        self.zeros = 8 * np.arange(len(self.ones)) - self.ones
        self.low = np.frombuffer(low, np.uint8).reshape(self.ones[-1], self.width)

    def _lows(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, : self.width] = self.low[at]
        return wide.view("<u8").ravel()

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """High and low parts."""
        if self.width == 8:
            return np.zeros(len(values), np.int64), values
        shift = np.uint64(8 * self.width)
        return (values >> shift).astype(np.int64), values & ((np.uint64(1) << shift) - np.uint64(1))

    def _n_below(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part: the ones before the zero that ends the part before it."""
        out = np.where(high > 0, self.ones[-1], 0)
        inside = np.flatnonzero((high > 0) & (high <= self.zeros[-1]))
        zero = high[inside] - 1
        byte = np.searchsorted(self.zeros, zero, "right") - 1
        out[inside] = 8 * byte + _ONE_AT[255 - self.high[byte], zero - self.zeros[byte]] - zero
        return out

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``."""
        byte = np.searchsorted(self.ones, places, "right") - 1
        high = 8 * byte + _ONE_AT[self.high[byte], places - self.ones[byte]] - places
        return self._lows(places) | (high.astype(np.uint64) << np.uint64(8 * self.width) if self.width < 8 else np.uint64(0))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted value, or -1, by halving the values with its high part."""
        high, low = self._split(wanted)
        first, last = self._n_below(high), self._n_below(high + 1)
        end, still = last.copy(), np.flatnonzero(first < last)
        while len(still):
            middle = (first[still] + end[still]) // 2
            less = self._lows(middle) < low[still]
            first[still[less]], end[still[~less]] = middle[less] + 1, middle[~less]
            still = still[first[still] < end[still]]
        inside = np.flatnonzero(first < last)
        out = np.full(len(wanted), -1)
        hit = inside[self._lows(first[inside]) == low[inside]]
        out[hit] = first[hit]
        return out


def _pairs(tokens: np.ndarray, n_words: int) -> np.ndarray:
    """Each token and the one before it as one number; before each text stands an end."""
    context = np.concatenate([tokens[-1:], tokens[:-1]]).astype(np.int64)
    return context * n_words + tokens


def _distinct(values: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` below ``top``, in order, and which of them each value is.

    Each value is sorted with its place behind it, which takes less time and memory than sorting places.
    """
    shift = len(values).bit_length()
    if (int(top) << shift).bit_length() > 63:
        return np.unique(values, return_inverse=True)
    values = values << shift
    values += np.arange(len(values))
    values.sort()
    places = values & ((1 << shift) - 1)
    values >>= shift
    first = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    which = np.empty(len(values), np.int32)
    which[places] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return values[first], which


class Sequences:
    """The distinct words, pairs and triples of a batch, in the order in which the tries get them.

    ``parts`` deals the words out; a pair goes by the sum of its words' parts, and takes the words that
    follow it along. A text's first token has no pair before it: nothing but an end stands there.
    """

    def __init__(self, tokens: np.ndarray, parts: np.ndarray, n_tries: int):
        n_words = len(parts)
        pairs, pair_of = _distinct(_pairs(tokens, n_words), n_words**2)
        tries = np.add(*(parts[x].astype(np.int64) for x in np.divmod(pairs, n_words))) % n_tries
        order = np.argsort(tries, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.pair_of, self.pairs, self.pair_tries = place[pair_of], pairs[order], tries[order]
        self.later = np.flatnonzero(tokens[:-1] != tokens[-1]) + 1
        triples = self.pair_of[self.later - 1].astype(np.int64) * n_words + tokens[self.later]
        triples, self.triple_of = _distinct(triples, len(pairs) * n_words)
        self.triple_pair, self.third = np.divmod(triples, n_words)


def _parts(hashes: np.ndarray, n_tries: int) -> np.ndarray:
    """The part of each word. The lowest bit of a hash is always set: with it, pairs would fill every other trie only."""
    return ((hashes >> np.uint64(1)) % np.uint64(n_tries)).astype(np.int32)


def _encode(texts: pa.Array, n_tries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, in the order of their tries; each token's word; tokens of each text."""
    words, begins = arrow_words(texts)
    coded = words.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) | 1 for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = np.append(hashes, np.uint64(END_HASH))
    order = np.argsort(_parts(hashes, n_tries), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    tokens = np.insert(place[:-1][coded.indices.to_numpy(zero_copy_only=False)], begins[1:], place[-1])
    return hashes[order], tokens, np.diff(begins) + 1


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones and so on; the higher ones compress to almost nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _joined(column: pd.Series, dtype: str) -> np.ndarray:
    """The numbers behind the planes of all rows."""
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(dtype).ravel() for x in column]
    return np.concatenate([np.zeros(0, dtype), *parts])


def _cut(values: np.ndarray, n_bytes: int) -> np.ndarray:
    """The top bytes of hashes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - n_bytes :]


def _whole(data: bytes, n_bytes: int) -> np.ndarray:
    wide = np.zeros((len(data) // n_bytes, 8), np.uint8)
    wide[:, :n_bytes] = np.frombuffer(data, np.uint8).reshape(len(wide), n_bytes)
    return wide.view("<u8").ravel()


_ASKED = "batch string, trie int, words binary, counts binary, pairs binary, pair_counts binary, n_thirds binary, thirds binary, third_counts binary"
_ASKED_ARROW = pa.schema(
    [("batch", pa.string()), ("trie", pa.int32()), *[(c.split()[0], pa.binary()) for c in _ASKED.split(", ")[2:]]]
)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Parts of limited size with a name; a repeated task names the same parts alike."""
    number = 0
    for batch in batches:
        for at, texts in batch_parts(batch.column("text"), PART_BYTES):
            yield f"{TaskContext.get().partitionId()}-{number}", batch.slice(at, len(texts))
            number += 1


def _asked(docs: DataFrame, n_tries: int) -> DataFrame:
    """The distinct words, pairs and triples of each batch, a row for each trie that has some, with how
    often they occur in texts to learn from."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch in _batches(batches):
            hashes, tokens, sizes = _encode(batch.column("text"), n_tries)
            parts = _parts(hashes, n_tries)
            own = Sequences(tokens, parts, n_tries)
            learned = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), sizes)
            count = lambda of, n, learned: np.bincount(of, learned, n).astype("<u4")
            with np.errstate(over="ignore"):
                first, second = (hashes[x] for x in np.divmod(own.pairs, len(hashes)))
                pairs = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
            pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
            n_thirds = np.bincount(own.triple_pair, minlength=len(pairs)).astype("<u4")
            groups = [
                (parts, [_cut(hashes, WORD_BYTES), count(tokens, len(hashes), learned)]),
                (own.pair_tries, [_cut(pairs, PAIR_BYTES), count(own.pair_of, len(pairs), learned), n_thirds]),
                (own.pair_tries[own.triple_pair], [_cut(hashes[own.third], THIRD_BYTES), count(own.triple_of, len(own.third), learned[own.later])]),
            ]
            used = np.unique(np.concatenate([np.unique(t) for t, _ in groups]))
            columns = [pa.array([name] * len(used)), pa.array(used, pa.int32())]
            for tries, arrays in groups:
                begins, ends = np.searchsorted(tries, used), np.searchsorted(tries, used, "right")
                columns += [pa.array([x[a:b].tobytes() if x.ndim > 1 else _planes(x[a:b]) for a, b in zip(begins, ends, strict=True)], pa.binary()) for x in arrays]
            yield pa.RecordBatch.from_arrays(columns, schema=_ASKED_ARROW)

    return docs.mapInArrow(ask, _ASKED)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys that were learned, in order, and their counts added up."""
    keys, counts = keys[counts > 0], counts[counts > 0].astype(np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _steps(shares: np.ndarray) -> np.ndarray:
    """Quantised probabilities of what was seen."""
    return np.clip(np.rint(-np.log10(shares) * STEPS), 0, MISSING - 1).astype(np.uint8)


class Trie:
    """Pairs with their counts, and their followers with smoothed probabilities."""

    def __init__(self, asked: pd.DataFrame):
        pairs = _whole(b"".join(asked["pairs"]), PAIR_BYTES)
        keys, counts = _summed(pairs, _joined(asked["pair_counts"], "<u4"))
        self.pairs = CodedLevel(*pack(keys, 1 << (8 * PAIR_BYTES)))
        self.counts = np.rint(COUNT_STEPS * np.log10(counts)).astype("<u2") + np.uint16(1)
        # Triples were learned together with their pairs, so every learned one finds its pair here.
        n_thirds, third_counts = (_joined(asked[c], "<u4") for c in ("n_thirds", "third_counts"))
        above = np.repeat(np.searchsorted(keys, pairs), n_thirds)
        keys, times = _summed(self._behind(above, _whole(b"".join(asked["thirds"]), THIRD_BYTES)), third_counts)
        above = (keys >> np.uint64(8 * THIRD_BYTES)).astype(np.int64)
        pointers = np.searchsorted(above, np.arange(len(counts) + 1)).astype(np.uint64)
        self.pointers = CodedLevel(*pack(pointers, len(keys) + 1))
        self.thirds = CodedLevel(*pack(keys, max(1, len(counts)) << (8 * THIRD_BYTES)))
        self.probabilities = _steps((times - DISCOUNT) / counts[above])

    @staticmethod
    def _behind(pair: np.ndarray, thirds: np.ndarray) -> np.ndarray:
        return (pair.astype(np.uint64) << np.uint64(8 * THIRD_BYTES)) | thirds

    def answer(self, row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quantised counts of a batch's pairs, what each leaves to unseen followers, and its followers' probabilities."""
        pair = self.pairs.find(_whole(row.pairs, PAIR_BYTES))
        own, known = pair[pair >= 0], pair >= 0
        counts, rest = np.zeros(len(pair), "<u2"), np.zeros(len(pair), np.uint8)
        counts[known] = self.counts[own]
        followers = self.pointers.at(own + 1) - self.pointers.at(own)
        share = DISCOUNT * followers / 10 ** ((self.counts[own] - 1.0) / COUNT_STEPS)
        rest[known] = np.where(followers > 0, _steps(np.where(followers > 0, np.minimum(share, 1), 1)), 0)
        above = np.repeat(pair, _joined([row.n_thirds], "<u4"))
        asked = np.flatnonzero(above >= 0)
        place = self.thirds.find(self._behind(above[asked], _whole(row.thirds, THIRD_BYTES)[asked]))
        found = np.full(len(above), MISSING, np.uint8)
        found[asked[place >= 0]] = self.probabilities[place[place >= 0]]
        return counts, rest, found


_ANSWERS = "batch string, trie int, n_words long, n_tokens long, counts binary, pair_counts binary, rest binary, found binary"


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Learn from all rows that name a trie, then answer each. The first answer also has the trie's totals."""
    words, word_counts = _whole(b"".join(asked["words"]), WORD_BYTES), _joined(asked["counts"], "<u4")
    known, totals = _summed(words, word_counts)
    trie, rows = Trie(asked), []
    for row in asked.itertuples():
        wanted = _whole(row.words, WORD_BYTES)
        at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
        counts = np.where(known[at] == wanted, totals[at], 0) if len(known) else np.zeros(len(wanted), np.int64)
        first = not rows
        arrays = counts.astype("<i8"), *trie.answer(row)
        rows.append((row.batch, row.trie, first * len(known), first * int(totals.sum()), *[_planes(x) for x in arrays]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _ANSWERS.split(", ")])


def _chances(tokens: np.ndarray, own: Sequences, answers: dict[str, np.ndarray], single: np.ndarray) -> np.ndarray:
    """Probability of each token after the two before it, from those of single words."""
    counts, pair_counts = answers["counts"], answers["pair_counts"].astype(float)
    pair_counts = np.where(pair_counts > 0, 10 ** ((pair_counts - 1) / COUNT_STEPS), 0)
    context = np.concatenate([tokens[-1:], tokens[:-1]])
    chance = (pair_counts[own.pair_of] + PRIOR * single[tokens]) / (counts[context] + PRIOR)
    found = np.where(answers["found"] == MISSING, 0, 10 ** (-answers["found"].astype(float) / STEPS))
    rest = 10 ** (-answers["rest"].astype(float) / STEPS)
    chance[own.later] = found[own.triple_of] + rest[own.pair_of[own.later - 1]] * chance[own.later]
    return chance


def score_texts(docs: DataFrame, chars_per_trie: int = CHARS_PER_TRIE) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text, learned) by a trigram model of the learned ones.

    One row for each row: doc_id, learned, n_tokens, n_known, train_tokens, base_score, score. Scores are
    those of the whole text with its end: ``base_score`` by single words with one added to each count,
    ``score`` by the model. ``n_known`` tokens occur in learned texts, which have ``train_tokens`` together.

    Every text counts whole, repeated rows too; NULL and blank texts are just an end. The words before a
    text's first one are an end as well. With nothing learned all words are unknown. To score new texts,
    add them to the corpus with ``learned`` false; NULL is false too.
    """
    learned = F.coalesce("learned", F.lit(False)).alias("learned")
    docs = settled(docs.select("doc_id", "text", learned))
    n_tries = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // chars_per_trie
    answers = stored(_asked(docs.select("text", "learned"), n_tries).groupBy("trie").applyInPandas(_answer, _ANSWERS), "ngram-answers")
    sums = answers.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    n_words, n_tokens = sums[0] or 0, sums[1] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch in _batches(batches):
            hashes, tokens, sizes = _encode(batch.column("text"), n_tries)
            parts = _parts(hashes, n_tries)
            lists = [batch.column("doc_id").to_pylist(), batch.column("learned").to_pylist(), sizes.tolist()]
            columns = [[name], *([x] for x in lists), [_planes(tokens.astype("<i4"))], [_planes(parts.astype("<i4"))]]
            types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["batch", "doc_ids", "learned", "sizes", "tokens", "parts"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def add_up(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        text, answers = texts.iloc[0], answers.sort_values("trie")
        types = {"counts": "<i8", "pair_counts": "<u2", "rest": "u1", "found": "u1"}
        arrays = {c: _joined(answers[c], t) for c, t in types.items()}
        tokens, parts = (_joined([text[c]], "<i4") for c in ("tokens", "parts"))
        single = (arrays["counts"] + 1) / (n_tokens + n_words + 1)
        chance = _chances(tokens, Sequences(tokens, parts, n_tries), arrays, single)
        first = np.concatenate([[0], np.cumsum(text["sizes"])[:-1]]).astype(np.int64)
        total = lambda x: np.add.reduceat(x, first)
        return pd.DataFrame(
            {
                "doc_id": pd.array(list(text["doc_ids"]), "Int64"),
                "learned": np.asarray(text["learned"]),
                "n_tokens": np.asarray(text["sizes"]),
                "n_known": total((arrays["counts"][tokens] > 0).astype(np.int64)),
                "train_tokens": n_tokens,
                "base_score": total(np.log10(single)[tokens]),
                "score": total(np.log10(chance)),
            }
        )

    texts = docs.mapInArrow(encode, "batch string, doc_ids array<long>, learned array<boolean>, sizes array<long>, tokens binary, parts binary")
    return texts.groupBy("batch").cogroup(answers.drop("n_words", "n_tokens").groupBy("batch")).applyInPandas(
        lambda a, b: add_up(a, b),
        "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
