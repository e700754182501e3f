"""Language-model scores from a log-frequency Bloom filter of quantised bigram counts.

Words and bigrams with at least a 2**22nd of all tokens, of which there can't be more than 2**22 each,
make up what the workers receive. There, a word's code is its place among the frequent words; any other word's code is
its hash. Pairs of frequent words thus fit into six bytes. The filter stores a count as levels: a bigram of level 3 is
inserted as (bigram, 1), (bigram, 2) and (bigram, 3), so repeated membership probes read the count
back. All other words and repeated bigrams stay in a written table, and workers ask for them in packets by ranges of keys. So a score
doesn't depend on the bound, every count covers the whole corpus, and the broadcast stays below a
fixed size (about 100 MB for words and 20 MB for the filter).

The probability of a word after another is ``(joint + rest * single) / total``: ``joint`` is the count of the
two together, rounded down to its level; ``total`` the left word's count plus ``BACKOFF``; ``rest`` what
all joint counts leave of it; ``single`` the smoothed probability of the word alone. Its logarithm is a sum of
``log(single)``, ``log(rest / total)`` of the left word and ``log(1 + joint / (rest * single))`` of the two. Each of
them belongs to one word or one bigram, so the table can supply what a worker doesn't know.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmart.llm import textarrays as ta
from tripmart.llm.workspace import stored

#: Entries that a worker's word table and bigram filter can hold at most. A word's code must fit into 24 bits.
CAPACITY = 1 << 22

#: Bigrams seen less often say nothing about a word's neighbours.
LEAST_JOINT = 2

#: Each level stands for counts half as large again as the one below.
LEVEL_RATIO = 1.5
_BITS_PER_ENTRY, _PROBES = 16, 6

#: Weight of the word model beside a context's own counts.
BACKOFF = 5.0

#: Bigrams that one task adds up at a time.
_GROUP_ITEMS = 3_000_000

#: Tokens that a task adds up before it passes them on.
_DEALT_ITEMS = 1_000_000

#: Keys of 48 bits travel as the number of keys in each slot (their upper 16 bits) and the lower 32 bits of each.
_SLOTS = 1 << 16
_KEY = np.uint64((1 << 48) - 1)

#: Multiplying by the one and then by the other gives the same 48 bits back.
_SPREAD = 0x9E3779B97F4B
_GATHER = pow(_SPREAD, -1, 1 << 48)

#: Rows whose questions travel together; a row's place among them takes two bytes.
_ASKING_ROWS = 1 << 16
_SLICE_ROWS = 1 << 14

#: The end of a text counts as a word.
END = np.uint64(0x5851F42D4C957F2D)
_LEFT = np.uint64(0xD6E8FEB86659FD93)


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each row followed by its end, and each row's first token (with the total at the end)."""
    words = ta.hashed_words(column)
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes, words.first[1:], END), first


def _left(tokens: np.ndarray, end: int | np.uint64) -> np.ndarray:
    """Each token's left neighbour. Texts end in an end token, so each begins after one."""
    return np.concatenate([np.array([end], tokens.dtype), tokens[:-1]])


def bigram_keys(left: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ta.mix(left * _LEFT + words)


def places_of(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def word_codes(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Place of each word among the frequent ones, or its hash. A hash is as unlikely to equal a place as another hash."""
    places = places_of(hashes, frequent)
    return np.where(places < 0, hashes, places.astype(np.uint64))


def word_hashes(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The words' hashes, from their codes."""
    short = codes < len(frequent)
    hashes = codes.copy()
    hashes[short] = frequent[codes[short]]
    return hashes


def _first_slots(groups: int) -> np.ndarray:
    """The first slot of each group, and the end."""
    return -(-np.arange(groups + 1) * _SLOTS // groups)


def packed_keys(keys: np.ndarray, groups: int) -> Iterator[tuple[int, slice, bytes, bytes]]:
    """Sorted keys of 48 bits, cut into groups by range: group, its part of the keys, keys in each slot, lower halves."""
    slots = _first_slots(groups)
    sizes = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=_SLOTS)
    cuts = np.concatenate([[0], np.cumsum(sizes)])[slots]
    for group in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[group], cuts[group + 1])
        yield int(group), part, sizes[slots[group] : slots[group + 1]].astype(np.uint32).tobytes(), keys[part].astype(np.uint32).tobytes()


def unpacked_keys(group: int, groups: int, sizes: bytes, lower: bytes) -> np.ndarray:
    sizes = np.frombuffer(sizes, np.uint32)
    slots = np.arange(len(sizes), dtype=np.uint64) + np.uint64(_first_slots(groups)[group])
    return np.repeat(slots, sizes) << np.uint64(32) | np.frombuffer(lower, np.uint32)


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts / LEAST_JOINT) / np.log(LEVEL_RATIO) + 1e-9).astype(np.int64)


def _rounded(n: Column) -> Column:
    """A bigram's count rounded down to its level."""
    return LEAST_JOINT * F.pow(F.lit(LEVEL_RATIO), F.floor(F.log(n / LEAST_JOINT) / float(np.log(LEVEL_RATIO)) + 1e-9))


class BigramFilter(NamedTuple):
    """Bit table of (bigram, level) entries, from level ``lowest`` on."""

    bits: np.ndarray
    lowest: int

    @staticmethod
    def build(bigrams: np.ndarray, counts: np.ndarray, least: int) -> BigramFilter:
        """Filter of bigrams that all have a count of ``least`` or more."""
        levels, lowest = _levels(counts), int(_levels(np.array([least]))[0])
        table = BigramFilter(np.zeros(int((levels - lowest + 1).sum()) * _BITS_PER_ENTRY // 8 + 8, np.uint8), lowest)
        for level in range(lowest, int(levels.max(initial=0)) + 1):
            for place in table._places(bigrams[levels >= level], level):
                np.bitwise_or.at(table.bits, place >> np.uint64(3), np.left_shift(1, place & np.uint64(7), dtype=np.uint64).astype(np.uint8))
        return table

    def _places(self, bigrams: np.ndarray, level: int) -> Iterator[np.ndarray]:
        mixed = ta.mix(bigrams + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        for k in range(_PROBES):
            yield (mixed + np.uint64(k) * step) % np.uint64(len(self.bits) * 8)

    def _hold(self, bigrams: np.ndarray, level: int) -> np.ndarray:
        held = np.ones(len(bigrams), bool)
        for place in self._places(bigrams, level):
            held &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
        return held

    def counts(self, bigrams: np.ndarray) -> np.ndarray:
        """The stored count of each bigram, rounded down to its level; 0 for those not stored."""
        counts, left, level = np.zeros(len(bigrams)), np.arange(len(bigrams)), self.lowest
        while len(left):
            left = left[self._hold(bigrams[left], level)]
            counts[left] = LEAST_JOINT * LEVEL_RATIO ** (level - 1)
            level += 1
        return counts


class LanguageModel(NamedTuple):
    """Frequent words (sorted hashes) with their counts and joint counts, the filter and the corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    followed: np.ndarray
    bigrams: BigramFilter
    n_tokens: int
    n_distinct: int

    @property
    def log_norm(self) -> float:
        """log10 of what every smoothed word count is divided by."""
        return float(np.log10(self.n_tokens + 0.1 * (self.n_distinct + 1)))


def _dealt_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of the texts in stretches of about ``_DEALT_ITEMS``; each stretch ends with a text."""
    found, size = [], 0
    for batch in ta.text_slices(batches, "text"):
        found.append(text_tokens(batch.column("text"))[0])
        size += len(found[-1])
        if size >= _DEALT_ITEMS:
            yield np.concatenate(found)
            found, size = [], 0
    if found:
        yield np.concatenate(found)


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each word hash occurs. Tasks add up their own words before the shuffle."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _dealt_tokens(batches):
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], names=["word", "n"])

    return documents.select("text").mapInArrow(add, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_bigrams(documents: DataFrame, frequent: np.ndarray, groups: int) -> DataFrame:
    """``before, word, n`` of every bigram seen at least ``LEAST_JOINT`` times, with the codes of its words.

    Most bigrams are rare, so tasks pass them on packed, by ``groups`` ranges of their keys.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(frequent)
    names = ["group", "sizes", "lower", "before", "word", "counts"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        end = word_codes(np.array([END]), frequent)[0]
        for tokens in _dealt_tokens(batches):
            words = word_codes(tokens, frequent)
            before = _left(words, end)
            short = np.maximum(before, words) < len(frequent)
            keys, counts = np.unique((before[short] << np.uint64(24) | words[short]) * np.uint64(_SPREAD) & _KEY, return_counts=True)
            counts = counts.astype(np.uint32)
            packets = [(group, sizes, lower, b"", b"", counts[part].tobytes()) for group, part, sizes, lower in packed_keys(keys, groups)]
            before, words = before[~short], words[~short]
            keys, at, counts = np.unique(bigram_keys(before, words) >> np.uint64(16), return_index=True, return_counts=True)
            before, words, counts = before[at], words[at], counts.astype(np.uint32)
            packets += [(group, b"", b"", before[part].tobytes(), words[part].tobytes(), counts[part].tobytes()) for group, part, *_ in packed_keys(keys, groups)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*packets))], names=names)

    def add(table: pa.Table) -> pa.Table:
        before, word, counts = [], [], []
        for group, sizes, lower, *rest in zip(*(table[c].to_pylist() for c in names)):
            keys = unpacked_keys(group, groups, sizes, lower) * np.uint64(_GATHER) & _KEY
            before += [keys >> np.uint64(24), np.frombuffer(rest[0], np.uint64)]
            word += [keys & np.uint64((1 << 24) - 1), np.frombuffer(rest[1], np.uint64)]
            counts.append(np.frombuffer(rest[2], np.uint32))
        before, word, counts = np.concatenate(before), np.concatenate(word), np.concatenate(counts).astype(np.int64)
        items = bigram_keys(before, word)
        order = np.argsort(items)
        items = items[order]
        runs = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
        n = np.add.reduceat(counts[order], runs)
        kept = order[runs[n >= LEAST_JOINT]]
        return pa.table({"before": before[kept].view(np.int64), "word": word[kept].view(np.int64), "n": n[n >= LEAST_JOINT]})

    packed = documents.select("text").mapInArrow(deal, "group int, sizes binary, lower binary, before binary, word binary, counts binary")
    return packed.groupBy("group").applyInArrow(add, "before long, word long, n long")


def _groups(documents: DataFrame, n_tokens: int) -> int:
    """Ranges of keys, so many that one task can hold what falls into one of them."""
    return min(_SLOTS, max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_tokens // _GROUP_ITEMS))


def train_language_model(documents: DataFrame, capacity: int = CAPACITY) -> tuple[LanguageModel, DataFrame]:
    """The model to broadcast, of at most ``capacity`` words and bigrams, and the table of all others.

    That table has ``item`` (hash of a word or key of a bigram), ``known`` (1 for a word) and what it adds to ``base_score`` and ``score``.
    """
    spark = documents.sparkSession
    counted = stored(spark, count_words(documents), "words")
    n_tokens, n_distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(LEAST_JOINT, -(-n_tokens // capacity))
    frequent = counted.where(F.col("n") >= least).toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], frequent["n"].to_numpy()[order]

    bigrams = stored(spark, count_bigrams(documents, hashes, _groups(documents, n_tokens)), "bigrams")
    sums = F.sum(_rounded(F.col("n"))).alias("followed")
    after_frequent = bigrams.where(_is_place("before", len(hashes))).groupBy("before").agg(sums).toArrow()
    followed = np.zeros(len(hashes))
    followed[after_frequent["before"].to_numpy()] = after_frequent["followed"].to_numpy()
    after_rare = bigrams.where(~_is_place("before", len(hashes))).groupBy(F.col("before").alias("word")).agg(sums)
    words = counted.where(F.col("n") < least).join(after_rare, "word", "left")
    words = stored(spark, words.select("word", "n", F.coalesce("followed", F.lit(0.0)).alias("followed")), "contexts")

    joint = bigrams.where(F.col("n") >= least).toArrow()
    keys = bigram_keys(*(word_hashes(joint[c].to_numpy().view(np.uint64), hashes) for c in ("before", "word")))
    model = LanguageModel(hashes, counts, followed, BigramFilter.build(keys, joint["n"].to_numpy(), least), n_tokens, n_distinct)
    return model, _rare_items(model, words, bigrams.where(F.col("n") < least))


def _is_place(code: str, n_frequent: int) -> Column:
    """Whether a code stands for a frequent word."""
    return (F.col(code) >= 0) & (F.col(code) < n_frequent)


def _rare_items(model: LanguageModel, words: DataFrame, bigrams: DataFrame) -> DataFrame:
    """What each word and bigram outside the model adds to a text's scores."""
    shared = words.sparkSession.sparkContext.broadcast(model)
    total = F.col("n") + BACKOFF
    rest = total - F.col("followed")
    smoothed = F.col("n") + 0.1

    def frequent_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rests, smoothed = np.append(model.counts + BACKOFF - model.followed, 0), np.append(model.counts + 0.1, 0)
        for batch in batches:
            codes = [batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word")]
            before, word = (np.minimum(c, len(model.words)).astype(np.int64) for c in codes)
            parts = [pa.array(rests[before], mask=before == len(model.words)), pa.array(smoothed[word], mask=word == len(model.words))]
            items = bigram_keys(*(word_hashes(c, model.words) for c in codes)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(items), *batch.columns, *parts], names=["item", *batch.schema.names, "rest", "smoothed"])

    def with_parts(bigrams: DataFrame) -> DataFrame:
        return bigrams.mapInArrow(frequent_parts, "item long, before long, word long, n long, rest double, smoothed double")

    # Only bigrams with a rare word need the joins. In each join, rows that don't are spread by their own key, which no word has.
    frequent = _is_place("before", len(model.words)) & _is_place("word", len(model.words))
    joined = (
        with_parts(bigrams.where(~frequent))
        .withColumn("before", F.when(F.col("rest").isNull(), F.col("before")).otherwise(F.col("item")))
        .withColumn("word", F.when(F.col("smoothed").isNull(), F.col("word")).otherwise(F.col("item")))
        .join(words.select(F.col("word").alias("before"), rest.alias("rare_rest")), "before", "left")
        .join(words.select("word", smoothed.alias("rare_smoothed")), "word", "left")
        .select("item", "n", F.coalesce("rest", "rare_rest").alias("rest"), F.coalesce("smoothed", "rare_smoothed").alias("smoothed"))
    )
    parts = with_parts(bigrams.where(frequent)).select("item", "n", "rest", "smoothed").unionAll(joined)
    gain = F.log10(1 + _rounded(F.col("n")) / (F.col("rest") * F.col("smoothed") / float(10**model.log_norm)))
    # A word that is in no table counts as 0.1, whose logarithm is -1.
    alone = F.log10(smoothed) + 1
    return words.select(F.col("word").alias("item"), F.lit(1).alias("known"), alone.alias("base"), (alone + F.log10(rest / total)).alias("gain")).unionAll(
        parts.select("item", F.lit(0), F.lit(0.0), gain)
    )


def score_language(documents: DataFrame, model: LanguageModel, rare: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities of the whole ``text``).

    ``base_score`` takes words one by one; ``score`` also uses each word's left neighbour. ``rare`` is the table
    that comes with the model. Null and empty texts are one end token. ``text`` itself is left out; other
    columns with the new names are replaced, all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    new = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    kept = [c for c in documents.columns if c != "text" and c not in new]
    # The caller's columns get plain names on the way, so that none can clash with those used here.
    own = [f"own{i}" for i in range(len(kept))]
    n_bytes = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = _groups(documents, max(model.n_tokens, n_bytes // 6))
    questions = ["sizes", "lower", "rows", "words", "word_rows"]
    answers = ["rows", "known", "base", "gain"]

    def ask(stretch: int, asked: list[tuple[np.ndarray, ...]]) -> pa.Table:
        """Packets of the rare words and bigrams in a stretch of rows, with the place of the row that each is from."""
        keys, rows, words, word_rows = (np.concatenate(x) for x in zip(*asked))
        order, word_order = np.argsort(keys), np.argsort(words)
        rows, words, word_rows = rows[order].astype(np.uint16), words[word_order], word_rows[word_order].astype(np.uint16)
        packets = [(group, sizes, lower, rows[part].tobytes(), b"", b"") for group, part, sizes, lower in packed_keys(keys[order], groups)]
        packets += [(group, b"", b"", b"", words[part].tobytes(), word_rows[part].tobytes()) for group, part, *_ in packed_keys(words >> np.uint64(16), groups)]
        columns = list(zip(*packets)) or [()] * 6
        table = {"group": pa.array(columns[0], pa.int32()), "stretch": pa.array([stretch] * len(packets), pa.int64())}
        return pa.table(table | {name: pa.array(x, pa.binary()) for name, x in zip(questions, columns[1:])})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        end = int(places_of(np.array([END]), model.words)[0])
        smoothed = np.append(model.counts + 0.1, 0.1)
        total = np.append(model.counts, 0) + BACKOFF
        followed = np.append(model.followed, 0)
        rest = total - followed
        singles, contexts = np.log10(smoothed), np.log10(rest / total)
        stretch, asked, n_rows = TaskContext.get().partitionId() << 32, [], 0
        schema = None
        for whole in ta.text_slices(batches, "text"):
            for batch in (whole.slice(i, _SLICE_ROWS) for i in range(0, whole.num_rows, _SLICE_ROWS)):
                words, first = text_tokens(batch.column("text"))
                keys = bigram_keys(_left(words, END), words)
                places = places_of(words, model.words)
                before, rare = _left(places, end), places < 0
                joint = np.zeros(len(words))
                both = np.flatnonzero(~rare & (before >= 0))
                # A false hit can't claim more than the left word's bigrams have together.
                joint[both] = np.minimum(model.bigrams.counts(keys[both]), followed[before[both]])
                # A text's tokens and their left neighbours are the same words, so each token can bring its own context's part.
                gains = singles[places] + contexts[places] + np.log10(1 + joint / (rest[before] * smoothed[places] / 10**model.log_norm))
                sums = [np.add.reduceat(x, first[:-1]) for x in ((~rare).astype(np.int64), singles[places], gains)]
                rows = n_rows + ta.rows_of(first)
                asked.append((keys[joint == 0] >> np.uint64(16), rows[joint == 0], words[rare], rows[rare]))
                columns = {"group": np.full(batch.num_rows, stretch % groups, np.int32), "stretch": np.full(batch.num_rows, stretch)}
                columns |= {"place": n_rows + np.arange(batch.num_rows, dtype=np.int32)} | {c: batch.column(c) for c in own}
                scored = pa.table(columns | dict(zip(new, [np.diff(first), *sums])))
                schema = schema or pa.schema([*scored.schema, *(pa.field(c, pa.binary()) for c in questions)])
                yield from _filled(scored, schema).to_batches()
                n_rows += batch.num_rows
                if n_rows > _ASKING_ROWS - _SLICE_ROWS or sum(len(x[0]) for x in asked) >= _DEALT_ITEMS:
                    yield from _filled(ask(stretch, asked), schema).to_batches()
                    stretch, asked, n_rows = stretch + 1, [], 0
        if asked:
            yield from _filled(ask(stretch, asked), schema).to_batches()

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        """The scored rows as they are, and what the rare words and bigrams of each packet add to its rows."""
        items, is_word = table["item"].to_numpy().view(np.uint64), table["known"].to_numpy() == 1
        base, gain = table["base"].to_numpy(), table["gain"].to_numpy()
        order = np.argsort(items)
        word_at, pair_at = order[is_word[order]], order[~is_word[order]]
        known_words, known_pairs = items[word_at], items[pair_at] >> np.uint64(16)
        schema = pa.schema([*(f for f in asked.schema if f.name not in ("group", *questions)), *(pa.field(c, pa.binary()) for c in answers)])
        is_row = pc.is_valid(asked["place"])
        packets, found = asked.filter(pc.invert(is_row)), []
        for group, stretch, sizes, lower, rows, words, word_rows in zip(*(packets[c].to_pylist() for c in ("group", "stretch", *questions))):
            places = places_of(unpacked_keys(group, groups, sizes, lower), known_pairs)
            word_places = places_of(np.frombuffer(words, np.uint64), known_words)
            at = np.concatenate([pair_at[places[places >= 0]], word_at[word_places[word_places >= 0]]])
            if len(at):
                rows = np.concatenate([np.frombuffer(rows, np.uint16)[places >= 0], np.frombuffer(word_rows, np.uint16)[word_places >= 0]])
                rows, row = np.unique(rows, return_inverse=True)
                found.append((stretch, rows.tobytes(), *(np.bincount(row, x[at]).tobytes() for x in (is_word, base, gain))))
        columns = list(zip(*found)) or [()] * 5
        sums = pa.table({"stretch": pa.array(columns[0], pa.int64())} | {c: pa.array(x, pa.binary()) for c, x in zip(answers, columns[1:])})
        return pa.concat_tables([_filled(asked.filter(is_row).drop_columns(["group", *questions]), schema), _filled(sums, schema)])

    def add(table: pa.Table) -> pa.Table:
        is_row = pc.is_valid(table["place"])
        scored, sums = table.filter(is_row), table.filter(pc.invert(is_row))
        added = np.zeros((3, _ASKING_ROWS))
        for rows, *parts in zip(*(sums[c].to_pylist() for c in answers)):
            added[:, np.frombuffer(rows, np.uint16)] += [np.frombuffer(x) for x in parts]
        known, base, gain = added[:, scored["place"].to_numpy()]
        n_tokens = scored["n_tokens"].to_numpy()
        norm = n_tokens * model_norm
        sums = [n_tokens, scored["n_known"].to_numpy() + known.astype(np.int64), scored["base_score"].to_numpy() + base - norm, scored["score"].to_numpy() + gain - norm]
        return pa.table({c: scored[c] for c in own} | dict(zip(new, sums)))

    model_norm = model.log_norm
    documents = documents.select("text", *(F.col(f"`{c}`").alias(name) for c, name in zip(kept, own)))

    def schema(before: dict[str, str], after: list[str]) -> StructType:
        """The caller's columns and the new ones between those given. Packets leave the caller's columns null."""
        empty = {c: F.lit(None).cast(t) for c, t in (before | new | dict.fromkeys(after, "binary")).items()}
        fields = documents.select(*(empty[c].alias(c) for c in before), *own, *(empty[c].alias(c) for c in (*new, *after))).schema
        return StructType([StructField(f.name, f.dataType) for f in fields])

    asked = documents.mapInArrow(score, schema({"group": "int", "stretch": "long", "place": "int"}, questions))
    slot = F.shiftrightunsigned("item", 48)
    table = rare.withColumn("group", F.shiftright(slot * groups, 16).cast("int"))
    answered = asked.groupBy("group").cogroup(table.groupBy("group")).applyInArrow(answer, schema({"stretch": "long", "place": "int"}, answers))
    scored = answered.groupBy("stretch").applyInArrow(add, schema({}, []))
    return scored.select(*(F.col(name).alias(c) for c, name in zip(kept, own)), *new)


def _filled(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """The table with all columns of the schema; those it lacks are null."""
    return pa.table([table[f.name] if f.name in table.column_names else pa.nulls(table.num_rows, f.type) for f in schema], schema=schema)
