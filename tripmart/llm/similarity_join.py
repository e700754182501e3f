"""N-gram Jaccard join with adaptive multi-match prefixes.

A document is the set of its five-word shingles. Two documents link when the intersection of their
sets is at least three quarters of the union. The join is exact:

1. Equal sets collapse into one, named by a hash of the set.
2. Shingles that no other set holds can't help a link. One shuffle by shingle finds them; a set
   left with less than three quarters of its shingles links with nothing and goes.
3. The rest order their shingles rarest first. By the prefix principle, similar sets share at
   least ``d`` of the first ``spare + d`` shingles. Each set picks its depth ``d`` by the estimated
   cost: a longer prefix meets more sets but needs more matches before a pair is verified.
4. Sets are first verified against one pivot per prefix shingle, which joins most members of a
   group of near copies. After that only pairs from different components are left to look at, and
   of those a small summary of each set rules out most near misses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import textarrays as ta
from tripmart.llm.components import connected_components
from tripmart.llm.workspace import stored

SHINGLE_WORDS = 5
MAX_DEPTH = 4

#: Shingles that one task compares at a time.
_GROUP_SHINGLES = 4_000_000

#: Shingle hashes travel as six bytes.
_TOKEN_BYTES = 6

#: Slots in which a set's shingles are counted odd or even, to tell near misses apart without reading the sets.
_SLOTS = 512

_BUCKETS = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("owners", "lengths", "tokens"))])


def _shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes; fewer words than ``size`` make one shingle."""
    words = ta.hashed_words(column)
    counts = np.diff(words.first)
    windows = ta.window_hashes(words.hashes, size) >> np.uint64(64 - 8 * _TOKEN_BYTES)
    for start, count in zip(words.first[:-1], counts):
        if count >= size:
            yield np.unique(windows[start : start + count - size + 1])
        elif count:
            yield ta.window_hashes(words.hashes[start : start + count], count) >> np.uint64(64 - 8 * _TOKEN_BYTES)
        else:
            yield windows[:0]


def _set_id(tokens: np.ndarray) -> int:
    """A 64-bit name of the set, as a signed integer."""
    total = ta.mix(tokens + np.uint64(0x632BE59BD9B4E019)).sum(dtype=np.uint64)
    return int(ta.mix(np.array([total + np.uint64(len(tokens))]))[0].view(np.int64))


def shingle_sets(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_id`` per document; texts without words have no set id."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.text_slices(batches, "text"):
            sets = list(_shingles(batch.column("text"), size))
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), ids], names=["doc_id", "n_shingles", "set_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(summarise, f"doc_id {kind}, n_shingles long, set_id long")


def _dealt_shingles(documents: DataFrame, size: int, groups: int) -> DataFrame:
    """Shingles dealt into ``groups`` by hash, as packed arrays.

    Shingles that several sets of one task hold are known to be shared: they stay together in a
    group picked per task, and the shingle's own group only learns of them by one mark. So a
    passage found in a third of all documents doesn't meet in one task.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(ta.text_slices(batches, "text")):
            sets = {_set_id(s): s for s in _shingles(batch.column("text"), size) if len(s)}
            if not sets:
                continue
            tokens = np.concatenate(list(sets.values()))
            owners = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
            order = np.argsort(tokens)
            same = tokens[order][1:] == tokens[order][:-1]
            shared = np.zeros(len(tokens), bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            marks = np.unique(tokens[shared])
            away = np.uint64(_set_id(tokens[:1]) % groups + turn)
            group = np.concatenate([(tokens + shared * away) % np.uint64(groups), marks % np.uint64(groups)]).astype(np.int32)
            tokens, owners = np.concatenate([tokens, marks]), np.concatenate([owners, np.zeros(len(marks), np.int64)])
            order = np.argsort(group, kind="stable")
            group, tokens, owners = group[order], tokens[order], owners[order]
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            rows = {"group": group[cuts[:-1]], "owners": [], "lengths": [], "tokens": []}
            for a, b in zip(cuts[:-1], cuts[1:]):
                _packed(rows, owners[a:b], tokens[a:b])
            yield pa.RecordBatch.from_pydict(rows)

    return documents.select("text").mapInArrow(deal, "group int, owners binary, lengths binary, tokens binary")


def _packed(batch: dict[str, list], owners: np.ndarray, tokens: np.ndarray) -> None:
    """Add one row: the tokens, six bytes each, and their owners as runs."""
    runs = np.flatnonzero(np.diff(owners, prepend=~owners[:1]))
    batch["owners"].append(owners[runs].tobytes())
    batch["lengths"].append(np.diff(runs, append=len(owners)).astype(np.uint32).tobytes())
    batch["tokens"].append(tokens.view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES].tobytes())


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Owners and tokens of all rows."""
    joined = {c: b"".join(table[c].to_pylist()) for c in ("owners", "lengths", "tokens")}
    owners = np.repeat(np.frombuffer(joined["owners"], np.int64), np.frombuffer(joined["lengths"], np.uint32))
    tokens = np.zeros((len(owners), 8), np.uint8)
    tokens[:, :_TOKEN_BYTES] = np.frombuffer(joined["tokens"], np.uint8).reshape(-1, _TOKEN_BYTES)
    return owners, tokens.reshape(-1).view(np.int64)


def _shared_shingles(groups: int) -> Callable[[pa.Table], pa.Table]:
    """Of one group of shingles: those that several sets hold, dealt into as many buckets of sets."""

    def find(table: pa.Table) -> pa.Table:
        owners, tokens = _unpacked(table)
        order = np.argsort(tokens)
        owners, tokens = owners[order], tokens[order]
        runs = np.flatnonzero(np.diff(tokens, prepend=-1))
        several = np.minimum.reduceat(owners, runs) != np.maximum.reduceat(owners, runs)
        kept = np.repeat(several, np.diff(runs, append=len(tokens))) & (owners != 0)
        owners, tokens = owners[kept], tokens[kept]
        bucket = (owners.view(np.uint64) % np.uint64(groups)).astype(np.int32)
        order = np.lexsort((owners, bucket))
        owners, tokens, bucket = owners[order], tokens[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, np.int64)
        rows: dict = {"bucket": bucket[cuts[:-1]], "owners": [], "lengths": [], "tokens": []}
        for a, b in zip(cuts[:-1], cuts[1:]):
            _packed(rows, owners[a:b], tokens[a:b])
        return pa.table(rows, _BUCKETS)

    return find


def _gathered_sets(table: pa.Table) -> pa.Table:
    """Of one bucket: each set's shared shingles, and for each of 512 slots whether it holds an odd number of them."""
    owners, tokens = _unpacked(table)
    order = np.lexsort((tokens, owners))
    owners, tokens = owners[order], tokens[order]
    fresh = np.ones(len(owners), bool)
    fresh[1:] = (owners[1:] != owners[:-1]) | (tokens[1:] != tokens[:-1])
    owners, tokens = owners[fresh], tokens[fresh]
    first = np.flatnonzero(np.diff(owners, prepend=~owners[:1]))
    ends = np.append(first, len(tokens))
    odd = [np.packbits(np.bincount(tokens[a:b] % _SLOTS, minlength=_SLOTS) & 1).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
    slots = pa.ListArray.from_arrays(pa.array(np.arange(0, len(first) * _SLOTS // 64 + 1, _SLOTS // 64), pa.int32()), pa.array(np.concatenate(odd)))
    return pa.table({"set_id": owners[first], "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens)), "odd": slots})


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the candidate pairs ``a, b`` those whose intersection is at least 75 % of the union."""
    sides = [sets.select(F.col("set_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("tokens").alias(f"tokens_{s}")) for s in "ab"]
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(7 * both >= 3 * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _depth(ranked: Column, needed: Column, size: Column) -> Column:
    """The prefix depth with the least estimated cost: postings read, plus pairs that reach the depth and are verified."""
    spare = F.size(ranked) - needed

    def cost(depth: Column) -> Column:
        met = F.aggregate(F.slice(ranked, 1, spare + depth), F.lit(0).cast("long"), lambda total, t: total + t.df)
        return F.struct((met * (1 + size / 16 / depth)).alias("cost"), depth.alias("depth"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.least(F.lit(MAX_DEPTH), needed)), cost)).depth


def link_sets(documents: DataFrame, sizes: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``node, label``: the connected components of similar shingle sets that have any link.

    ``sizes`` is the written result of :func:`shingle_sets`.
    """
    spark = documents.sparkSession
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _GROUP_SHINGLES)
    parts = _dealt_shingles(documents, size, groups).groupBy("group").applyInArrow(_shared_shingles(groups), "bucket int, owners binary, lengths binary, tokens binary")
    whole = sizes.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n"))
    gathered = parts.groupBy("bucket").applyInArrow(_gathered_sets, "set_id long, tokens array<long>, odd array<long>")
    sets = stored(spark, gathered.join(whole, "set_id").where("4 * size(tokens) >= 3 * n"), "sets")

    postings = sets.select("set_id", "n", F.explode("tokens").alias("token"))
    frequent = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = postings.join(frequent, "token").groupBy("set_id").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("df", "token"))).alias("ranked"))
    ranked = ranked.withColumn("needed", F.ceil(F.col("n") * 3 / 4).cast("int")).where("size(ranked) >= needed")
    ranked = ranked.withColumn("depth", _depth(F.col("ranked"), F.col("needed"), F.col("n")))
    prefix = F.slice("ranked", 1, F.size("ranked") - F.col("needed") + F.col("depth"))
    prefixes = stored(spark, ranked.select("set_id", "n", "depth", F.size("ranked").alias("m"), F.posexplode(prefix.getField("token")).alias("place", "token")), "prefixes")

    pivots = prefixes.groupBy("token").agg(F.min(F.struct((F.col("n") - F.col("m")).alias("own"), "set_id")).alias("pivot"))
    first = prefixes.join(pivots, "token").select(F.col("pivot.set_id").alias("a"), F.col("set_id").alias("b")).where("a <> b").distinct()
    links = stored(spark, _links(first, sets), "links")
    labels = connected_components(links)

    labelled = prefixes.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    mixed = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("token")
    slots = sets.select("set_id", F.size("tokens").alias("shared"), "odd")
    labelled = stored(spark, labelled.join(mixed, "token", "left_semi").join(slots, "set_id"), "labelled")
    a, b = (labelled.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("set_id", "n", "m", "depth", "label", "place", "shared", "odd"))) for s in "ab")
    # Every slot that is odd in one set only holds a shingle that the other lacks; a linked pair has few of those.
    apart = reduce(add, (F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(_SLOTS // 64)))
    alike = 7 * apart <= 7 * (F.col("shared_a") + F.col("shared_b")) - 6 * (F.col("n_a") + F.col("n_b"))
    # Of a linked pair's shared shingles, the first ones up to the depth leave room for enough others after them.
    rest = (
        a.join(b, "token")
        .where("label_a < label_b and 7 * (least(depth_a, depth_b) + least(m_a - place_a, m_b - place_b) - 1) >= 3 * (n_a + n_b)")
        .where(alike)
        .groupBy(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"))
        .agg(F.count("*").alias("matches"), F.first(F.least("depth_a", "depth_b")).alias("depth"))
        .where("matches >= depth")
        .select("a", "b")
    )
    return connected_components(links.unionAll(_links(rest, sets)))


def similar_documents(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document.

    ``component_id`` is the smallest id reachable over links, the document's own included. Texts
    without words link with nothing. Rows with one id but different texts are separate
    documents; a null id is never the smallest unless the component has no other.
    """
    sizes = stored(documents.sparkSession, shingle_sets(documents, size), "sizes")
    labels = link_sets(documents, sizes, size).withColumnRenamed("node", "set_id")
    rows = sizes.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = rows.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "label", "left").select("doc_id", "n_shingles", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))
