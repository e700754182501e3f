"""Toxicity scores: disguised words are restored first, then a learned lexicon scores the restored text.

The lexicon holds whole words and word beginnings. It is learned by covering: of the forms that
toxic texts have and clean ones lack, take the one found in most toxic texts not yet
explained, until none explains several more. So words that merely share a text with an insult stay out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import textarrays as ta
from tripmart.llm.deobfuscation import Restorer, count_trigrams, suspicious_rows
from tripmart.llm.sampling import labelled_sample
from tripmart.llm.workspace import stored

#: Labelled texts of each class drawn for training.
MAX_TOXIC_ROWS, MAX_CLEAN_ROWS = 3000, 9000

#: A form must occur in so many toxic texts that no other form explains.
LEAST_TEXTS = 4

#: Word beginnings, in bytes, that count as forms beside whole words.
STEMS = (4, 5, 6)

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class ToxicityModel(NamedTuple):
    """Letter trigrams, the lexicon's sorted hashes with their log-odds, and the log-odds of a text without any."""

    trigrams: np.ndarray
    forms: np.ndarray
    weights: np.ndarray
    base: float


def _forms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and rows of all words, then of the beginnings of longer words."""
    data, offsets = ta.text_bytes(column)
    first, start, end = ta.find_words(data, offsets, _IS_LETTER)
    sums, rows = ta.prefix_hashes(data), ta.rows_of(first)
    yield ta.span_hashes(sums, start, end), rows
    for size in STEMS:
        long_enough = end - start > size
        begin = start[long_enough]
        yield ta.span_hashes(sums, begin, begin + size) ^ np.uint64(size), rows[long_enough]


def _restored(column: pa.Array, restorer: Restorer) -> pa.Array:
    rows = suspicious_rows(*ta.text_bytes(column))
    if not len(rows):
        return column
    texts = pa.array([restorer.restore(t) for t in column.take(pa.array(rows)).to_pylist()], pa.large_string())
    mask = np.zeros(len(column), bool)
    mask[rows] = True
    return pc.replace_with_mask(column.cast(pa.large_string()), pa.array(mask), texts)


def _cover(forms: np.ndarray, texts: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> tuple[list[int], np.ndarray]:
    """Indexes of the chosen forms, and which toxic texts they explain; ``forms`` and ``texts`` are parallel."""
    explained, chosen = np.zeros(n_toxic, bool), []
    while True:
        open_texts = ~explained[texts]
        counts = np.bincount(forms[open_texts], minlength=len(clean))
        counts[clean / n_clean > 0.005 * counts / n_toxic] = 0
        if not len(counts) or counts.max() < LEAST_TEXTS:
            return chosen, explained
        best = int(counts.argmax())
        chosen.append(best)
        explained[texts[forms == best]] = True


def train_toxicity_model(documents: DataFrame, labels: DataFrame, learn: Column | None = None, label: str = "toxic") -> ToxicityModel:
    """Count the letter model over all documents and learn the lexicon from bounded samples of both classes.

    The samples come from the labelled rows that satisfy ``learn``: at most 3,000 toxic and 9,000 clean texts.
    Without toxic examples the lexicon is empty and every text gets the same low score.
    """
    spark, learn = documents.sparkSession, F.lit(True) if learn is None else learn
    toxic = labelled_sample(documents, labels, label, learn & (F.col(label) == 1), MAX_TOXIC_ROWS)
    clean = labelled_sample(documents, labels, label, learn & (F.col(label) == 0), MAX_CLEAN_ROWS)
    sample = stored(spark, toxic.unionAll(clean), "sample")

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.text_slices(batches, "text"):
            counts = count_trigrams(ta.text_bytes(batch.column("text"))[0])
            yield pa.RecordBatch.from_pydict({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    cells = documents.select("text").mapInArrow(trigrams, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    letters = np.zeros(27**3)
    letters[cells["cell"].to_numpy()] = cells["n"].to_numpy()

    def text_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in ta.text_slices(batches, "text"):
            found = list(_forms(_restored(batch.column("text"), restorer)))
            hashes, rows = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((hashes, rows))
            hashes, rows = hashes[order], rows[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_pydict({"form": hashes[new].view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(rows[new]))})

    kind = sample.schema["doc_id"].dataType.simpleString()

    def forms_of(value: int) -> DataFrame:
        return sample.where(F.col("label") == value).select("doc_id", "text").mapInArrow(text_forms, f"form long, doc_id {kind}")

    in_toxic = stored(spark, forms_of(1), "toxic_forms")
    often = in_toxic.groupBy("form").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    in_clean = forms_of(0).join(F.broadcast(often), "form", "left_semi").groupBy("form").agg(F.count("*").alias("clean"))
    n_toxic, n_clean = (sample.where(F.col("label") == v).count() for v in (1, 0))
    rare = often.join(in_clean, "form", "left").fillna(0, ["clean"]).where(F.col("clean") * max(n_toxic, 1) <= 0.005 * F.col("n") * max(n_clean, 1))
    rows = in_toxic.join(F.broadcast(rare), "form").toArrow()

    forms, at = np.unique(rows["form"].to_numpy(), return_inverse=True)
    ids, text_at = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    clean_counts, totals = np.zeros(len(forms)), np.bincount(at, minlength=len(forms))
    clean_counts[at] = rows["clean"].to_numpy()
    chosen, explained = _cover(at, text_at, clean_counts, len(ids), max(n_clean, 1))
    share = labels.where(learn & F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    prior = np.log((share + 1e-3) / (1 - share + 1e-3))
    evidence = np.log((totals + 0.5) / (n_toxic + 1)) - np.log((clean_counts + 0.5) / (n_clean + 1))
    missed = np.log((n_toxic - explained.sum() + 0.5) / (n_toxic + 1))
    order = np.argsort(forms[chosen].view(np.uint64))
    return ToxicityModel(letters, forms[chosen].view(np.uint64)[order], (prior + evidence[chosen])[order], float(prior + missed))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, by its strongest lexicon form.

    Null and empty texts get the score of a text without any. Every input row and column is
    kept; an input column named ``score`` is replaced.
    """
    documents = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.trigrams)
        for batch in ta.text_slices(batches, "text"):
            odds = np.full(batch.num_rows, model.base)
            for hashes, rows in _forms(_restored(batch.column("text"), restorer)) if len(model.forms) else ():
                at = np.minimum(np.searchsorted(model.forms, hashes), len(model.forms) - 1)
                known = model.forms[at] == hashes
                np.maximum.at(odds, rows[known], model.weights[at[known]])
            scores = pa.array(1 / (1 + np.exp(-odds)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return documents.mapInArrow(score, documents.withColumn("score", F.lit(0.0)).schema)
