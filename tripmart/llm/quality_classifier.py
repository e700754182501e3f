"""Quality classifier: averaged subword embeddings with a softmax output, trained by stochastic gradient descent.

Every word and every run of 3 and 5 bytes of a text falls into one of 65,536 hash buckets, each with
a learned vector; so does, for each word, whether it repeats the word before it. A document is the mean of its vectors; a softmax layer turns that into a
probability. The softmax of a mean is linear in the vectors up to its last step, so scoring
needs one folded weight per bucket: the model sent to the workers is 256 KB at any data size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import textarrays as ta
from tripmart.llm.sampling import labelled_sample

BUCKET_BITS = 16
GRAM_SIZES = (3, 5)

#: Labelled documents drawn for training; their bags are all that the fit gathers on the driver.
MAX_TRAINING_ROWS = 2500


class SubwordModel(NamedTuple):
    """Folded weight of each bucket and the output's bias, both in log-odds of class 1."""

    weights: np.ndarray
    bias: float


def _features(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per feature kind: buckets in reading order, and each row's first and last-plus-one of them."""
    data, offsets = ta.text_bytes(batch.column("text"))
    sums = ta.prefix_hashes(data, fold_case=False)
    first, start, end = ta.find_words(data, offsets)
    words = ta.span_hashes(sums, start, end)
    spans = np.stack([first[:-1], first[1:]])
    yield words >> np.uint64(64 - BUCKET_BITS), spans
    echoes = np.zeros(len(words), np.uint64)
    echoes[1:] = words[1:] == words[:-1]
    yield echoes, spans
    for size in GRAM_SIZES:
        begin, stop = offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1])
        yield ta.gram_buckets(sums, size, BUCKET_BITS), np.stack([begin, stop])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.text_slices(batches, "text"):
        kinds = list(_features(batch))
        buckets, shares = [], []
        for i in range(batch.num_rows):
            own = np.concatenate([found[slice(*spans[:, i])] for found, spans in kinds]).astype(np.uint16)
            used, counts = np.unique(own, return_counts=True)
            buckets.append(used.tobytes())
            shares.append((counts / max(1, len(own))).astype(np.float16).tobytes())
        columns = [batch.column("doc_id"), batch.column("label"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "label", "buckets", "shares"])


def fit_embeddings(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 8, epochs: int = 5, rate: float = 2.0, seed: int = 7
) -> SubwordModel:
    """Train bucket vectors and a two-class softmax on bags of (buckets, shares), one document a step."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    # A bucket's share of a long text is tiny, so its step is scaled up to the size of the vectors.
    scales = [20 * np.sqrt(shares / max(1, len(shares)))[:, None] for _, shares in bags]
    steps, done = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            buckets, shares = bags[i]
            pace = np.float32(rate * (1 - done / steps))
            own = vectors[buckets]
            mean = shares @ own
            logits = mean @ output + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= pace * np.outer(mean, error)
            bias -= np.float32(0.05) * pace * error
            vectors[buckets] = own - scales[i] * (pace * back)
            done += 1
    return SubwordModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train_quality_model(documents: DataFrame, labels: DataFrame, learn=None, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> SubwordModel:
    """Fit the classifier on at most ``max_rows`` labelled documents that satisfy ``learn``.

    Without any labelled document the model scores every text 0.5.
    """
    sample = labelled_sample(documents, labels, label, F.lit(True) if learn is None else learn, max_rows)
    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sample.select("doc_id", "label", "text").mapInArrow(_bags, f"doc_id {kind}, label int, buckets binary, shares binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("buckets", "ascending")])
    bags = [(np.frombuffer(b.as_py(), np.uint16), np.frombuffer(s.as_py(), np.float16).astype(np.float32)) for b, s in zip(rows["buckets"], rows["shares"])]
    return fit_embeddings(bags, rows["label"].to_numpy())


def score_quality(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of class 1 for the whole ``text``.

    Null and empty texts have no features and get the bias alone. Every input row and column
    is kept; an input column named ``score`` is replaced.
    """
    documents = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.text_slices(batches, "text"):
            total, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for buckets, (begin, stop) in _features(batch):
                sums = np.zeros(len(buckets) + 1)
                np.cumsum(model.weights[buckets], out=sums[1:], dtype=np.float64)
                long_enough = stop > begin
                total[long_enough] += (sums[stop[long_enough]] - sums[begin[long_enough]])
                count += stop - begin
            scores = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return documents.mapInArrow(score, documents.withColumn("score", F.lit(0.0)).schema)
