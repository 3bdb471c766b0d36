"""A byte-level convolutional network that scores the quality of whole documents.

Each byte enters as a small learned vector, with a flag that says whether its four bytes also occur just before (which
gives away stuttering text). Learned filters slide over the bytes in steps of four. A document is cut into overlapping
chunks that cover all of it, each filter keeps its largest response anywhere, and the responses are combined into one
probability. The network is plain numpy: it is fitted once on a bounded sample of labelled documents, and its few
thousand numbers travel with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_document, fold_of, read_table, rows_where, uniform

STEP, STEPS = 4, 4            # a filter sees STEPS blocks of STEP bytes
CHANNELS, FILTERS = 7, 16     # the last channel is the repetition flag
CHUNK = 1 << 16               # bytes of a chunk, without the overlap
FAR = 32                      # how far back repeated bytes are looked for
#: Bounds of the training sample: labelled documents, and bytes of a training text.
SAMPLE_ROWS, SAMPLE_BYTES = 4000, 32_768


def blocks_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded bytes and repetition flags of several texts in a row, and the block at which each text begins."""
    sizes = np.array([-(-len(t) // STEP) + STEPS for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"".join(t.ljust(n * STEP, b"\0") for t, n in zip(texts, sizes, strict=True)), np.uint8)
    quads = np.zeros(len(data), np.uint32)
    for i in range(4):
        quads[3:] = (quads[3:] << np.uint32(8)) | data[i:len(data) - 3 + i]
    repeats = np.zeros(len(data), bool)
    for back in range(1, FAR):
        repeats[back:] |= quads[back:] == quads[:-back]
    return data, repeats & (data > 0), begins


class ByteNetwork:
    """The network and its training."""

    def __init__(self, seed: int = 1) -> None:
        rnd = np.random.default_rng(seed)
        self.weights = {
            "bytes": rnd.normal(0, 0.5, (256, CHANNELS - 1)), "filters": rnd.normal(0, 0.1, (FILTERS, STEPS, STEP * CHANNELS)),
            "bias": np.zeros(FILTERS), "out": rnd.normal(0, 0.3, FILTERS), "base": np.ones(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def responses(self, data: np.ndarray, repeats: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input of every block, and the response of every filter at every block."""
        w = self.weights
        inputs = np.empty((len(data), CHANNELS), np.float32)
        inputs[:, :-1] = w["bytes"][data]
        inputs[:, -1] = repeats
        inputs = inputs.reshape(-1, STEP * CHANNELS)
        found = np.tile(w["bias"], (len(inputs), 1))
        for i in range(STEPS):
            found[:len(inputs) - i] += inputs[i:] @ w["filters"][:, i].T
        for i in range(1, STEPS):  # these reach into the next text
            found[begins[1:] - i] = -np.inf
        return inputs, found

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Largest response of each filter in each text."""
        data, repeats, begins = blocks_of(texts)
        return np.maximum.reduceat(self.responses(data, repeats, begins)[1], begins[:-1])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that a text is good, from all of its chunks."""
        pooled = np.full((len(texts), FILTERS), -np.inf, np.float32)
        waiting, size = [], 0
        for i, text in enumerate(texts):
            for at in range(0, max(1, len(text)), CHUNK):
                waiting.append((i, text[at:at + CHUNK + STEP * STEPS + FAR]))
                size += len(waiting[-1][1])
                if size >= CHUNK * 2:
                    self._pool(pooled, waiting)
                    waiting, size = [], 0
        if waiting:
            self._pool(pooled, waiting)
        sums = np.tanh(pooled) @ self.weights["out"] + self.weights["base"]
        return 1 / (1 + np.exp(-sums.astype(np.float64)))

    def _pool(self, pooled: np.ndarray, chunks: list[tuple[int, bytes]]) -> None:
        np.maximum.at(pooled, [i for i, _ in chunks], self.pooled([t for _, t in chunks]))

    def fit(self, texts: list[bytes], labels: np.ndarray, rounds: int = 8, batch: int = 32, rate: float = 0.01) -> None:
        """Train by Adam. Only the place where a filter responds most gets a gradient."""
        ready = [blocks_of([t]) for t in texts]
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        rnd, step = np.random.default_rng(2), 0
        for turn in range(rounds):
            order = rnd.permutation(len(texts))
            for at in range(0, len(order), batch):
                step += 1
                pick = order[at:at + batch]
                for k, g in self._gradients([ready[i] for i in pick], labels[pick]).items():
                    first, second = moments[k]
                    first += 0.1 * (g - first)
                    second += 0.001 * (g * g - second)
                    size = rate * (1 - turn / rounds) / (1 - 0.9 ** step)
                    self.weights[k] -= size * first / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-6)

    def _gradients(self, batch: list[tuple], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        sizes = np.array([b[2][1] for b in batch])
        begins = np.concatenate(([0], np.cumsum(sizes)))
        data, repeats = (np.concatenate([b[i] for b in batch]) for i in (0, 1))
        inputs, found = self.responses(data, repeats, begins)
        best = np.array([found[a:b].argmax(axis=0) + a for a, b in zip(begins[:-1], begins[1:], strict=True)])
        pooled = np.tanh(np.take_along_axis(found, best, axis=0))
        error = 1 / (1 + np.exp(-(pooled @ w["out"] + w["base"]))) - labels
        error = (error / len(batch)).astype(np.float32)
        back = error[:, None] * w["out"] * (1 - pooled ** 2)                        # text x filter
        places = best[:, :, None] + np.arange(STEPS)                                # text x filter x block
        into_bytes = (back[:, :, None, None] * w["filters"]).reshape(-1, CHANNELS)[:, :-1]
        seen = data.reshape(-1, STEP)[places].reshape(-1)
        return {"out": error @ pooled, "base": error.sum(keepdims=True), "bias": back.sum(axis=0),
                "filters": np.einsum("tf,tfbc->fbc", back, inputs[places]),
                "bytes": np.column_stack([np.bincount(seen, column, 256) for column in into_bytes.T]).astype(np.float32)}


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 1) -> ByteNetwork:
    """Fit a network on at most `rows` labelled documents of up to SAMPLE_BYTES bytes.

    `labels` has doc_id and quality (1: good, 0: poor); NULL labels don't count. Without any labelled document, the
    network stays untrained and its scores mean nothing.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(uniform("doc_id", seed=seed), "doc_id").limit(rows))
    sample = (documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
              .where(F.octet_length("text") <= SAMPLE_BYTES).toPandas().sort_values("doc_id"))
    network = ByteNetwork(seed)
    if len(sample):
        network.fit([bytes(t) for t in sample["text"]], sample["quality"].to_numpy(np.float32))
    return network


def score_documents(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id and score (0 to 1) of every document. NULL texts are scored as empty ones; repeated rows are each scored."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = network.score([b"" if t is None else bytes(t) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    return by_document(documents, [F.col("text").cast("binary")], of_batches, "score double")


def trained_on_folds(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network that has seen no document of the held-out fifth."""
    return train(documents, labels.where(fold_of(F.col("doc_id"), 5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels; `held_out` marks the other fifth."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_documents(documents, trained_on_folds(documents, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least `least`. Each row is judged by its own text, with or without an id.

    NULL texts are judged as empty ones. Repeated rows stay or go together. An empty table gives an empty result.
    """
    network = trained_on_folds(documents, labels)
    return rows_where(documents, F.col("text").cast("binary"),
                      lambda texts: [score >= least for score in network.score([t or b"" for t in texts])])
