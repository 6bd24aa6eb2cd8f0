"""Text quality from a byte-level convolutional network written in numpy.

A text is cut into overlapping chunks of bytes that cover all of it. Learned filters look at each
chunk, the strongest answer of each filter over the text is kept, and these combine into the
probability that the text is of good quality.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.texts import add_columns, bounded_sample, durable, excerpt, learnable

WIDTH, STEP, DEPTH, FILTERS = 16, 8, 6, 24
THRESHOLD = 0.3
#: Labelled texts of each class to learn from, the characters read of each, and passes over them.
TRAIN_ROWS = 1200
TRAIN_CHARS = 20_000
EPOCHS = 12


class Network:
    """Byte vectors, filters over chunks, and weights for their strongest answers."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": rng.normal(0, 0.15, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    @staticmethod
    def chunks(text: bytes) -> np.ndarray:
        """Chunks of WIDTH bytes, one every STEP bytes; zero bytes fill up the last."""
        n = max(0, -(-(len(text) - WIDTH) // STEP)) + 1
        padded = np.frombuffer(text.ljust((n - 1) * STEP + WIDTH, b"\0"), np.uint8)
        return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::STEP]

    def answers(self, chunks: np.ndarray) -> np.ndarray:
        w = self.weights
        return w["bytes"][chunks].reshape(len(chunks), -1) @ w["filters"] + w["bias"]

    def strongest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's maximum over each text; the first chunk of each text, all chunks, answers."""
        cut = [self.chunks(t) for t in texts]
        starts = np.cumsum([0, *(len(c) for c in cut)])[:-1]
        every = np.concatenate(cut)
        values = np.concatenate([self.answers(every[i:i + 65_536])
                                 for i in range(0, len(every), 65_536)])
        return np.maximum.reduceat(values, starts, axis=0), starts, every, values

    def predict(self, texts: list[bytes]) -> np.ndarray:
        top = np.maximum(self.strongest(texts)[0], 0)
        return _logistic(top @ self.weights["out"] + self.weights["out_bias"][0])

    def fit(self, texts: list[bytes], labels: np.ndarray, share: float, epochs: int = EPOCHS) -> None:
        """Learn from balanced examples; ``share`` of all labelled texts are good."""
        rng, w = np.random.default_rng(11), self.weights
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
        weight = np.where(labels == 1, share / max(labels.mean(), 1e-9),
                          (1 - share) / max(1 - labels.mean(), 1e-9)) if 0 < labels.mean() < 1 else \
            np.ones(len(labels))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), 48):
                rows = order[at:at + 48]
                top, starts, every, values = self.strongest([texts[i] for i in rows])
                where = np.stack([a + values[a:b].argmax(0) for a, b in
                                  zip(starts, [*starts[1:], len(every)], strict=True)])
                active = np.maximum(top, 0)
                error = ((_logistic(active @ w["out"] + w["out_bias"][0]) - labels[rows])
                         * weight[rows] / len(rows)).astype(np.float32)
                back = error[:, None] * w["out"] * (top > 0)
                chunks = every[where.ravel()]
                vectors = w["bytes"][chunks].reshape(len(chunks), -1)
                flat = back.ravel()
                which = np.tile(np.arange(FILTERS), len(rows))
                slopes = {"out": active.T @ error, "out_bias": error.sum(keepdims=True),
                          "bias": back.sum(0), "filters": np.zeros_like(w["filters"]),
                          "bytes": np.zeros_like(w["bytes"])}
                np.add.at(slopes["filters"].T, which, vectors * flat[:, None])
                np.add.at(slopes["bytes"], chunks.ravel(),
                          (w["filters"].T[which] * flat[:, None]).reshape(-1, DEPTH))
                step += 1
                for name, slope in slopes.items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope * slope - second)
                    w[name] -= (0.01 * first / (1 - 0.9 ** step)
                                / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, chars: int = TRAIN_CHARS) -> Network:
    """A network from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    It learns from about ``rows`` texts of each class at most, and of texts over ``chars`` characters
    from as many in pieces. Rows without text or label are not learned from; without any labelled text
    all texts score about the same.
    """
    filled = docs.where("text IS NOT NULL")
    # Ids are matched and chosen first, so that only the chosen texts ever move.
    usable = durable(filled.select("doc_id").join(
        labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id"))
    chosen = bounded_sample(usable, "quality", rows).distinct()
    found = filled.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", excerpt("text", chars).alias("text")).collect()
    if not found:
        return Network()
    found.sort(key=lambda r: (str(r.doc_id), r.text))
    share = usable.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    network = Network()
    network.fit([r.text.encode() for r in found], np.array([float(r.quality) for r in found]), share)
    return network


def score_quality(docs: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score (0 to 1, higher: better) and predicted (1 from ``threshold`` on).

    Only the text is read; a null text counts as empty, and an empty text is scored like any
    other. Repeated rows stay; input columns with the names of new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def worker():
        known = shared.value

        def compute(texts):
            scores = known.predict([t or b"" for t in texts]).astype(float)
            return [scores.tolist(), (scores >= threshold).astype(int).tolist()]

        return compute

    return add_columns(docs, "score double, predicted int", worker)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    network = train(docs.where(learnable()), spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, network).select(
        "doc_id", (~learnable()).alias("held_out"), "score", "predicted")
