"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes. Each byte has a learned vector; filters of
several widths slide over them, each keeps its largest response in the window, and a softmax over
the responses gives the language. A document's languages are weighed over all its windows. The
network is trained in numpy on a bounded sample of labelled windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.llm.batches import small_batches

WINDOW = 256
VECTOR, WIDTHS, FILTERS = 8, (2, 3, 4), 12
TRAINING_WINDOWS = 6000  # most labelled windows that the network is fitted on
STEPS, BATCH, RATE = 750, 64, 0.003
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


class ByteNetwork:
    """Byte vectors, one filter bank per width, and an output layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.vectors = rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32)
        self.banks = [rng.normal(0, (w * VECTOR) ** -0.5, (w * VECTOR, FILTERS)).astype(np.float32)
                      for w in WIDTHS]
        self.out = np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), np.float32)

    def pool(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Largest response of each filter, the places of those responses, and the filters' inputs."""
        x = self.vectors[windows].reshape(len(windows), -1)
        best, places, inputs = [], [], []
        for width, bank in zip(WIDTHS, self.banks, strict=True):
            seen = np.lib.stride_tricks.sliding_window_view(x, width * VECTOR, axis=1)[:, ::VECTOR]
            response = (np.ascontiguousarray(seen).reshape(-1, width * VECTOR) @ bank) \
                .reshape(len(windows), -1, FILTERS)
            best.append(response.max(1))
            places.append(response)
            inputs.append(seen)
        return np.maximum(np.concatenate(best, 1), 0), places, inputs

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        return log_softmax(self.pool(windows)[0] @ self.out[:-1] + self.out[-1])

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Fits all weights with Adam; rare languages weigh as much as frequent ones."""
        rng = np.random.default_rng(seed)
        weight = 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)
        weight = (weight * len(labels) / len(self.languages)).astype(np.float32)
        params = [self.vectors, *self.banks, self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        order = np.concatenate([rng.permutation(len(labels))
                                for _ in range(-(-STEPS * BATCH // len(labels)))])
        for step in range(1, STEPS + 1):
            rows = order[(step - 1) * BATCH:step * BATCH]
            for p, g, (m, v) in zip(params, self.gradients(
                    windows[rows], labels[rows], weight[labels[rows]]), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray,
                  weight: np.ndarray) -> list[np.ndarray]:
        pooled, responses, inputs = self.pool(windows)
        n = np.arange(len(labels))
        error = np.exp(log_softmax(pooled @ self.out[:-1] + self.out[-1]))
        error[n, labels] -= 1
        error *= weight[:, None] / len(labels)
        to_pool = (error @ self.out[:-1].T) * (pooled > 0)
        vectors, banks = np.zeros_like(self.vectors), []
        for i, (width, bank) in enumerate(zip(WIDTHS, self.banks, strict=True)):
            part = to_pool[:, i * FILTERS:(i + 1) * FILTERS]
            place = responses[i].argmax(1)
            chosen = inputs[i][n[:, None], place]
            banks.append(np.einsum("nf,nfk->kf", part, chosen))
            back = (part[:, :, None] * bank.T[None]).reshape(*part.shape, width, VECTOR)
            byte = windows[n[:, None, None], place[:, :, None] + np.arange(width)]
            np.add.at(vectors, byte.ravel(), back.reshape(-1, VECTOR))
        return [vectors, *banks, np.vstack([pooled.T @ error, error.sum(0)])]


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with zeros, and each text's first."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return (np.frombuffer(joined, np.uint8).reshape(-1, WINDOW),
            np.concatenate([[0], np.cumsum(counts)[:-1]]))


def fit_language_network(docs: DataFrame, learn_from: Column, id_col: str = "doc_id",
                         text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """A network fitted on documents where ``learn_from`` holds, the language and text are known.

    Takes one window from each of up to ``TRAINING_WINDOWS`` documents, chosen by a hash of their
    id, as is the window's place. Null where no document is labelled.
    """
    size = WINDOW // 2  # characters, of one or more bytes each
    labelled = docs.where(learn_from & F.col(lang_col).isNotNull())
    # The lowest hashes are wanted. A bound that leaves about four times as many rows as needed
    # keeps what each task sends to the driver small, whatever the size of the table.
    share = 4 * TRAINING_WINDOWS / max(1, labelled.count())
    at = F.pmod(F.xxhash64(id_col, F.lit("place")),
                F.greatest(F.length(text_col) - size, F.lit(1)))

    def lowest(rows: DataFrame) -> list:
        return rows.where(F.col(text_col).rlike(r"\p{L}")).select(
            F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order"),
            F.substring(text_col, at.cast("int") + 1, F.lit(2 * size)).alias("part")) \
            .orderBy("order", "lang", "part").limit(TRAINING_WINDOWS).collect()

    rows = lowest(labelled.where(F.xxhash64(id_col) < int((share - 0.5) * 2 ** 64))) \
        if share < 1 else []
    if len(rows) < TRAINING_WINDOWS:  # a small table, or few of its labelled texts have letters
        rows = lowest(labelled)
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    windows = np.stack([cut_windows([r.part.encode()[:WINDOW]])[0][0] for r in rows])
    network = ByteNetwork(languages)
    network.train(windows, np.array([languages.index(r.lang) for r in rows]))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score``, its probability, from every document's whole text.

    A null text or one without letters is ``und`` with score 0, as is every text if there is no
    network. One row per input row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge(network: ByteNetwork, texts: list[str]) -> Iterator[tuple[str, float]]:
        windows, first = cut_windows([t.encode() for t in texts])
        chances = np.concatenate([network.log_chances(windows[i:i + 64])
                                  for i in range(0, len(windows), 64)])
        count = np.diff(np.append(first, len(windows)))[:, None]
        whole = np.exp(log_softmax(np.add.reduceat(chances, first, axis=0) / np.sqrt(count)))
        for row in whole:
            yield network.languages[row.argmax()], float(row.max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            found = [(UNDETERMINED, 0.0)] * len(texts)
            known = [i for i, t in enumerate(texts) if network and t and LETTER.search(t)]
            if known:
                for i, result in zip(known, judge(network, [texts[i] for i in known]), strict=True):
                    found[i] = result
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"{id_col} {kind}, lang_pred string, score double")
