"""Language identification with a small recurrent network over bytes.

A bidirectional minimal gated unit reads a text's UTF-8 bytes in both directions and labels every
position; the positions' log-probabilities are averaged into the probability of the document. The
network is trained in numpy by backpropagation through time on a bounded sample of labelled texts,
and then sent to the tasks that label all texts.

Texts are cut into pieces of ``PIECE`` bytes that run side by side; each piece starts ``LEAD``
positions early, so that its state is warm when its own positions begin.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.llm.text import column, read_documents

UNITS = 8
PIECE, LEAD = 120, 8
#: Texts per language, about, that the network is fitted to; drawn with a fixed seed.
SAMPLE_PER_LANGUAGE = 400
STEPS, BATCH, RATE = 300, 256, 0.02
UNKNOWN = "und"


def _soft(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: a cheap stand-in for tanh."""
    return np.divide(x, 1 + np.abs(x), out=x)


class LanguageModel:
    """Weights of the network. ``parts[d]`` are those of direction ``d`` (0 forward, 1 backward)."""

    def __init__(self, labels: list[str], seed: int = 0) -> None:
        rng, n = np.random.default_rng(seed), UNITS
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.labels = labels
        # byte -> (gate, candidate), state -> gate, gated state -> candidate
        self.parts = [
            {"x": normal(256, 2 * n, scale=0.5), "g": normal(n, n, scale=0.3), "c": normal(n, n, scale=0.3)} for _ in range(2)
        ]
        self.out = {"w": normal(2 * n, len(labels), scale=0.3), "b": np.zeros(len(labels), np.float32)}

    def _run(self, part: dict, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (time, piece, unit) for bytes (time, piece)."""
        n, state = UNITS, np.zeros((steps.shape[1], UNITS), np.float32)
        states = np.empty((*steps.shape, n), np.float32)
        for t, seen in enumerate(steps):
            x = part["x"][seen]
            gate = _soft(x[:, :n] + state @ part["g"]) * np.float32(0.5) + np.float32(0.5)
            gated = gate * state
            new = _soft(x[:, n:] + gated @ part["c"])
            if keep is not None:
                keep.append((state, gate, gated, new))
            state = np.add(state, gate * (new - state), out=states[t])
        return states

    def position_scores(self, steps: np.ndarray) -> np.ndarray:
        """Log-probabilities (time, piece, language) of every position."""
        both = [self._run(self.parts[0], steps), self._run(self.parts[1], steps[::-1])[::-1]]
        scores = both[0] @ self.out["w"][:UNITS] + both[1] @ self.out["w"][UNITS:] + self.out["b"]
        scores -= scores.max(axis=-1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))

    def gradients(self, steps: np.ndarray, target: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(weights, gradient) pairs of the mean cross-entropy over all positions."""
        kept: list[list] = [[], []]
        order = [steps, steps[::-1]]
        both = [self._run(self.parts[d], order[d], kept[d]) for d in (0, 1)]
        states = np.concatenate([both[0], both[1][::-1]], axis=-1)
        scores = states @ self.out["w"] + self.out["b"]
        error = np.exp(scores - scores.max(axis=-1, keepdims=True))
        error /= error.sum(axis=-1, keepdims=True)
        error[:, np.arange(len(target)), target] -= 1
        error /= error.shape[0] * error.shape[1]
        pairs = [(self.out["w"], np.einsum("tbs,tbl->sl", states, error, optimize=True)), (self.out["b"], error.sum(axis=(0, 1)))]
        back = error @ self.out["w"].T
        for d, part in enumerate(self.parts):
            into = back[:, :, UNITS * d : UNITS * (d + 1)][:: -1 if d else 1]
            grads = {name: np.zeros_like(w) for name, w in part.items()}
            later = np.zeros_like(into[0])
            for t in range(len(steps) - 1, -1, -1):
                state, gate, gated, new = kept[d][t]
                now = into[t] + later
                d_new = now * gate * (1 - np.abs(new)) ** 2
                d_gated = d_new @ part["c"].T
                d_gate = (now * (new - state) + d_gated * state) * 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
                later = now * (1 - gate) + d_gated * gate + d_gate @ part["g"].T
                grads["g"] += state.T @ d_gate
                grads["c"] += gated.T @ d_new
                np.add.at(grads["x"], order[d][t], np.concatenate([d_gate, d_new], axis=1))
            pairs += [(part[name], grads[name]) for name in part]
        return pairs

    def fit(self, texts: list[bytes], target: np.ndarray, seed: int = 0) -> LanguageModel:
        """Adam on random stretches of the texts, each long enough to fill a piece."""
        rng, span = np.random.default_rng(seed), 48
        padded = [t if len(t) >= span else t.ljust(span) for t in texts]
        moments: list[list[np.ndarray]] = []
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(texts), BATCH)
            starts = [rng.integers(0, len(padded[i]) - span + 1) for i in chosen]
            steps = np.array([np.frombuffer(padded[i], np.uint8, span, s) for i, s in zip(chosen, starts)]).T
            pairs = self.gradients(steps, target[chosen])
            moments = moments or [[np.zeros_like(w), np.zeros_like(w)] for w, _ in pairs]
            rate = RATE * (1 - step / (STEPS + 1))
            for (weights, gradient), (mean, square) in zip(pairs, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self

    def label(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(label number, probability) of each text, from the mean log-probabilities of all its positions."""
        lengths = np.array([len(t) for t in texts])
        pieces = -(-lengths // PIECE)
        room = pieces * PIECE + 2 * LEAD  # spaces around each text keep its neighbours out
        run = np.frombuffer(b"".join((b" " * LEAD + t).ljust(n) for t, n in zip(texts, room.tolist())), np.uint8)
        first = np.repeat(np.cumsum(room) - room, pieces)
        owner = np.repeat(np.arange(len(texts)), pieces)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        inside = np.minimum(lengths[owner] - place, PIECE)
        first += place
        total = np.zeros((len(texts), len(self.labels)))
        for at in range(0, len(owner), 2048):
            part = slice(at, at + 2048)
            scores = self.position_scores(run[first[part] + np.arange(PIECE + 2 * LEAD)[:, None]])[LEAD : LEAD + PIECE]
            scores *= (np.arange(PIECE)[:, None] < inside[part])[:, :, None]
            np.add.at(total, owner[part], scores.sum(axis=0))
        mean = total / np.maximum(lengths, 1)[:, None]
        chance = np.exp(mean - mean.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        return chance.argmax(axis=1), chance.max(axis=1)


def train(labelled: DataFrame, text: str, label: str, per_label: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit the network to about ``per_label`` texts of each label, drawn with a fixed seed.

    The sample's size does not depend on that of the corpus. None without labelled texts.
    """
    rows = labelled.select(column(label).alias("label"), column(text).alias("text")).filter("label IS NOT NULL AND trim(text) != ''")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    fractions = {x: min(1.0, per_label / n) for x, n in counts.items()}
    sample = sorted((r["label"], r["text"]) for r in rows.sampleBy("label", fractions, seed=1).collect()) if counts else []
    if not sample:
        return None
    labels = sorted({x for x, _ in sample})
    return LanguageModel(labels).fit([t.encode() for _, t in sample], np.array([labels.index(x) for x, _ in sample]))


def language_of(model: LanguageModel | None) -> Callable[[Column], Column]:
    """A column function: text -> (lang_pred, score).

    A null text, or one without a letter, is ``und`` with score 0, as is every text without a model.
    """

    @F.arrow_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(text: pa.Array) -> pa.Array:
        found, chances = [UNKNOWN] * len(text), np.zeros(len(text))
        at, texts, size = [], [], 0
        for i, one in enumerate(text):
            one = one.as_py() or ""
            if model and any(map(str.isalpha, one)):
                at.append(i)
                texts.append(one.encode())
                size += len(texts[-1])
            if texts and (size >= 1_000_000 or i == len(text) - 1):
                for k, label, chance in zip(at, *model.label(texts)):
                    found[k], chances[k] = model.labels[label], chance
                at, texts, size = [], [], 0
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(chances)], ["lang_pred", "score"])

    return predict


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.filter(~held_out), "text", "lang")
    return docs.select("doc_id", held_out.alias("held_out"), language_of(model)(F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")
