"""Toxicity scores from a small recurrent network over words and their characters.

A word enters as a learned vector for its hash next to the mean of learned
vectors for the character runs in it. Gated recurrent units read a window of
words in both directions, attention pools their states, and the output is the
window's evidence. Windows overlap and cover a text whole. All are scored, and
the evidence of the highest few adds up, so one insult is enough but mild words
tell only where they pile up. The network is trained here with numpy on labelled
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import Words, text_column, text_slices, words_of

WINDOW, STRIDE = 64, 48
HIGHEST = 4
WORD_ROWS, RUN_ROWS, WIDTH, STATE = 1 << 15, 1 << 15, 8, 8
RUN_LENGTHS = (3, 7)
HIDDEN_WORDS = 0.5
TRAINING_TEXTS, EPOCHS = 6000, 6


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of each window; a text without words has an empty one."""
    count = np.diff(words.first)
    number = np.maximum(1, -(-(count - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(count)), number)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    offset = np.minimum(turn * STRIDE, np.maximum(0, count[text] - WINDOW))
    return words.first[text] + offset, np.minimum(WINDOW, count[text]), text


def _highest(scores: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The windows with the highest scores of each text, text by text."""
    order = np.lexsort((-scores, text))
    sizes = np.bincount(text)
    return order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < HIGHEST]


def _summed(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of the values that belong to each of ``count`` rows."""
    return np.stack([np.bincount(rows, x, count) for x in values.T], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Reader:
    """Gated recurrent units in one direction: ``h' = h + z (tanh(c + r h U) - h)``."""

    def __init__(self, gates: np.ndarray, candidate: np.ndarray):
        self.gates, self.candidate = gates, candidate

    def read(self, inputs: np.ndarray, mask: np.ndarray, steps, keep: list | None = None) -> np.ndarray:
        """States of all steps; ``inputs`` are (step, window, 3 * STATE) sums of the input side."""
        state = np.zeros((inputs.shape[1], STATE), dtype=np.float32)
        out = np.zeros((*inputs.shape[:2], STATE), dtype=np.float32)
        for t in steps:
            both = _sigmoid(inputs[t, :, :2 * STATE] + state @ self.gates)
            z, r = both[:, :STATE] * mask[t], both[:, STATE:]
            c = np.tanh(inputs[t, :, 2 * STATE:] + (r * state) @ self.candidate)
            if keep is not None:
                keep.append((t, state, z, r, c, both[:, :STATE]))
            state = state + z * (c - state)
            out[t] = state
        return out

    def back(self, slope: np.ndarray, mask: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slopes of the inputs, the gate weights and the candidate weights."""
        inputs = np.zeros((*slope.shape[:2], 3 * STATE), dtype=np.float32)
        gates, candidate = np.zeros_like(self.gates), np.zeros_like(self.candidate)
        flow = np.zeros(slope.shape[1:], dtype=np.float32)
        for t, state, z, r, c, open_z in reversed(kept):
            flow = flow + slope[t]
            to_c = flow * z * (1 - c * c)
            to_reset = to_c @ self.candidate.T
            to_gates = np.hstack((flow * (c - state) * mask[t] * open_z * (1 - open_z), to_reset * state * r * (1 - r)))
            candidate += (r * state).T @ to_c
            gates += state.T @ to_gates
            inputs[t] = np.hstack((to_gates, to_c))
            flow = flow * (1 - z) + to_reset * r + to_gates @ self.gates.T
        return inputs, gates, candidate


class ToxicityModel:
    """The network's weights, its scores and its training."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "words": np.zeros((WORD_ROWS, WIDTH), np.float32), "runs": np.zeros((RUN_ROWS, WIDTH), np.float32),
            "input": draw(2 * WIDTH, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32),
            "gates_0": draw(STATE, 2 * STATE), "gates_1": draw(STATE, 2 * STATE),
            "candidate_0": draw(STATE, STATE), "candidate_1": draw(STATE, STATE),
            "focus": draw(2 * STATE, STATE), "query": draw(STATE), "out": draw(2 * STATE),
            "floor": np.full(1, -2, np.float32), "base": np.full(1, -2, np.float32)}
        self.moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in self.weights.items()}
        self.steps = 0

    def _word_inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words: number for each word, table row, character runs and their bounds, input vectors."""
        _, first, number = np.unique(words.hash, return_index=True, return_inverse=True)
        rows = (words.hash[first] % np.uint64(WORD_ROWS)).astype(np.int64)
        start, size = words.start[first], (words.end - words.start)[first]
        bounds = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])
        place, run, runs = at - np.repeat(start, size), np.zeros(len(at), np.uint32), []
        for back in range(max(RUN_LENGTHS)):
            # Characters up to this one; 0 stands before the word, so its beginning has runs of its own.
            run = (run + np.where(place >= back, words.data[np.maximum(at - back, 0)], 0).astype(np.uint32)) * np.uint32(0x01000193)
            if back + 1 in RUN_LENGTHS:
                runs.append(((run ^ (run >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(RUN_ROWS))
        runs = np.stack(runs, axis=1).astype(np.int64)
        if not len(first):
            return number, rows, runs, bounds, np.zeros((0, 2 * WIDTH), np.float32)
        mean = np.add.reduceat(self.weights["runs"][runs].sum(axis=1), bounds[:-1], axis=0) / size[:, None].astype(np.float32)
        return number, rows, runs, bounds, np.hstack((self.weights["words"][rows], mean))

    def _run(self, projected: np.ndarray, index: np.ndarray, length: np.ndarray, kept: tuple | None = None):
        """Evidence of windows, and what training needs to go back."""
        w = self.weights
        mask = (np.arange(WINDOW)[:, None] < length)[:, :, None].astype(np.float32)
        inputs = projected[index]
        states = []
        for side, steps in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
            reader = _Reader(w[f"gates_{side}"], w[f"candidate_{side}"])
            part = inputs[:, :, side * 3 * STATE:(side + 1) * 3 * STATE]
            states.append(reader.read(part, mask, steps, kept[side] if kept else None))
        states = np.concatenate(states, axis=2)
        hidden = np.tanh(states @ w["focus"])
        heed = np.exp(np.clip(hidden @ w["query"], -30, 30)) * mask[:, :, 0]
        heed /= np.maximum(heed.sum(axis=0), 1e-9)
        pooled = (heed[:, :, None] * states).sum(axis=0)
        return pooled @ w["out"] + w["floor"][0], (mask, states, hidden, heed, pooled)

    def _index(self, number: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Distinct word at each step of each window; any word beyond its end."""
        at = first + np.minimum(np.arange(WINDOW)[:, None], np.maximum(length - 1, 0))
        return number[np.minimum(at, len(number) - 1)] if len(number) else np.zeros(at.shape, np.int64)

    def window_scores(self, words: Words, first: np.ndarray, length: np.ndarray, batch: int = 1024) -> np.ndarray:
        """Evidence of the given windows."""
        number, *_, vectors = self._word_inputs(words)
        projected = np.vstack((vectors, np.zeros((1, 2 * WIDTH), np.float32))) @ self.weights["input"] + self.weights["bias"]
        scores = [self._run(projected, self._index(number, first[i:i + batch], length[i:i + batch]), length[i:i + batch])[0]
                  for i in range(0, len(first), batch)]
        return np.concatenate(scores) if scores else np.zeros(0, np.float32)

    def _total(self, scores: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Score before the logistic of each text from its highest windows."""
        return self.weights["base"][0] + np.bincount(text, np.logaddexp(0, scores))

    def scores(self, words: Words) -> np.ndarray:
        """Probability of each text to be toxic."""
        first, length, text = _windows(words)
        scores = self.window_scores(words, first, length)
        top = _highest(scores, text)
        return _sigmoid(self._total(scores[top], text[top]))

    def learn(self, words: Words, labels: np.ndarray, rng: np.random.Generator, rate: float = 0.01) -> None:
        """One step on a batch of texts, through the highest windows of each."""
        first, length, text = _windows(words)
        scores, choice = np.zeros(len(text), np.float32), np.bincount(text)[text] > HIGHEST
        scores[choice] = self.window_scores(words, first[choice], length[choice])
        top = _highest(scores, text)
        first, length, text = first[top], length[top], text[top]
        ends = np.cumsum(length)
        own = np.repeat(first - (ends - length), length) + np.arange(ends[-1])
        first = ends - length
        words = replace(words, start=words.start[own], end=words.end[own], hash=words.hash[own])
        number, rows, runs, bounds, vectors = self._word_inputs(words)
        if not len(vectors):
            return
        # Words that are hidden at random make the characters carry what they can.
        seen = (rng.random((len(vectors), 1)) >= HIDDEN_WORDS).astype(np.float32)
        vectors[:, :WIDTH] *= seen
        w, kept = self.weights, ([], [])
        index = self._index(number, first, length)
        scores, (mask, states, hidden, heed, pooled) = self._run(vectors @ w["input"] + w["bias"], index, length, kept)
        error = (_sigmoid(self._total(scores, text)) - labels) / len(labels)
        slope = (error[text] * _sigmoid(scores)).astype(np.float32)
        to_pooled = slope[:, None] * w["out"]
        to_heed = (states * to_pooled).sum(axis=2)
        to_heed = heed * (to_heed - (heed * to_heed).sum(axis=0))
        to_hidden = to_heed[:, :, None] * w["query"] * (1 - hidden * hidden)
        to_states = heed[:, :, None] * to_pooled + to_hidden @ w["focus"].T
        slopes = {"out": pooled.T @ slope, "floor": slope.sum(keepdims=True), "base": error.sum(keepdims=True), "query": np.tensordot(to_heed, hidden, 2),
                  "focus": np.tensordot(states, to_hidden, ((0, 1), (0, 1)))}
        sides = []
        for side in range(2):
            reader = _Reader(w[f"gates_{side}"], w[f"candidate_{side}"])
            back = reader.back(to_states[:, :, side * STATE:(side + 1) * STATE], mask, kept[side])
            sides.append(back[0])
            slopes[f"gates_{side}"], slopes[f"candidate_{side}"] = back[1:]
        to_inputs = np.concatenate(sides, axis=2)
        to_projected = _summed(index.ravel(), to_inputs.reshape(-1, 6 * STATE), len(vectors))
        slopes["input"], slopes["bias"] = vectors.T @ to_projected, to_projected.sum(axis=0)
        to_vectors = to_projected @ w["input"].T
        slopes["words"] = _summed(rows, to_vectors[:, :WIDTH] * seen, WORD_ROWS)
        size = np.diff(bounds)
        to_runs = np.repeat(to_vectors[:, WIDTH:] / size[:, None], size, axis=0)
        slopes["runs"] = sum(_summed(run, to_runs, RUN_ROWS) for run in runs.T)
        self._step(slopes, rate)

    def _step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        """Adam: each weight moves by its mean slope over the root of its mean square."""
        self.steps += 1
        for name, slope in slopes.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            scale = rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
            self.weights[name] -= scale * mean / (np.sqrt(square) + 1e-8)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64, seed: int = 11) -> ToxicityModel:
    """Train on labelled texts (1: toxic); long texts share a batch with few others."""
    model, rng = ToxicityModel(seed), np.random.default_rng(seed)
    texts = text_column(texts)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        shuffled = texts.take(pa.array(order))
        for first, part in text_slices(shuffled, 1 << 19, batch):
            model.learn(words_of(part, lower=True), labels[order[first:first + len(part)]], rng)
    return model


def train_from_tables(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``texts`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out).
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    rows = docs.selectExpr("doc_id", "string(text) AS text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    model = train(rows["text"], rows["toxic"].to_numpy().astype(np.float32))
    model.moments = {}
    return model


def toxicity_scores(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id, score, predicted`` for each row of ``docs`` (``doc_id``,
    ``text``; nothing else is looked at). ``score`` is the probability that the
    text is toxic and ``predicted`` 1 from 0.5 on. Null texts and texts without
    words get the score of an empty window.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), text_column(batch.column(1))
            for first, part in text_slices(texts):
                scores = shared.value.scores(words_of(part, lower=True))
                yield pa.record_batch([ids.slice(first, len(part)), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.selectExpr("doc_id", "string(text) AS text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
