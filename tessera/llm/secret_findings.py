"""Credentials in texts: wide candidates, filtered by a random forest.

Every long run of key characters with a digit or mixed case is a candidate,
which also takes in card numbers, addresses, hashes, paths and long words. A run
like ``NAME=value`` is split, and the value is the candidate. The forest learns
from labelled findings which of them are secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_bytes, text_column, text_slices

CANDIDATE = re.compile(rb"[A-Za-z0-9+/_\-.=@:]{12,}")
#: Names and their signs before a value; not the end of a Base64 value or the scheme of a URL.
ASSIGNED = re.compile(rb"(?:[A-Za-z_][A-Za-z0-9_.\-]*[=:](?=[^=:/]))+")
CONTEXT_BYTES, LEAST_ASSIGNED = 32, 8
TRAINING_FINDINGS, TREES, DEPTH = 4000, 24, 8

#: Words that name a credential.
SECRET_NAMES = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key", "auth",
                "credential", "private_key", "bearer")

#: What stands before a secret: a credential's name with a sign, or the scheme of an authorization header.
SECRET_PLACE = f"(?i)(?:(?:{'|'.join(SECRET_NAMES)})[a-z_\\-]*[\"']?\\s*[=:]\\s*[\"'`]?|\\bbearer\\s+)$"
#: Values that are secrets anywhere: signed tokens, keys with a provider's prefix, URLs with a password.
SECRET_SHAPE = (r"^eyJ[A-Za-z0-9_\-]{5,}\.[A-Za-z0-9_\-]{5,}\.[A-Za-z0-9_\-]*|^(?:AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{30,}"
                r"|^github_pat_\w{30,}|^glpat-[\w\-]{20}|^xox[abprs]-[\w\-]{10,}|^[sr]k_live_\w{16,}|^AIza[\w\-]{35}"
                r"|^[A-Za-z][A-Za-z0-9+.\-]*://[^/:@]*:[^/@]+@")
#: Values that are something else as a whole: numbers, mail addresses, host names, other URLs, lower-case paths.
CLEAN_VALUE = (r"^(?:[0-9.\-]+|[\w.+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}\.?|[a-z0-9\-]+(?:\.[a-z0-9\-]+)*\.[a-z]{2,}"
               r"|[A-Za-z][A-Za-z0-9+.\-]*://.*|[~.]{0,2}(?:/[a-z0-9._\-]+)+/?)$")

#: Pairs of bytes, and runs of four letters.
PAIRS, PARTS = 1 << 16, 26 ** 4
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32

_CLASS = np.full(256, 4, dtype=np.int8)
for _k, _part in enumerate((b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"+/_-.=@:")):
    _CLASS[list(_part)] = _k


def candidates(text: bytes) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Position, text before, candidate and text after."""
    for found in CANDIDATE.finditer(text):
        start, end = found.span()
        name = ASSIGNED.match(found[0])
        if name and end - start - name.end() >= LEAST_ASSIGNED:
            start += name.end()
        value = text[start:end]
        if re.search(rb"\d", value) or (re.search(rb"[a-z]", value) and re.search(rb"[A-Z]", value[1:])):
            yield start, text[max(0, start - CONTEXT_BYTES):start], value, text[end:end + CONTEXT_BYTES]


def _letter_parts(folded: np.ndarray) -> np.ndarray:
    """Numbers of the runs of four letters a-z at each position; -1 where there is none."""
    letters = folded.astype(np.int64) - 97
    letters[(letters < 0) | (letters > 25)] = -PARTS
    value = ((letters[:-3] * 26 + letters[1:-2]) * 26 + letters[2:-1]) * 26 + letters[3:]
    return np.maximum(value, -1)


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bytes and, after these, each run of four letters occurs in whole texts."""
    total = np.zeros(PAIRS + PARTS, np.int64)
    for batch in batches:
        for _, texts in text_slices(text_column(batch.column(0))):
            folded = FOLDED[text_bytes(texts)[0]]
            if len(folded) > 3:
                parts = _letter_parts(folded)
                total[:PAIRS] += np.bincount(folded[:-1].astype(np.int64) * 256 + folded[1:], minlength=PAIRS)
                total[PAIRS:] += np.bincount(parts[parts >= 0], minlength=PARTS)
    at = np.flatnonzero(total)
    yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["at", "n"])


@dataclass
class Language:
    """What ordinary text looks like: character transitions and the parts of its words."""

    transitions: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> Language:
        """Counted over all of ``docs``; the alphabet bounds what reaches the driver.

        A run of four letters belongs to the language if it is commoner than in random letters.
        """
        counts = docs.select(F.col("text").cast("string")).mapInArrow(_text_counts, "at bigint, n bigint")
        found = counts.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(PAIRS + PARTS)
        total[found["at"].to_numpy()] = found["n"].to_numpy()
        pairs, parts = total[:PAIRS].reshape(256, 256) + 1, total[PAIRS:]
        return cls(np.log(pairs / pairs.sum(axis=1, keepdims=True)), parts >= max(3, parts.sum() / PARTS))

    def features(self, before: bytes, value: bytes, after: bytes) -> list[float]:
        """Length, character classes and transitions, dictionary coverage, path marks and signs around the value."""
        data = np.frombuffer(value, np.uint8)
        folded = FOLDED[data]
        kinds = _CLASS[data]
        share = np.bincount(kinds, minlength=5) / len(data)
        frequency = np.bincount(data)
        frequency = frequency[frequency > 0] / len(data)
        parts = _letter_parts(folded)
        password = value.find(b"@") > value.find(b":", value.find(b"://") + 3) > value.find(b"://") > 0
        return [
            len(data), *share[:4], (kinds[1:] != kinds[:-1]).mean(), -(frequency * np.log2(frequency)).sum(),
            self.transitions[folded[:-1], folded[1:]].mean(), (self.parts[parts] & (parts >= 0)).mean(),
            value.count(b"/") + value.count(b"\\") + before.endswith((b"/", b"\\")), value.count(b"."), value.count(b"@"), password,
            before.rstrip(b"\"'` ").endswith((b"=", b":")), before.endswith((b'"', b"'", b"`")) and after[:1] == before[-1:]]


def _word_before(before: bytes) -> bytes:
    """The word that a value belongs to, such as the name that it is assigned to."""
    words = re.findall(rb"[a-z]+(?:[_\-][a-z]+)*", before.lower())
    return words[-1] if words else b""


@dataclass
class Neighbours:
    """How often the findings behind a word were secrets, learned from labelled ones."""

    shares: dict[bytes, float]
    #: Share behind words that training did not see.
    unknown: float = 0.5

    @classmethod
    def of(cls, words: list[bytes], labels: np.ndarray) -> Neighbours:
        counts: dict[bytes, list[float]] = {}
        for word, label in zip(words, labels):
            entry = counts.setdefault(word, [1.0, 2.0])
            entry[0] += label
            entry[1] += 1
        return cls({word: a / n for word, (a, n) in counts.items()})

    def share(self, before: bytes) -> float:
        return self.shares.get(_word_before(before), self.unknown)


def _grow(rows: np.ndarray, labels: np.ndarray, depth: int, rng: np.random.Generator) -> tuple:
    """A tree of (feature, threshold, lower side, upper side) with shares of label 1 as leaves."""
    if depth == 0 or len(labels) < 8 or labels.min() == labels.max():
        return (float(labels.mean()),)
    best = (np.inf, 0, 0.0)
    for feature in rng.choice(rows.shape[1], size=4, replace=False):
        for threshold in np.unique(np.quantile(rows[:, feature], np.linspace(0.05, 0.95, 12))):
            under = rows[:, feature] <= threshold
            n = under.sum()
            if 0 < n < len(labels):
                a, b = labels[under].mean(), labels[~under].mean()
                best = min(best, (n * a * (1 - a) + (len(labels) - n) * b * (1 - b), int(feature), float(threshold)))
    if best[0] == np.inf:
        return (float(labels.mean()),)
    under = rows[:, best[1]] <= best[2]
    return best[1], best[2], _grow(rows[under], labels[under], depth - 1, rng), _grow(rows[~under], labels[~under], depth - 1, rng)


def _leaves(tree: tuple, rows: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(rows), tree[0])
    out, under = np.empty(len(rows)), rows[:, tree[0]] <= tree[1]
    out[under], out[~under] = _leaves(tree[2], rows[under]), _leaves(tree[3], rows[~under])
    return out


@dataclass
class SecretForest:
    """Random forest over the features of findings."""

    language: Language
    neighbours: Neighbours
    trees: list[tuple]

    @classmethod
    def train(cls, language: Language, findings: list[tuple[bytes, bytes, bytes]], labels: np.ndarray, seed: int = 5) -> SecretForest:
        """Every other tree sees only the values and the signs around them, the rest also the words before them.

        So a value is judged by what it looks like as well as by what its place says, also where these disagree.
        """
        rng = np.random.default_rng(seed)
        forest = cls(language, Neighbours.of([_word_before(x[0]) for x in findings], labels), [])
        rows = forest._rows(findings)
        for k in range(TREES if len(rows) else 0):
            draw = rng.integers(0, len(rows), len(rows))
            forest.trees.append(_grow(rows[draw][:, :rows.shape[1] - k % 2], labels[draw], DEPTH, rng))
        return forest

    def _rows(self, findings: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
        rows = [[*self.language.features(*x), self.neighbours.share(x[0])] for x in findings]
        return np.array(rows, dtype=float).reshape(len(findings), -1)

    def scores(self, findings: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
        if not findings or not self.trees:
            return np.zeros(len(findings))
        rows = self._rows(findings)
        return np.mean([_leaves(tree, rows) for tree in self.trees], axis=0)


_FINDING = "position bigint, before binary, value binary, after binary"


def _candidate_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(k, *x) for k, text in enumerate(text_column(batch.column(1)).to_pylist()) for x in candidates(text)]
        owner, *columns = zip(*rows) if rows else ((),) * 5
        yield pa.record_batch(
            [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(columns[0], pa.int64()),
             *(pa.array(x, pa.binary()) for x in columns[1:])], names=["doc_id", "position", "before", "value", "after"])


def secret_candidates(docs: DataFrame) -> DataFrame:
    """All candidates of whole texts with the bytes around them: ``doc_id, position, before, value, after``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "string(text) AS text").mapInArrow(_candidate_tasks, f"doc_id {kind}, {_FINDING}")


def assigned_to_secret_name(before: str = "before", value: str = "value"):
    """Label of a finding by its place and shape: 1 for a value assigned to a credential's name, quoted or not.

    Stands in for reviewed findings where there are none. Bearer values and the
    known shapes of keys, signed tokens and URLs with a password count as 1
    too; numbers, addresses, paths and other URLs as 0 in any place.
    """
    text = F.col(value).cast("string")
    return (text.rlike(SECRET_SHAPE) | (F.col(before).cast("string").rlike(SECRET_PLACE) & ~text.rlike(CLEAN_VALUE))).cast("int")


def train_from_findings(docs: DataFrame, findings: DataFrame, size: int = TRAINING_FINDINGS) -> SecretForest:
    """Train on at most ``size`` labelled findings of each label, chosen by a hash of their value and place.

    ``findings`` has the columns of :func:`secret_candidates` and ``label`` (0 or
    1). The transitions and word parts of ordinary text are counted over all of ``docs``.
    """
    chosen = [findings.where(F.col("label") == k).orderBy(F.xxhash64("value", "doc_id", "position")).limit(size) for k in (0, 1)]
    rows = chosen[0].union(chosen[1]).select("before", "value", "after", "label").collect()
    rows = sorted((bytes(x[0]), bytes(x[1]), bytes(x[2]), x[3]) for x in rows)
    return SecretForest.train(Language.of(docs), [x[:3] for x in rows], np.array([x[3] for x in rows], dtype=float))


def secret_findings(spark: SparkSession, docs: DataFrame, forest: SecretForest, least: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets.

    Returns ``doc_id, position, secret, score`` for each finding in the whole
    texts of ``docs`` (``doc_id``, ``text``; other columns are ignored);
    ``position`` counts bytes from 0. Null and empty texts have none; each of several
    equal rows has its own.
    """
    shared = spark.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _candidate_tasks(batches):
            scores = shared.value.scores(list(zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))))
            found = pa.array(scores >= least)
            yield pa.record_batch([
                batch.column(0).filter(found), batch.column(1).filter(found),
                batch.column(3).filter(found).cast(pa.string()), pa.array(scores).filter(found)],
                names=["doc_id", "position", "secret", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "string(text) AS text").mapInArrow(
        run, f"doc_id {kind}, position bigint, secret string, score double")
