"""Toxic passages by maximum-scoring segments.

Training counts in how many labelled documents of each class a word, or a
word's beginning, occurs, and gives it the log-odds of the toxic class under a
Dirichlet prior that expects each class to use it alike. In a document each
word adds its log-odds less a fixed cost; the segments whose sums cannot be
raised by lengthening or shortening them are found in one linear pass
(Ruzzo and Tompa, 1999). High segment scores of harmless documents follow an
exponential tail, which tells how many segments as good a harmless document
of that length would hold. The segments that chance does not explain add up to
the document's evidence, and a logistic curve, fitted on documents whose own
labels were kept from the weights used, turns it into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the word beginnings that stand in for words not seen in training.
STEMS = (4, 6)
#: Pseudo-documents of the prior, shared among the classes by their size.
PRIOR = 1.0
#: What each word costs a segment, in log-odds.
COST = 2.0
#: A segment counts if harmless documents of its length would hold fewer as good.
EXPECTED = 0.2
#: Labelled documents that the model is trained on at most, picked by checksum; they bound its tokens too.
MAX_TRAINING_DOCS = 40_000
#: Distinct words whose scores a task remembers before it starts afresh.
CACHED_WORDS = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of tokens, the chance tail (rate, segments a word) and the curve (slope, offset)."""

    weights: dict[str, float] = field(default_factory=dict)
    tail: tuple[float, float] = (1.0, 1e-3)
    curve: tuple[float, float] = (0.0, -20.0)


class _WordScores(dict):
    """Score of a white-space delimited word, worked out when it is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        best = 0.0
        for part in _LETTERS.findall(word.lower()):
            for token in (part, *(f"{part[:n]}*" for n in STEMS if len(part) > n)):
                best = max(best, self.weights.get(token, 0.0))
        self[word] = score = best - COST
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, end, score)`` of a sequence whose other values are negative."""
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    # First, end, sum before, sum at end, and the last earlier segment with a smaller sum before: no search passes a segment twice.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, after = i, float(total[i]), float(total[i + 1])
        lower = len(found) - 1
        while lower >= 0 and found[lower][2] >= before:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < after:
            first, _, before, _, link = found[lower]
            del found[lower:]
            lower = link
        found.append((first, i + 1, before, after, lower))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _segments(text: str | None, scores: _WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    words = (text or "").split()
    values = np.fromiter(map(scores.__getitem__, words), np.float32, len(words))
    return len(words), maximal_segments(values) if (values > 0).any() else []


def _evidence(n_words: int, segments: list[tuple[int, int, float]], tail: tuple[float, float]) -> list[tuple[int, int, float]]:
    """The significant segments, each with minus the log of how many as good chance would bring."""
    rate, density = tail
    all_ = ((a, b, rate * s - math.log(density * n_words)) for a, b, s in segments)
    return [(a, b, e) for a, b, e in all_ if e > -math.log(EXPECTED)]


def _token_counts(training: DataFrame) -> DataFrame:
    """How many documents of each fold and class hold each token."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))

    def beginnings(n: int) -> Column:  # a second argument of the lambdas would be the place in the array
        return F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    tokens = training.select("fold", "toxic", F.explode(F.array_distinct(F.concat(words, *map(beginnings, STEMS)))).alias("token"))
    return tokens.groupBy("token").agg(*[
        F.count(F.when((F.col("fold") == f) & (F.col("toxic") == y), 1)).alias(f"n{f}{y}") for f in (0, 1) for y in (0, 1)])


def _log_odds(n1: Column, n0: Column, share1: float) -> Column:
    """Log-odds of the toxic class, less their standard error so that rare words cannot weigh much."""
    a1, a0 = n1 + PRIOR * share1, n0 + PRIOR * (1 - share1)
    return F.log(a1 / share1) - F.log(a0 / (1 - share1)) - F.sqrt(1 / a1 + 1 / a0)


def _fit_tail(clean: list[tuple[int, list[float]]]) -> tuple[float, float]:
    """Rate and density of the exponential tail; a log-odds score has rate 1 by theory, which ten segments' worth of prior say."""
    scores = [s for _, found in clean for s in found]
    words = sum(n for n, _ in clean)
    rate = min(1.0, (len(scores) + 10) / (sum(scores) + 10))
    return rate, (len(scores) + 1) / (words + 1000)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number by Newton's method, with a weak prior that keeps separable data finite."""
    data = np.stack([x / 10, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    ridge = np.array([0.05, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-data @ w))
        slope = data.T @ (y - p) - ridge * w
        w = w + np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + np.diag(ridge), slope)
    return float(max(w[0], 0.0)) / 10, float(w[1])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits a model on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Unlabelled rows and null labels are left out. Without documents of both
    classes the model scores everything near zero. At most
    ``MAX_TRAINING_DOCS`` labels are used, so they can go to every task and the
    texts stay where they are read.
    """
    marks = (labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS))
    training = (docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
                .withColumn("fold", F.pmod(F.xxhash64(F.col("doc_id")), F.lit(2)).cast("int")))
    sizes = training.groupBy("fold").agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0")).collect()
    n1, n0 = sum(r["n1"] for r in sizes), sum(r["n0"] for r in sizes)
    if not n1 or not n0:
        return ToxicityModel()
    share = n1 / (n1 + n0)
    odds = [_log_odds(F.col("n01") + F.col("n11"), F.col("n00") + F.col("n10"), share),
            _log_odds(F.col("n01"), F.col("n00"), share), _log_odds(F.col("n11"), F.col("n10"), share)]
    best = (_token_counts(training).where("n01 + n11 > 0")
            .select("token", *[x.alias(f"w{i}") for i, x in enumerate(odds)])
            .where(F.greatest("w0", "w1", "w2") > COST).collect())
    every, *folds = ({r["token"]: r[k] for r in best if r[k] > COST} for k in ("w0", "w1", "w2"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [_WordScores(folds[1]), _WordScores(folds[0])]  # each fold by the other's weights
        for batch in batches:
            found = [_segments(t.as_py(), scores[f.as_py()]) for t, f in zip(batch["text"], batch["fold"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for *_, s in x] for _, x in found], pa.list_(pa.float64()))], ["toxic", "n_words", "found"])

    seen = (training.select("text", "fold", F.col("toxic").cast("int"))
            .mapInArrow(scan, "toxic int, n_words long, found array<double>").collect())
    tail = _fit_tail([(r["n_words"], r["found"]) for r in seen if not r["toxic"]])
    x = np.array([sum(e for *_, e in _evidence(r["n_words"], [(0, 0, s) for s in r["found"]], tail)) for r in seen])
    return ToxicityModel(every, tail, _fit_curve(x, np.array([r["toxic"] for r in seen], float)))


def _rate(text: str | None, words: _WordScores, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Score of a text and its significant segments."""
    found = _evidence(*_segments(text, words), model.tail)
    slope, offset = model.curve
    x = slope * sum(e for *_, e in found) + offset
    return 1 / (1 + math.exp(-max(-700.0, x))), found


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """``score`` (0 to 1) and ``passages`` of a text column, as a struct.

    A passage is ``first`` and ``end`` (counted in white-space delimited words)
    and its ``evidence``. Null and empty texts have no passage and the lowest score.
    """
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
        [("first", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])))])

    @F.arrow_udf("score double, passages array<struct<first int, end int, evidence double>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _WordScores(model.weights)
        for texts in batches:
            out = []
            for t in texts:
                rated, found = _rate(t.as_py(), words, model)
                out.append({"score": rated, "passages": [{"first": a, "end": b, "evidence": e} for a, b, e in found]})
            yield pa.array(out, kind)

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all ids, by their checksum. Null ids are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``passages`` of every document,
    by a model trained on the labelled documents that are not held out."""
    model = train(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"),
                    "found.passages"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    model = train(docs, labels.where(~held_out()))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.withColumn("found", toxicity(model, F.col("row.text")))
            .where(F.col("found.score") < threshold).select("row.*"))


def toxic_passages(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The passages that make documents score ``threshold`` or more, in their own words.

    Columns: ``doc_id``, ``passage_no`` (from 1, by position), ``start_char`` and
    ``end_char`` (characters of the text, end exclusive), ``passage`` and the
    document's ``score``. Texts without a significant passage, null and empty
    ones have no row. A repeated row counts once. Labels of null texts teach nothing.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    model = train(texts, labels.where(~held_out()))
    fields = [("passage_no", pa.int64()), ("start_char", pa.int64()), ("end_char", pa.int64()), ("passage", pa.string()), ("score", pa.float64())]

    @F.arrow_udf("array<struct<passage_no long, start_char long, end_char long, passage string, score double>>")
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _WordScores(model.weights)
        for batch in batches:
            out = []
            for text in batch.to_pylist():
                score, found = _rate(text, words, model)
                places = [w.span() for w in re.finditer(r"\S+", text)] if found and score >= threshold else []
                spans = [(places[a][0], places[b - 1][1]) for a, b, _ in found] if places else []
                out.append([{"passage_no": i, "start_char": a, "end_char": b, "passage": text[a:b], "score": score}
                            for i, (a, b) in enumerate(spans, 1)])
            yield pa.array(out, pa.list_(pa.struct(fields)))

    return texts.select("doc_id", F.inline(passages("text"))).distinct()
