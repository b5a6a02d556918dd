"""Personal data: e-mail and IP addresses, card and phone numbers.

Two finders work together. Plain patterns with their checks (digit counts,
Luhn sum, number range) give the base spans. A linear-chain conditional
random field over word shapes adds spans that are written in other ways, such
as a phone number without its country code. It is trained from the small
labelled table in ``pii_examples``. All four kinds hold a digit or an at sign,
so the field reads the words around those and takes every other word as
outside. Sequences of a batch are decoded together by Viterbi steps in numpy.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellflow.llm.pii_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
#: Outside, then the first and the further words of each kind.
TAGS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))
#: Words read on each side of one with a digit or an at sign.
CONTEXT_WORDS = 3
CONTEXT_CHARS = 60

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]+")
_WORD = re.compile(r"\S+")
_EDGES = ".,;:!?\"'<>[]{}"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, end, kind)`` of the plain patterns, in code points, by start and kind."""
    found = []
    if "@" in text:
        used = 0
        for m in _DOMAIN.finditer(text):
            before = text[max(used, text.rfind("@", used, m.start()) + 1):m.start()]
            start = m.start() - (len(before) - len(before.rstrip(_LOCAL)))
            if start < m.start():
                found.append((start, m.end(), 0))
                used = m.end()
    found += [(*m.span(), 1) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _plausible(text: str, kind: int) -> bool:
    """What any span of a kind must hold, however it is written."""
    digits = _digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+", text))
    if kind == 1:
        return text.count(".") == 3 and all(text.split(".")) and len(digits) == len(text) - 3 and _is_ip(text)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 7 <= len(digits) <= 15 and not any(c.isalpha() or c in "/=_@" for c in text)


def _features(words: list[str]) -> list[list[str]]:
    """Names of what is seen at each word: its shape and size, and its neighbours' shapes and letters."""
    plain, shapes = [], []
    for w in words:
        core = w.strip(_EDGES) or w
        short = core[:24]
        shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", short))
        shapes.append(re.sub(r"a{2,}", "a+", shape))
        plain.append(core.lower() if len(core) <= 12 and core.isalpha() else "")
    out = []
    for i, w in enumerate(words):
        n = sum(c in "0123456789" for c in w)
        own = [f"shape {shapes[i]}", f"kind {re.sub(r'9+', '9', shapes[i])}", f"digits {min(n, 20)}",
               f"ends {w[-1] in ',;.'}"]
        for step in (-2, -1, 1):
            near = shapes[i + step] if 0 <= i + step < len(words) else "edge"
            own.append(f"{step} {near}")
            if 0 <= i + step < len(words) and plain[i + step]:
                own.append(f"{step} word {plain[i + step]}")
        out.append(own)
    return out


class WordField:
    """The conditional random field: feature weights by tag, and the weights of tag pairs and first tags."""

    def __init__(self, names: dict[str, int]):
        self.names = names
        self.emit = np.zeros((len(names) + 1, len(TAGS)))  # the last row stands for padding and new features
        self.step = np.zeros((len(TAGS), len(TAGS)))
        self.begin = np.zeros(len(TAGS))

    def scores(self, sentences: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tag scores (sentence, word, tag), feature rows behind them and sentence lengths."""
        length = np.array([len(s) for s in sentences])
        rows = np.full((len(sentences), int(length.max()), 16), len(self.names))
        for i, s in enumerate(sentences):
            for j, own in enumerate(_features(s)):
                known = [self.names[f] for f in own if f in self.names]
                rows[i, j, :len(known)] = known
        return self.emit[rows].sum(axis=2), rows, length

    def decode(self, sentences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of each sentence, by Viterbi over all of them at once."""
        emit, _, length = self.scores(sentences)
        best, back = self.begin + emit[:, 0], []
        for t in range(1, emit.shape[1]):
            ways = best[:, :, None] + self.step
            back.append(np.where((t < length)[:, None], ways.argmax(axis=1), np.arange(len(TAGS))))
            best = np.where((t < length)[:, None], ways.max(axis=1) + emit[:, t], best)
        tag = best.argmax(axis=1)
        tags = [tag]
        for b in reversed(back):
            tag = b[np.arange(len(tag)), tag]
            tags.append(tag)
        return [row[:n] for row, n in zip(np.stack(tags[::-1], axis=1), length, strict=True)]

    def fit(self, sentences: list[list[str]], tags: list[list[int]], rounds: int = 250, ridge: float = 0.02) -> None:
        """Maximises the tags' likelihood by gradient steps with Adam's step sizes."""
        _, rows, length = self.scores(sentences)
        n, width = rows.shape[:2]
        valid = np.arange(width) < length[:, None]
        truth = np.zeros((n, width, len(TAGS)))
        for i, t in enumerate(tags):
            truth[i, np.arange(len(t)), t] = 1
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        parts = (self.emit, self.step, self.begin)
        mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for k in range(1, rounds + 1):
            emit = self.emit[rows].sum(axis=2)
            ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
            ahead[:, 0] = self.begin + emit[:, 0]
            for t in range(1, width):
                new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.step, axis=1) + emit[:, t]
                ahead[:, t] = np.where(valid[:, t, None], new, ahead[:, t - 1])
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            for t in range(width - 2, -1, -1):
                new = np.logaddexp.reduce(self.step + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
                behind[:, t] = np.where(valid[:, t + 1, None], new, 0)
            chance = np.exp(ahead + behind - total[:, None, None]) * valid[:, :, None]
            joint = np.exp(ahead[:, :-1, :, None] + self.step + (emit[:, 1:] + behind[:, 1:])[:, :, None, :]
                           - total[:, None, None, None]) * valid[:, 1:, None, None]
            slope = np.zeros_like(self.emit)
            np.add.at(slope, rows.reshape(-1, rows.shape[2]), (truth - chance).reshape(-1, 1, len(TAGS)))
            slope[-1] = 0
            slopes = (slope, pairs - joint.sum(axis=(0, 1)), (truth - chance)[:, 0].sum(axis=0))
            for p, s, m, v in zip(parts, slopes, mean, spread, strict=True):
                s = s - ridge * p
                m += 0.1 * (s - m)
                v += 0.01 * (s * s - v)
                p += 0.1 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)


def labelled_words(example: str) -> tuple[list[str], list[int]]:
    """Words and tags of a sentence with ``[kind|text]`` marks."""
    words, tags = [], []
    for piece in re.split(r"(\[\w+\|[^]]*\]\S*)", example):
        mark = re.fullmatch(r"\[(\w+)\|([^]]*)\](\S*)", piece)
        own = (mark[2] + mark[3] if mark else piece).split()
        kind = 1 + 2 * KINDS.index(mark[1]) if mark else 0
        words += own
        tags += [kind + (i > 0 and kind > 0) for i in range(len(own))]
    return words, tags


@cache
def trained_field() -> WordField:
    """The field fitted to the labelled table; the same on every run."""
    sentences, tags = zip(*map(labelled_words, EXAMPLES), strict=True)
    names: dict[str, int] = {}
    for s in sentences:
        for f in (f for own in _features(s) for f in own):
            names.setdefault(f, len(names))
    field = WordField(names)
    field.fit(list(sentences), list(tags))
    return field


def word_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words, as spans: those with a digit or an at sign and their neighbours on the same line."""
    at = 0
    for line in text.split("\n"):
        if _MARK.search(line):
            words = [m.span() for m in _WORD.finditer(line)]
            run, until = [], -1
            for i, (a, b) in enumerate(words):
                if _MARK.search(line, a, b):
                    first = max(until, i - CONTEXT_WORDS)
                    if run and first > until:
                        yield run + [(at + a, at + b) for a, b in words[until:until + CONTEXT_WORDS]]
                        run = []
                    run += [(at + a, at + b) for a, b in words[max(0, first):i]]
                    run.append((at + a, at + b))
                    until = i + 1
            if run:
                yield run + [(at + a, at + b) for a, b in words[until:until + CONTEXT_WORDS]]
        at += len(line) + 1


def _tagged_spans(words: list[tuple[int, int]], tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans of consecutive words of one kind."""
    i = 0
    while i < len(words):
        kind, j = (int(tags[i]) - 1) // 2, i + 1
        if tags[i]:
            while j < len(words) and tags[j] == 2 * kind + 2:
                j += 1
            yield words[i][0], words[j - 1][1], kind
        i = j


def _covered(spans: list[tuple[int, int, int, bool]]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, in order and apart."""
    out: list[tuple[int, int]] = []
    for a, b, *_ in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_spans(texts: list[str], field: WordField) -> list[list[tuple[int, int, int, bool]]]:
    """Spans ``(start, end, kind, base)`` of each text, by start and kind.

    The field's spans are trimmed of punctuation, must hold what their kind
    needs, and give way to base spans and earlier ones that they overlap.
    """
    found = [[(*s, True) for s in base_spans(t)] for t in texts]
    runs = [(i, run) for i, t in enumerate(texts) for run in word_runs(t)]
    runs.sort(key=lambda r: len(r[1]))
    extra = defaultdict(list)
    while runs:  # sentences of like length together, so that little is padded
        size = max(1, 20_000 // max(1, len(runs[0][1])))
        now = [r for r in runs[:size] if len(r[1]) <= 2 * len(runs[0][1]) + 8]
        runs = runs[len(now):]
        for (i, run), tags in zip(now, field.decode([[texts[i][a:b] for a, b in run] for i, run in now]), strict=True):
            extra[i] += _tagged_spans(run, tags) if tags.any() else ()
    for i, spans in extra.items():
        taken = _covered(found[i])
        for a, b, kind in sorted(spans):
            cut = texts[i][a:b].rstrip(_EDGES)
            b, a = a + len(cut), a + len(cut) - len(cut.lstrip(_EDGES))
            at = bisect_left(taken, (b,))  # the place after the last covered stretch that begins before the span's end
            if _plausible(texts[i][a:b], kind) and (not at or taken[at - 1][1] <= a):
                taken.insert(at, (a, b))
                found[i].append((a, b, kind, False))
        found[i].sort(key=lambda s: (s[0], s[2]))
    return found


_SPANS = "array<struct<kind string, start int, end int, base boolean>>"


def personal_data(text: str | Column = "text") -> Column:
    """Spans of personal data in a text column: ``kind``, ``start`` and ``end`` (code points, end exclusive),
    and ``base``, which is false where only the trained field found it. Null and empty texts have none."""
    field = trained_field()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    @F.arrow_udf(_SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = find_spans([t or "" for t in texts.to_pylist()], field)
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, b, k, base in own]
                            for own in found], kind)

    return spans(text)


def redacted(text: str | Column = "text") -> Column:
    """The text with each span of personal data replaced by its kind in angle brackets, such as ``<email>``.
    Spans that overlap are replaced as one, by the first one's kind. Null stays null."""
    field = trained_field()

    def cover(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
        parts, at = [], 0
        for a, b, kind, _ in spans:
            if a >= at:
                parts += [text[at:a], f"<{KINDS[kind]}>"]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            own = texts.to_pylist()
            found = find_spans([t or "" for t in own], field)
            yield pa.array([t if t is None else cover(t, s) for t, s in zip(own, found, strict=True)], pa.string())

    return redact(text)


def span_digests(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the number of spans of each kind, ``base_sha256`` over the base spans
    and ``spans`` with all of them, each span written ``kind:start:end`` and joined by commas."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:  # a second argument of the lambda would be the place in the array
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (docs.select("doc_id", personal_data().alias("found"))
            .select("doc_id", *map(count, KINDS), F.sha2(written(F.filter("found", lambda s: s["base"])), 256).alias("base_sha256"),
                    written(F.col("found")).alias("spans")))
