"""Grouping spelling variants: words one letter apart, the rare ones led to the common ones.

Two words that differ by one inserted, deleted or replaced letter have almost
the same letters: one of them has at most one letter too many and one too few.
Words are therefore arranged in a trie by how often they hold each group of
letters, one group a level, and a depth-first search passes down all words that
still can pay for the differences with a budget of one surplus and one deficit.
Words met in a leaf are compared letter by letter.

The trie is spread over the cluster by the counts of four coarse groups, which
the same budget lets a word leave for a few neighbouring cells only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellflow.llm.groups import group_starts, whole_groups
from wellflow.session import materialize

#: Letters of words: A to Z and the Latin letters from U+00C0 to U+00FF, each one byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
#: Quarters of the alphabet whose counts deal the trie out over the cluster; the last also takes all other letters.
QUARTERS = ("a-e", "f-l", "m-q")
#: Words of a cell that one task holds, on either side of the search.
BLOCK_WORDS = 50_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
#: Words that a leaf of the trie holds at most, unless their letters are the same.
LEAF_WORDS = 16
#: Words with more letters are compared one pair at a time.
LONG_WORD = 48
#: Why a word is in a cell: to be found there, or to look there for others, at home or as a guest.
STORED, HOME, GUEST = 0, 1, 2


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of the words in the column ``text``, with A to Z lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in pc.ascii_lower(batch["text"]):
                found.update(run.findall(text.as_py() or ""))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _cells(words: DataFrame) -> DataFrame:
    """Each word once in every ``role``, with the ``cell`` for it; there is a guest's role for each neighbouring cell.

    Of two neighbouring cells only one sends its words to the other.
    """
    own = [F.length(F.regexp_replace("word", f"[^{q}]", "")) for q in QUARTERS]
    own.append(F.length("word") - sum(own[1:], own[0]))
    n = len(own)
    unit = [[int(i == j) for j in range(n)] for i in range(n)]
    moves = [[0] * n, *unit, *([a - b for a, b in zip(unit[i], unit[j], strict=True)] for i in range(n) for j in range(i + 1, n))]
    visits = [F.struct(F.xxhash64(*[c + d for c, d in zip(own, move, strict=True)]).alias("cell"), F.lit(role).alias("role"))
              for role, move in [(STORED, moves[0]), (HOME, moves[0]), *((GUEST, m) for m in moves[1:])]]
    return words.select("word", "n", F.explode(F.array(*visits)).alias("at")).select("at.cell", "at.role", "word", "n")


def _dealt(visits: DataFrame) -> DataFrame:
    """Adds ``block``: cells with many words are split so that every stored word still meets every visitor."""
    sizes = (visits.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.min("role").alias("first")).where(F.col("first") == STORED)
             .select("cell", F.ceil(F.col("rows") / BLOCK_WORDS).cast("int").alias("parts")))
    own, other = F.pmod(F.xxhash64("word"), "parts").cast("int"), F.col("other")
    return (visits.join(sizes, "cell").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("cell", F.when(F.col("role") == STORED, own * F.col("parts") + other).otherwise(other * F.col("parts") + own).alias("block"),
                    "role", "word", "n"))


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


class Words:
    """Words as letters, letter-group counts and their first and last halves."""

    def __init__(self, words: pa.Array):
        text = [w.encode("latin-1") for w in words.to_pylist()]
        self.text = np.empty(len(text), object)
        self.text[:] = text
        self.length = np.fromiter(map(len, text), np.int64, len(text))
        flat = np.frombuffer(b"".join(text), np.uint8)
        row = np.repeat(np.arange(len(text)), self.length)
        # Letters that agree in their last five bits, as a and á do, form a group.
        self.counts = np.bincount(row * 32 + (flat & 31), minlength=len(text) * 32).reshape(-1, 32).astype(np.int32)
        shown = np.array([w if len(w) <= LONG_WORD else b"" for w in text], f"S{LONG_WORD + 2}")
        self.letters = shown.view(np.uint8).reshape(-1, LONG_WORD + 2)
        self.first = np.array([w[:8] for w in text], "S8").view(np.uint64)
        self.last = np.array([w[:-9:-1] for w in text], "S8").view(np.uint64)
        self.half = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)[np.minimum(self.length // 2, 8)]

    def may_be_near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One edit leaves the first or the last half of the shorter word as it was."""
        half = self.half[a] & self.half[b]
        return ((self.first[a] ^ self.first[b]) & half == 0) | ((self.last[a] ^ self.last[b]) & half == 0)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether one edit makes each word of ``a`` into that of ``b``."""
        a, b = np.where(self.length[a] <= self.length[b], a, b), np.where(self.length[a] <= self.length[b], b, a)
        gap, x, y = self.length[b] - self.length[a], self.letters[a], self.letters[b]
        differ, moved = x != y, x[:, :-1] != y[:, 1:]
        begin = np.where(differ.any(axis=1), differ.argmax(axis=1), LONG_WORD + 2)
        end = np.where(moved.any(axis=1), moved.shape[1] - moved[:, ::-1].argmax(axis=1), 0)
        found = ((gap == 0) & (differ.sum(axis=1) == 1)) | ((gap == 1) & (end <= begin))
        for i in np.flatnonzero(self.length[b] > LONG_WORD):
            found[i] = one_edit_apart(self.text[a[i]], self.text[b[i]])
        return found


def search(words: Words, stored: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All near pairs of a visitor and a stored word, by a depth-first search of the stored words' trie."""
    levels = words.counts[stored].var(axis=0).argsort()[::-1]
    order = np.lexsort(words.counts[stored][:, levels[::-1]].T)
    stored = stored[order]
    trie, asked = words.counts[stored][:, levels], words.counts[visitors][:, levels]
    none = np.zeros(len(visitors), bool)
    waiting = [(0, 0, len(stored), np.arange(len(visitors)), none, none)]
    while waiting:
        level, low, high, who, surplus, deficit = waiting.pop()
        if high - low <= LEAF_WORDS or level == len(levels):
            for at in range(low, high, LEAF_WORDS):
                a, b = visitors[who][:, None], stored[None, at:min(at + LEAF_WORDS, high)]
                i, j = np.nonzero(words.may_be_near(a, b))
                a, b = a[i, 0], b[0, j]
                near = words.near(a, b)
                yield a[near], b[near]
            continue
        count, own = trie[low:high, level], asked[who, level]
        cuts = np.flatnonzero(np.diff(count)) + 1
        for start, stop in zip([0, *cuts], [*cuts, high - low], strict=True):
            more = count[start] - own
            paid = (more == 0) | ((more == 1) & ~surplus) | ((more == -1) & ~deficit)
            if paid.any():
                more = more[paid]
                waiting.append((level + 1, low + start, low + stop, who[paid], surplus[paid] | (more == 1), deficit[paid] | (more == -1)))


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``a_n``, ``b`` and ``b_n`` of all pairs of words one letter apart, each pair once."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell", "block"]):
            starts = group_starts(table, ["cell", "block"])
            for low, high in zip(starts[:-1], starts[1:], strict=True):
                group = table.slice(low, high - low).combine_chunks()
                role = group["role"].to_numpy()
                if role.min() > STORED or role.max() == STORED:
                    continue
                word, n = group["word"].combine_chunks(), group["n"].combine_chunks()
                held = Words(word)
                for a, b in search(held, np.flatnonzero(role == STORED), np.flatnonzero(role > STORED)):
                    once = (role[a] == GUEST) | (held.text[a] < held.text[b])
                    a, b = pa.array(a[once]), pa.array(b[once])
                    if len(a):
                        yield pa.RecordBatch.from_arrays([word.take(a), n.take(a), word.take(b), n.take(b)], ["a", "a_n", "b", "b_n"])

    return (_dealt(_cells(words)).repartition("cell", "block").sortWithinPartitions("cell", "block")
            .mapInArrow(find, "a string, a_n long, b string, b_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following the forms from each word that has one ends.

    Each round doubles the steps taken. A form is several times as frequent as
    its word, so there are few.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(on, "root", "left_semi").isEmpty():
            return steps
        steps = materialize(steps.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def group_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of the column ``text`` with the more common word that it is probably a variant of.

    Words are maximal runs of ``LETTERS`` of at least ``min_letters``, with A
    to Z lower-cased, that occur at least ``min_count`` times. ``n`` is their
    count and ``n_near`` how many other words are one letter apart. ``form`` is
    the most frequent of those (ties: the first in code-point order), with its
    count ``form_n``, if it is at least ``ratio`` times as frequent as the word;
    otherwise both are null. ``root`` is the word at the end of the forms.

    Null and empty texts have no words, repeated rows count each time, other
    columns are not looked at, and an empty table gives no rows.
    """
    words = materialize(count_words(docs, min_letters, min_count), "spelling_words")
    pairs = near_words(words)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    near = (pairs.select(F.explode(both).alias("p")).groupBy(F.col("p.word").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("p.other_n")).alias("minus_n"), F.col("p.other").alias("form"))).alias("best")))
    best_n, led = -F.col("best.minus_n"), -F.col("best.minus_n") >= ratio * F.col("n")
    grouped = materialize(words.join(near, "word", "left").select(
        "word", F.when(led, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, best_n).alias("form_n")), "spelling_forms")
    roots = _roots(grouped.where("form IS NOT NULL"))
    return (grouped.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
