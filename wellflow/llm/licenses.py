"""Licence notices found by a trained paragraph classifier.

A logistic regression over word n-grams, trained on a small table of notices,
gives each paragraph that speaks of rights a probability for every licence
family and for none of them. A family is reported when it is likely enough and
the paragraph also holds most of the n-grams of one of that family's notices.
Notices are often wrapped, so a paragraph is a line or a run of a few lines,
and the shortest run that shows a family stands for it.
Everything here is DataFrame operations; the model is a table of n-grams no
larger than the notices, joined to the paragraphs' own.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain
from operator import add, or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellflow.llm.license_examples import NOTICES
from wellflow.llm.rows import ROW_KEY, row_key

#: Words of rights and names of licences, one of which every notice holds; other paragraphs are not looked at.
#: ``mit`` is a common word in German, so that name counts after ``under`` only.
CUES = (r"(?i)licen|copyright|permission|redistribut|public\W+domain|rights\W+reserved|proprietary|unencumbered|creative\W+commons"
        r"|\b(?:spdx|gnu\b|[al]?gpl|cc[ \n-]\W*by|cc0|mozilla|mpl[ v2-]|apache|bsd|under (?:the )?mit\b)")
#: Lower-case strings one of which is in every text that holds a cue: quicker to look for in long texts.
STEMS = ("licen", "copyright", "permission", "redistribut", "domain", "reserved", "proprietary", "unencumbered", "commons", "spdx", "gnu",
         "gpl", "cc ", "cc-", "cc\n", "cc0", "mozilla", "mpl ", "mplv", "mpl2", "mpl-", "apache", "bsd", "under mit", "under the mit")
#: Lines that a wrapped notice may take.
RUN_LINES = 4
GRAM_WORDS = 3
#: Share of a notice's n-grams that a paragraph must hold, and how many of them at least.
COVERED = 0.6
COVERED_GRAMS = 3
#: Parts that the table of notices is dealt into, each judged by a model that has not seen it.
FOLDS = 4

_WORDS = r"([\p{L}\p{N}]+)"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once and not again for each element that a lambda makes."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_grams(text: Column) -> Column:
    """Distinct n-grams of one to ``GRAM_WORDS`` lower-case words."""
    def of(n: int, w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.array_join(F.slice(w, i, n), " "))

    def grams(w: Column) -> Column:
        return F.concat(*[F.when(F.size(w) >= n, of(n, w)).otherwise(F.array().cast("array<string>")) for n in range(1, GRAM_WORDS + 1)])

    return F.array_distinct(_once(F.regexp_extract_all(F.lower(text), F.lit(_WORDS), 1), grams))


def _best_limit(judged: list[tuple[float, bool]]) -> float:
    """The probability from which a family is believed: the one that keeps most right answers and
    fewest wrong ones, halfway to the next lower answer. ``judged`` holds probabilities and whether they were right."""
    judged = sorted(judged, reverse=True)
    best, kept, limit = 0, 0, 1.0
    for (p, right), lower in zip(judged, [*(p for p, _ in judged[1:]), 0.0], strict=False):
        kept += 1 if right else -1
        if kept > best and lower < p:
            best, limit = kept, (p + lower) / 2
    return limit


def calibrate(points: DataFrame, unknown: int, classifier: LogisticRegression) -> float:
    """The limit for a family's probability, from examples (``label``, ``features``, ``fold``) held out of training in turn.

    What a model takes for a notice counts as right if it is one of that family."""
    def judge(fold: int) -> list[tuple[float, bool]]:
        said = classifier.fit(points.where(F.col("fold") != fold)).transform(points.where(F.col("fold") == fold))
        return [tuple(r) for r in said.where(F.col("prediction") != unknown).select(
            F.array_max(vector_to_array("probability")), F.col("prediction") == F.col("label")).collect()]

    with ThreadPoolExecutor(FOLDS) as side_by_side:
        return _best_limit(list(chain.from_iterable(side_by_side.map(judge, range(FOLDS)))))


#: The fitted model, once there is one: every scan of the process uses the same table of notices.
_fitted: list[tuple[list[tuple], list[str], list[float], float]] = []


def train(spark: SparkSession) -> tuple[DataFrame, list[str], list[float], float]:
    """The model as rows ``gram``, ``weights`` (by family) and ``notices`` (those that hold it), with
    the families, their offsets and the probability from which a family is believed.
    Its size is that of the table of notices. Fitting takes hundreds of small jobs, so it is done once in a process."""
    if not _fitted:
        _fitted.append(_fit(spark))
    rows, families, offsets, limit = _fitted[0]
    table = spark.createDataFrame(rows, "gram string, weights array<double>, notices array<struct<notice int, family int, size int>>")
    return table, families, offsets, limit


def _fit(spark: SparkSession) -> tuple[list[tuple], list[str], list[float], float]:
    families = list(NOTICES)
    notices = [(i, families.index(f), t) for i, (f, t) in enumerate((f, t) for f in families for t in NOTICES[f])]
    grams = (spark.createDataFrame(notices, "notice int, family int, text string")
             .select("notice", "family", word_grams(F.col("text")).alias("grams")).collect())
    names = sorted({g for r in grams for g in r["grams"]})
    place = {g: i for i, g in enumerate(names)}
    points = spark.createDataFrame(
        [(float(r["family"]), SparseVector(len(names), {place[g]: len(r["grams"]) ** -0.5 for g in r["grams"]}), r["notice"] % FOLDS)
         for r in grams], ["label", "features", "fold"]).coalesce(1)
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60)
    limit = calibrate(points, families.index("unknown"), classifier)
    fitted = classifier.fit(points)
    weights = fitted.coefficientMatrix.toArray()
    held = {g: [(r["notice"], r["family"], len(r["grams"])) for r in grams if g in set(r["grams"])] for g in names}
    rows = [(g, [float(x) for x in weights[:, i]], held[g]) for i, g in enumerate(names)]
    return rows, families, [float(x) for x in fitted.interceptVector], limit


def _speaks_of_rights(text: Column) -> Column:
    lower = F.lower(text)
    return F.coalesce(reduce(or_, [F.contains(lower, F.lit(c)) for c in STEMS]) & F.rlike(text, F.lit(CUES)), F.lit(False))


def _runs(text: Column) -> Column:
    """Runs of up to ``RUN_LINES`` lines, none without a word, that speak of rights: ``first``, ``last`` and ``paragraph``."""
    def from_line(lines: Column, i: Column, n: int) -> Column:
        own = F.slice(lines, i, n)
        whole = (i + n - 1 <= F.size(lines)) & F.forall(own, lambda t: F.rlike(t, F.lit(_WORDS)))
        return F.when(whole & _speaks_of_rights(F.array_join(own, "\n")), F.struct(
            i.alias("first"), (i + n - 1).alias("last"), F.array_join(own, "\n").alias("paragraph")))

    runs = _once(F.split(text, "\n"), lambda lines: F.transform(
        F.sequence(F.lit(1), F.size(lines)), lambda i: F.array(*[from_line(lines, i, n) for n in range(1, RUN_LINES + 1)])))
    return F.filter(F.flatten(runs), lambda r: r.isNotNull())


def classify_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """``family`` and ``probability`` of each distinct ``paragraph``, by its digest ``key``; ``unknown`` where
    no family is likely or none of its notices is mostly there."""
    model, families, offsets, limit = train(paragraphs.sparkSession)
    grams = (paragraphs.select("key", "paragraph").dropDuplicates(["key"])
             .select("key", F.explode(word_grams(F.col("paragraph"))).alias("gram")).join(F.broadcast(model), "gram"))
    sums = grams.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(families))])
    odds = [F.exp(F.col(f"s{i}") / F.sqrt("n") + F.lit(offsets[i])) for i in range(len(families))]
    best = F.greatest(*[F.struct(x.alias("odds"), F.lit(i).alias("family")) for i, x in enumerate(odds)])
    likeliest = sums.select("key", best.alias("best"), reduce(add, odds).alias("all")).select(
        "key", F.col("best.family").alias("family"), (F.col("best.odds") / F.col("all")).alias("probability"))
    covered = (grams.select("key", F.explode("notices").alias("own")).groupBy("key", "own")
               .agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= COVERED_GRAMS)
               .withColumn("covered", F.col("held") / F.col("own.size"))
               .groupBy("key", F.col("own.family").alias("family")).agg(F.max("covered").alias("covered")))
    sure = (F.col("probability") >= limit) & (F.col("covered") >= COVERED)
    return likeliest.join(covered, ["key", "family"], "left").select(
        "key", F.when(sure, F.get(F.lit(families), F.col("family"))).otherwise("unknown").alias("family"), "probability")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its licence ``families`` in order of name, and its ``notices``.

    A notice is a paragraph that speaks of rights, with its family and
    probability: the fewest neighbouring lines that show the family, or a line
    that speaks of rights and belongs to no such run, as ``unknown``. Documents
    without one, null and empty texts have empty lists.
    """
    rows = docs.select("doc_id", *row_key(), "text")
    spoken = (rows.where(_speaks_of_rights(F.col("text"))).select(*ROW_KEY, F.explode(_runs(F.col("text"))).alias("run"))
              .select(*ROW_KEY, "run.*", F.md5("run.paragraph").alias("key")))
    family, probability = F.coalesce("family", F.lit("unknown")), F.coalesce("probability", F.lit(0.0))
    known = spoken.join(classify_paragraphs(spoken), "key", "left").withColumns({"family": family, "probability": probability})
    # Runs are short, so only those that begin a few lines away can lie within or around one.
    near = Window.partitionBy(*ROW_KEY).orderBy("first").rangeBetween(1 - RUN_LINES, RUN_LINES - 1)
    run = F.struct("first", "last", "family")
    lone = (F.col("family") == "unknown") & (F.col("first") == F.col("last"))

    def rules_out(r: Column) -> Column:
        within = (r["first"] >= F.col("first")) & (r["last"] <= F.col("last")) & (r["last"] - r["first"] < F.col("last") - F.col("first"))
        around = (r["first"] <= F.col("first")) & (r["last"] >= F.col("last"))
        return F.when(lone, around).otherwise(within & (r["family"] == F.col("family")))

    found = (known.where((F.col("family") != "unknown") | (F.col("first") == F.col("last")))
             .withColumn("others", F.collect_set(F.when(F.col("family") != "unknown", run)).over(near))
             .where(~F.exists("others", rules_out))
             .groupBy(*ROW_KEY).agg(F.array_sort(F.collect_set(F.struct("paragraph", "family", "probability"))).alias("notices")))
    notices = F.coalesce("notices", F.array().cast("array<struct<paragraph: string, family: string, probability: double>>"))
    return (rows.select("doc_id", *ROW_KEY).join(found, ROW_KEY, "left")
            .select("doc_id", F.array_sort(F.array_distinct(F.filter(F.transform(notices, lambda n: n["family"]), lambda f: f != "unknown"))).alias("families"),
                    notices.alias("notices")))
