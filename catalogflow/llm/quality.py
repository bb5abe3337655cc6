"""Judge text quality by fixed rules and by robust multivariate outliers per language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The statistics that are compared: two logarithms, so that their spread is even, and two shares of repeats.
MEASURES = ("word_length", "symbols", "dup_lines", "repeats")
REPEATS = MEASURES[2:]
#: Variance that each measure has at least, since most texts have no symbol and repeat nothing.
LEAST_VARIANCE = (0.01, 0.1, 1.0, 1.0)
#: Shares of repeats are in units of the share that only one in 50 texts of the group exceeds, and of LEAST_UNIT at least.
#: The middle of a group says nothing about them, as it mostly repeats nothing.
UNIT_QUANTILE, LEAST_UNIT = 0.98, 0.08
#: Share of a group's texts that its estimate rests on, and what brings their covariance to that of all (four normal measures).
CORE, CONSISTENCY = 0.75, 1.49
#: Squared distance that one in 10,000 texts with four normal measures exceeds.
OUTLIER = 23.5
STEPS = 4
#: A group with fewer texts is judged with its language, and a smaller language with all texts.
MIN_GROUP = 100


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words which stands twice or more in the text."""

    def covered(starts: Column) -> Column:
        upto = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(upto, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["window"] == x["window"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        found = _let(_let(ordered, repeated), covered)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(words) >= 3, _let(windows(words), count)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` of ``docs`` by its counts; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    of_words = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    of_lines = _let(lines, lambda found: F.struct(F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("repeated")))
    return docs.select(
        *[docs[c] for c in docs.columns if c != "text"],
        of_words.alias("_words"),
        of_lines.alias("_lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select(
        *[c for c in docs.columns if c != "text"],
        F.col("_words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("_lines.n").alias("n_lines"),
        F.col("_lines.repeated").alias("n_dup_lines"),
        F.col("_words.repeated").alias("n_repeat_words"),
    )


def _measures() -> list[Column]:
    return [
        F.log(F.col("word_chars") / F.col("n_words")),
        F.log1p(100 * F.col("n_symbols") / F.col("word_chars")),
        F.col("n_dup_lines") / F.col("n_lines"),
        F.col("n_repeat_words") / F.col("n_words"),
    ]


def _in_units(measured: DataFrame) -> DataFrame:
    """Divide each text's shares of repeats by its group's unit."""
    unit = lambda m: F.greatest(F.percentile_approx(m, UNIT_QUANTILE), F.lit(LEAST_UNIT)).alias(f"{m}_unit")
    units = measured.groupBy("group").agg(*[unit(m) for m in REPEATS]).checkpoint()
    scaled = [(F.col(c) / F.col(f"{c}_unit")).alias(c) if c in REPEATS else measured[c] for c in measured.columns]
    return measured.join(tables.sized_side(units), "group").select(*scaled)


def _estimates(core: DataFrame, scale: float) -> DataFrame:
    """Means and the Cholesky factor of the covariance of the measures, per group."""
    n = len(MEASURES)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    found = core.groupBy("group").agg(
        *[F.avg(m).alias(f"mean{i}") for i, m in enumerate(MEASURES)],
        *[F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"cov{i}{j}") for i, j in pairs],
    )
    for i, j in pairs:
        rest = F.col(f"cov{i}{j}") * scale
        for k in range(j):
            rest = rest - F.col(f"root{i}{k}") * F.col(f"root{j}{k}")
        root = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_VARIANCE[i]) if i == j else rest / F.col(f"root{j}{j}")
        found = found.withColumn(f"root{i}{j}", root)
    return found.select("group", *[f"mean{i}" for i in range(n)], *[f"root{i}{j}" for i, j in pairs])


def _distances(measured: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's centre."""
    solved: list[Column] = []
    for i, measure in enumerate(MEASURES):
        rest = F.col(measure) - F.col(f"mean{i}")
        for k, part in enumerate(solved):
            rest = rest - F.col(f"root{i}{k}") * part
        solved.append(rest / F.col(f"root{i}{i}"))
    total = sum((part * part for part in solved[1:]), solved[0] * solved[0])
    return measured.join(tables.sized_side(estimates), "group", "left").select(*[measured[c] for c in measured.columns], total.alias("distance"))


def outlier_distances(measured: DataFrame) -> DataFrame:
    """Squared Mahalanobis distances by minimum-covariance-determinant estimates.

    ``measured`` has a group and the measures.  The estimate starts from the texts
    nearest to the group's medians; each step takes the nearest ``CORE`` share by
    the last estimate, which never raises the determinant.
    """
    measured = _in_units(measured)
    medians = measured.groupBy("group").agg(*[F.percentile_approx(m, 0.5).alias(f"mean{i}") for i, m in enumerate(MEASURES)])
    for i in range(len(MEASURES)):
        for j in range(i + 1):
            medians = medians.withColumn(f"root{i}{j}", F.lit(LEAST_VARIANCE[i] ** 0.5 if i == j else 0.0))
    estimates = medians.checkpoint()
    for step in range(STEPS):
        placed = _distances(measured, estimates)
        bounds = placed.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("bound"))
        core = placed.join(tables.sized_side(bounds.checkpoint()), "group").where("distance <= bound")
        estimates = _estimates(core, CONSISTENCY if step == STEPS - 1 else 1.0).checkpoint()
    return _distances(measured, estimates)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics of each text of ``docs`` (doc_id, text, lang, source) and whether to keep it.

    A text fails the base rules with fewer than 50 words or if more than half of
    its words lie in repeated windows.  The others are compared within their
    language and source, and outliers are not kept.  Null languages and sources
    are groups like any other; a null text has no words.  Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, and
    distance (null where the base rules fail).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = text_statistics(docs.select("doc_id", "lang", "source", "text")).withColumn("base_failed", failed).checkpoint()
    passed = counted.where("not base_failed")
    sizes = passed.groupBy("lang", "source").count()
    by_lang = sizes.groupBy("lang").agg(F.sum("count").alias("in_lang"))
    group = F.when(F.col("count") >= MIN_GROUP, F.struct("s.lang", "s.source")).when(
        F.col("in_lang") >= MIN_GROUP, F.struct("s.lang", F.lit(None).cast("string").alias("source"))
    ).otherwise(F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source")))
    groups = sizes.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))).select("s.lang", "s.source", group.alias("group"))
    same = F.col("p.lang").eqNullSafe(F.col("g.lang")) & F.col("p.source").eqNullSafe(F.col("g.source"))
    measured = (
        passed.alias("p")
        .join(tables.sized_side(groups.checkpoint()).alias("g"), same)
        .select("p.*", "g.group", *[m.alias(name) for m, name in zip(_measures(), MEASURES)])
    )
    judged = outlier_distances(measured)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, (F.col("distance") <= OUTLIER).alias("kept"), "distance").union(
        counted.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality statistics and verdict of every document."""
    return judge_quality(tables.documents(spark, tables_dir))
