"""Quality rules whose thresholds keep the loss of good documents within a stated risk.

Rules measure a text (symbols, repeated words and lines, capitals, long words) and reject
it above a cutoff. Cutoffs come in sets for all rules, in a fixed order from lenient to
strict. For every stratum, labelled documents show how many good ones a set would reject, and the exact binomial test says whether the true
rate is within the risk. Sets are tested in their order until one fails, so that each test
may use the stratum's whole significance; this is divided by the number of strata. Of the
sets that passed, a stratum uses the one that best separates bad from good documents, the
most lenient one of equals, or none if none does.

If the labels took no part in writing the cutoffs, then with probability 1 - `SIGNIFICANCE` all rules together reject at most `RISK` of the good
documents of every stratum. A stratum with too few labels rejects nothing by its rules; with
four strata, 86 good ones are enough if none of them is rejected.

Words end at blanks. A null text measures 0 everywhere, and a null stratum is one of its
own. Where labels repeat an id, the worst one counts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.columns import BLANKS, let
from uptake.llm.storage import stored
from uptake.operators.joins import broadcast_if_small

REPEAT_WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
RISK, SIGNIFICANCE = 0.05, 0.05

#: What each rule rejects above, from the most lenient set of cutoffs to the strictest.
RULES = {
    "symbol_share": [0.4, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01],
    "repeat_share": [0.3, 0.28, 0.26, 0.24, 0.22, 0.2, 0.15],
    "dup_line_share": [0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25],
    "capital_share": [0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2],
    "word_length": [15.0, 13.0, 11.0, 10.0, 9.0, 8.5, 8.0],
}
SETS = len(RULES["symbol_share"])


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda a, b: F.get(s, a)["h"] == F.get(s, b)["h"]
            twice = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
            return F.sort_array(F.transform(twice, lambda k: F.get(s, k)["i"]))

        state = "struct<upto: int, total: int>"
        add = lambda seen, i: F.struct(
            (i + REPEAT_WINDOW).alias("upto"),
            (seen["total"] + F.least(F.lit(REPEAT_WINDOW), i + REPEAT_WINDOW - seen["upto"])).alias("total"),
        ).cast(state)
        start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total")).cast(state)
        return F.aggregate(let(by_hash, places), start, add, lambda seen: seen["total"])

    def repeated(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - REPEAT_WINDOW + 1)
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, REPEAT_WINDOW)))
        count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
        return F.when(F.size(hashes) > REPEAT_WINDOW, count).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), repeated)


def measures(text: Column) -> Column:
    """Struct of counts for one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, BLANKS, -1), lambda w: w != "")

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    of_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("again")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again")))
    return F.struct(
        of_words.alias("words"),
        of_lines.alias("lines"),
        left(BLANKS).alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        left(r"\P{Lu}+").alias("n_capitals"),
    )


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One narrow row per document: counts, the basic check, and what the rules look at."""
    m = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"), measures(F.col(text_col)).alias("m"))
    counts = stored(
        m.select(
            "id",
            F.coalesce("stratum", F.lit("")).alias("stratum"),
            F.col("m.words.n").alias("n_words"),
            "m.word_chars",
            "m.n_symbols",
            F.col("m.lines.again").alias("n_dup_lines"),
            F.col("m.words.again").alias("n_repeat_words"),
            F.col("m.lines.n").alias("n_lines"),
            "m.n_capitals",
        )
    )
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counts.withColumns(
        {
            "base_failed": failed,
            "symbol_share": share("n_symbols", "word_chars"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "capital_share": share("n_capitals", "word_chars"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1, by Stirling's series seven steps further up."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5.0)))
    return series - sum(F.log(x + i) for i in range(7))


def log_at_most(k: Column, n: Column, p: Column) -> Column:
    """ln P(X <= k) for a binomial X of n trials; 0 where k isn't below the mean.

    The largest term is X = k; those below it shrink and are summed until they vanish.
    """
    k, n = k.cast("double"), n.cast("double")
    top = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * F.log(p) + (n - k) * F.log(1 - p)
    state = "struct<term: double, total: double>"
    steps = F.sequence(F.lit(0), F.least(k, 12 * F.sqrt(n) + 100).cast("int"))
    add = lambda s, j: F.struct(
        (s["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"), (s["total"] + s["term"]).alias("total")
    ).cast(state)
    total = F.aggregate(steps, F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")).cast(state), add, lambda s: s["total"])
    return F.when(k >= n * p, 0.0).otherwise(top + F.log(total))


def _broken(cutoffs_of: Callable[[str], Column]) -> dict[str, Column]:
    """For each rule whether a measured row is above its cutoff; without a cutoff it isn't."""
    return {rule: F.coalesce(F.col(rule) > cutoffs_of(rule), F.lit(False)) for rule in RULES}


def certified_sets(holdout: DataFrame, risk: float = RISK, significance: float = SIGNIFICANCE) -> DataFrame:
    """(stratum, chosen: number of its set of cutoffs, from 0), from measured rows with a column `good`."""
    any_broken = lambda k: reduce(or_, _broken(lambda rule: F.lit(RULES[rule][k])).values())
    tests = F.array(*[F.struct(F.lit(k).alias("chosen"), any_broken(k).alias("rejected")) for k in range(SETS)])
    counts = (
        holdout.select("stratum", "good", F.explode(tests).alias("t"))
        .groupBy("stratum", "t.chosen")
        .agg(
            F.count_if("good").alias("good"),
            F.count_if(F.col("good") & F.col("t.rejected")).alias("good_rejected"),
            F.count_if(~F.col("good")).alias("bad"),
            F.count_if(~F.col("good") & F.col("t.rejected")).alias("bad_rejected"),
        )
    )
    strata = holdout.select(F.count_distinct("stratum").alias("strata"))
    safe = log_at_most(F.col("good_rejected"), F.col("good"), F.lit(risk)) <= F.log(significance / F.col("strata"))
    gain = F.coalesce(F.try_divide("bad_rejected", "bad"), F.lit(0.0)) - F.coalesce(F.try_divide("good_rejected", "good"), F.lit(0.0))
    first_failed = F.min(F.when(~F.col("safe"), F.col("chosen"))).over(Window.partitionBy("stratum"))
    return (
        counts.crossJoin(strata)
        .select("stratum", "chosen", safe.alias("safe"), gain.alias("gain"))
        .withColumn("failed", F.coalesce(first_failed, F.lit(SETS)))
        .where("chosen < failed and gain > 0")
        .groupBy("stratum")
        .agg(F.max(F.struct("gain", (-F.col("chosen")).alias("leniency")))["leniency"].alias("leniency"))
        .select("stratum", (-F.col("leniency")).alias("chosen"))
    )


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """Counts and verdict (`kept`) of every document; labels hold 1 for good documents, 0 for bad ones."""
    rows = measured(docs, id_col, text_col, stratum_col)
    labels = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg((F.min(label_col) == 1).alias("good"))
    sets = stored(certified_sets(rows.where(~F.col("base_failed")).join(labels, "id")))
    broken = _broken(lambda rule: F.get(F.array(*map(F.lit, RULES[rule])), F.col("chosen")))
    return rows.join(broadcast_if_small(sets), "stratum", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~reduce(or_, broken.values())).alias("kept"),
        F.filter(F.array(*[F.when(x, F.lit(rule)) for rule, x in broken.items()]), lambda rule: rule.isNotNull()).alias("broken_rules"),
    )
