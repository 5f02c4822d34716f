"""Secrets in texts: known forms, and random strings told from names by Markov models.

Known forms are assignments to a password, secret, token or API key, access keys and
long hexadecimal numbers. Other long runs of key characters are judged by two models of
how one character follows another: one learned from secrets, one from ordinary
identifiers. A run is reported when it is `LEAST_RATIO` times (as a natural logarithm)
more likely to be a secret.

Places count characters from 0, the end not included. Null and empty texts hold nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.columns import let, matches, number_before, running
from uptake.llm.storage import stored

#: Kinds in the order in which they are listed at one place.
KINDS = ["assign", "access", "hex", "random"]
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_NUMBER = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Runs that the models learn from, and the least length that they judge.
RUN, LEAST_LENGTH = r"[A-Za-z0-9+/_=-]{16,}", 20
LEAST_RATIO = 12.0
SMOOTHING = 0.5
#: Texts are taken apart into pieces of so many characters to replace spans.
PIECE_CHARS = 1024

_SPANS = "array<struct<start: int, end: int, kind: int>>"


def base_spans(text: Column) -> Column:
    """Known forms in the text: array of (start, end, kind as a place in `KINDS`), in order."""

    def of_kind(kind: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    long_enough = lambda m: F.length(F.regexp_extract(m["match"], ASSIGNMENT, 2)) >= SHORTEST_VALUE
    found = F.concat(
        of_kind(0, F.filter(matches(text, ASSIGNMENT), long_enough)),
        of_kind(1, matches(text, ACCESS_KEY)),
        of_kind(2, matches(text, HEX_NUMBER)),
    )
    return _sorted(found)


def _sorted(spans: Column) -> Column:
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.transform(by_place, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).cast(_SPANS)


def _pairs(run: Column) -> Column:
    """Numbers of the pairs of successive characters in a run."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(run, i, F.lit(1))) - 1
    return F.transform(F.sequence(F.lit(1), F.length(run) - 1), lambda i: place(i) * len(ALPHABET) + place(i + 1))


def fit(samples: DataFrame) -> DataFrame:
    """One row, `ratios`: by pair of characters, the log ratio of its probability in secrets and in identifiers.

    `samples` has `run`, at least two characters of `ALPHABET`, and `secret`. Pairs never
    seen are equally likely in both, so without samples nothing is told apart.
    """
    size = len(ALPHABET)
    seen = samples.select("secret", F.explode(_pairs(F.col("run"))).alias("pair")).groupBy("pair")
    seen = seen.agg(F.count_if("secret").alias("secrets"), F.count_if(~F.col("secret")).alias("names"))
    grid = samples.sparkSession.range(size * size).select(F.col("id").cast("int").alias("pair"))
    first = Window.partitionBy(F.floor(F.col("pair") / size))

    def log_share(n: str) -> Column:
        n = F.coalesce(F.col(n), F.lit(0))
        return F.log((n + SMOOTHING) / (F.sum(n).over(first) + SMOOTHING * size))

    ratios = grid.join(seen, "pair", "left").select("pair", (log_share("secrets") - log_share("names")).alias("ratio"))
    return ratios.agg(F.transform(F.sort_array(F.collect_list(F.struct("pair", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def _with_touch(runs: Column, base: Column) -> Column:
    """Each run's start, end and match, and whether it `touches` a base span.

    It does if more spans begin before its end than end before it begins.
    """
    begun = number_before(F.transform(base, lambda s: s["start"]), F.transform(runs, lambda m: m["end"]))
    ended = number_before(F.transform(base, lambda s: s["end"]), F.transform(runs, lambda m: m["start"] + 1))
    touches = F.when(F.size(base) > 0, F.zip_with(begun, ended, lambda a, b: a > b)).otherwise(F.array_repeat(F.lit(False), F.size(runs)))
    return F.zip_with(runs, touches, lambda m, t: m.withField("touches", t))


def labelled_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for `fit` from texts: runs of key characters inside known forms are secrets, the others identifiers."""
    text = F.col(text_col)
    found = docs.select(matches(text, RUN).alias("runs"), base_spans(text).alias("base")).where(F.size("runs") > 0)
    return found.select(F.inline(_with_touch(F.col("runs"), F.col("base")))).select(F.col("match").alias("run"), F.col("touches").alias("secret"))


def with_secrets(docs: DataFrame, samples: DataFrame | None = None, name: str = "secrets", text_col: str = "text") -> DataFrame:
    """Add the struct column `name`: `base`, the known forms in the text, and `spans`, those and the random strings.

    The models learn from `samples` (see `fit`), by default from the documents' own labelled runs.
    """
    model = stored(fit(labelled_runs(docs, text_col) if samples is None else samples)).withColumnRenamed("ratios", f"{name}.ratios")
    ratios, text = F.col(f"`{name}.ratios`"), F.col(text_col)

    def all_spans(base: Column) -> Column:
        score = lambda run: F.aggregate(_pairs(run), F.lit(0.0), lambda total, p: total + F.get(ratios, p))
        runs = F.filter(matches(text, RUN), lambda m: F.length(m["match"]) >= LEAST_LENGTH)
        random = F.transform(
            F.filter(let(runs, lambda r: _with_touch(r, base)), lambda m: ~m["touches"] & (score(m["match"]) >= LEAST_RATIO)),
            lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(3).alias("kind")),
        )
        return F.struct(base.alias("base"), _sorted(F.concat(base, random)).alias("spans"))

    # The model is one row of len(ALPHABET) ** 2 numbers.
    joined = docs.drop(name).crossJoin(F.broadcast(model))
    return joined.withColumn(name, let(base_spans(text), all_spans)).drop(f"{name}.ratios")


def listed(spans: Column) -> Column:
    """kind:start:end of every span, separated by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by `mark`; spans that overlap become one."""

    def cut(pieces: Column, start: Column, end: Column) -> Column:
        """Characters `start` to `end` of the text, found by their pieces: Spark counts characters from the beginning of a string."""
        first, last = F.floor(start / PIECE_CHARS).cast("int"), F.floor(end / PIECE_CHARS).cast("int")
        return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start % PIECE_CHARS + 1, end - start)

    def replaced(found: Column, reached: Column, pieces: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reached, i - 1), F.lit(0))
        parts = F.transform(found, lambda s, i: F.when(s["start"] >= before(i), F.concat(cut(pieces, before(i), s["start"]), F.lit(mark))))
        return F.concat(F.array_join(parts, ""), cut(pieces, F.element_at(reached, -1), F.length(text)))

    def replace(found: Column) -> Column:
        reached = running(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
        return let(reached, lambda r: let(pieces, lambda p: replaced(found, r, p)))

    return let(spans, lambda found: F.when(F.size(found) > 0, replace(found)).otherwise(text))
