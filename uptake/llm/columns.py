"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A blank ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
RUNNING_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once however often it is used, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of ints, all numbers up to it combined, as in a running sum.

    Appending to an array copies it, so this is done in blocks whose totals are then carried over.
    """

    def within(block: Column) -> Column:
        last = lambda seen: F.get(seen, F.size(seen) - 1)
        add = lambda seen, n: F.array_append(seen, F.coalesce(combine(last(seen), n), n))
        return F.aggregate(block, F.array().cast("array<int>"), add)

    def carried(blocks: Column) -> Column:
        totals = within(F.transform(blocks, lambda b: F.element_at(b, -1)))
        before = lambda t, i: F.get(t, i - 1)
        add = lambda t: F.transform(blocks, lambda b, i: let(before(t, i), lambda s: F.transform(b, lambda n: F.coalesce(combine(s, n), n))))
        return F.flatten(let(totals, add))

    def in_blocks(x: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(x), F.lit(RUNNING_BLOCK))
        many = let(F.transform(starts, lambda i: within(F.slice(x, i, RUNNING_BLOCK))), carried)
        return F.when(F.size(x) > RUNNING_BLOCK, many).otherwise(within(x))

    return let(numbers, in_blocks)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern, leftmost first: array of (start, end, match).

    Places count characters from 0; the end isn't included. The text between matches
    gives each one's place. No text, no matches.
    """

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running(F.zip_with(gaps, found, lambda gap, m: F.length(gap) + F.length(m)), lambda a, b: a + b)
        return F.zip_with(found, ends, lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("match")))

    nothing = F.array().cast("array<struct<start: int, end: int, match: string>>")
    found = F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))
    return let(found, lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(nothing))


def number_before(places: Column, marks: Column) -> Column:
    """For each of the ascending `marks`, how many `places` lie before it; arrays of ints."""
    both = F.sort_array(F.concat(F.transform(places, lambda p: 2 * p + 1), F.transform(marks, lambda m: 2 * m)))

    def counted(x: Column) -> Column:
        numbers = running(F.transform(x, lambda p: p % 2), lambda a, b: a + b)
        return F.filter(F.zip_with(x, numbers, lambda p, n: F.when(p % 2 == 0, n)), lambda n: n.isNotNull())

    return let(both, counted)
