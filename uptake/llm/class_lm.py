"""Language-model scores from a class-based bigram model.

All training words are assigned to classes by exchange: words move to the class that makes
the corpus most likely, until that gains little. The most frequent ones are exchanged first,
one at a time, on their own. Then every word moves, half of the words at a time, by its
counts with the classes of its neighbours. Tasks add these counts up before they are shuffled,
and look classes up in a broadcast table of 16 MB, whatever the number of words: its slots are
found by a word's hash, and words that share a slot share their class.
A word's probability is that of its class after the class before it, times that of the word
within its class; both are smoothed by additive counts. A word not seen in training may
belong to any class.

Words end at blanks, and A to Z count as a to z. Each text ends with one more token.
Words are counted over all training texts. The most frequent ones are broadcast with
their counts and classes, at most `COMMON_WORDS`; the others are looked up by a join.
Null texts count as empty: they hold their end alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.words import BLANK_SEPARATED, Words, word_chunks

COMMON_WORDS = 200_000
FIRST_WORDS, CLASSES = 1000, 60
EXCHANGE_ROUNDS = 8
#: Moves of all words end once a round gains less than this share of the likelihood's logarithm.
LEAST_GAIN = 0.01
SMOOTHING = 0.1
#: Slots of the table of classes; the one after the last is that of the end of a text.
SLOT_BITS = 24
SLOTS = 1 << SLOT_BITS
#: Slots whose words one call moves, and words whose gains are computed at once.
BLOCK_SLOTS, MOVED_AT_ONCE = 1 << 14, 512
#: A word's neighbours are counted by 128 places: the classes after it from 0, those before it from 64.
PLACES, BEFORE = 128, 64
#: Keys that a task holds before it adds them up.
KEYS_HELD = 1 << 20
#: Classes of their own: the end of a text, and words that have no class yet or weren't seen in training.
END_CLASS, NO_CLASS = CLASSES, CLASSES + 1
#: Stands for the end of a text among the words' hashes.
END = 1


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text followed by its end, and where each text begins."""
    texts = len(words.first) - 1
    tokens = np.insert(words.hash.view(np.int64), words.first[1:], END)
    return tokens, words.first + np.arange(texts + 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_chunks(batch["text"], BLANK_SEPARATED):
            word, n = np.unique(_tokens(words)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word, "n": n})


def _slots(tokens: np.ndarray) -> np.ndarray:
    slots = (tokens.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    return np.where(tokens == END, np.int32(SLOTS), slots)


def _slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of all tokens; a row holds those of some whole texts."""
    for batch in batches:
        for words in word_chunks(batch["text"], BLANK_SEPARATED):
            yield pa.RecordBatch.from_pydict({"slots": [_slots(_tokens(words)[0]).tobytes()]})


def _followers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slot before each token and its own; before a text comes the end of another."""
    for batch in batches:
        for row in batch["slots"]:
            own = np.frombuffer(row.as_buffer(), np.int32)
            yield np.concatenate(([np.int32(SLOTS)], own[:-1])), own


def _tallies(keys: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys in order and how often each came, for some arrays of keys at a time."""
    held, size = [], 0
    for some in keys:
        held.append(some)
        size += len(some)
        if size >= KEYS_HELD:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def _summed(rows: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts; each number holds a key in its upper half and a count in its lower."""
    keys, sums, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

    def merge() -> None:
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        keys[:], sums[:] = [key], [np.bincount(at, np.concatenate(sums), len(key)).astype(np.int64)]

    for row in rows:
        keys.append(row >> 32)
        sums.append(row & 0xFFFFFFFF)
        size += len(row)
        if size >= KEYS_HELD:
            merge()
            size = 0
    merge()
    return keys[0], sums[0]


def _matrix(tokens: DataFrame, size: int, number) -> np.ndarray:
    """How often a token of each kind follows one of each, where `number` gives the kinds of slots, from 0 to size - 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in _tallies(number(before) * size + number(own) for before, own in _followers(batches)):
            yield pa.RecordBatch.from_pydict({"cell": key.astype(np.int64), "n": n})

    found = stored(tokens.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))).toArrow()
    matrix = np.zeros(size * size)
    matrix[found["cell"].to_numpy()] = found["n"].to_numpy()
    return matrix.reshape(size, size)


def _places(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each token's place in the sorted array `known`, or -1."""
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, at, -1)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, movable: np.ndarray, classes: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """Class of each word, given how often each follows each; words that aren't movable keep classes of their own."""
    words, fixed = len(pairs), int((~movable).sum())
    of = np.zeros(words, np.int64)
    of[~movable] = classes + np.arange(fixed)
    by_count = np.flatnonzero(movable)[np.argsort(-pairs.sum(axis=1)[movable], kind="stable")]
    of[by_count] = np.arange(len(by_count)) % classes
    member = np.eye(classes + fixed)[of]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moves = 0
        for w in by_count:
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = of[w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            base = _xlogx(table)
            gain = (_xlogx(table + after) - base).sum(axis=1) + (_xlogx(table + before[:, None]) - base).sum(axis=0)
            cell, a, b = np.diag(table), after, before
            gain += _xlogx(cell + a + b + own) + _xlogx(cell) - _xlogx(cell + a) - _xlogx(cell + b)
            for total, more in ((table.sum(axis=1), after.sum() + own), (table.sum(axis=0), before.sum() + own)):
                gain -= _xlogx(total + more) - _xlogx(total)
            new = int(gain[:classes].argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[w, old], member[w, new] = 0, 1
            of[w], moves = new, moves + (new != old)
        if moves * 100 < len(by_count):
            break
    return of


def _first_classes(tokens: DataFrame, counts: DataFrame) -> np.ndarray:
    """The class of each slot, with the most frequent words exchanged, and all others without a class."""
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(FIRST_WORDS).toArrow()["word"].to_numpy()
    known = np.unique(_slots(np.append(top, END)))

    def number(slots: np.ndarray) -> np.ndarray:
        place = _places(slots, known)
        return np.where(place < 0, len(known), place)

    of = exchange(_matrix(tokens, len(known) + 1, number), np.arange(len(known) + 1) < len(known) - 1, CLASSES)
    classes = np.full(SLOTS + 1, NO_CLASS, np.uint8)
    classes[known[:-1]] = of[: len(known) - 1]
    classes[SLOTS] = END_CLASS
    return classes


def _class_table(tokens: DataFrame, classes: Broadcast) -> np.ndarray:
    """How often each class follows each."""
    return _matrix(tokens, CLASSES + 2, lambda slots: classes.value[slots].astype(np.int64))


def _likelihood(table: np.ndarray) -> float:
    """Logarithm of the corpus' probability, but for a part that no class changes."""
    return _xlogx(table).sum() - _xlogx(table.sum(axis=0)).sum() - _xlogx(table.sum(axis=1)).sum()


def _best_classes(old: np.ndarray, beside: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The best class of each word, given its class and how often it has a neighbour at each place."""
    cells = np.zeros((PLACES, len(follows)))
    cells[: len(follows)], cells[BEFORE : BEFORE + len(follows)] = follows.T, follows
    word, place = np.nonzero(beside)
    n = beside[word, place]
    kinds, kind = np.unique(n * PLACES + place, return_inverse=True)
    cell, more = cells[kinds % PLACES, :CLASSES], (kinds // PLACES)[:, None]
    gain = np.add.reduceat((_xlogx(cell + more) - _xlogx(cell))[kind], np.flatnonzero(np.diff(word, prepend=-1)), axis=0)
    now = cells[place, old[word]]
    stay = np.bincount(word, _xlogx(now) - _xlogx(now - n), len(old))
    for side, total in ((place < BEFORE, follows.sum(axis=1)), (place >= BEFORE, follows.sum(axis=0))):
        size = np.bincount(word, n * side, len(old))
        gain -= _xlogx(total[:CLASSES] + size[:, None]) - _xlogx(total[:CLASSES])
        stay -= _xlogx(total[old]) - _xlogx(total[old] - size)
    # All words of a batch would crowd into the same empty class.
    gain[:, follows.sum(axis=0)[:CLASSES] == 0] = -np.inf
    classed = np.flatnonzero(old < CLASSES)
    gain[classed, old[classed]] = stay[classed]
    return gain.argmax(axis=1)


def _moved(tokens: DataFrame, classes: Broadcast, table: np.ndarray, half: int) -> DataFrame:
    """(block, classes) for the blocks of slots of one half, with each word in its best class."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[np.ndarray]:
            for before, own in _followers(batches):
                for word, other, side in ((before, own, 0), (own, before, BEFORE)):
                    moves = (before != own) & (word < SLOTS) & (word // BLOCK_SLOTS % 2 == half)
                    yield word[moves].astype(np.int64) * PLACES + side + classes.value[other[moves]]

        for key, n in _tallies(keys()):
            block, key = np.divmod(key, BLOCK_SLOTS * PLACES)
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            counts = [x.tobytes() for x in np.split(key << 32 | n, cuts[1:])]
            yield pa.RecordBatch.from_pydict({"block": block[cuts], "counts": pa.array(counts, pa.binary())})

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches)
        block = first["block"][0].as_py()
        key, n = _summed(np.frombuffer(row.as_buffer(), np.int64) for batch in chain([first], batches) for row in batch["counts"])
        words, cuts = np.unique(key // PLACES, return_index=True)
        cuts = np.append(cuts, len(key))
        of = classes.value[block * BLOCK_SLOTS : (block + 1) * BLOCK_SLOTS].copy()
        for i in range(0, len(words), MOVED_AT_ONCE):
            some = words[i : i + MOVED_AT_ONCE]
            own = slice(cuts[i], cuts[i + len(some)])
            beside = np.zeros((len(some), PLACES), np.int64)
            beside[np.searchsorted(some, key[own] // PLACES), key[own] % PLACES] = n[own]
            of[some] = _best_classes(of[some], beside, table)
        yield pa.RecordBatch.from_pydict({"block": [block], "classes": [of.tobytes()]})

    return tokens.mapInArrow(neighbours, "block long, counts binary").groupBy("block").applyInArrow(move, "block long, classes binary")


def word_classes(training: DataFrame, counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class of each slot, and how often each class follows each, given `text` and (word, n)."""
    context = training.sparkSession.sparkContext
    tokens = stored(training.mapInArrow(_slot_rows, "slots binary"))
    of = _first_classes(tokens, counts)
    classes = context.broadcast(of)
    table = _class_table(tokens, classes)
    for turn in range(EXCHANGE_ROUNDS):
        start = _likelihood(table)
        for half in range(2):
            of = of.copy()
            moved = stored(_moved(tokens, classes, table, half)).toArrow()  # one byte for each slot of the half
            for block, own in zip(moved["block"].to_pylist(), moved["classes"].to_pylist()):
                of[block * BLOCK_SLOTS : (block + 1) * BLOCK_SLOTS] = np.frombuffer(own, np.uint8)
            classes.destroy()
            classes = context.broadcast(of)
            table = _class_table(tokens, classes)
        if turn and _likelihood(table) - start < LEAST_GAIN * abs(start):
            break
    classes.destroy()
    return of, table


def _with_class(counts: DataFrame, of: np.ndarray) -> DataFrame:
    classes = counts.sparkSession.sparkContext.broadcast(of)

    @F.arrow_udf("int")
    def look_up(words: pa.Array) -> pa.Array:
        return pa.array(classes.value[_slots(words.to_numpy())], pa.int32())

    return counts.withColumn("class", look_up("word"))


def _steps(table: np.ndarray, mass: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Logarithm of each class' probability after each, over the smoothed count of its words."""
    table = table[:NO_CLASS, :NO_CLASS] + SMOOTHING
    kinds = kinds[:NO_CLASS] + (np.arange(NO_CLASS) != END_CLASS)  # and one in each class for all unseen words
    after = table / table.sum(axis=1, keepdims=True)
    after = np.vstack((after, kinds[:CLASSES] / kinds[:CLASSES].sum() @ after[:CLASSES]))
    steps = after / (mass[:NO_CLASS] + SMOOTHING * np.maximum(kinds, 1))
    return np.log10(np.column_stack((steps, steps[:, :CLASSES].sum(axis=1))))


_SCORED = pa.struct(
    [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts", pa.float64()), ("classes", pa.float64())]
    + [("rare", pa.list_(pa.int64())), ("before", pa.list_(pa.int32())), ("own", pa.list_(pa.int32()))]
)


def _scorer(model):
    @F.arrow_udf("struct<n_tokens: long, n_known: long, counts: double, classes: double, rare: array<long>, before: array<int>, own: array<int>>")
    def score(texts: pa.Array) -> pa.Array:
        """Sums over each text's tokens of the logarithms that need no rare word, its rare words, and the steps from or to them.

        A step is given by both classes; -1 - k stands for that of the text's rare word k.
        """
        known, seen, log_count, class_of, step = model.value
        out = []
        for words in word_chunks(texts, BLANK_SEPARATED):
            tokens, first = _tokens(words)
            place = _places(tokens, known)
            rare = np.flatnonzero(place < 0)
            cuts = np.searchsorted(rare, first)
            own = class_of[place]
            own[rare] = np.repeat(cuts[:-1], np.diff(cuts)) - np.arange(len(rare)) - 1
            before = np.concatenate(([END_CLASS], own[:-1])).astype(np.int32)
            is_open = (own < 0) | (before < 0)
            steps = np.where(is_open, 0.0, step[np.maximum(before, 0), np.maximum(own, 0)])
            sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (np.where(place >= 0, log_count[place], 0.0), steps)]
            later = np.flatnonzero(is_open)
            later_cuts = pa.array(np.searchsorted(later, first), pa.int32())
            n = np.diff(first)
            unseen = np.flatnonzero((place < 0) | ~seen[place])
            out.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(n),
                        pa.array(n - np.diff(np.searchsorted(unseen, first))),
                        *[pa.array(s[first[1:]] - s[first[:-1]]) for s in sums],
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens[rare])),
                        *[pa.ListArray.from_arrays(later_cuts, pa.array(x[later])) for x in (before, own)],
                    ],
                    fields=list(_SCORED),
                )
            )
        return pa.concat_arrays(out) if out else pa.array([], _SCORED)

    return score


def _rare_steps(model):
    @F.arrow_udf("double")
    def add(before: pa.Array, own: pa.Array, rare: pa.Array) -> pa.Array:
        """Sum of each text's steps from or to rare words, given the classes of these."""
        step = model.value[-1]
        text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        first = np.cumsum(rare.value_lengths().to_numpy()) - rare.value_lengths().to_numpy()
        found = np.append(rare.flatten().to_numpy(), 0)
        a, b = (np.where(x < 0, found[np.where(x < 0, first[text] - 1 - x, -1)], x) for x in (before.flatten().to_numpy(), own.flatten().to_numpy()))
        return pa.array(np.bincount(text, step[a, b], len(own)).astype(float))

    return add


def score(docs: DataFrame, training: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """For every row of `docs`, its `id_cols` and, learned from `training`:

    n_tokens, n_known (tokens seen in training), train_tokens, base_score (of single
    words) and score (of the class model), both log10 of the text's probability, and
    perplexity per token.
    """
    context = docs.sparkSession.sparkContext
    training = training.select(F.col(text_col).alias("text"))
    counts = stored(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    of, table = word_classes(training, counts)
    counts = stored(_with_class(counts, of))
    mass, kinds = np.zeros(CLASSES + 2), np.zeros(CLASSES + 2)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        mass[r["class"]], kinds[r["class"]] = r["n"], r["kinds"]
    total, distinct = int(mass.sum()), int(kinds.sum())

    # Words are tallied by the logarithm of their count; the highest levels that fit are broadcast.
    counts = counts.withColumn("level", F.floor(F.log2("n") * 64).cast("int"))
    least, words = 1 << 30, 0
    for r in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        words += r["count"]
        if words > COMMON_WORDS:
            break
        least = r["level"]
    common = counts.where((F.col("level") >= least) | (F.col("word") == END)).select("word", "n", "class").toArrow()
    known, n, class_of = (common[x].to_numpy() for x in ("word", "n", "class"))
    if END not in known:
        known, n, class_of = np.append(known, END), np.append(n, 0), np.append(class_of, np.int32(END_CLASS))
    order = np.argsort(known)
    known, n, class_of = known[order], n[order], class_of[order]
    model = context.broadcast((known, n > 0, np.log10(n + SMOOTHING), class_of, _steps(table, mass, kinds)))

    scored = docs.select(*id_cols, F.monotonically_increasing_id().alias("row"), _scorer(model)(F.col(text_col)).alias("s"))
    scored = stored(scored.select(*id_cols, "row", "s.*"))
    looked_up = (
        scored.select("row", F.posexplode("rare").alias("k", "word"))
        .join(counts.where((F.col("level") < least) & (F.col("word") != END)), "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("found"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
            F.sort_array(F.collect_list(F.struct("k", F.coalesce("class", F.lit(NO_CLASS)).alias("class"))))["class"].alias("rare_classes"),
        )
    )
    rare_steps = _rare_steps(model)("before", "own", F.coalesce("rare_classes", F.array().cast("array<int>")))
    counted = F.col("counts") + F.coalesce("more", F.lit(0.0))
    return (
        scored.join(looked_up, "row", "left")
        .select(
            *id_cols,
            "n_tokens",
            (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
            F.lit(int(total)).cast("long").alias("train_tokens"),
            (counted - F.col("n_tokens") * F.log10(F.lit(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
            (counted + F.col("classes") + rare_steps).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )
