"""Grouping spelling variants: words one letter apart, by bit-sliced comparison.

The vocabulary is counted over whole texts. Two words one edit apart share their
first or their last half, so each word goes to the blocks of its halves. A block
keeps, for each position and letter, a bitset over its words. Reading a word
letter by letter, two bitsets follow all words at once: those equal so far, and
those one edit away so far; comparing with positions shifted by one allows for an
inserted or a deleted letter. Bits are in order of frequency, so the lowest bit of
the result is the most frequent near word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import numbered, place
from covermart.llm.words import stretches

#: Letters of words, after A-Z are in lower case: a-z and U+00C0 to U+00FF.
LETTERS = "a-zÀ-ÿ"
#: Different words counted by a task before it passes its counts on.
_HELD = 300_000
#: Words of a block that are compared at once; larger blocks are split.
TILE = 16_384


def lower_ascii(text: str) -> str:
    """The text with A-Z, and nothing else, in lower case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word, n``: the words of at least ``least_length`` letters that occur at
    least ``least_count`` times in all texts together. Null texts have none."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")
    texts = numbered(docs).select(F.col(place(docs, text_col)).cast("string").alias("text")).where("text is not null")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in stretches(text.as_py()):
                    held.update(pattern.findall(lower_ascii(part)))
                if len(held) > _HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
                    held = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class BitSlices:
    """For each position and letter, the bitset of the words that have it there.
    All words are of one length; a word's bit is its place in the list."""

    def __init__(self, words: list[str]):
        self.size, self.all = len(words[0]), (1 << len(words)) - 1
        places: list[dict[str, bytearray]] = [{} for _ in range(self.size)]
        for i, word in enumerate(words):
            for letters, letter in zip(places, word):
                if letter not in letters:
                    letters[letter] = bytearray(len(words) // 8 + 1)
                letters[letter][i >> 3] |= 1 << (i & 7)
        self.places = [{letter: int.from_bytes(bits, "little") for letter, bits in letters.items()} for letters in places]

    def near(self, word: str) -> tuple[int, int]:
        """Bitsets of the words exactly one edit from ``word``, which may be one
        letter shorter or longer than they are; and, of those, the ones that
        differ from it by a letter more at the end."""
        same, one = self.all, 0
        if len(word) == self.size:
            for letters, letter in zip(self.places, word):
                here = letters.get(letter, 0)
                one, same = one & here | same & ~here, same & here
            return one, 0
        if len(word) < self.size:  # where both are still equal, theirs may have a letter more
            for i, letter in enumerate(word):
                one = (one | same) & self.places[i + 1].get(letter, 0)
                same &= self.places[i].get(letter, 0)
            return one | same, same
        for i, letter in enumerate(word):  # or the word itself may
            one = one & self.places[i - 1].get(letter, 0) | same if i else same
            if i < self.size:
                same &= self.places[i].get(letter, 0)
        return one, same


def near_in_block(rows: list[tuple[str, int, bool, bool]], shorter: int, last: bool) -> Iterator[tuple[str, int, int, str]]:
    """Compare the words of one block: ``word, n, asks, answers`` each, of
    ``shorter`` letters or one more, alike in their last (``last``) or first half.

    Returns each asking word that has near words among the answering ones, with
    their number and the count and text of the most frequent. Words alike in both
    halves but for a letter between them meet in two blocks; only the one of their
    first halves counts them.
    """
    half = shorter // 2
    alike = half - shorter if last else half  # where the half that all share begins or ends
    rows = sorted(rows, key=lambda r: (-r[1], r[0]))
    answers = [[r for r in rows if r[3] and len(r[0]) == size] for size in (shorter, shorter + 1)]
    slices = [BitSlices([r[0][:alike] if last else r[0][alike:] for r in part]) if part else None for part in answers]
    for word, _, asks, _ in rows:
        if not asks:
            continue
        rest = word[:alike] if last else word[alike:]
        total, best = 0, None
        for part, index in zip(answers, slices[:1] if len(word) > shorter else slices):
            if index is None:
                continue
            one, at_end = index.near(rest)
            if last:
                one &= ~at_end
            if one:
                total += one.bit_count()
                first = part[(one & -one).bit_length() - 1]
                best = min(filter(None, (best, (-first[1], first[0]))))
        if best:
            yield word, total, -best[0], best[1]


def _halves(least_length: int) -> Column:
    """The blocks of a word, as the shorter and as the longer one of a pair."""
    size = F.length("word")
    found = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        found += [F.struct(shorter.alias("shorter"), F.lit(False).alias("last"), F.substring("word", F.lit(1), half).alias("half")),
                  F.struct(shorter.alias("shorter"), F.lit(True).alias("last"), F.substring("word", size - (shorter - half) + 1, shorter - half).alias("half"))]
    return F.filter(F.array(*found), lambda b: b["shorter"] >= least_length)


def _tiles(own: Column, parts: Column) -> Column:
    """Where a word of part ``own`` of a large block asks and answers, so that
    every two words of the block meet in each direction once."""
    def at(row: Column, column: Column, asks: bool, answers: bool) -> Column:
        return F.struct(row.alias("row"), column.alias("column"), F.lit(asks).alias("asks"), F.lit(answers).alias("answers"))
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda j: j != own)
    return F.concat(F.array(at(own, own, True, True)), F.transform(others, lambda j: at(own, j, True, False)), F.transform(others, lambda j: at(j, own, False, True)))


def near_words(words: DataFrame, least_length: int = 7, tile: int = TILE) -> DataFrame:
    """``word, n_near, best_n, best`` for every row of ``word, n`` with a word one
    inserted, deleted or replaced letter away: their number and the most frequent
    of them (of equally frequent ones, the first in code-point order).

    ``words`` has each word once, none shorter than ``least_length``. Blocks of more
    than ``tile`` words are split into tiles; that limit rises with the vocabulary,
    so that at most 100,000 blocks, whose list is broadcast, are split.
    """
    block = ["shorter", "last", "half"]
    blocks = words.select("word", "n", F.explode(_halves(least_length)).alias("block")).select("word", "n", "block.*")
    tile = max(tile, words.count() * 4 // 100_000)
    large = blocks.groupBy(*block).count().where(F.col("count") > tile).select(*block, F.ceil(F.col("count") / tile).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    key = [*block, "row", "column"]
    dealt = (blocks.join(F.broadcast(large), block, "left")
             .select("word", "n", *block, F.explode(_tiles(F.pmod(F.xxhash64("word"), parts).cast("int"), parts)).alias("tile"))
             .select(*block, "tile.row", "tile.column", "word", "n", "tile.asks", "tile.answers")
             .repartition(*key).sortWithinPartitions(*key))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []

        def result() -> pa.RecordBatch:
            columns = zip(*found) if found else ([], [], [], [])
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["word", "n_near", "best_n", "best"])

        for (shorter, last, *_), group in groupby(rows, key=lambda row: row[:5]):
            members = [row[5:] for row in group]
            if len(members) > 1:
                found += near_in_block(members, shorter, last)
            if len(found) > 10_000:
                yield result()
                found.clear()
        yield result()

    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return (dealt.mapInArrow(compare, "word string, n_near long, best_n long, best string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top"))
            .select("word", "n_near", (-F.col("top.n")).alias("best_n"), F.col("top.word").alias("best")))


def group_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, text_col: str = "text") -> DataFrame:
    """The vocabulary of all texts, each word with the form it is a variant of.

    Words are runs of letters (a-z, U+00C0 to U+00FF; A-Z in lower case) of at least
    ``least_length`` letters that occur ``least_count`` times or more. Returns
    ``word, n`` (occurrences), ``n_near`` (words one edit away), ``form`` and
    ``form_n`` (the most frequent near word and its count, if it is ``times`` as
    frequent; else null) and ``root``, where following the forms ends: the word
    itself if it has none. Null and empty texts add nothing, equal rows count each
    time, other columns are not read. Without words there are no rows.
    """
    if times < 2:
        raise ValueError("forms must be more frequent than their variants")
    words = count_words(docs, least_length, least_count, text_col).checkpoint()
    found = words.join(near_words(words, least_length), "word", "left")
    often = F.col("best_n") >= F.col("n") * times
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(often, F.col("best")).alias("form"), F.when(often, F.col("best_n")).alias("form_n")).checkpoint()
    # Each turn doubles how far a root is followed; counts grow at every form, so
    # the way to a root is short and has no circle.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = not steps.where("moved").isEmpty()
        roots = steps.select("word", "root")
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
