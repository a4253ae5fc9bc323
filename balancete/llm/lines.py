"""Remove lines that repeat another line, exactly or nearly.

Lines are compared by their words in lower case, without punctuation.  Lines meet
when they share a passage: some letters in a row, from the start of a word.  Edits
that change a fifth of a line leave such passages whole unless they are spread
evenly over it.  Passages are longer in longer lines, which have more of them and
would meet by chance more often.  Of many passages, those with the smallest hashes
count, so that alike lines choose the same ones.  Lines that meet are compared by
edit distance, unless their lengths or signatures (SimHash) rule it out.  Groups of
linked lines keep their first occurrence.

Where many lines meet, each is compared with one of them first.  Only those
that are unlike it are compared with all the others, which finds the same
groups without trying all pairs.  Lines linked to the same one are not compared.

Most lines meet no other.  A table of marks, whose size is fixed, lets scans
leave out most of those before a shuffle; the exact join that follows decides.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.groups import connected_components
from balancete.llm.storage import stored
from balancete.llm.words import run_hashes, slices

# For lines of fewer letters than the first number: letters of a passage, and most passages of a line.
_PASSAGES = [(25, 6, 32), (40, 8, 32), (100, 10, 32), (250, 12, 32), (500, 14, 16), (None, 20, 16)]
# Of lines with so many letters all or most passages count, and there are enough that alike lines share several.
_SEVERAL_SHARED = (150, 250)
# Code points of scripts without spaces between words, where a passage can start at each letter:
# Thai and Lao, Myanmar, Khmer, Han and kana.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_LAST_MARK = 0x20000  # all code points from here on are taken as letters
_GRAM, _GRAM_CELLS, _SIGNATURE_BITS = 6, 512, 256
_SIGNATURE = [f"bits{i}" for i in range(_SIGNATURE_BITS // 64)]
# Lines with errors in every tenth letter differ in 82 bits on average, with every fifth word replaced in 70,
# and unlike ones in about 120.
# Signatures of shorter lines vary too much, and edits in those are counted fast.
_MOST_BITS, _LEAST_SIGNED = 108, 40
_MARKS = 1 << 26  # in numbers of 64 bits: at most 1,048,576 rows
# Pairs with at most so many letters are compared many at once, in tables of at most so many numbers.
_MOST_LETTERS, _TABLE = 1024, 1 << 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of each code point that is a letter or digit, and 0 for all others."""
    return np.array([ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(_LAST_MARK))], dtype=np.uint32)


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(1).choice(np.array([-1, 1], dtype=np.float32), (_GRAM_CELLS, _SIGNATURE_BITS))


def _signatures(chars: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of each line: on which side of fixed random planes its counts of letter sequences lie."""
    begin = np.arange(max(0, len(chars) - _GRAM + 1))
    line = np.repeat(np.arange(len(first)), np.append(first[1:], len(chars) + 1) - first)[: len(begin)]
    inside = begin + _GRAM <= end[line]
    begin, line = begin[inside], line[inside]
    grams = run_hashes(chars, begin, begin + _GRAM)
    cell, sign = (grams % np.uint64(_GRAM_CELLS)).astype(np.int64), np.where(grams >> np.uint64(63), 1.0, -1.0)
    out = []
    for low in range(0, len(first), 2048):
        high = min(low + 2048, len(first))
        here = slice(*np.searchsorted(line, [low, high]))
        counts = np.bincount((line[here] - low) * _GRAM_CELLS + cell[here], sign[here], (high - low) * _GRAM_CELLS)
        out.append(np.packbits(counts.astype(np.float32).reshape(-1, _GRAM_CELLS) @ _directions() > 0, axis=1).view(np.int64))
    return np.concatenate([np.zeros((0, _SIGNATURE_BITS // 64), np.int64), *out])


def _line_passages(texts: list[str | None], similarity: float) -> tuple[np.ndarray, ...]:
    """The lines of ``texts`` that have words, in order.

    For each its text, its place there, a hash of its words, their length, their signature, and
    the passages on which it meets other lines, as offsets and hashes.  An alike
    line can be longer and have longer passages, so a line just below a limit has those too.
    """
    data = np.frombuffer("\n".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = np.where(data < _LAST_MARK, _letters()[np.minimum(data, _LAST_MARK - 1)], data)
    word = letters != 0
    begins = np.flatnonzero(word[1:] & ~word[:-1])
    word[begins] = True  # the character before each word stands for a space
    chars = letters[word]
    starts = np.flatnonzero(chars == 0) + 1
    line_of, first_word = np.unique(np.searchsorted(np.flatnonzero(data == 10), begins, side="right") - 1, return_index=True)
    first = starts[first_word]
    end = np.append(first[1:] - 1, len(chars))[: len(first)]
    n = end - first

    if len(chars) and chars.max() >= _UNSPACED[0][0]:
        unspaced = np.logical_or.reduce([(chars >= low) & (chars <= high) for low, high in _UNSPACED])
        starts = np.union1d(starts, np.flatnonzero(unspaced))
    line = np.searchsorted(first, starts, side="right") - 1
    found, shortest = [], 0
    for i, (limit, size, most) in enumerate(_PASSAGES):
        chosen = (n >= int(shortest * similarity)) & (n < (limit or np.inf))
        here = np.flatnonzero(chosen[line] & (starts + size <= end[line]))
        found.append((starts[here], np.full(len(here), size), line[here] * len(_PASSAGES) + i))
        shortest = limit
    begin, size, group = (np.concatenate(x) for x in zip(*found))
    hashes = run_hashes(chars, np.append(begin, first), np.append(begin + size, end))
    hashes, same = hashes[: len(begin)], hashes[len(begin):]
    order = np.argsort((group.astype(np.uint64) << np.uint64(38)) | (hashes >> np.uint64(26)))
    group, hashes = group[order], hashes[order]
    new = np.append(True, (group[1:] != group[:-1]) | (hashes[1:] != hashes[:-1]))[: len(group)]
    group, hashes = group[new], hashes[new]
    rank = np.arange(len(group)) - np.searchsorted(group, group)
    few = rank < np.array([most for _, _, most in _PASSAGES])[group % len(_PASSAGES)]
    offsets = np.searchsorted(group[few] // len(_PASSAGES), np.arange(len(first) + 1))

    text_lines = np.cumsum([0, *((t or "").count("\n") + 1 for t in texts)])
    text = np.searchsorted(text_lines, line_of, side="right") - 1
    return text, line_of - text_lines[text], same.view(np.int64), n, _signatures(chars, first, end), offsets, hashes[few].view(np.int64)


def _read_lines(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """Every line that has words: its document and place, hash, length and signature of its words, and its passages."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices(texts):
                text, line, same, n, signature, offsets, keys = _line_passages(texts[part], similarity)
                row = pa.array(text + part.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("doc").take(row), pa.array(line, pa.int32()), pa.array(same),
                     pa.array(n, pa.int32()), *(pa.array(bits) for bits in signature.T.copy()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys))],
                    names=["id", "doc", "line", "same", "n", *_SIGNATURE, "keys"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(read, f"id {id_type}, doc long, line int, same long, n int, {' long, '.join(_SIGNATURE)} long, keys array<long>"))


def _marks(df: DataFrame, key: Column) -> DataFrame:
    """One bit for each possible cell of a hashed ``key``, set where ``df`` has it."""
    cell = F.xxhash64(key).bitwiseAND(F.lit(_MARKS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), cell.bitwiseAND(F.lit(63)).cast("int"))
    return df.groupBy(F.shiftright(cell, 6).alias("_cells")).agg(F.bit_or(bit).alias("_set"))


def _marked(df: DataFrame, key: Column, marks: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is marked: all that have a marked key, and a few others."""
    cell = F.xxhash64(key).bitwiseAND(F.lit(_MARKS - 1))
    met = df.join(F.broadcast(marks), F.shiftright(cell, 6) == F.col("_cells"))
    return met.where(F.getbit("_set", cell.bitwiseAND(F.lit(63)).cast("int")) == 1).select(*df.columns)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _normalised(raw: Column) -> Column:
    return F.array_join(_words(raw), " ")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that has words: its document and place, and its text as it stands."""
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "raw"))
    return lines.where(F.col("raw").rlike(r"[\p{L}\p{N}]"))


def _edits(x: Column, y: Column, similarity: float) -> Column:
    """Most edits between alike lines of lengths ``x`` and ``y``."""
    return F.floor(F.greatest(x, y) * (1 - similarity) + 1e-9).cast("int")


def _close(x: Column, y: Column, similarity: float) -> Column:
    """Whether lines of lengths ``x`` and ``y`` can be alike."""
    return F.abs(x - y) <= _edits(x, y, similarity)


def edit_distance(x: str, y: str) -> int:
    """Fewest insertions, deletions and replacements of letters that turn ``x`` into ``y``.

    Whole columns of the table of distances are kept in the bits of two numbers
    (where it rises and where it falls), so a letter of ``y`` takes a dozen operations.
    """
    same = len(os.path.commonprefix((x, y)))
    x, y = x[same:], y[same:]
    same = len(os.path.commonprefix((x[::-1], y[::-1])))
    x, y = x[: len(x) - same], y[: len(y) - same]
    if not x or not y:
        return len(x) + len(y)
    places: dict[str, int] = {}
    bit = 1
    for c in x:
        places[c] = places.get(c, 0) | bit
        bit <<= 1
    every, wide = bit - 1, bit * 4 - 1
    rises, falls, find = every, 0, places.get
    for c in y:
        equal = find(c, 0)
        across = (((equal & rises) + rises) ^ rises) | equal
        up = (falls | (wide ^ (across | rises))) << 1 | 1
        equal |= falls
        rises, falls = ((rises & across) << 1 | (wide ^ (wide & (equal | up)))) & every, up & equal
    return len(y) + rises.bit_count() - falls.bit_count()


def alike(x: str, y: str, similarity: float) -> bool:
    """Whether edits change at most ``1 - similarity`` of the longer text.

    The distance is at least that of two equally long beginnings, less the difference in length, so most unlike texts are told by those.
    """
    most, apart = int(max(len(x), len(y)) * (1 - similarity) + 1e-9), abs(len(x) - len(y))
    begin = 2 * (most + apart)
    if begin < 0.7 * min(len(x), len(y)) and edit_distance(x[:begin], y[:begin]) > most + apart:
        return False
    return edit_distance(x, y) <= most


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of ``texts``, and for each letter its text and its place there."""
    sizes = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return letters, text, np.arange(len(letters)) - (np.cumsum(sizes) - sizes)[text]


def edit_distances(xs: list[str], ys: list[str]) -> np.ndarray:
    """``edit_distance`` of many pairs at once, whose second texts are in order of length, longest first.

    Columns of the tables are kept in as many numbers of 64 bits as the longest first text needs.
    """
    x, x_pair, x_place = _codes(xs)
    y, y_pair, y_place = _codes(ys)
    seen = np.zeros(max(x.max(initial=0), y.max(initial=0)) + 1, dtype=bool)
    seen[x] = seen[y] = True
    code = np.cumsum(seen) - 1
    pairs, kinds, blocks = len(xs), max(int(seen.sum()), 1), max(map(len, xs)) // 64 + 1
    # where each letter stands in the first text; sums of so few different powers of two are exact
    cell = (x_pair * kinds + code[x]) * 2 * blocks + x_place // 32
    places = np.bincount(cell, np.exp2(x_place % 32), pairs * kinds * 2 * blocks).astype("<u4").view("<u8").reshape(-1, blocks)
    row = np.zeros((max(map(len, ys)), pairs), dtype=np.int64)
    row[y_place, y_pair] = y_pair * kinds + code[y]
    lengths = np.array([len(t) for t in ys])
    active = np.searchsorted(-lengths, -np.arange(len(row)))  # pairs whose second text is longer than each place

    one, top = np.uint64(1), np.uint64(63)
    rises, falls = np.full((blocks, pairs), ~np.uint64(0)), np.zeros((blocks, pairs), dtype=np.uint64)
    for at, n in zip(row, active):
        found = places[at[:n]].T.copy()
        up, down = np.ones(n, dtype=np.uint64), np.zeros(n, dtype=np.uint64)
        for equal, rise, fall in zip(found, rises[:, :n], falls[:, :n]):
            level = equal | fall
            equal |= down
            across = (((equal & rise) + rise) ^ rise) | equal
            more, less = fall | ~(across | rise), rise & across
            up, more = more >> top, more << one | up
            down, less = less >> top, less << one | down
            rise[:] = less | ~(level | more)
            fall[:] = more & level
    inside = np.array([len(t) for t in xs]) - 64 * np.arange(blocks)[:, None]
    mask = np.where(inside >= 64, ~np.uint64(0), (one << np.clip(inside, 0, 63).astype(np.uint64)) - one)
    return lengths + (np.bitwise_count(rises & mask).astype(int) - np.bitwise_count(falls & mask)).sum(0)


def _within(xs: list[str], ys: list[str], most: np.ndarray) -> np.ndarray:
    """Whether at most ``most`` edits turn each of ``xs`` into its text of ``ys``."""
    near = np.zeros(len(xs), dtype=bool)
    order = np.argsort([-len(y) for y in ys], kind="stable")
    kinds, blocks = len(set().union(*xs, *ys)), max(map(len, xs), default=0) // 64 + 1
    size = max(1, _TABLE // (max(kinds, 1) * blocks))
    for low in range(0, len(order), size):
        part = order[low : low + size]
        near[part] = edit_distances([xs[i] for i in part], [ys[i] for i in part]) <= most[part]
    return near


def alike_pairs(xs: list[str], ys: list[str], similarity: float) -> np.ndarray:
    """``alike`` for each pair of texts."""
    x, y = (np.array([len(t) for t in texts], dtype=np.int64) for texts in (xs, ys))
    longest, apart = np.maximum(x, y), np.abs(x - y)
    most = (longest * (1 - similarity) + 1e-9).astype(int)
    near = longest <= _MOST_LETTERS
    begin = 2 * (most + apart)
    told = np.flatnonzero(near & (begin < 0.7 * np.minimum(x, y)))
    near[told] = _within([xs[i][: begin[i]] for i in told], [ys[i][: begin[i]] for i in told], (most + apart)[told])
    left = np.flatnonzero(near)
    near[left] = _within([xs[i] for i in left], [ys[i] for i in left], most[left])
    for i in np.flatnonzero(longest > _MOST_LETTERS):
        near[i] = alike(xs[i], ys[i], similarity)
    return near


def _enough_shared(passages: Column, x: Column, y: Column) -> Column:
    """Whether lines of lengths ``x`` and ``y`` share as many passages as alike lines do."""
    least, most = _SEVERAL_SHARED
    return (passages > 1) | ~F.least(x, y).between(least, most - 1)


def _maybe_alike(x: str, y: str, similarity: float) -> Column:
    """Whether lengths and signatures of two rows allow their lines to be alike."""
    bits = sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in _SIGNATURE), F.lit(0))
    return _close(F.col(f"{x}.n"), F.col(f"{y}.n"), similarity) & ((F.least(f"{x}.n", f"{y}.n") < _LEAST_SIGNED) | (bits <= _MOST_BITS))


def _verified(pairs: DataFrame, docs: DataFrame, distinct: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """The ``pairs`` ``a``, ``b`` whose edit distance is small; only texts of lines in a pair are read and moved."""
    text = _normalised(F.col("raw"))
    place = F.struct("doc", "line")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("same")).distinct().join(distinct, "same")
                    .select("same", "first.doc", "first.line"), "wanted-lines")
    rows = docs.withColumn("_doc", F.xxhash64(id_col, text_col))
    rows = _marked(rows, F.col("_doc"), _marks(wanted, F.col("doc")))
    texts = stored(_marked(_lines(rows, id_col, text_col).drop("id"), place, _marks(wanted, place)).join(wanted, ["doc", "line"])
                   .dropDuplicates(["same"]).select("same", text.alias("text")), "texts")

    def keep_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = alike_pairs(batch.column("x").to_pylist(), batch.column("y").to_pylist(), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    both = pairs.join(texts.alias("x"), F.col("a") == F.col("x.same")).join(texts.alias("y"), F.col("b") == F.col("y.same"))
    return both.select("a", "b", F.col("x.text").alias("x"), F.col("y.text").alias("y")).mapInArrow(keep_alike, "a long, b long")


def _links(docs: DataFrame, lines: DataFrame, distinct: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of alike lines that connect every group."""
    found = lines.select("same", "n", F.explode("keys").alias("key"))
    # half of the hash tells lines apart here, which keeps the largest shuffle small
    half = F.col("same").bitwiseAND(F.lit((1 << 32) - 1))
    shared = found.groupBy("key").agg(F.min(half).alias("least"), F.max(half).alias("most")).where("least < most")
    keys = stored(_marked(found, F.col("key"), _marks(shared, F.col("key"))).select("key", "same").distinct(), "passages")
    heads = keys.groupBy("key").agg(F.min("same").alias("head"), F.max("same").alias("last")).where("head < last").drop("last")
    members = stored(keys.join(heads, "key").where("same <> head"), "members")

    signed = distinct.select("same", "n", *_SIGNATURE)
    # two lines can meet on many keys, and are compared once
    pairs = members.groupBy(F.col("same").alias("a"), F.col("head").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    pairs = (pairs.join(signed.alias("x"), F.col("a") == F.col("x.same")).join(signed.alias("y"), F.col("b") == F.col("y.same"))
             .where(_maybe_alike("x", "y", similarity) & _enough_shared(F.col("shared"), F.col("x.n"), F.col("y.n"))).select("a", "b"))
    compared = stored(_verified(stored(pairs, "head-pairs"), docs, distinct, id_col, text_col, similarity), "compared")

    linked = compared.select(F.col("a").alias("same"), F.col("b").alias("head"), F.lit(True).alias("linked"))
    judged = members.join(linked, ["same", "head"], "left").fillna(False, "linked")
    roots = compared.groupBy(F.col("a").alias("same")).agg(F.min("b").alias("root"))
    unlike = judged.where("not linked").select("key").distinct()
    rest = stored(judged.join(unlike, "key").join(signed, "same").join(roots, "same", "left")
                  .select("key", "same", "linked", "n", *_SIGNATURE, F.coalesce("root", "same").alias("root")), "unlike-lines")
    a, b = rest.where("not linked").alias("x"), rest.alias("y")
    others = (a.join(b, (F.col("x.key") == F.col("y.key")) & (F.col("x.same") != F.col("y.same"))
                     & (F.col("y.linked") | (F.col("x.same") > F.col("y.same")))
                     & (F.col("x.root") != F.col("y.root")) & _maybe_alike("x", "y", similarity))
              .groupBy(F.greatest("x.same", "y.same").alias("a"), F.least("x.same", "y.same").alias("b"))
              .agg(F.count(F.lit(1)).alias("shared"), F.min("x.n").alias("n"), F.min("y.n").alias("m"))
              .where(_enough_shared(F.col("shared"), F.col("n"), F.col("m"))).select("a", "b"))
    return compared.union(_verified(stored(others, "other-pairs"), docs, distinct, id_col, text_col, similarity))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Lines to remove: the id, ``line`` (from 0), and ``doc``, a hash of the id and the text.

    ``kept_id`` and ``kept_line`` tell which occurrence of its group stays: the
    one with the smallest id, and of those the first.  Lines are alike when
    edits change at most ``1 - similarity`` of the longer one.  Lines without
    letters or digits always stay.  Rows equal in id and text count as one
    document; a null id comes before all others.  Null and empty texts have no
    lines.  Lines of any length are compared whole; the time for two alike lines
    grows with the square of their length.
    """
    found = stored(_read_lines(docs, id_col, text_col, similarity), "lines")
    place = F.struct("id", "doc", "line")
    distinct = stored(found.groupBy("same").agg(F.min(place).alias("first"), *(F.min(c).alias(c) for c in ["n", *_SIGNATURE])), "distinct-lines")
    groups = connected_components(_links(docs, found, distinct, id_col, text_col, similarity)).withColumnRenamed("id", "same")
    group = F.coalesce("component", "same").alias("group")
    kept = (distinct.join(groups, "same", "left").groupBy(group).agg(F.min("first").alias("kept")))
    stays = distinct.join(groups, "same", "left").select("same", group).join(kept, "group").select("same", "kept")
    return (found.join(stays, "same").where(~place.eqNullSafe(F.col("kept")))
            .select(F.col("id").alias(id_col), "doc", "line", F.col("kept.id").alias("kept_id"), F.col("kept.line").alias("kept_line")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; rows of which no line is left go."""
    gone = repeated_lines(docs, id_col, text_col, similarity).groupBy("doc").agg(F.collect_set("line").alias("lines"))
    gone = gone.select(F.col("doc").alias("_doc"), F.col("lines").alias("_lines"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_lines", i))
    cut = docs.withColumn("_doc", F.xxhash64(id_col, text_col)).join(gone, "_doc", "left")
    return (cut.withColumn("_left", F.when(F.col("_lines").isNotNull(), kept)).where("_left is null or size(_left) > 0")
            .withColumn(text_col, F.when(F.col("_left").isNotNull(), F.array_join("_left", "\n")).otherwise(F.col(text_col)))
            .select(*docs.columns))
