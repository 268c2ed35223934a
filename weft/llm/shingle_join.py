"""Exact Jaccard join of documents by parity sketches.

A text's set of word n-grams is XOR-hashed into a sketch of parity bits: two
sketches differ in at most as many bits as the sets differ in members.  Linked
sets of similar size differ in at most D members, so of more than D blocks of
the sketch at least one agrees.  Documents are joined on such blocks, compared
by a short sketch, and at last by their sets.  Groups of near copies are
compared tile by tile; only counts and the links that join components are passed on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from weft.llm.words import ascii_lower
from weft.operators.graph_iterative import star_components
from weft.session import Scratch

WORDS = 4                # words of a shingle, unless told otherwise
SIMILAR = 0.85           # Jaccard similarity from which documents link, unless told otherwise
SHORT_BITS = 1024        # least bits of the short sketch
TILE_MEMBERS = 1024      # documents of a group compared with as many others in one task
TILE_SHINGLES = 1 << 20  # shingles of a group in half a tile of the exact comparison
_COLUMNS = 1 << 14       # shared shingles that are compared at a time
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(words: np.ndarray, length: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, or of the whole text if it is shorter."""
    h = words.astype(np.int64).view(np.uint64)
    if not len(h):
        return h
    n = min(length, len(h))
    runs = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        runs = _mixed(runs + h[i:len(h) - n + 1 + i])
    return np.unique(runs)


def _exact(similarity: float) -> Fraction:
    """The similarity as it is written, so 0.8 is four fifths and not the nearest binary number."""
    least = Fraction(str(similarity)).limit_denominator(1_000_000)
    if not 0 < least <= 1:
        raise ValueError(f"the least similarity is {similarity}, not above 0 and at most 1")
    return least


def may_differ(a, b, least: Fraction):
    """Most members in which linked sets of sizes a and b differ: |A & B| >= least |A | B|."""
    part, whole = least.as_integer_ratio()
    return (whole - part) * (a + b) // (whole + part)


def _band(size: int) -> tuple[int, int]:
    """The size band [start, end) that holds ``size``; each band ends a quarter higher than it starts."""
    start, end = 1, 2
    while size >= end:
        start, end = end, end + end // 4 + 1
    return start, end


def block_keys(shingles: np.ndarray, similarity: float = SIMILAR) -> np.ndarray:
    """Keys of which any two linked documents share at least one, and documents without a common shingle none.

    A pair is looked for in the band of its smaller set, so a set also takes
    part in every band below its own that holds sets it can link with.
    """
    size, keys, least = len(shingles), [], _exact(similarity)
    part, whole = least.as_integer_ratio()
    bands = [_band(size)]
    while (start := bands[-1][0]) > 1 and part * size <= whole * (start - 1):
        bands.append(_band(start - 1))
    sparse = False
    for low, high in bands:
        most = may_differ(high - 1, (high - 1) * whole // part, least)
        blocks = most + 2 + most // 8
        block = (shingles % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        used, first = np.unique(block[order], return_index=True)
        parity = np.bitwise_xor.reduceat(_mixed(shingles[order]), first)
        keys.append(_mixed(_mixed(parity + np.uint64(low)) + used.astype(np.uint64)))
        # At least blocks - most blocks agree.  If fewer than that are empty, one that isn't empty agrees.
        sparse |= len(used) <= most
    if sparse:
        # Linked sets may agree in empty blocks alone, but only if both are sparse.  Then they share one of their
        # smallest shingles: of all but the last ceil(similarity * size) - 1, at least one is common.
        keys.append(_mixed(shingles[:size + (-part * size) // whole + 1] ^ _MIX))
    return np.concatenate(keys)


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits of a set.  There are at least as many as members, so unrelated sets differ in about half of them."""
    bits = max(SHORT_BITS, 1 << (len(shingles) - 1).bit_length())
    found = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(found.astype(np.uint8)).view(np.uint64)


def _profile(batches: Iterable[pd.DataFrame], length: int, similarity: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(np.asarray(words), length) for words in batch["words"]]
        yield pd.DataFrame({
            "id": batch["id"], "n": [len(s) for s in sets],
            "s1": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
            "s2": [int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets],
            "sketch": [short_sketch(s).view(np.int64) for s in sets],
            "keys": [block_keys(s, similarity).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]})


def _near_pairs(sizes: np.ndarray, sketches: list[np.ndarray], least: Fraction) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of sets whose sketches allow a link, as a row and its partners.

    A longer sketch is folded to the length of a shorter one: its halves, taken
    together, are the parities of half as many bits.
    """
    widths = np.array([len(s) for s in sketches])
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        first, levels = len(at), [np.array([sketches[i] for i in at])]
        for wider in np.unique(widths[(widths > width) & (widths * float(least) <= 2 * width)]).tolist():
            rows = np.flatnonzero(widths == wider)
            bits = np.array([sketches[i] for i in rows])
            while bits.shape[1] > width:
                bits = bits[:, :bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2:]
            at, levels = np.concatenate([at, rows]), [*levels, bits]
        bits = np.vstack(levels)
        for k in range(min(first, len(at) - 1)):
            apart = np.bitwise_count(bits[k + 1:] ^ bits[k]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(apart <= may_differ(sizes[at[k]], sizes[at[k + 1:]], least))
            if len(near):
                yield int(at[k]), at[k + 1 + near]


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members the sets of each pair share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    inside = shared[column]
    owner, column = owner[inside], (np.cumsum(shared) - 1)[column[inside]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros(len(left), np.int64)
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        width = min(_COLUMNS, -(-(int(column[-1]) + 1 - start) // 64) * 64)
        held = np.zeros((len(sets), width), np.uint8)
        held[owner[low:high], column[low:high] - start] = 1
        bits = np.packbits(held, axis=1).view(np.uint64)
        for k in range(0, len(left), 4096):
            met = bits[left[k:k + 4096]] & bits[right[k:k + 4096]]
            both[k:k + 4096] += np.bitwise_count(met).sum(axis=1, dtype=np.int64)
    return both


class _Roots:
    """Components of a tile's rows."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def of(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, left: Iterable[int], right: Iterable[int]) -> None:
        for i, j in zip(left, right):
            self.parent[self.of(j)] = self.of(i)

    def stars(self, ids: np.ndarray) -> pd.DataFrame:
        """Each row's id and that of the row that stands for its component."""
        return pd.DataFrame({"a": ids, "b": ids[[self.of(i) for i in range(len(ids))]]}, dtype="int64")


def _sketch_links(tile: pd.DataFrame, least: Fraction) -> pd.DataFrame:
    """Stars that connect all documents of the tile which their sketches allow to link."""
    sketches = [np.asarray(s, np.int64).view(np.uint64) for s in tile["sketch"]]
    roots = _Roots(len(tile))
    for i, near in _near_pairs(tile["n"].to_numpy(), sketches, least):
        roots.join([i] * len(near), near.tolist())
    stars = roots.stars(tile["id"].to_numpy())
    return stars[stars["a"] != stars["b"]]


def _sketch_pairs(members: DataFrame, least: Fraction) -> DataFrame:
    """The same for groups of two, by far the most frequent ones, without a task-side function."""
    pairs = members.groupBy("group").agg(
        F.max("id").alias("a"), F.min("id").alias("b"), F.sum("n").alias("n"),
        F.max_by("sketch", "id").alias("x"), F.min_by("sketch", "id").alias("y"))
    shorter = F.least(F.size("x"), F.size("y"))

    def xor(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda a, b: a.bitwiseXOR(b))

    def folded(sketch: str) -> Column:
        return F.when(F.size(sketch) == 2 * shorter, xor(F.slice(sketch, F.lit(1), shorter), F.slice(sketch, shorter + 1, shorter))
                      ).otherwise(F.col(sketch))

    # Null, and left to the exact comparison, where one sketch is more than twice as long as the other.
    apart = F.aggregate(xor(folded("x"), folded("y")), F.lit(0), lambda t, d: t + F.bit_count(d))
    part, whole = least.as_integer_ratio()
    return pairs.filter(F.coalesce(apart, F.lit(0)) * (whole + part) <= F.col("n") * (whole - part)).select("a", "b")


def _set_links(key: tuple, tile: pd.DataFrame, least: Fraction) -> pd.DataFrame:
    """Per document of the tile: how many it links with there, and stars that connect all linked ones.

    Pairs inside one block belong to that block's own tile.
    """
    tile = tile.drop_duplicates(["id", "shingles"])      # of a row that is there several times
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
    ids, sizes, copies, own = (tile[c].to_numpy() for c in ("id", "n", "copies", "own"))
    found = list(_near_pairs(sizes, [short_sketch(s) for s in sets], least))
    links, roots, (part, whole) = np.zeros(len(tile), np.int64), _Roots(len(tile)), least.as_integer_ratio()
    if found:
        left, right = np.repeat([i for i, _ in found], [len(near) for _, near in found]), np.concatenate([near for _, near in found])
        wanted = ((own[left] != own[right]) | (key[1] == key[2])) & (ids[left] != ids[right])
        left, right = left[wanted], right[wanted]
        both = _common(sets, left, right)
        linked = whole * both >= part * (sizes[left] + sizes[right] - both)
        left, right = left[linked], right[linked]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots.join(left.tolist(), right.tolist())
    return roots.stars(ids).assign(links=links)[links > 0]


def _tiles(members: DataFrame, blocks: Column) -> DataFrame:
    """Copies of each member for every pair of its group's blocks that it belongs to: columns i and j."""
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("own", own)
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other"))


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def join_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WORDS,
                   similarity: float = SIMILAR) -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and ``n_links``.

    Words are what stands between white space, with A-Z lower-cased, and
    ``length`` words in a row are a shingle.  Two documents link when their
    shingle sets have a Jaccard similarity of at least ``similarity``; ``n_links`` counts the other documents that
    a document links with directly.  Texts without a word have no shingles and link with nothing.
    Ids are integers; rows that repeat an id are linked by it, and rows
    without an id link with nothing.
    """
    least = _exact(similarity)
    scratch = Scratch(docs.sparkSession, "shingles")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    profiles = scratch.store(texts.select("id", _word_hashes(F.col("body")).alias("words")).mapInPandas(
        lambda batches: _profile(batches, length, similarity), "id long, n long, s1 long, s2 long, sketch array<long>, keys array<long>"))
    # Equal sets are one member from here on.
    sets = scratch.store(profiles.filter("n > 0 and id is not null").groupBy("n", "s1", "s2")
                         .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    distinct = profiles.join(sets.select(F.col("first").alias("id"), "n", "s1", "s2", "copies"), ["id", "n", "s1", "s2"])
    by_key = Window.partitionBy("key")
    # Blocks that the same documents share are one candidate group.
    groups = scratch.store(
        distinct.select("id", F.explode("keys").alias("key"))
        .select("id", F.count(F.lit(1)).over(by_key).alias("size"), F.bit_xor(F.xxhash64("id")).over(by_key).alias("group"))
        .filter("size > 1").distinct())
    sketched = distinct.select("id", "n", "sketch")
    near = (_tiles(groups.filter("size > 2"), F.ceil(F.col("size") / TILE_MEMBERS).cast("int")).join(sketched, "id")
            .groupBy("group", "size", "i", "j").applyInPandas(lambda tile: _sketch_links(tile, least), "a long, b long")
            .unionByName(_sketch_pairs(groups.filter("size = 2").join(sketched, "id"), least)).distinct())
    members = scratch.store(star_components(near).withColumnRenamed("node", "id"))

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(np.asarray(words), length) for words in batch["words"]]
            yield pd.DataFrame({"id": batch["id"], "component": batch["component"], "blocks": batch["blocks"],
                                "copies": batch["copies"], "n": [len(s) for s in found], "shingles": [s.tobytes() for s in found]})

    members = members.join(distinct.select("id", "n", "copies"), "id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n") / TILE_SHINGLES, F.count(F.lit(1)) / TILE_MEMBERS)).cast("int").alias("blocks"))
    loaded = (texts.join(members.drop("n").join(sizes, "component"), "id")
              .select("id", "component", "blocks", "copies", _word_hashes(F.col("body")).alias("words"))
              .mapInPandas(hashed, "id long, component long, blocks int, copies long, n long, shingles binary"))
    links = scratch.store(_tiles(loaded, F.col("blocks")).groupBy("component", "i", "j")
                          .applyInPandas(lambda key, tile: _set_links(key, tile, least), "a long, b long, links long"))
    found = star_components(links.select("a", "b")).withColumnRenamed("node", "first")
    counted = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    labelled = scratch.store(sets.join(found, "first", "left").join(counted, "first", "left").select(
        "n", "s1", "s2", F.coalesce("component", "first").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    result = profiles.select("id", "n", "s1", "s2").join(labelled, ["n", "s1", "s2"], "left")
    scratch.drop_all_but(profiles, labelled)
    known = F.col("id").isNotNull()
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                         F.coalesce(F.when(known, F.col("component")), "id").alias("component_id"),
                         F.coalesce(F.when(known, F.col("links")), F.lit(0)).alias("n_links"))
