"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Documents are sets of five-word shingles.  Each set gets a signature of minimum
hashes, and is posted under every (coordinate, value) pair it holds.  Two sets of
similarity 0.75 agree on three quarters of the coordinates on average; a pair is
a candidate if it agrees on at least ``LEAST_MATCHES``.

Posting lists are merged with prefixes and skips: pairs that no other set holds
are dropped, and the rest are ordered by list length.  Candidates with T matches
must meet in the prefix that leaves out each set's T - 1 longest lists, so lists
of frequent passages are skipped, not joined.  Sets that meet on a list have all
their coordinates compared, the skipped ones included, and the matches counted.

Only sets connected by candidate pairs have their texts fetched, in parts of
bounded size, and each candidate pair is confirmed on the full shingle sets.  A
comparison returns only links that connect something new, so a group of copies
gives one row per copy, not per pair.

Defined results for odd input: null, empty and wordless texts have no shingles
and no links; shorter texts are one shingle; equal sets are always linked; texts
are read whole; other texts under a repeated id are documents of their own; a
null id is the smallest only if a group has no other; an empty table gives an
empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopline.operators.components import components

WORDS = 5
COORDINATES = 64
# A pair of similarity 0.75 agrees on fewer coordinates than this with a probability below one in a million.
LEAST_MATCHES = 30
KEPT_WORDS = 400_000
# What one part of a group brings together, about: signatures to count matches, shingles to confirm links.
PART_SIGNATURES = 8_000
PART_SHINGLES = 1_000_000
# Ids sent to every executor at once, at most; beyond it texts are selected by a shuffled join.
BROADCAST_IDS = 2_000_000


class WordHashes(dict):
    """64-bit hashes of words, computed once per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as small letters."""
    words = (text or "").encode("utf-8").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(h))
    if not size:
        return h
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - size + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One number per coordinate: the coordinate, then the least 32-bit hash under its function."""
    least = np.full(COORDINATES, (1 << 32) - 1, np.uint64)
    for i in range(0, len(shingles), 2048):
        block = (shingles[i:i + 2048] * _FACTORS[:, None]) >> np.uint64(32)
        np.minimum(least, block.min(axis=1), out=least)
    return ((np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | least).astype(np.int64)


def sketched(text: Column) -> Column:
    """A struct of n_shingles, content (a 128-bit digest of the set) and posts (the signature)."""

    @F.arrow_udf("struct<n_shingles:long,content:binary,posts:array<long>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            sets = (shingle_set(t.as_py(), hashes) for t in texts)
            found = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), signature(s)) if len(s) else (0, None, None) for s in sets]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary()),
                 pa.array([f[2] for f in found], pa.list_(pa.int64()))], ["n_shingles", "content", "posts"])

    return sketch(text)


def connecting_links(signatures: np.ndarray, confirmed: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Group rows that agree on enough coordinates; return (first row of the group, other row) for each other row.

    ``confirmed`` says of a row and its candidates which of them are linked indeed.
    Every row is compared with those that no link has reached yet.
    """
    left, values, links = np.arange(len(signatures)), np.ascontiguousarray(signatures.T), []
    while len(left):
        first = int(left[0])
        reached, left, values = [first], left[1:], values[:, 1:]
        while reached and len(left):
            i = reached.pop()
            matches = (values == signatures[i][:, None]).sum(axis=0, dtype=np.uint8)
            near = np.flatnonzero(matches >= LEAST_MATCHES)
            if confirmed and len(near):
                near = near[confirmed(i, left[near])]
            if len(near):
                found = left[near].tolist()
                links += [(first, j) for j in found]
                reached += found
                left, values = np.delete(left, near), np.delete(values, near, axis=1)
    return links


def similarity_test(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """For ``connecting_links``: which candidates share at least ``percent`` of all shingles with a row."""
    sizes = np.array([len(s) for s in sets])
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start, held = np.cumsum(sizes) - sizes, np.zeros(len(places), bool)

    def confirmed(i: int, candidates: np.ndarray) -> np.ndarray:
        mine = places[start[i]:start[i] + sizes[i]]
        held[mine] = True
        shared = held[_gathered(places, start[candidates], sizes[candidates])]
        both = np.add.reduceat(shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64)
        held[mine] = False
        return 100 * both >= percent * (sizes[i] + sizes[candidates] - both)

    return confirmed


def _gathered(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices values[start:start + length], one after another."""
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return values[np.arange(len(shift)) + shift]


def prefix_posts(signatures: DataFrame) -> DataFrame:
    """Post (post, node) for the prefix of every set that can have a partner at all."""
    posts = signatures.select("node", F.explode("posts").alias("post"))
    lists = posts.groupBy("post").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    held = posts.join(lists, "post").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("size", "post"))).alias("held"))
    return held.where(F.size("held") >= LEAST_MATCHES) \
        .select("node", F.explode(F.slice("held", 1, F.size("held") - (LEAST_MATCHES - 1))).alias("p")) \
        .select("node", "p.post")


def in_parts(groups: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Add ``tile`` to the members (node, component) of groups, so every two members share one.

    A group of more than ``limit`` in weight is dealt into parts.  One part is a tile
    of its own; of several, each makes a tile with each other one.
    """
    parts = groups.groupBy("component").agg(F.ceil(F.sum(weight) / limit).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (F.col("parts") == 1) | (k != part))
    return groups.join(parts, "component").select("node", "component", "posts", F.explode(
        F.transform(others, lambda k: F.struct(F.least(k, part).alias("i"), F.greatest(k, part).alias("j")))).alias("tile"))


def _signatures(group: pa.Table) -> np.ndarray:
    return group["posts"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES).astype(np.uint32)


def _links(group: pa.Table, links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table({name: group["node"].take(pa.array(rows, pa.int64())) for name, rows in (("a", a), ("b", b))})


def candidate_groups(signatures: DataFrame) -> DataFrame:
    """Sets connected by candidate pairs, (node, component); matches are counted before any text is read."""
    posts = prefix_posts(signatures).checkpoint()
    firsts = posts.groupBy("post").agg(F.min("node").alias("first"))
    met = components(posts.join(firsts, "post").select(F.col("node").alias("a"), F.col("first").alias("b")))
    members = met.join(signatures.select("node", "posts"), "node")

    def count(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        return _links(group, connecting_links(_signatures(group)))

    return components(in_parts(members, F.lit(1), PART_SIGNATURES).groupBy("component", "tile").applyInArrow(
        count, "a long, b long"))


def similar_sets(texts: DataFrame, signatures: DataFrame, percent: int = 75) -> DataFrame:
    """Confirmed links (a, b) between distinct sets, enough to connect all that are connected.

    ``texts`` has doc, text_key and text; ``signatures`` has one row per set:
    node (a number for it), doc and text_key of a text that has it, n_shingles and posts.
    """
    groups = candidate_groups(signatures).join(signatures, "node").checkpoint()
    tiles = in_parts(groups, F.col("n_shingles"), PART_SHINGLES)
    wanted = groups.select(F.col("doc").alias("of"), F.col("text_key").alias("of_key"), "node")
    wanted = F.broadcast(wanted) if wanted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else wanted

    def link(group: pa.Table) -> pa.Table:
        group, hashes = group.sort_by("node"), WordHashes()
        sets = [shingle_set(t.as_py(), hashes) for t in group["text"]]
        return _links(group, connecting_links(_signatures(group), similarity_test(sets, percent)))

    # Rows that repeat a document bring its text once.
    chosen = texts.join(wanted, F.col("doc").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key"))) \
        .select("node", "text").dropDuplicates(["node"])
    return chosen.join(tiles, "node").groupBy("component", "tile").applyInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """One row per document: doc, text_key, n_shingles, and the first (doc, text_key) of its group."""
    texts = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    sketches = texts.select("doc", "text_key", sketched(F.col("text")).alias("s")).select("doc", "text_key", "s.*").checkpoint()
    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "text_key")
    sets = sketches.where("content is not null").groupBy("content").agg(F.min(place).alias("first"))
    signatures = sketches.join(sets.select("content", "first.doc", "first.text_key").withColumnsRenamed({"doc": "d", "text_key": "k", "content": "c"}),
                               (F.col("content") == F.col("c")) & F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))) \
        .select("content", "doc", "text_key", "n_shingles", "posts").dropDuplicates(["content"]).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    found = components(similar_sets(texts, signatures, percent))
    classes = sets.join(signatures.select("content", "node"), "content").join(found, "node", "left") \
        .select("content", "first", F.coalesce("component", "node").alias("component")).checkpoint()
    firsts = classes.groupBy("component").agg(F.min("first").alias("first"))
    classes = classes.select("content", "component").join(firsts, "component").select("content", "first")
    return sketches.select("doc", "text_key", "n_shingles", "content").join(classes, "content", "left") \
        .select("doc", "text_key", "n_shingles", F.coalesce("first", place).alias("first"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable over links), kept."""
    first = F.col("first")
    return _grouped(docs, doc_id, text, percent).select(
        F.col("doc").alias("doc_id"), "n_shingles", first["doc"].alias("component_id"),
        (first["doc"].eqNullSafe(F.col("doc")) & (first["text_key"] == F.col("text_key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One document of each group of linked documents, all columns as they were."""
    first = F.col("first")
    losers = _grouped(docs, doc_id, text, percent).where(
        ~(first["doc"].eqNullSafe(F.col("doc")) & (first["text_key"] == F.col("text_key")))).select("doc", "text_key").distinct()
    return docs.join(losers, docs[doc_id].eqNullSafe(losers["doc"]) & (F.xxhash64(docs[text]) == losers["text_key"]), "left_anti")
