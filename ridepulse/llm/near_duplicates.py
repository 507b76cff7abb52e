"""Near-duplicate documents by DartMinHash.

Each document is a weighted set: its runs of five words, weighted by how often they occur.  Hashed darts
fall on every unit of weight at exponentially spaced ranks; each dart belongs to one coordinate of the
signature, and a coordinate keeps its earliest dart.  Two documents share a coordinate with a
probability equal to their weighted Jaccard similarity.  Documents that agree on a band of coordinates
are compared exactly, and links of at least the threshold join documents into classes.

A bucket of similar documents is first joined along a few trees of most similar members, whose edges are
compared by text; a bucket too large for one task is dealt into parts for this.  Most buckets are one class
then.  In the others, every pair of members of different classes that can be linked is compared as well, so a
class is never split for want of a comparison; members of large buckets are paired by their rarest runs.

Texts with fewer than five words are one run; empty and null texts are copies of each other; repeated
rows are copies, and a row without an id is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.components import components, stored
from ridepulse.llm.words import Words, mix, slices, window_names, words_of

_DART, _UNIT = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def runs_of_words(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, name and number of occurrences of each distinct run, by text; a shorter text is one run."""
    names, row = words.names, words.row
    at, runs = window_names(names, words.first, size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [mix(names[a : a + n].cumsum(dtype=np.uint64)).sum(dtype=np.uint64) for a, n in zip(words.first[short], count[short], strict=True)]
    row, runs = np.append(row[at], short), np.append(runs, np.array(whole, np.uint64))
    order = np.lexsort((runs, row))
    row, runs = row[order], runs[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (runs[1:] != runs[:-1]))[: len(row)])
    return row[new], runs[new], np.diff(np.append(new, len(row)))


def dart_signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, size: int, reach: float = 4.0) -> np.ndarray:
    """`size` coordinates for each weighted set of whole weights; the empty set has zeros."""
    unit = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    cell, owner = mix(np.repeat(element, weight) + unit.astype(np.uint64) * _UNIT), np.repeat(row, weight)
    total = np.bincount(row, weight, rows)
    until = size * (np.log(size) + reach) / np.maximum(total, 1)
    rank, darts, turn = np.zeros(len(cell)), [], 0
    while len(cell):
        turn += 1
        dart = mix(cell + np.array([turn], np.uint64) * _DART)
        rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
        near = rank < until[owner]
        cell, owner, rank, dart = cell[near], owner[near], rank[near], dart[near]
        name = mix(dart)
        darts.append((owner * size + (name % np.uint64(size)).astype(np.int64), rank, name))
    earliest, signature = np.full(rows * size, np.inf), np.zeros(rows * size, np.uint64)
    for place, at, _ in darts:
        np.minimum.at(earliest, place, at)
    for place, at, name in darts:
        won = at == earliest[place]
        signature[place[won]] = name[won]
    signature, missed = signature.reshape(rows, size), np.isinf(earliest).reshape(rows, size).any(1) & (total > 0)
    if missed.any():
        again, mine = np.cumsum(missed) - 1, missed[row]
        signature[missed] = dart_signatures(again[row[mine]], element[mine], weight[mine], int(missed.sum()), size, 2 * reach + np.log(size))
    return signature


def similarities(left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """Weighted Jaccard similarity of the word runs of each pair of texts."""
    sides = [runs_of_words(words_of(side), size) for side in (left, right)]
    keys = [mix(runs + mix(row.astype(np.uint64))) for row, runs, _ in sides]
    _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(sides[0][0][a], np.minimum(sides[0][2][a], sides[1][2][b]), len(left))
    both = sum(np.bincount(row, weight, len(left)) for row, _, weight in sides)
    return np.where(both > 0, shared / np.maximum(both - shared, 1), 1.0)


def nearest_trees(marks: np.ndarray, least: float, trees: int) -> list[tuple[int, int]]:
    """Edges of some disjoint spanning forests of most similar marks (a row each), without edges under `least`."""
    edges, count = [], len(marks)
    used = [set() for _ in range(count)]
    for _ in range(min(trees, count - 1)):
        best, parent, outside, at = np.full(count, -1.0), np.zeros(count, np.int64), np.ones(count, bool), 0
        for _ in range(count - 1):
            outside[at] = False
            alike = (marks == marks[at]).mean(axis=1)
            alike[list(used[at])] = -1
            closer = alike > best
            best[closer], parent[closer] = alike[closer], at
            at = int(np.argmax(np.where(outside, best, -2)))
            if best[at] >= least:
                edges.append((int(parent[at]), at))
                used[at].add(int(parent[at]))
                used[int(parent[at])].add(at)
    return edges


def signed(docs: DataFrame, doc_id: str, text: str, run: int, bands: int, rows: int) -> DataFrame:
    """Each document's id, a digest of its text, one key per band of its signature, and a byte per coordinate."""
    named = docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.md5(F.coalesce(text, F.lit(""))).alias("digest"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            signature = dart_signatures(*runs_of_words(words_of(batch.column("text")), run), batch.num_rows, bands * rows)
            keys = np.zeros((batch.num_rows, bands), np.uint64)
            for k in range(rows):
                keys = mix(keys + signature[:, k * bands : (k + 1) * bands])
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * bands)
            marks = pa.array([mark.tobytes() for mark in signature.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64))), marks],
                ["doc_id", "digest", "bands", "mark"])

    return named.mapInArrow(sign, "doc_id long, digest string, bands array<long>, mark binary")


def _least_alike(threshold: float, coordinates: int) -> float:
    """The share of equal coordinates below which a similarity of `threshold` is ruled out (four standard errors)."""
    return threshold - 4 * np.sqrt(threshold * (1 - threshold) / coordinates)


def _marks(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("mark").to_pylist()), np.uint8).reshape(table.num_rows, -1)


def candidates(signatures: DataFrame, threshold: float, part_size: int = 1000, shared: int = 32, trees: int = 3) -> DataFrame:
    """Pairs (a, b) of doc_ids to compare, from rows of doc_id, bands and mark."""
    entries = signatures.select("doc_id", F.posexplode("bands").alias("band", "key"))
    full = entries.groupBy("band", "key").agg(F.count("*").alias("held"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("held > 1")
    parts = F.ceil(F.col("held") / part_size).cast("int")
    lot = F.pmod(F.xxhash64("doc_id", "band"), F.col("held"))
    # Buckets and the ids in them grow with the corpus, so neither is broadcast.
    dealt = entries.join(full.filter("held > 2").hint("merge"), ["band", "key"]).select(
        "band", "key", "doc_id", F.explode(F.when(lot < shared, F.sequence(F.lit(0), parts - 1)).otherwise(F.array((lot % parts).cast("int")))).alias("part"))
    dealt = dealt.join(signatures.select("doc_id", "mark").hint("merge"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        marks = _marks(table)
        ends = np.array(nearest_trees(marks, _least_alike(threshold, marks.shape[1]), trees), np.int64).reshape(-1, 2)
        ids = table.column("doc_id").to_numpy()
        return pa.table({"a": ids[ends].min(axis=1), "b": ids[ends].max(axis=1)})

    return full.filter("held = 2").select("a", "b").union(dealt.groupBy("band", "key", "part").applyInArrow(compare, "a long, b long")).distinct()


def split_buckets(signatures: DataFrame, roots: DataFrame) -> DataFrame:
    """band, key, held, doc_id and root of the members of buckets that hold several classes; roots has the class of each id that is not its own."""
    known = signatures.join(roots.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    entries = known.select("doc_id", "root", F.posexplode("bands").alias("band", "key"))
    split = entries.groupBy("band", "key").agg(F.count("*").alias("held"), F.min("root").alias("least"), F.max("root").alias("most"))
    return entries.join(split.filter("held > 2 AND least != most").select("band", "key", "held").hint("merge"), ["band", "key"])


def pairs_of_few(members: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Every pair (a, b) within small buckets that may be linked and whose classes differ."""
    met = members.join(signatures.select("doc_id", "mark").hint("merge"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        marks, ids, root = _marks(table), table.column("doc_id").to_numpy(), table.column("root").to_numpy()
        a, b = np.triu_indices(len(ids), 1)
        a, b = (side[root[a] != root[b]] for side in (a, b))
        close = (marks[a] == marks[b]).mean(axis=1) >= _least_alike(threshold, marks.shape[1]) if len(a) else np.zeros(0, bool)
        return pa.table({"a": np.minimum(ids[a], ids[b])[close], "b": np.maximum(ids[a], ids[b])[close]})

    return met.groupBy("band", "key").applyInArrow(compare, "a long, b long").distinct()


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs, the row of each, and the number of runs by row."""
    data = batch.column("units").to_pylist()
    total = np.array([len(units) // 8 for units in data], np.int64)
    return np.frombuffer(b"".join(data), np.uint64), np.repeat(np.arange(len(data)), total), total


def tallied(spelled: DataFrame, cells: int, task_bytes: int = 256 << 20) -> DataFrame:
    """How many runs fall into each hashed cell, and the least and greatest root that has one, as a row per cell and task.

    A task takes about task_bytes of runs, so texts that have runs in common are summed before they are shuffled.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.iinfo(np.int64)
        n, least, most = np.zeros(cells, np.int64), np.full(cells, limits.max), np.full(cells, limits.min)
        for batch in slices(batches, "units", 8 << 20):
            unit, owner, _ = _unpacked(batch)
            cell, root = (unit % np.uint64(cells)).astype(np.int64), batch.column("root").to_numpy()[owner]
            np.add.at(n, cell, 1)
            np.minimum.at(least, cell, root)
            np.maximum.at(most, cell, root)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, n[found], least[found], most[found])], ["cell", "n", "least", "most"])

    total = spelled.agg(F.coalesce(F.sum(F.octet_length("units")), F.lit(0))).first()[0]
    return spelled.coalesce(total // task_bytes + 1).mapInArrow(tally, "cell long, n long, least long, most long")


def pairs_by_rare_runs(members: DataFrame, texts: DataFrame, run: int, threshold: float, cells: int = 1 << 20) -> DataFrame:
    """Every pair (a, b) of members (doc_id, root) of different classes that can be linked, by an exact join on their rarest runs.

    With the runs of all texts in one order, two texts of at least `threshold` share one of the first runs of both; how
    many count follows from a text's size, and only those travel.  Any order finds all pairs.  This one begins with runs
    that one class alone has, which join nothing, then the rare ones, so members of a large bucket that have only common
    text in common seldom meet.  Runs are counted in a fixed number of hashed cells, so the counts fit every task.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            row, element, weight = runs_of_words(words_of(batch.column("text")), run)
            copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            unit, owner = mix(np.repeat(element, weight) + copy.astype(np.uint64) * _UNIT), np.repeat(row, weight)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            packed = pa.array([unit[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("root"), packed], ["doc_id", "root", "units"])

    spelled = stored(members.join(texts.dropDuplicates(["doc_id"]).hint("merge"), "doc_id").select("doc_id", "root", "text").mapInArrow(
        spell, "doc_id long, root long, units binary"), "runs")
    counts = tallied(spelled, cells).groupBy("cell").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")).filter("least != most").select("cell", "n").toArrow()
    held = np.zeros(cells, np.int64)
    held[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "units", 8 << 20):
            unit, owner, total = _unpacked(batch)
            known = held[(unit % np.uint64(cells)).astype(np.int64)]
            order = np.lexsort((unit, known, owner))
            place = np.arange(1, len(unit) + 1) - np.repeat(np.cumsum(total) - total, total)
            counted = total - np.ceil(total * threshold - 1e-6) + 1
            used = (known[order] > 0) & (place <= counted[owner])
            mine = pa.array(owner[used])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(mine), batch.column("root").take(mine), pa.array(total[owner[used]]), pa.array(place[used]),
                 pa.array(unit[order][used].view(np.int64))], ["doc_id", "root", "total", "place", "unit"])

    placed = stored(spelled.mapInArrow(begin, "doc_id long, root long, total long, place long, unit long"), "first-runs")
    mixed = placed.groupBy("unit").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least != most").select("unit")
    longer = placed.join(mixed.hint("merge"), "unit", "left_semi")
    first = lambda share: F.col("total") - F.ceil(F.col("total") * share - 1e-6) + 1
    shorter = longer.filter(F.col("place") <= first(2 * threshold / (1 + threshold)))
    side = lambda rows, name: rows.select("unit", *[F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "root", "total", "place")])
    # From the first shared run on, both texts must be long enough for all runs that a link has in common.
    common = F.ceil((F.col("total_s") + F.col("total_l")) * (threshold / (1 + threshold)) - 1e-6)
    room = F.least(F.col("total_s") - F.col("place_s"), F.col("total_l") - F.col("place_l")) + 1
    met = side(shorter, "s").join(side(longer, "l").hint("merge"), "unit").filter(
        (F.col("root_s") != F.col("root_l")) & (F.col("total_s") >= F.col("total_l") * threshold - 1e-6)
        & (room >= common) & (F.struct("total_s", "doc_id_s") < F.struct("total_l", "doc_id_l")))
    return met.select(F.least("doc_id_s", "doc_id_l").alias("a"), F.greatest("doc_id_s", "doc_id_l").alias("b")).distinct()


def linked(pairs: DataFrame, docs: DataFrame, run: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts in docs (doc_id, text) are at least `threshold` similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b", 1 << 20):
            close = similarities(batch.column("text_a"), batch.column("text_b"), run) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(close))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(needed.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidates")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, run: int = 5,
                           bands: int = 25, rows: int = 5, part_size: int = 1000, few: int = 32) -> DataFrame:
    """doc_id and class_id (the least id of its near duplicates, itself included) of every document.

    part_size bounds how many members of a bucket one group holds, and buckets of more than `few` are searched by
    rare runs in the end; neither changes the classes.
    """
    marks = stored(signed(docs, doc_id, text, run, bands, rows), "signatures")
    copies = marks.groupBy("digest").agg(F.min(F.struct("doc_id", "bands", "mark")).alias("first"))
    signatures = copies.select("first.*")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pairs = stored(candidates(signatures, threshold, part_size), "pairs")
    roots = components(linked(pairs, texts, run, threshold))
    members = stored(split_buckets(signatures, roots), "split-buckets")
    many = members.filter(F.col("held") > few).select("doc_id", "root").distinct()
    left = pairs_of_few(members.filter(F.col("held") <= few), signatures, threshold).union(pairs_by_rare_runs(many, texts, run, threshold)).distinct()
    left = stored(left.join(pairs.hint("merge"), ["a", "b"], "left_anti"), "pairs")
    if not left.isEmpty():
        roots = components(linked(left, texts, run, threshold).union(roots.select("id", "root")))
    copied = marks.select("doc_id", "digest").join(copies.select("digest", F.col("first.doc_id").alias("id")), "digest")
    return copied.join(roots, "id", "left").select("doc_id", F.coalesce("root", "id").alias("class_id"))
