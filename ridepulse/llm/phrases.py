"""Phrases whose words stand together more often than apart, from a weighted graph of word runs.

Texts are cut into pieces at punctuation and line ends.  Every run of the longest size is an edge between the
two overlapping runs that it begins and ends with, and edges are counted once for the whole corpus.  Shorter
runs are never counted in the texts: as many pass a node as its outgoing edges carry, and those that end with
their piece are added as an edge of their own.  A node that one edge carries on is the inside of a path; it is
merged into the longer phrase.

Null and empty texts have no words, repeated rows count each, and rows without a group are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.components import stored
from ridepulse.llm.words import mix, slices, split_bytes, text_bytes

#: Every byte in lower case; those that end a piece become line ends.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[list(b".,;:!?\n\x0b\f\r")] = 10


def _size(phrase: str) -> Column:
    return F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1


def _counted(texts: pa.Array, group: np.ndarray, groups: int, longest: int) -> tuple[pa.Array, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """The distinct words and their hashes; and of each distinct run its words by number (-1: none), a row that holds it, and its count.

    Numbers of words and rows have 32 bits, as these arrays are most of a task's memory.
    """
    data, offsets = text_bytes(texts)
    words = split_bytes(_BYTES[data], offsets)
    names, first, word = np.unique(words.names, return_index=True, return_inverse=True)
    named = pa.array([words.data[words.start[k] : words.end[k]].tobytes().decode() for k in first], pa.string())
    word, row = word.astype(np.int32), words.row.astype(np.int32)
    piece = np.searchsorted(np.flatnonzero(words.data == 10), words.start).astype(np.int32) + row
    del data, words
    run, bound, parts = group[row].astype(np.int64), groups, []
    _, one, times = np.unique(run, return_index=True, return_counts=True)
    found = [([], row[one], times)]
    for k in range(longest):
        part = np.full(len(word), -1, np.int32)
        same = np.flatnonzero(piece[k:] == piece[: max(0, len(piece) - k)])
        part[same] = word[same + k]
        del same
        if bound * (len(named) + 1) >= 1 << 62:
            run, bound = np.unique(run, return_inverse=True)[1], len(run)
        run *= len(named) + 1
        run += part
        run += 1
        bound *= len(named) + 1
        parts.append(part)
        if k != longest - 2:
            _, one, times = np.unique(run, return_index=True, return_counts=True)
            # A run that ends early is counted with the runs of its own length, or as a node that nothing follows.
            whole = parts[min(k, longest - 2)][one] >= 0
            found.append(([p[one[whole]] for p in parts], row[one[whole]], times[whole]))
    columns = [np.concatenate([p[k] if k < len(p) else np.full(len(at), -1, np.int32) for p, at, _ in found]) for k in range(longest)]
    return named, names, columns, np.concatenate([at for _, at, _ in found]), np.concatenate([n for _, _, n in found])


def _runs(texts: pa.Array, groups: pa.Array, longest: int) -> pa.RecordBatch:
    """part, run and n: edges of the graph of these texts, and flows through shorter runs.

    One run of up to `longest` words starts at each word; one that its piece cuts short ends there.  Runs shorter
    than a node have the sum of what starts with them, and the empty run has all words.  A run is written after
    its group and a tab, with a line end after its node; runs with the same node have the same part.
    """
    groups = groups.dictionary_encode()
    named, names, columns, at, n = _counted(texts, groups.indices.to_numpy(), len(groups.dictionary), longest)
    node = np.zeros(len(at), np.uint64)
    for column in columns[:-1]:
        node = mix(node + np.append(names, np.uint64(0))[column])
    part = pa.array((node >> np.uint64(44)).astype(np.int32))
    del node
    group = groups.dictionary.take(groups.indices.take(pa.array(at)))
    head, *others = [named.take(pa.array(column, mask=column < 0)) for column in columns]
    held = pc.binary_join_element_wise(head.fill_null(""), *others[:-1], " ", null_handling="skip")
    runs = pc.binary_join_element_wise(pc.binary_join_element_wise(group, held, "\t"), others[-1], "\n", null_handling="skip")
    return pa.RecordBatch.from_arrays([part, runs, pa.array(n, pa.int64())], ["part", "run", "n"])


def edges(docs: DataFrame, text: str, group: Column, longest: int) -> DataFrame:
    """part, run and n for every few megabytes of text (see `_runs`), all runs of a node in one partition."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 12 << 20):
            yield _runs(batch.column("text"), batch.column("grp"), longest)

    return docs.select(F.url_encode(group).alias("grp"), F.col(text).alias("text")).filter("grp IS NOT NULL").mapInArrow(count, "part int, run string, n long").repartition("part")


def phrase_counts(docs: DataFrame, text: str, group: Column, longest: int = 3, least: int = 10) -> DataFrame:
    """grp, phrase and n for all phrases of up to `longest` words that occur `least` times; the empty phrase counts all words."""
    runs = edges(docs, text, group, longest)
    # The condition is tied to the count, so that both levels read the same shuffled runs.
    carried = runs.groupBy("part", "run").agg(F.sum("n").alias("n")).filter(F.when(F.contains("run", F.lit("\n")), F.col("n")) >= least)
    flow = runs.groupBy("part", F.substring_index("run", "\n", 1).alias("run")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    counts = carried.select("run", "n").union(flow.select("run", "n"))
    grp, phrase = F.substring_index("run", "\t", 1), F.translate(F.substring_index("run", "\t", -1), "\n", " ")
    return stored(counts.select(F.url_decode(grp).alias("grp"), phrase.alias("phrase"), "n"), "phrase-counts")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more at their weakest cut: a occurrences, l and r of its two parts, and the score.

    The score is floor(1000000 * a * a / (l * r)), computed exactly; of equal cuts the first counts.
    """
    part = lambda name, count: counts.select("grp", F.col("phrase").alias(name), F.col("n").alias(count))
    size = _size("phrase")
    cuts = counts.withColumn("size", size).filter("size > 1").select("grp", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(part("head", "l"), ["grp", "head"]).join(part("tail", "r"), ["grp", "tail"])
    exact = F.expr("(1000000BD * CAST(a AS DECIMAL(14)) * CAST(a AS DECIMAL(14))) DIV (CAST(l AS DECIMAL(14)) * CAST(r AS DECIMAL(14)))")
    weakest = cuts.withColumn("score", exact).groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("grp", "phrase", "a", "cut.l", "cut.r", "cut.score")


def merged_into_longer(counts: DataFrame, share: float = 0.5) -> DataFrame:
    """grp and phrase of those that a longer phrase holds in at least `share` of their occurrences."""
    long = counts.withColumn("size", _size("phrase")).filter("size > 2")
    starts = lambda length: F.sequence(F.lit(1), F.col("size") - length + 1)
    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        starts(length), lambda k: F.array_join(F.slice(F.split("phrase", " "), k, length), " "))))
    most = long.select("grp", F.explode(inside).alias("phrase"), "n").groupBy("grp", "phrase").agg(F.max("n").alias("most"))
    return counts.join(most, ["grp", "phrase"]).filter(F.col("most") >= F.col("n") * share).select("grp", "phrase")


def collocations(docs: DataFrame, group: Column, text: str = "text", longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The `top` phrases of each group: grp, rank, phrase, a, l, r, n (words of the group) and score."""
    counts = phrase_counts(docs, text, group, longest, least)
    totals = counts.filter("phrase = ''").select("grp", "n")
    free = scored(counts).join(merged_into_longer(counts), ["grp", "phrase"], "left_anti")
    best = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "grp").select("grp", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
