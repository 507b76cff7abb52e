"""Keep documents that look like their own language and source, by thresholds learned from all of them.

Each document is measured once; mergeable KLL quantile sketches of the measures per language and
source give upper fences, which are joined back to the documents.  No cutoff is fixed: a source of
tables tolerates the symbols that a source of prose does not.

Null texts are empty, a null language or source is the unnamed one, repeated rows each get their own
verdict, and columns beyond the named ones are carried along unless a measure has their name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.words import mix, slices, span_names, split_bytes, text_bytes, window_names

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
#: What the sketches hold per document, with the least spread that counts as one step between documents.
RATES = {
    "symbol_rate": ("n_symbols / n_words", 0.05),
    "word_length": ("word_chars / n_words", 0.3),
    "dup_line_rate": ("n_dup_lines / n_lines", 0.1),
    "repeat_rate": ("n_repeat_words / n_words", 0.05),
}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it equals an earlier one, and whether it equals any other."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return later, counts[inverse] > 1


def measure_texts(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """MEASURES of each text: words, their code points, symbols, repeated lines, words in repeated windows, lines."""
    data, offsets = text_bytes(column)
    words = split_bytes(data, offsets)
    row, rows = words.row, len(offsets) - 1
    within = lambda at: np.diff(np.searchsorted(at, offsets))
    per_row = lambda rows_of, weights=None: np.bincount(rows_of, weights, rows).astype(np.int64)

    feeds = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    line_row = np.repeat(np.arange(rows), within(feeds) + 1)
    line_end = np.append(line_start[1:], len(data) + 1) - 1
    line_end[np.cumsum(within(feeds) + 1) - 1] = offsets[1:]
    worded = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_row, lines = line_row[worded], span_names(data, line_start[worded], line_end[worded])
    later, _ = _repeats(mix(lines + mix(line_row.astype(np.uint64))))

    at, windows = window_names(words.names, words.first, window)
    _, twice = _repeats(mix(windows + mix(row[at].astype(np.uint64))))
    cover = np.zeros(len(row) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + window, -1)

    return {
        "n_words": np.diff(words.first),
        "word_chars": per_row(row, words.end - words.start) - within(np.flatnonzero((data & 0xC0) == 0x80)),
        "n_symbols": within(np.flatnonzero(_SYMBOL[data])),
        "n_dup_lines": per_row(line_row[later]),
        "n_repeat_words": per_row(row[np.cumsum(cover)[:-1] > 0]),
        "n_lines": per_row(line_row),
    }


def measured(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The carried columns (default: all) of each document with its MEASURES and base verdict."""
    carry = [c for c in (docs.columns if carry is None else carry) if c not in (*MEASURES, "base_failed", *RATES)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure_texts(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carry), *(pa.array(found[m], pa.int64()) for m in MEASURES)], [*carry, *MEASURES])

    kept = docs.select(*dict.fromkeys([*carry, text]))
    schema = T.StructType([*(kept.schema[c] for c in carry), *(T.StructField(m, T.LongType()) for m in MEASURES)])
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return kept.mapInArrow(measure, schema).withColumn("base_failed", base_failed).withColumns(
        {name: F.when(~base_failed, F.expr(rate)) for name, (rate, _) in RATES.items()})


def fences(measures: DataFrame, lang: str, source: str, steps: float, least_docs: int) -> DataFrame:
    """Upper fence of each rate per language and source: third quartile plus `steps` interquartile ranges.

    A source with under least_docs measured documents uses its language's merged sketch.
    """
    sketches = measures.filter(~F.col("base_failed")).groupBy(lang, source).agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES))
    by_lang = sketches.groupBy(F.col(lang).alias("_lang")).agg(*(F.kll_merge_agg_double(r).alias(f"{r}_lang") for r in RATES))

    def fence(rate: str, spread: float) -> F.Column:
        sketch = F.when(F.col("docs") >= least_docs, F.col(rate)).otherwise(F.col(f"{rate}_lang"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + steps * F.greatest(high - low, F.lit(spread))).alias(f"{rate}_fence")

    return sketches.join(by_lang, F.col(lang) == F.col("_lang")).select(
        F.col(lang).alias("_lang"), F.col(source).alias("_source"), *(fence(r, s) for r, (_, s) in RATES.items()))


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                     carry: list[str] | None = None, steps: float = 4.0, least_docs: int = 100) -> DataFrame:
    """Carried columns, MEASURES, the rates, base_failed and kept: within every fence of its language and source."""
    carry = docs.columns if carry is None else carry
    named = docs.withColumns({"_lang_key": F.coalesce(lang, F.lit("")), "_source_key": F.coalesce(source, F.lit(""))})
    keys = ["_lang_key", "_source_key"]
    limits = fences(measured(named, text, keys), *keys, steps, least_docs)
    judged = measured(named, text, [*carry, *keys]).join(
        limits, (F.col("_lang_key") == F.col("_lang")) & (F.col("_source_key") == F.col("_source")), "left")
    inside = ~F.col("base_failed")
    for rate in RATES:
        inside = inside & F.coalesce(F.col(rate) <= F.col(f"{rate}_fence"), F.lit(True))
    return judged.withColumn("kept", inside).drop(*keys, "_lang", "_source", *(f"{r}_fence" for r in RATES))
