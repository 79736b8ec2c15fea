"""Detect benchmark contamination in documents with a prefix-filtered set join.

A *window* is a sequence of consecutive words in a benchmark item, represented as a set of shingles
and their positions. A document contains the window only if it contains all of those shingles, so
the join prefix is a single shingle: the rarest in the corpus. Each match gives a candidate position
for the window. Candidates that extend outside the document are dropped, and the rest are verified
word by word.

A benchmark below the size threshold is indexed once and sent to the tasks. A larger one stays in a
DataFrame and is joined to the documents' shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    change_mask,
    segment_ids,
    chunk_by_cost,
    concat_ranges,
)
from bedwave.llm.frames import (
    Batches,
    wrap_rows,
    chunk_batches,
    sum_partition_vectors,
    unwrap_rows,
    with_text_columns,
)
from bedwave.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    ngram_hashes,
    shingles,
    split_words,
)
from bedwave.sources.storage import materialize

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 200_000
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_HITS_SCHEMA = {"n_words": "bigint", "spans": _SPANS_TYPE, "items": "array<string>"}


@dataclass(frozen=True)
class OverlapRule:
    """Settings for contamination detection.

    Attributes:
        window_words: window length in words. A shorter item forms a single window.
        percent: minimum percentage of words in matched windows for a document to be contaminated.
        shard_bytes: size threshold for indexing the benchmark on the driver and sending it to
            tasks. A larger benchmark uses a distributed join, with the same results.
    """

    window_words: int = 13
    percent: int = 5
    shard_bytes: int = 16 * 1024 * 1024


class _BenchmarkWindows:
    """Distinct benchmark windows, each mapped to the items that contain it."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
        self.words = words.hashes()
        self.item_ids = items["item_id"].combine_chunks()
        window_hashes, offsets = shingles(self.words, words.counts, window_words)
        order = np.argsort(window_hashes, kind="stable")
        group_starts = np.flatnonzero(change_mask(window_hashes[order]))
        self.holders = segment_ids(np.diff(offsets))[order]
        self.holder_bounds = np.append(group_starts, len(order))
        self.starts = concat_ranges(words.bounds[:-1], np.diff(offsets))[
            order[group_starts]
        ]
        self.lengths = np.minimum(words.counts, window_words)[
            self.holders[group_starts]
        ]
        self.widths = np.unique(np.minimum(self.lengths, _SHINGLE_WORDS)).tolist()

    def shingles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each offset, the ids of the windows with a shingle there, and the shingle hashes."""
        for width in self.widths:
            hashes = ngram_hashes(self.words, width)
            has_width = np.minimum(self.lengths, _SHINGLE_WORDS) == width
            for offset in range(self.lengths[has_width].max() - width + 1):
                window_ids = np.flatnonzero(
                    has_width & (offset + width <= self.lengths)
                )
                yield offset, window_ids, hashes[self.starts[window_ids] + offset]


def _shingle_frequencies(
    docs: DataFrame, windows: _BenchmarkWindows
) -> tuple[HashIndex, np.ndarray]:
    """Count occurrences of each benchmark shingle across the benchmark and all documents."""
    widths = windows.widths
    item_shingles = [ngram_hashes(windows.words, width) for width in widths or [1]]
    unique_shingles, item_counts = np.unique(
        np.concatenate(item_shingles), return_counts=True
    )
    shingle_index = HashIndex(unique_shingles)

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(shingle_index), np.int64)
        for batch in chunk_batches(batches):
            hashes = split_words(batch["text"], PUNCTUATION_SPLIT_TABLE).hashes()
            for width in widths:
                np.add.at(
                    counts, shingle_index.matches(ngram_hashes(hashes, width))[1], 1
                )
        return counts

    return shingle_index, item_counts + sum_partition_vectors(
        docs.select(F.col("text").cast("string")), count_shingles
    )


class _PrefixIndex:
    """Inverted index of windows, keyed by each window's rarest shingle."""

    def __init__(
        self,
        windows: _BenchmarkWindows,
        shingle_index: HashIndex,
        frequencies: np.ndarray,
    ):
        self.windows = windows
        self._offsets = np.zeros_like(windows.starts)
        prefixes = np.zeros(len(windows.starts), np.uint64)
        min_frequency = np.full(len(prefixes), np.inf)
        for offset, window_ids, hashes in windows.shingles():
            frequency = frequencies[shingle_index.find(hashes)]
            is_rarer = frequency < min_frequency[window_ids]
            to_update = window_ids[is_rarer]
            min_frequency[to_update], prefixes[to_update] = (
                frequency[is_rarer],
                hashes[is_rarer],
            )
            self._offsets[to_update] = offset
        self._posted = np.argsort(prefixes)
        unique_prefixes, self._list_lengths = np.unique(prefixes, return_counts=True)
        self._prefixes, self._list_bounds = HashIndex(
            unique_prefixes
        ), lengths_to_offsets(self._list_lengths)

    def _candidates(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and the ids of the windows whose prefix matches there."""
        for width in self.windows.widths:
            positions, list_ids = self._prefixes.matches(ngram_hashes(hashes, width))
            for chunk in chunk_by_cost(
                self._list_lengths[list_ids], _CANDIDATE_BATCH_SIZE
            ):
                lengths = self._list_lengths[list_ids[chunk]]
                window_ids = self._posted[
                    concat_ranges(self._list_bounds[list_ids[chunk]], lengths)
                ]
                yield np.repeat(positions[chunk], lengths), window_ids

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text ids, start positions and window ids of all matches, in bounded batches."""
        hashes = words.hashes()
        for positions, window_ids in self._candidates(hashes):
            text_ids = np.searchsorted(words.bounds, positions, "right") - 1
            starts = positions - self._offsets[window_ids]
            lengths = self.windows.lengths[window_ids]
            fits = (starts >= words.bounds[text_ids]) & (
                starts + lengths <= words.bounds[text_ids + 1]
            )
            text_ids = text_ids[fits]
            starts = starts[fits]
            lengths = lengths[fits]
            window_ids = window_ids[fits]
            expected = self.windows.words[
                concat_ranges(self.windows.starts[window_ids], lengths)
            ]
            word_matches = hashes[concat_ranges(starts, lengths)] == expected
            is_match = np.logical_and.reduceat(
                word_matches, lengths_to_offsets(lengths)[:-1]
            )
            yield text_ids[is_match], starts[is_match], window_ids[is_match]


def _find_hit_spans(is_hit: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive matched words in each text."""
    hits = np.flatnonzero(is_hit)
    text_ids = np.searchsorted(offsets, hits, "right") - 1
    first_hits = np.flatnonzero(
        change_mask(hits - np.arange(len(hits))) | change_mask(text_ids)
    )
    starts = hits[first_hits] - offsets[text_ids[first_hits]]
    ends = starts + np.diff(first_hits, append=len(hits))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(
        spans, np.searchsorted(text_ids[first_hits], np.arange(len(offsets)))
    )


def _find_hits(texts: pa.Array, index: _PrefixIndex) -> tuple:
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    windows = index.windows
    is_hit = np.zeros(len(words.starts), bool)
    text_items = np.zeros(0, np.int64)
    for text_ids, starts, window_ids in index.occurrences(words):
        is_hit[concat_ranges(starts, windows.lengths[window_ids])] = True
        text_ids, window_ids = np.divmod(
            np.unique(text_ids << 32 | window_ids), 1 << 32
        )
        item_offsets = windows.holder_bounds[window_ids]
        counts = windows.holder_bounds[window_ids + 1] - item_offsets
        for chunk in chunk_by_cost(counts, _CANDIDATE_BATCH_SIZE):
            matched_items = windows.holders[
                concat_ranges(item_offsets[chunk], counts[chunk])
            ]
            text_items = np.union1d(
                text_items,
                np.repeat(text_ids[chunk], counts[chunk]) << 32 | matched_items,
            )
    text_ids, item_indices = np.divmod(text_items, 1 << 32)
    items = to_list_array(
        windows.item_ids.take(item_indices),
        np.searchsorted(text_ids, np.arange(len(texts) + 1)),
    )
    return words.counts, _find_hit_spans(is_hit, words.bounds), items


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        added = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + added).alias("words"), end.alias("end"))

    return F.aggregate(spans, F.expr("struct(0L AS words, 0L AS end)"), add_span)[
        "words"
    ]


def _word_hashes(texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    return [to_list_array(words.hashes().view(np.int64), words.bounds)]


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return with_text_columns(df, _word_hashes, {"words": "array<bigint>"}).drop("text")


def _explode_shingles(df: DataFrame, key_col: str, width: Column) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its start position in ``at``."""
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, width))
    )
    eligible = df.filter(F.size("words") >= width)
    return eligible.select(key_col, F.posexplode(hashes).alias("at", "shingle"))


def _build_window_tables(
    items: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Build tables mapping each distinct ``window`` to its ``words`` and to its source items."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    slices = F.transform(starts, lambda start: F.slice("words", start, window_words))
    tokenized = _with_word_hashes(items).filter("size(words) > 0")
    windows = tokenized.select("item_id", F.explode(slices).alias("words"))
    windows = materialize(
        windows.withColumn("window", F.unhex(F.md5(F.col("words").cast("string"))))
    )
    return (
        materialize(windows.drop("item_id").distinct()),
        windows.drop("words").distinct(),
    )


def _prefixes(windows: DataFrame, text_shingles: DataFrame) -> DataFrame:
    """Return each window's rarest ``shingle``, its ``offset``, and the ``expected`` words."""
    window_shingles = _explode_shingles(
        windows, "window", F.least(F.size("words"), F.lit(_SHINGLE_WORDS))
    )
    all_shingles = window_shingles.selectExpr("shingle", "true AS own").union(
        text_shingles.selectExpr("shingle", "false")
    )
    counts = all_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.max("own").alias("own")
    )
    frequencies = materialize(counts.filter("own").drop("own"))
    with_counts = join_lookup(
        window_shingles, frequencies, ["shingle"], "inner", hash_salt("window")
    )
    rarest = with_counts.groupBy("window").agg(
        F.min(F.struct("n", "at", "shingle")).alias("rarest")
    )
    return rarest.join(windows, "window").selectExpr(
        "window", "rarest.shingle", "rarest.at AS offset", "words AS expected"
    )


def _find_window_occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Find the ``start`` and ``end`` of each ``window`` match, keyed by text ``number``."""
    widths = (
        windows.select(F.least(F.size("words"), F.lit(_SHINGLE_WORDS)))
        .distinct()
        .collect()
    )
    shingle_dfs = [
        _explode_shingles(texts, "number", F.lit(width))
        for (width,) in widths or [(1,)]
    ]
    text_shingles = reduce(DataFrame.union, shingle_dfs)
    prefixes = materialize(_prefixes(windows, text_shingles))
    candidates = join_lookup(
        text_shingles, prefixes, ["shingle"], "inner", hash_salt("number")
    )
    start = (F.col("at") - F.col("offset")).cast("bigint")
    length = F.size("expected")
    is_match = F.when(
        start >= 0, F.slice("words", start + 1, length) == F.col("expected")
    )
    verified = candidates.join(texts.hint("merge"), "number").filter(is_match)
    return verified.select(
        "number", "window", start.alias("start"), (start + length).alias("end")
    )


def _collect_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans for each text ``number``."""
    window_spec = Window.partitionBy("number").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("number", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("number")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _find_hits_by_join(df: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Add the hit columns to wrapped rows using joins, keeping the benchmark distributed."""
    df = df.withColumn("digest", F.sha2(F.col("text").cast("string"), 256))
    texts = _with_word_hashes(df.select("digest", "text").dropDuplicates(["digest"]))
    texts = materialize(texts.withColumn("number", F.monotonically_increasing_id()))
    windows, window_items = _build_window_tables(items, window_words)
    occurrences = materialize(_find_window_occurrences(texts, windows))
    matches = occurrences.select("number", "window").distinct()
    matched_items = join_lookup(
        matches, materialize(window_items), ["window"], "inner", hash_salt("number")
    )
    items_by_text = matched_items.groupBy("number").agg(
        F.collect_set("item_id").alias("items")
    )
    hits = (
        texts.selectExpr("number", "digest", "bigint(size(words)) AS n_words")
        .join(
            _collect_hit_spans(occurrences).join(items_by_text, "number"),
            "number",
            "left",
        )
        .withColumns({name: F.coalesce(name, F.array()) for name in ("spans", "items")})
        .drop("number")
    )
    return join_lookup(
        df, materialize(hits), ["digest"], "left", hash_salt("row.doc_id")
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    size_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    df = wrap_rows(docs, text=F.col("text"))
    if (size_bytes or 0) < rule.shard_bytes:
        windows = _BenchmarkWindows(items.toArrow(), rule.window_words)
        index = _PrefixIndex(windows, *_shingle_frequencies(docs, windows))
        df = with_text_columns(df, partial(_find_hits, index=index), _HITS_SCHEMA)
    else:
        df = _find_hits_by_join(df, items, rule.window_words)
    df = df.withColumns(
        {
            name: F.sort_array(F.array_distinct(F.array_compact(name)))
            for name in ("spans", "items")
        }
    )
    n_hit = F.col("n_hit")
    return df.withColumn("n_hit", _count_covered_words(F.col("spans"))).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. The added
    columns are ``n_words``, ``spans`` (zero-based word ranges covered by matched windows), ``n_hit``
    (word count of those spans), ``items`` (sorted distinct ids as strings) and ``contaminated``.

    Texts are not truncated, and null text has no words. Duplicate items count once, and an item with
    a null id matches words but is omitted from ``items``. Duplicate documents are preserved. An
    empty benchmark matches nothing, and empty input gives empty output. Existing columns are kept
    unless they share a name with an added column.
    """
    added_cols = ("n_words", "spans", "n_hit", "items", "contaminated")
    return unwrap_rows(
        _compute_overlaps(docs, benchmark, rule),
        **{name: F.col(name) for name in added_cols},
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`mark_contamination`, leaving the rest unchanged."""
    return unwrap_rows(
        _compute_overlaps(docs, benchmark, rule).filter("NOT contaminated")
    )
