"""Detect benchmark items in training documents with a prefix-filtered set join (Xiao et al. 2008).

Each item is split into sliding windows of words, and each window is a set of shingles. A matching
document must contain all of them, so when ordered by frequency, the required prefix is just the
rarest shingle, which serves as the join key. Length and position filters prune most candidate
pairs, and the rest are verified by comparing words. Passages are deduplicated before the join, so
even one quoted by a third of the corpus is matched only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from fieldgrant.llm.corpus import apply_findings, row_key
from fieldgrant.llm.expressions import (
    ascii_lower,
    ascending_sequence,
    null_to_empty,
    utf8_bytes,
)
from fieldgrant.llm.shingle_filter import PASSAGES_SCHEMA, WORD_PATTERN, ShingleFilter
from fieldgrant.llm.workers import text_udf
from fieldgrant.operators.joins import skew_join
from fieldgrant.workspace import materialize

SHINGLE_WORDS = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure how much of each document is benchmark text.

    Words are runs of digits, ASCII letters in either case, and non-ASCII characters. A word is a
    hit if it falls within an occurrence of any item's window. Null and empty texts in either table
    have no words and match nothing. Duplicate items count once. An item with a null id produces
    hits but is not listed. Other columns of both tables are ignored. An empty corpus yields no
    rows, and an empty benchmark yields no hits. Each text is processed whole, using memory
    proportional to its length.

    Args:
        docs: Documents with `doc_id` and `text`.
        benchmark: Items with `item_id` and `text`. May be of any size.
        window_words: The window length in words. A shorter item forms a single window.
        min_percent: A document is contaminated if at least this percentage of its words are hits.

    Returns:
        One row per input row, including duplicates and null ids: `doc_id`, `n_words`, `n_hit`, the
        sorted `item_ids`, the hit `spans` (`start` and exclusive `end`, as zero-based word offsets)
        and `contaminated`.
    """
    findings = _compute_contamination(docs, benchmark, window_words, min_percent)
    return findings.select(
        "row.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    findings = _compute_contamination(docs, benchmark, window_words, min_percent)
    contaminated_keys = materialize(
        findings.filter("contaminated").select("row").distinct()
    )
    return apply_findings(
        docs, contaminated_keys, lambda df, finding: df.filter(finding.isNull())
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_percent: int
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = materialize(_explode_window_shingles(windows))
    shingle_filter = ShingleFilter.of(shingles)
    prefiltered = materialize(_prefilter_documents(docs, shingle_filter))
    # Key passages by a 256-bit hash to avoid carrying their text through the joins.
    digest = unhex(sha2("text", 256))
    doc_passages = prefiltered.select("row", inline("passages")).withColumn(
        "passage", digest
    )
    passages = materialize(
        doc_passages.groupBy("passage", "text").agg(F.count("*").alias("copies"))
    )
    occurrences = _find_shingle_occurrences(
        passages, list(shingle_filter.sizes), window_words
    )
    prefixes = materialize(_select_rarest_shingles(shingles, occurrences))
    matches = materialize(_verified_matches(occurrences, prefixes))

    matched_windows = matches.select("passage", "window").distinct()
    passage_items = (
        skew_join(matched_windows, windows, "window", "inner", spread_by="passage")
        .groupBy("passage")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    hits = materialize(_merge_hit_spans(matches).join(passage_items, "passage"))
    total_span_length = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    n_hit = col("n_hit")
    return (
        prefiltered.select("row", "n_words")
        .join(_aggregate_hits_by_row(doc_passages.drop("text"), hits), "row", "left")
        .withColumns({name: coalesce(name, array()) for name in ("item_ids", "spans")})
        .withColumn("n_hit", total_span_length)
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def _concat_words(words: Column | str, first: Column, count: Column | int) -> Column:
    """Join `count` words with spaces, starting at the zero-based index `first`."""
    return array_join(F.slice(words, first + 1, count), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = regexp_extract_all(ascii_lower(null_to_empty("text")), lit(WORD_PATTERN), 0)
    starts = ascending_sequence(0, greatest(size("words") - window_words, lit(0)))
    return (
        benchmark.select("item_id", words.alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(
            _concat_words("words", col("start"), window_words).alias("window"),
            "item_id",
        )
        .distinct()
    )


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each distinct `window` into `shingle` rows with their `offset` and window `length`."""
    return (
        windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
        .withColumn("length", size("words"))
        .withColumn("size", least("length", lit(SHINGLE_WORDS)))
        .withColumn(
            "offset", explode(ascending_sequence(0, col("length") - col("size")))
        )
        .withColumn("shingle", _concat_words("words", col("offset"), col("size")))
        .drop("words")
    )


def _prefilter_documents(docs: DataFrame, shingle_filter: ShingleFilter) -> DataFrame:
    """Drop words that are not in any benchmark shingle. This is the only scan of the full texts."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(shingle_filter)
    passages_udf = text_udf(
        docs.sparkSession,
        lambda texts: broadcast_filter.value.passages(texts),
        PASSAGES_SCHEMA,
    )
    return docs.select(row_key(), passages_udf(utf8_bytes("text")).alias("cut")).select(
        "row", "cut.*"
    )


def _find_shingle_occurrences(
    passages: DataFrame, sizes: list[int], window_words: int
) -> DataFrame:
    """Return each passage's shingles with their position `at` and the context a window can span."""
    position = col("at")
    lookback = least(position, window_words - col("size"))
    return (
        passages.select("passage", "copies", split("text", " ").alias("words"))
        .withColumn("size", explode(lit(sizes).cast("array<int>")))
        .withColumn("at", explode(ascending_sequence(0, size("words") - col("size"))))
        .select(
            "passage",
            "copies",
            "at",
            size("words").alias("passage_length"),
            _concat_words("words", position, col("size")).alias("shingle"),
            lookback.alias("lead"),
            _concat_words("words", position - lookback, lookback + window_words).alias(
                "context"
            ),
        )
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle in the corpus, dropping windows where it never occurs."""
    frequencies = occurrences.groupBy("shingle").agg(F.sum("copies").alias("frequency"))
    sort_key = struct(zeroifnull("frequency").alias("frequency"), "shingle", "offset")
    return (
        skew_join(shingles, frequencies, "shingle", spread_by="window")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.frequency") > 0)
        .select("window", "length", "rarest.shingle", "rarest.offset")
    )


def _verified_matches(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return every occurrence of a `window` in a `passage`, with `start` and `end` word offsets."""
    start = col("at") - col("offset")
    length = col("length")
    is_long_enough = col("passage_length") >= length
    is_in_bounds = start.between(0, col("passage_length") - length)
    candidate_text = _concat_words(
        split("context", " "), col("lead") - col("offset"), length
    )
    return (
        skew_join(
            occurrences, prefixes, "shingle", "inner", spread_by=["passage", "at"]
        )
        .filter(when(is_long_enough & is_in_bounds, candidate_text == col("window")))
        .select(
            "passage", "window", start.alias("start"), (start + length).alias("end")
        )
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into `spans` for each `passage`."""
    passage_window = Window.partitionBy("passage").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        passage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(passage_window))
        .groupBy("passage", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("passage")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )


def _aggregate_hits_by_row(doc_passages: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate passage hits by `row`, making `spans` relative to the start of the document."""

    def shift_span(span: Column) -> Column:
        return struct(
            *((col("first") + span[bound]).alias(bound) for bound in ("start", "end"))
        )

    def collect_sorted_union(arrays: Column | str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    # Collect sets so that each task deduplicates repeated rows before the shuffle.
    return (
        skew_join(doc_passages, hits, "passage", "inner", spread_by="row")
        .groupBy("row")
        .agg(
            collect_sorted_union("item_ids").alias("item_ids"),
            collect_sorted_union(transform("spans", shift_span)).alias("spans"),
        )
    )
