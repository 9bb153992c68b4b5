"""License notice detection using only built-in Spark functions.

Documents and templates are split into overlapping windows of word shingles. MinHash LSH on those
windows finds candidate positions, which are verified by containment: the fraction of a template's
shingles that occur there. Windows are short because a whole notice can be three words. Related
licenses differ by only a word or two, so templates also list phrases that every match must contain.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldgrant.llm.corpus import apply_findings, row_key
from fieldgrant.llm.expressions import ascending_sequence, let, null_to_empty
from fieldgrant.llm.license_templates import build_standard_templates
from fieldgrant.operators.joins import skew_join
from fieldgrant.workspace import materialize

# Runs of letters and digits. A version such as 2.1 is one word, split off after a v (as in GPLv3).
WORD_PATTERN = r"[\p{L}\p{N}](?:\p{L}++|(?<!v)\p{N}|(?<=\d)\.(?=\d))*+"

# Broadcast the template bands up to this many rows (about 50 MB); use a shuffle join above that.
MAX_BROADCAST_BANDS = 500_000

# Overlaps are resolved within cells of this many words, so only nearby matches are compared.
CELL_WORDS = 64


@dataclass(frozen=True)
class LshConfig:
    """Windowing and MinHash LSH parameters, from which the number of bands is derived.

    Attributes:
        shingle_words: Number of words per shingle.
        window: Number of shingles per window.
        stride: Step between document windows, in shingles. Template windows always step by 1.
        rows: Number of MinHash values per band.
        min_containment: Minimum fraction of a template's shingles that a match must contain.
        min_recall: Minimum probability that a notice at the containment threshold, with worst-case
            edits, collides with its template. A verbatim notice is far more likely to collide.
    """

    shingle_words: int = 2
    window: int = 4
    stride: int = 2
    rows: int = 2
    min_containment: float = 0.8
    min_recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 < self.stride <= self.window and 0 < self.min_containment <= 1):
            raise ValueError(
                "the stride must be within the window, and the containment a share"
            )

    def tolerated(self, num_shingles: int) -> int:
        """Return the maximum number of template shingles that may be missing from a match."""
        return num_shingles - math.ceil(round(self.min_containment * num_shingles, 9))

    def shared(self, num_shingles: int) -> int:
        """Return the shingle overlap guaranteed between some match window and template window.

        With k shingles missing, the rest form at most k + 1 contiguous runs. The result is the
        worst-case overlap between the longest run and the document window that best covers it.
        """
        max_missing = self.tolerated(num_shingles)
        longest_run = math.ceil((num_shingles - max_missing) / (max_missing + 1))
        return min(
            longest_run,
            self.window,
            math.ceil((longest_run + self.window - self.stride) / 2),
        )

    def least_jaccard(self, num_shingles: int) -> float:
        """Return the Jaccard similarity of two windows with the overlap given by `shared`."""
        overlap = self.shared(num_shingles)
        return overlap / (self.window + min(num_shingles, self.window) - overlap)

    def bands(self, num_shingles: int) -> int:
        """Return the fewest bands b with 1 - (1 - J^rows)^b >= `min_recall`, J = `least_jaccard`."""
        miss_prob = 1 - self.least_jaccard(num_shingles) ** self.rows
        return math.ceil(math.log(1 - self.min_recall, miss_prob)) if miss_prob else 1


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, config: LshConfig | None = None
) -> DataFrame:
    """Detect the license notices in each document, ignoring case and punctuation.

    When matches overlap, the template with the most matched and fewest missing shingles is kept,
    along with any ties. Null and empty texts match nothing. Templates are deduplicated, and those
    with a null license or shorter than one shingle are ignored. Empty input returns no rows. Each
    text is held in memory as an array of words and processed in time linear in its word count.

    Args:
        docs: Documents with `doc_id` and `text`; other columns are ignored.
        templates: Templates with `license` and `text`. An optional `required` array lists phrases
            that a match must contain word for word. Defaults to `build_standard_templates`.
        config: Windowing, banding and threshold settings.

    Returns:
        One row per input row, including duplicates and null ids, with `doc_id`, sorted `licenses`
        and `matches`: the `first_word` (zero-based), `license` and `containment` of every retained
        match.
    """
    config = config or LshConfig()
    if templates is None:
        templates = build_standard_templates(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    phrases = lit([]).cast("array<string>")
    if "required" in templates.columns:
        phrases = coalesce(array_compact("required"), phrases)
    required = transform(
        phrases, lambda phrase: _concat_with_padding(_extract_words(phrase))
    ).alias("required")
    tokenized_templates = materialize(
        templates.select("license", _extract_words().alias("words"), required)
        .filter(isnotnull("license") & (F.size("words") >= config.shingle_words))
        .distinct()
        .withColumn("template", xxhash64("license", "words", "required"))
    )
    candidates = materialize(retrieve_candidates(texts, tokenized_templates, config))
    doc_matches = _resolve_overlapping_matches(
        _verify_candidates(texts, candidates, tokenized_templates, config), config
    )
    matches = coalesce("matches", array())
    return (
        texts.select(row_key())
        .join(doc_matches, "row", "left")
        .select(
            "row.doc_id",
            sort_array(array_distinct(matches["license"])).alias("licenses"),
            matches.alias("matches"),
        )
    )


def _extract_words(text: Column | str = "text") -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(WORD_PATTERN), 0)


def _concat_with_padding(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _build_shingles(words: Column, size: int) -> Column:
    starts = ascending_sequence(1, F.size(words) - size + 1)
    return transform(starts, lambda start: array_join(F.slice(words, start, size), " "))


def _build_window_bands(
    rows: DataFrame, starts: Column, config: LshConfig, num_bands: int, prefix: str
) -> DataFrame:
    """Explode `words` to one row per window and band, with `bucket`, position and shingle hashes.

    A single-shingle notice has such low similarity to any window that it would need twice as many
    bands. Instead, each shingle in a stride also gets its own bucket, under a negative `band`.
    """
    window_start = col(f"{prefix}_at")
    shingle_size = config.shingle_words

    def hash_shingle(offset: int) -> Column:
        # Repeat the last shingle past the end of the text; this does not affect the MinHash.
        first_word = least(window_start + offset, F.size("words") - shingle_size)
        return F.hash(*(get("words", first_word + i) for i in range(shingle_size)))

    shingle_hashes = {
        f"{prefix}_{offset}": hash_shingle(offset) for offset in range(config.window)
    }

    def compute_minhash(band_row: int) -> Column:
        permutation = col("band") * config.rows + band_row
        permuted = [F.hash(permutation, name) for name in shingle_hashes]
        return least(*permuted) if len(permuted) > 1 else permuted[0]

    band = col("band")
    single_hashes = (
        when(band == -1 - n, col(f"{prefix}_{n}")) for n in range(config.stride)
    )
    signature = xxhash64(band, *map(compute_minhash, range(config.rows)))
    return (
        rows.withColumn(f"{prefix}_at", explode(starts))
        .withColumns(shingle_hashes)
        .drop("words")
        .withColumn("band", explode(sequence(lit(-config.stride), lit(num_bands - 1))))
        .withColumn(
            "bucket", when(band >= 0, signature).otherwise(xxhash64(*single_hashes))
        )
    )


def retrieve_candidates(
    texts: DataFrame, tokenized_templates: DataFrame, config: LshConfig
) -> DataFrame:
    """Return candidate template start positions (`places`) for each `row` with LSH collisions."""
    num_shingles = F.size("words") - config.shingle_words + 1
    size_counts = dict(tokenized_templates.groupBy(num_shingles).count().collect()) or {
        1: 0
    }
    num_bands = max((config.bands(size) for size in size_counts if size > 1), default=1)

    def lookup_by_size(func: Callable[[int], int]) -> Column:
        return map_from_arrays(
            lit(list(size_counts)), lit(list(map(func, size_counts)))
        )[num_shingles]

    # Each edit can shift a notice by one word, and a collision only locates it to within a window.
    slack = (lookup_by_size(config.tolerated) + config.window - 1).alias("slack")
    length = F.size("words").alias("length")
    min_overlap = lookup_by_size(config.shared).alias("shared")
    templates = tokenized_templates.select(
        "template", "words", length, min_overlap, slack
    )
    template_starts = ascending_sequence(
        0, greatest(num_shingles - config.window, lit(0))
    )
    template_bands = _build_window_bands(
        templates, template_starts, config, num_bands, "template"
    )
    is_single_shingle = col("length") == config.shingle_words
    template_index = template_bands.filter(is_single_shingle == (col("band") < 0)).drop(
        "band"
    )
    tokenized_docs = texts.select(row_key(), _extract_words().alias("words"))
    doc_starts = ascending_sequence(0, num_shingles - 1, config.stride)
    doc_bands = _build_window_bands(
        tokenized_docs, doc_starts, config, num_bands, "doc"
    )
    if (
        sum(size * count for size, count in size_counts.items()) * num_bands
        <= MAX_BROADCAST_BANDS
    ):
        collisions = doc_bands.join(broadcast(template_index), "bucket")
    else:
        collisions = skew_join(
            doc_bands, template_index, "bucket", "inner", spread_by="row"
        )

    # Filter out false positives caused by one shingle being the minimum in every row of a band.
    offsets = range(config.window)
    doc_hashes = [col(f"doc_{offset}") for offset in offsets]
    overlap_flags = (
        col(f"template_{offset}").isin(doc_hashes).cast("int") for offset in offsets
    )
    shifts = (
        when(
            col(f"template_{template_idx}") == doc_hashes[doc_idx],
            doc_idx - template_idx,
        )
        for template_idx, doc_idx in product(offsets, offsets)
    )
    start = (col("doc_at") - col("template_at") + coalesce(*shifts)).alias("start")
    return (
        collisions.filter(reduce(add, overlap_flags) >= col("shared"))
        .select("row.*", "template", start, "length", "slack")
        .distinct()
        .groupBy(struct("doc_id", "hash").alias("row"))
        .agg(
            collect_list(struct("template", "start", "length", "slack")).alias("places")
        )
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    tokenized_templates: DataFrame,
    config: LshConfig,
) -> DataFrame:
    """Keep candidates whose text has the required phrases and meets the containment threshold.

    A candidate span may include shingles from an adjacent notice, so the `merit` score counts only
    shingles near their expected position, and `aligned` counts those at exactly that position.
    """

    def with_span(words: Column, candidate: Column) -> Column:
        start = greatest(candidate["start"] - candidate["slack"], lit(0))
        end = candidate["start"] + candidate["length"] + candidate["slack"]
        return candidate.withField("stretch", F.slice(words, start + 1, end - start))

    def extract_spans(rows: DataFrame, findings: Column) -> DataFrame:
        spans = let(
            _extract_words(),
            lambda words: transform(findings["places"], lambda c: with_span(words, c)),
        )
        return rows.filter(findings.isNotNull()).select(
            findings["row"].alias("row"), inline(spans)
        )

    shingle_size = config.shingle_words
    ordered_shingles = _build_shingles(col("words"), shingle_size).alias("ordered")
    distinct_shingles = array_distinct(ordered_shingles).alias("wanted")
    templates = materialize(
        tokenized_templates.select(
            "template", "license", "required", ordered_shingles, distinct_shingles
        )
    )
    candidate_spans = materialize(apply_findings(texts, candidates, extract_spans))
    slack = col("slack")
    left_padding = least("start", slack)

    def match_nearby_shingles(offset: Column) -> Column:
        start = greatest(left_padding + offset - slack, lit(0))
        end = greatest(left_padding + offset + 2 * slack + 1, start)
        segment = F.slice("ordered", offset + 1, slack + 1)
        return array_intersect(segment, F.slice("seen", start + 1, end - start))

    segment_starts = sequence(lit(0), F.size("ordered") - 1, slack + 1)
    nearby = array_distinct(flatten(transform(segment_starts, match_nearby_shingles)))
    aligned = F.filter(
        "ordered", lambda shingle, i: shingle == get("seen", left_padding + i)
    )
    return (
        skew_join(candidate_spans, templates, "template", "inner", spread_by="row")
        .filter(
            forall(
                "required",
                lambda phrase: _concat_with_padding(col("stretch")).contains(phrase),
            )
        )
        .withColumn("seen", _build_shingles(col("stretch"), shingle_size))
        .withColumn(
            "containment", F.size(array_intersect("wanted", "seen")) / F.size("wanted")
        )
        .filter(col("containment") >= config.min_containment)
        .withColumns(
            {"merit": 2 * F.size(nearby) - F.size("wanted"), "aligned": F.size(aligned)}
        )
    )


def _resolve_overlapping_matches(verified: DataFrame, config: LshConfig) -> DataFrame:
    """Deduplicate matches per `row`, dropping any that are over half covered by a better match.

    A template can pass verification up to `reach` words from its true position. These shifted
    duplicates are dropped in favor of the better aligned match.
    """
    start, length = col("start"), col("length")
    max_shift = (2 * col("slack") - config.window + 1).alias("reach")
    match = struct(
        start,
        length,
        max_shift,
        "template",
        "license",
        "containment",
        "merit",
        "aligned",
    )

    def get_cell(position: Column) -> Column:
        return floor(position / CELL_WORDS)

    def rank_key(match: Column, *tiebreakers: Column) -> Column:
        return array(match["merit"], match["containment"], *tiebreakers)

    def suppresses(other: Column, current: Column) -> Column:
        end = least(
            other["start"] + other["length"], current["start"] + current["length"]
        )
        covers_most = (
            2 * (end - greatest(other["start"], current["start"])) > current["length"]
        )
        is_close = F.abs(other["start"] - current["start"]) <= current["reach"]
        is_duplicate = covers_most | (
            is_close & (other["aligned"] > current["aligned"])
        )
        other_rank, current_rank = (
            rank_key(m, m["aligned"], -m["start"]) for m in (other, current)
        )
        same_template_case = when(
            other["template"] == current["template"],
            is_duplicate & (other_rank > current_rank),
        )
        return same_template_case.otherwise(
            covers_most & (rank_key(other) > rank_key(current))
        )

    def should_keep(current: Column) -> Column:
        # Any match that suppresses this one reaches its midpoint, so only check that cell.
        is_midpoint_cell = get_cell(current["start"] + current["length"] / 2) == col(
            "cell"
        )
        return is_midpoint_cell & ~exists(
            "all", lambda other: suppresses(other, current)
        )

    def format_match(match: Column) -> Column:
        return struct(
            greatest(match["start"], lit(0)).alias("first_word"),
            match["license"].alias("license"),
            match["containment"].alias("containment"),
        )

    cells = sequence(get_cell(start - max_shift), get_cell(start + length + max_shift))
    return (
        verified.select("row", match.alias("match"), explode(cells).alias("cell"))
        .groupBy("row", "cell")
        .agg(collect_set("match").alias("all"))
        .select("row", explode(F.filter("all", should_keep)).alias("match"))
        .groupBy("row")
        .agg(sort_array(collect_list(format_match(col("match")))).alias("matches"))
    )
