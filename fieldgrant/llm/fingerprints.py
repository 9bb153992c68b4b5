"""Document fingerprinting with improved consistent weighted sampling (Ioffe 2010).

Each text is a bag of terms weighted by frequency. For every sample, each term draws two gamma
variates and one uniform variate, independently of the text it appears in, and one term is selected.
Two texts agree on a sample with probability equal to their generalized Jaccard similarity: the sum
of the minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, octet_length, size, substring
from xxhash import xxh64_intdigest

from fieldgrant.llm.corpus import unused_column_name
from fieldgrant.llm.expressions import ascending_sequence, utf8_bytes
from fieldgrant.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    prepare_workers,
    mix64,
    split_ranges_by_size,
)

SAMPLE_DTYPE = np.dtype("<u4")

# Variates are drawn once per slice of this many bytes, since its texts share most of their terms.
SLICE_BYTES = 8 << 20

# Quantile lookup table for the exponential distribution, indexed by 16 random bits.
EXPONENTIAL_QUANTILES = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
    np.float32
)


def with_fingerprints(
    rows: DataFrame, columns: Mapping[str, str] | None = None, samples: int = 128
) -> DataFrame:
    """Add a fingerprint of each full text, using 4 bytes per sample, without a shuffle.

    Terms are split on ASCII whitespace, with A to Z lowercased. A fingerprint depends only on its
    text, so identical texts and duplicate rows get the same one. Null, empty and blank texts get
    all-zero fingerprints, which match each other and no other text. Empty input yields no rows.
    Each text is processed whole, in time and memory proportional to its length.

    Args:
        rows: Any DataFrame; its columns are kept unless a fingerprint column has the same name.
        columns: Maps each output column to its source text column; defaults to `fingerprint` from
            `text`. Duplicate texts within a slice are sampled only once.
        samples: The number of samples per fingerprint. The mean error of a similarity estimate is
            at most 0.5 / sqrt(samples).
    """
    columns = columns or {"fingerprint": "text"}
    prepare_workers(rows.sparkSession)

    def fingerprint_batch(texts_by_row: pa.Array) -> pa.Array:
        texts = texts_by_row.flatten()
        chunks = []
        for start, end in split_ranges_by_size(
            np.diff(flatten_binary_array(texts)[1]), SLICE_BYTES
        ):
            encoded = texts[start:end].dictionary_encode()
            chunks.append(
                compute_signatures(encoded.dictionary, samples)[
                    encoded.indices.to_numpy()
                ]
            )
        offsets = np.arange(len(texts) + 1)
        signatures = build_binary_array(
            np.concatenate(chunks), offsets * samples * SAMPLE_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            offsets[:: len(columns)].astype(np.int32), signatures
        )

    temp_name = unused_column_name(rows, "_fingerprints")
    fingerprints = arrow_udf(fingerprint_batch, "array<binary>")(
        array(*map(utf8_bytes, columns.values()))
    )
    output_cols = {column: col(temp_name)[i] for i, column in enumerate(columns)}
    return (
        rows.withColumn(temp_name, fingerprints)
        .withColumns(output_cols)
        .drop(temp_name)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of samples on which two fingerprints agree."""
    width = SAMPLE_DTYPE.itemsize
    starts = ascending_sequence(1, octet_length(left), width)
    matches = F.filter(
        starts, lambda pos: substring(left, pos, width) == substring(right, pos, width)
    )
    return size(matches) * width / octet_length(left)


def compute_signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """Compute a row of samples per text in a binary array, breaking ties by lowest term hash."""
    signatures = np.zeros((len(texts), samples), SAMPLE_DTYPE)
    text_indices, entry_ids, hashes, weights = _extract_weighted_terms(texts)
    if not len(entry_ids):
        return signatures
    nonempty_rows, starts = np.unique(text_indices, return_index=True)
    log_weights = np.log(weights).astype(np.float32)
    # Positive floats sort like their bit patterns, so one min yields the lowest cost and its entry.
    sort_keys = np.empty(len(hashes), [("entry", "<u4"), ("cost", "<f4")])
    sort_keys["entry"] = np.arange(len(hashes))

    for sample, seed in enumerate(mix64(np.arange(1, samples + 1, dtype=np.uint64))):
        bits = mix64(hashes ^ seed)
        exp1, exp2, exp3, exp4 = (
            EXPONENTIAL_QUANTILES.take(bits.view(np.uint16)).reshape(-1, 4).T
        )
        # A sum of two exponentials is Gamma(2, 1), and either one divided by the sum is uniform.
        gamma_r, gamma_c = exp1 + exp2, exp3 + exp4
        beta = exp1 / gamma_r
        level = np.floor(log_weights / gamma_r + beta)
        sort_keys["cost"] = gamma_c * np.exp(gamma_r * (beta - level - 1))
        selected = (
            np.minimum.reduceat(sort_keys.view("<i8").take(entry_ids), starts)
            & 0xFFFFFFFF
        )
        signatures[nonempty_rows, sample] = (
            mix64(bits[selected] + level[selected].astype(np.uint64)) | 1
        )
    return signatures


def _extract_weighted_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode each text as a bag of terms over a shared list of distinct (term, weight) entries.

    Returns:
        The text index and entry id for each distinct term of each text, ordered by text, followed
        by the hash and weight of each entry, ordered by hash.
    """
    words = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    is_term = pc.greater(pc.binary_length(words.values), 0)
    encoded = words.values.filter(is_term).view(pa.binary()).dictionary_encode()
    term_hashes = np.fromiter(
        map(xxh64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    term_hashes, hash_ranks = np.unique(term_hashes, return_inverse=True)

    text_indices = pc.list_parent_indices(words).filter(is_term).to_numpy()
    postings, counts = np.unique(
        text_indices << 32 | hash_ranks[encoded.indices.to_numpy()], return_counts=True
    )
    entry_keys, entry_ids = np.unique(
        (postings & 0xFFFFFFFF) << 32 | counts, return_inverse=True
    )
    return (
        postings >> 32,
        entry_ids,
        term_hashes[entry_keys >> 32],
        entry_keys & 0xFFFFFFFF,
    )
