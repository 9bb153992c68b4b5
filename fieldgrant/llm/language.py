"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is assigned
the language whose dictionary compresses it best, unless the margin over the runner-up is too small.
"""

import math
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from fieldgrant.llm.corpus import unused_column_name
from fieldgrant.llm.expressions import utf8_bytes
from fieldgrant.llm.workers import text_udf
from fieldgrant.operators.ordering import top_n_per_group

UNDETERMINED = "und"

# Together with the dictionary size, this limits how much data is collected and broadcast.
MAX_LANGUAGES = 512

# Scripts written without spaces are split into chunks of up to 32 letters.
DICTIONARY_WORD_PATTERN = r"[\p{L}\p{M}]{1,32}"

# Top words are selected within this many hash buckets of the vocabulary to parallelize the ranking.
WORD_BUCKETS = 64

# Compress in segments; otherwise a long text would mostly match itself instead of the dictionary.
SEGMENT_BYTES = 2048

# Zstandard stores a block uncompressed unless it shrinks enough, which would make all languages tie
# on short texts. Zero padding ensures every block is compressed.
PADDING = bytes(40)

LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)

PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class LanguageModel:
    """A language classifier with one compression dictionary per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.dictionaries = dict(dictionaries)

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.dictionaries,)

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            language: _compressor(words)
            for language, words in self.dictionaries.items()
        }

    def predict(self, text: str) -> tuple[str, float]:
        """Return the best language and its margin from 0 to 1, breaking ties alphabetically.

        The margin is the fraction of bytes saved over the runner-up, or 1 with a single language.
        """
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        words = b" %b " % b" ".join(
            text.lower().encode().translate(LETTER_TRANSLATION_TABLE).split()
        )
        offsets = range(0, len(words), SEGMENT_BYTES)
        segments = [
            words[offset : offset + SEGMENT_BYTES] + PADDING for offset in offsets
        ]
        sizes = []
        for language, compressor in self._compressors.items():
            size = sum(
                len(compressor.compress(segment)) - self._overhead
                for segment in segments
            )
            sizes.append((max(size, 1), language))
        (best_size, language), *others = sorted(sizes)
        return language, 1 - best_size / others[0][0] if others else 1.0

    @cached_property
    def _overhead(self) -> int:
        """Size in bytes of a compressed frame containing only the padding."""
        return min(
            len(compressor.compress(PADDING))
            for compressor in self._compressors.values()
        )


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=SEGMENT_BYTES,
        dict_size=len(words),
        min_match=4,
        write_content_size=False,
    )
    # Pad the dictionary: Zstandard ignores its last bytes, which would hold the most frequent word.
    dictionary = zstandard.ZstdCompressionDict(
        words + b"\n" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def train_language_model(
    labeled_docs: DataFrame, sample_documents: int = 1000, dictionary_words: int = 8000
) -> LanguageModel:
    """Build the dictionaries from a bounded sample of each language's documents.

    Rows with a null `lang`, or whose text is null or has no letters, are ignored. If no rows
    remain, the model is empty. Duplicate texts are counted once.

    Args:
        labeled_docs: DataFrame with `text` and `lang`; other columns are ignored.
        sample_documents: Number of hash buckets per language, with one text sampled from each.
            Sampling is an aggregation, so no single task has to process an entire language.
        dictionary_words: Approximate number of words per dictionary, chosen by document frequency
            in the sample. The most frequent come last, where back-references are cheapest.
    """
    valid_docs = labeled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string").alias("lang"), xxhash64("text").alias("draw"), "text"
    )
    buckets = valid_docs.groupBy("lang", pmod("draw", sample_documents))
    sampled_hashes = buckets.agg(F.min("draw").alias("draw")).select("lang", "draw")
    if labeled_docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(DICTIONARY_WORD_PATTERN), 0)
    )
    doc_frequencies = (
        valid_docs.join(broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
        .select("lang", "draw", explode(words).alias("word"))
        .groupBy("lang", "word")
        .agg(count_distinct("draw").alias("texts"))
        .withColumn("lot", pmod(xxhash64("word"), WORD_BUCKETS))
    )
    words_per_bucket = math.ceil(dictionary_words / WORD_BUCKETS)
    top_words = top_n_per_group(
        doc_frequencies, words_per_bucket, [desc("texts"), "word"], ["lang", "lot"]
    ).toArrow()
    sorted_words = top_words.sort_by([("texts", "ascending"), ("word", "descending")])
    by_language = sorted_words.group_by("lang", use_threads=False).aggregate(
        [("word", "list")]
    )
    return LanguageModel(
        {
            row["lang"]: f" {' '.join(row['word_list'])} ".encode()
            for row in by_language.to_pylist()
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Predict each row's language independently from its full `text`, without a shuffle.

    Duplicate rows get identical predictions, and an empty input returns no rows. Time per text is
    proportional to its length times the number of languages.

    Returns:
        The input with three added columns, replacing any with the same names: `lang_pred` (the best
        language), `score` (its margin) and `rejected` (whether that is below `min_margin`). If the
        text is null or has no letters, or the model is empty, the values are `und`, 0 and true.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(map(broadcast_model.value.predict, decoded), PREDICTION_TYPE)

    predict_udf = text_udf(docs.sparkSession, predict, "lang_pred string, score double")
    prediction_col = unused_column_name(docs, "_prediction")
    language = col(prediction_col)["lang_pred"]
    score = col(prediction_col)["score"]
    is_rejected = (language == UNDETERMINED) | (score < min_margin)
    return (
        docs.withColumn(prediction_col, predict_udf(utf8_bytes("text")))
        .withColumns({"lang_pred": language, "score": score, "rejected": is_rejected})
        .drop(prediction_col)
    )
