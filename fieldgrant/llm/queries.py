"""Queries that run each corpus operator on a full table in a data directory, with production settings.

The results are audit reports containing counts and digests instead of texts, token ids and secrets.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from fieldgrant.llm.chat_format import format_conversations
from fieldgrant.llm.chat_template import ChatTemplate
from fieldgrant.llm.corpus import resize_output_partitions, read_corpus
from fieldgrant.llm.decontamination import find_contamination
from fieldgrant.llm.divergence import audit_sources
from fieldgrant.llm.expressions import null_to_empty
from fieldgrant.llm.html_extraction import extract_main_text
from fieldgrant.llm.language import identify_languages, train_language_model
from fieldgrant.llm.licenses import scan_licenses
from fieldgrant.llm.line_dedup import drop_repeated_lines
from fieldgrant.llm.packing import chunk_documents, pack_chunks
from fieldgrant.llm.simhash import group_near_duplicates
from fieldgrant.llm.token_store import read_token_store, write_token_store
from fieldgrant.llm.vector_codes import encode_vectors, train_codebooks
from fieldgrant.operators.joins import skew_join
from fieldgrant.workspace import materialize, new_folder


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of their notices."""
    return scan_licenses(read_corpus(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, and a digest of its remaining text."""
    text_digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    docs = read_corpus(spark, data_dir)
    report = drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", text_digest
    )
    return resize_output_partitions(report, docs)


def token_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset and checksum.

    `store_dir` defaults to a new directory in the cluster's shared workspace.
    """
    store_dir = store_dir or new_folder(spark, "tokens")
    write_token_store(read_corpus(spark, data_dir), store_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark word overlap, matched items and contamination flag."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed sequences, and its checksum."""
    chunks = chunk_documents(read_corpus(spark, data_dir))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(docs.filter(~is_held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's code and error, its label's total error and a codebook digest."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct so that null labels group and join like any other value.
    label_key = struct("label").alias("label")
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", label_key)
    )
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return skew_join(
        encoded.filter(isnotnull("code")), label_errors, "label", spread_by="vec_id"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report digests of the turns and loss-span text."""
    template, text = ChatTemplate(), col("text")
    parsed = format_conversations(turns, template).select(
        "conv_id",
        template.parse(text).alias("turns"),
        array_join(template.trained_texts(text, col("loss_spans")), "").alias(
            "trained"
        ),
        length(text).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from others in its language, and its overrepresented terms."""
    return audit_sources(read_corpus(spark, data_dir))
