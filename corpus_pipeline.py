"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's full output from Parquet. All but the last preserve the schema
of `documents`, including any extra columns. Every stage returns empty output for empty input.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, crc32, length, struct, xxhash64

from fieldgrant.llm.corpus import read_corpus
from fieldgrant.llm.decontamination import drop_contaminated
from fieldgrant.llm.language import identify_languages, train_language_model
from fieldgrant.llm.line_dedup import drop_repeated_lines_and_remnants
from fieldgrant.llm.packing import chunk_documents, pack_chunks
from fieldgrant.llm.simhash import drop_near_duplicates
from fieldgrant.session import build_session
from fieldgrant.sources.files import list_files
from fieldgrant.sources.filesystem import FileSystem
from fieldgrant.workspace import new_folder, temporary_steps


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unwrap_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore wrapped rows to the schema of `docs`."""
    return rows.select(
        [
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        ]
    )


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on documents with a `lang`, then drop any whose language cannot be identified.

    Texts that are null or contain no letters are dropped. A null `lang` alone does not drop a row.
    Duplicate rows are kept or dropped together.

    Raises:
        ValueError: If there are texts to classify, but none with a `lang` to train on.
    """
    model = train_language_model(docs)
    if (
        not model.dictionaries
        and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError("no text has a lang, so every document would be dropped")
    predictions = identify_languages(_wrap_documents(docs), model)
    return _unwrap_documents(predictions.filter(~col("rejected")), docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents and recompute `n_chars`.

    Leftover fragments of duplicate documents are dropped, since the next stage could not detect
    them. All other rows are kept, even if their text is null or becomes empty.
    """
    cleaned = _unwrap_documents(
        drop_repeated_lines_and_remnants(_wrap_documents(docs)), docs
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Texts that are null or contain no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row; a null text yields only the end token.

    Returns one row per chunk, with its position in a sequence, its `ids` and their checksum.
    """
    packed = pack_chunks(chunk_documents(docs))
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def _write_or_validate_manifest(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> None:
    """Write a manifest of the input files to the output directory, or validate the existing one."""
    manifest = ""
    for table in ("documents", "benchmark"):
        files_df = list_files(spark, f"{sf_dir}/{table}.parquet")
        count, digest = files_df.agg(
            F.count("*"), bit_xor(xxhash64(*files_df.columns))
        ).first()
        manifest += f"{table}: {count} files, digest {digest}\n"
    fs = FileSystem(spark, output_dir)
    manifest_path = f"{output_dir}/_inputs"
    if not fs.exists(manifest_path):
        temp_path = f"{manifest_path}-{uuid4().hex}"
        fs.write_text(temp_path, manifest)
        fs.publish(temp_path, manifest_path)
    elif fs.read_text(manifest_path) != manifest:
        raise ValueError(
            f"{output_dir} was made from other input files; give a new folder"
        )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table and return the final stage's output.

    Args:
        spark: The Spark session.
        sf_dir: Directory containing `documents.parquet` and `benchmark.parquet`.
        output_dir: Destination for each stage's Parquet output, by default under the cluster's
            shared directory. Reusing an interrupted run's path resumes after its last full stage.

    Raises:
        ValueError: If input files were added, removed or rewritten since `output_dir` was first used.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    fs = FileSystem(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    _write_or_validate_manifest(spark, sf_dir, output_dir)
    for name, stage in STAGES:
        stage_path = f"{output_dir}/{name}"
        if not fs.exists(stage_path):
            temp_path = f"{output_dir}/_{name}-{uuid4().hex}"
            with temporary_steps(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path)
            fs.publish(temp_path, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets a Parquet folder for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)


if __name__ == "__main__":
    main()
