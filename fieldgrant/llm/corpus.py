"""Read corpus tables and join findings back to their documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from fieldgrant.operators.sizing import estimated_bytes, fits_broadcast

# Maximum number of 64-bit cells in the bitmap of ids with findings. Once the findings outnumber a
# quarter of its bits, the filter is not selective enough to justify a second scan.
MAX_CELLS = 1 << 20
MAX_MARKED = 16 * MAX_CELLS

# Bytes of stored documents per output file of derived hashes, counts or digests.
INPUT_BYTES_PER_FILE = 256 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, e.g. `documents`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def row_key() -> Column:
    """Build the document join key: a struct named `row` with the id and a hash of the text.

    Duplicate rows share a key, while rows with the same id but different text do not. The struct
    makes joins null-safe: unlike a bare null id, a struct containing one equals itself.
    """
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("hash")).alias(
        "row"
    )


def unused_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def resize_output_partitions(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Repartition small rows derived from `docs`, based on the core count and the size of `docs`.

    Keeping the partitioning used for the full texts would write many small files. On a mounted
    file system without Hadoop's native library, an executor spawns processes for each file.
    """
    spark = docs.sparkSession
    partitions_by_size = estimated_bytes(docs) // INPUT_BYTES_PER_FILE
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        min(
            max(partitions_by_size, spark.sparkContext.defaultParallelism),
            max_partitions,
        )
    )


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    may_broadcast: bool = True,
) -> DataFrame:
    """Join findings to their documents and apply `transform` to update or drop rows.

    If the findings are small enough to broadcast, documents are not shuffled. Otherwise, those that
    may have findings are shuffled once and streamed through a hash join, never sorted or spilled.

    Args:
        docs: Documents, with any additional columns.
        findings: At most one row per `row_key`, ideally materialized so that its size is known.
        transform: Receives the documents and a struct of their findings (null if there are none).
        may_broadcast: Set to False for findings with unbounded arrays. These can compress so well
            that their size on disk does not predict the memory needed on each executor.
    """
    temp_name = unused_column_name(docs, "_found")
    packed_findings = findings.select(struct("*").alias(temp_name))
    finding = col(temp_name)
    join_condition = row_key() == finding["row"]
    if may_broadcast and fits_broadcast(packed_findings):
        joined = docs.join(packed_findings, join_condition, "left")
    else:
        candidates, unmatched = _split_by_bitmap_filter(docs, findings)
        shuffled = candidates.join(
            packed_findings.hint("shuffle_hash"), join_condition, "left"
        )
        joined = shuffled.union(unmatched.withColumn(temp_name, lit(None)))
    return transform(joined, finding).drop(temp_name)


def _split_by_bitmap_filter(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a bitmap to split documents that may have findings from those that definitely do not."""
    num_findings = findings.count()
    if num_findings > MAX_MARKED:
        return docs, docs.limit(0)

    def cell_index(id_col: str) -> Column:
        return pmod(xxhash64(id_col), min(num_findings // 2 + 1, MAX_CELLS))

    def bit_mask(id_col: str) -> Column:
        return expr(f"shiftleft(1L, pmod(hash({id_col}), 64))")

    temp_name = unused_column_name(docs, "_marks")
    cells = findings.groupBy(cell_index("row.doc_id")).agg(
        bit_or(bit_mask("row.doc_id"))
    )
    bitmap = broadcast(cells.toDF("cell", "bits").select(struct("*").alias(temp_name)))
    joined = docs.join(bitmap, cell_index("doc_id") == col(temp_name)["cell"], "left")
    is_candidate = (
        zeroifnull(col(temp_name)["bits"]).bitwiseAND(bit_mask("doc_id")) != 0
    )
    return joined.filter(is_candidate).drop(temp_name), joined.filter(
        ~is_candidate
    ).drop(temp_name)
