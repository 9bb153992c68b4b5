"""Round-trip tests for token ids, the plane file format and the sharded token store."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldgrant.llm import tokens
from fieldgrant.llm.plane_format import PlaneReader, PlaneWriter
from fieldgrant.llm.queries import token_export
from fieldgrant.llm.token_store import PART_BITS, read_token_store, write_token_store
from fieldgrant.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import make_text_df, prose, sample_rows, with_clashing_columns
from tests.tables import collect_sorted_rows

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0\u3000\u0301'.,9ΣİÉßµª語😀\0",
    "'s",
    " Word",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    encoder = TextEncoder(tokenizer_json, 1)
    assert encoder.works_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


def reference_token_ids(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    array = pa.array([text.encode() for text in ["skipped", *texts]], pa.binary())[1:]
    assert encoder.encode(array).to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 300)
    encoder = TextEncoder(tokenizer.to_str(), 1)
    for text in (prose(seed % 3, 60) for seed in range(7)):
        assert encoder.encode(pa.array([text.encode()]))[
            0
        ].as_py() == reference_token_ids(tokenizer, text)


def written(ids, block_ids, plane_bits):
    buffer = io.BytesIO()
    writer = PlaneWriter(buffer, block_ids, plane_bits)
    for chunk in np.array_split(np.array(ids, "<u4"), 3):
        writer.append(chunk.tobytes())
    writer.finish()
    return buffer


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_plane_file_round_trips_any_range(ids, block_ids, plane_bits, data):
    start = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - start))
    id_bytes = PlaneReader(written(ids, block_ids, plane_bits)).read(start, count)
    assert np.frombuffer(id_bytes, "<u4").tolist() == ids[start : start + count]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_planes_add_negligible_overhead(plane_bits):
    ids = np.random.default_rng(0).integers(0, 1 << 16, 100_000)
    assert len(written(ids, 1 << 16, plane_bits).getvalue()) < 2.02 * len(ids)


def test_rejects_corrupt_files():
    # Simulate corruption by truncating the file and by flipping a bit.
    content = bytearray(written(range(100), 100, 8).getvalue())
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(io.BytesIO(content[:-1]))
    content[20] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content)).read(0, 1)


def test_sample_corpus_round_trips_through_token_export(spark, sample_data, tokenizer):
    docs = sorted((row["doc_id"], row["text"]) for row in sample_rows(sample_data))
    encoded_docs = [reference_token_ids(tokenizer, text) for _, text in docs]
    starts = accumulate((len(id_bytes) // 4 for id_bytes in encoded_docs), initial=0)
    assert collect_sorted_rows(token_export(spark, sample_data)) == [
        (doc_id, start, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for (doc_id, _), start, id_bytes in zip(
            docs, starts, encoded_docs, strict=False
        )
    ]


def test_edge_case_rows_round_trip_across_shards(shuffling_spark, tokenizer, tmp_path):
    rows = [(None, "first"), (-(2**63), None), (-5, ""), (7, "twice"), (7, "twice")]
    rows += [(10 * i, prose(i, 30)) for i in range(1, 60)]
    rows += [(2**63 - 1, prose(0, 100_000))]
    docs_df = with_clashing_columns(make_text_df(shuffling_spark, rows[::-1]))
    store_dir = tmp_path / "a 100% store"
    write_token_store(
        docs_df, str(store_dir), block_ids=500, plane_bits=1, shard_ids=150
    )
    (store_dir / "ids" / "left-by-a-lost-task.ids").write_bytes(b"unfinished")

    encoded_docs = [reference_token_ids(tokenizer, text) for _, text in rows]
    starts = accumulate((len(id_bytes) // 4 for id_bytes in encoded_docs), initial=0)
    expected = [
        (doc_id, *rest)
        for (doc_id, _), *rest in zip(rows, starts, encoded_docs, strict=False)
    ]
    stored_df = read_token_store(shuffling_spark, str(store_dir))
    assert collect_sorted_rows(stored_df, "doc_id", "start", "ids") == expected

    shards = [
        PlaneReader(io.BytesIO(path.read_bytes()))
        for path in sorted(store_dir.glob("ids/0*"))
    ]
    assert len(shards) > 8
    assert b"".join(shard.read(0, shard.count) for shard in shards) == b"".join(
        encoded_docs
    )


def test_hot_key_is_split_across_write_tasks(spark, tmp_path):
    session = spark.newSession()
    store_dir = str(tmp_path / "store")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    range_df = session.range(1200, numPartitions=12)
    write_token_store(
        range_df.selectExpr("IF(id % 2 = 0, 600, id) AS doc_id", "'a' AS text"),
        store_dir,
    )

    shards = collect_sorted_rows(
        session.read.parquet(f"{store_dir}/documents").filter("doc_id = 600"), "shard"
    )
    assert len({shard >> PART_BITS for (shard,) in shards}) >= 3
    doc_ids = sorted(i if i % 2 else 600 for i in range(1200))
    actual = collect_sorted_rows(
        read_token_store(session, store_dir), "doc_id", "start"
    )
    assert actual == [(doc_id, 2 * i) for i, doc_id in enumerate(doc_ids)]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(make_text_df(spark, []), store_dir)
    assert read_token_store(spark, store_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(make_text_df(spark, [(1, "a")]), store_dir)
