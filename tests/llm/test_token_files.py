"""Round-trip tests for token IDs in the plane format, both standalone and as a corpus written by Spark."""

import numpy as np
import pyarrow as pa
import pytest

from retentia.errors import SourceError
from retentia.llm.jobs import FILE_TOKENIZER
from retentia.llm.plane_format import PLANES, PlaneReader, PlaneWriter
from retentia.llm.token_files import (
    TokenFileSettings,
    read_manifest,
    read_token_files,
    write_token_files,
)
from retentia.llm.tokenizing import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    encode_with_tokenizers,
    generate_text,
)


def serialize_token_ids(ids: np.ndarray, planes: str, chunk_ids: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, chunk_ids, PLANES[planes], level=1)
    writer.append(pa.array([1]), ids.astype("<u4"), np.array([0, len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("planes", PLANES)
def test_reads_arbitrary_ranges_via_chunk_index(planes):
    ids = np.random.default_rng(0).integers(2**32, size=1_000)
    reader = PlaneReader(
        pa.BufferReader(serialize_token_ids(ids, planes, chunk_ids=99))
    )
    for start, stop in [(0, 1_000), (98, 100), (99, 198), (500, 500), (999, 2_000)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("planes", PLANES)
def test_compresses_unused_high_bits(planes):
    ids = np.random.default_rng(0).integers(2**10, size=100_000)
    assert 8 * len(serialize_token_ids(ids, planes, chunk_ids=50_000)) / len(ids) < 11


def test_detects_corruption_and_still_reads_intact_chunks():
    ids = np.random.default_rng(0).integers(2**32, size=1_000)
    content = bytearray(serialize_token_ids(ids, "byte", chunk_ids=500))
    # Flip one bit to simulate corruption in the first chunk.
    content[100] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.ids(500, 1_000).tolist() == ids[500:].tolist()
    with pytest.raises(SourceError, match="damaged"):
        reader.ids(0, 1)
    with pytest.raises(SourceError, match="no complete file"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("planes", PLANES)
def test_corpus_round_trips_in_doc_id_order(spark, tmp_path, planes):
    tokenizer = read_vocabulary(FILE_TOKENIZER)
    output_dir = tmp_path / "with blank"
    rows = [
        *EDGE_CASE_ROWS,
        (9, "another text of that id"),
        *((1_000 - n, generate_text(n, n)) for n in range(100)),
    ]
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        tokenizer,
        TokenFileSettings(chunk_ids=999, planes=planes),
    )
    (output_dir / "shards" / "000000-lost-attempt.planes").write_bytes(b"half a file")

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    expected_ids = encode_with_tokenizers(tokenizer, [text for _, text in rows], 2)
    loaded_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in loaded_rows] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.token_ids) for row in loaded_rows] == expected_ids
    assert [row.start for row in loaded_rows] == np.cumsum(
        [0, *map(len, expected_ids[:-1])]
    ).tolist()
    assert read_manifest(spark, str(output_dir)).count() > 1


@pytest.mark.usefixtures("as_if_large")
def test_null_doc_ids_are_distributed_across_shards(spark, tmp_path):
    rows = [(n if n % 2 else None, generate_text(n, 20)) for n in range(800)]
    write_token_files(
        documents(spark, rows), str(tmp_path), read_vocabulary(FILE_TOKENIZER)
    )
    shard_sizes = [
        shard.n_documents for shard in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < len(rows) / 4


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), read_vocabulary(FILE_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
