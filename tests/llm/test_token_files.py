import io
import random
import zlib
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from rosterlake.llm.queries import stored_token_ids
from rosterlake.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from rosterlake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs, reference_encode, random_text
from tests.support import collect_sorted_rows

DOCUMENTS = {-5: [1, 2, 3], 0: [], 2**62: list(range(300))}


def expected_token_layout(tokenizer, rows, end_id):
    start = 0
    for doc_id, text in rows:
        token_ids = reference_encode(tokenizer, text).ids + [end_id]
        yield doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes()
        start += len(token_ids)


def build_sample_token_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=2)
    for doc_id, token_ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue()


def read_token_ids(data):
    reader = FrameReader(io.BytesIO(data))
    return {
        doc_id: reader.ids(index).tolist()
        for index, doc_id in enumerate(reader.doc_ids)
    }


def test_corpus_round_trip_preserves_order(spark, corpus, corpus_dir, word_tokenizer):
    expected = expected_token_layout(
        word_tokenizer, [(doc["doc_id"], doc["text"]) for doc in corpus], 1
    )
    actual = collect_sorted_rows(stored_token_ids(spark, corpus_dir))
    assert actual == [
        (*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in expected
    ]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, like_a_cluster, tmp_path, word_tokenizer, end_id
):
    rng = random.Random(1)
    output_dir = str(tmp_path / "odd 100% + näme")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "a"),
        (8, "a"),
        (8, "b"),
        (9, random_text(rng, 50_000)),
    ]
    rows += [(2**40 + i, random_text(rng, 20)) for i in range(30)]
    docs = make_docs(
        spark, [(None, "left out"), *reversed(rows)], "task", "file", "start"
    )
    write_token_files(docs, output_dir, word_tokenizer, end_id, tokens_per_file=300)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == list(
        expected_token_layout(word_tokenizer, rows, end_id)
    )
    files = sorted(Path(output_dir).glob("*.zst"))
    doc_ids_per_file = [
        FrameReader(io.BytesIO(file.read_bytes())).doc_ids for file in files
    ]
    assert len(files) > 3
    assert np.concatenate(doc_ids_per_file).tolist() == [doc_id for doc_id, _ in rows]


def test_reads_only_requested_frames_from_committed_files(
    spark, tmp_path, word_tokenizer
):
    rows = [(i, f"text {i}") for i in range(80)]
    output_dir = tmp_path / "tokens"
    write_token_files(make_docs(spark, rows), str(output_dir), word_tokenizer, 1)
    first_file = min(output_dir.glob("*.zst"))
    # Simulate a corrupt first frame and an orphaned file from a failed task.
    first_file.write_bytes(b"spoilt" + first_file.read_bytes()[6:])
    (output_dir / "part-0000000-00000-abandoned.zst").write_bytes(b"half")

    expected = list(expected_token_layout(word_tokenizer, rows, 1))
    result_df = read_token_files(spark, str(output_dir), [1, 79, 500])
    assert collect_sorted_rows(result_df) == [expected[1], expected[79]]
    with pytest.raises(PythonException, match="frame 0 cannot be decompressed"):
        read_token_files(spark, str(output_dir)).collect()


def test_standard_zstd_reader_returns_only_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        build_sample_token_file(), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == sum(DOCUMENTS.values(), [])


def test_bit_flips_and_truncation_cause_no_silent_corruption():
    data = build_sample_token_file()
    assert read_token_ids(data) == DOCUMENTS
    for offset in range(len(data)):
        # Simulate corruption at this offset: first a single bit flip, then truncation.
        corrupted = data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]
        with suppress(CorruptTokenFile):
            assert read_token_ids(corrupted) == DOCUMENTS
        with pytest.raises(CorruptTokenFile):
            read_token_ids(data[:offset])


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path, word_tokenizer):
    output_dir = str(tmp_path / "tokens")
    write_token_files(make_docs(spark, []), output_dir, word_tokenizer, 1)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_files(make_docs(spark, []), output_dir, word_tokenizer, 1)
