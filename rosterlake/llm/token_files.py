"""Write a corpus as seekable token id files and read selected documents back.

The output directory contains ``.zst`` files (see ``seekable``) and a Parquet ``manifest`` listing
them. Each task attempt uses unique file names and only files in the manifest are read, so executor
loss or speculative execution cannot corrupt the output. Tasks access the directory through PyArrow,
which supports local or mounted disks, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake import storage
from rosterlake.llm.arrays import to_binary_array, lengths_to_offsets, find_run_offsets
from rosterlake.llm.columns import sanitize_text
from rosterlake.llm.encoding import broadcast_tokenizer, get_worker_encoder
from rosterlake.llm.seekable import FrameReader, FrameWriter
from rosterlake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_batches,
    get_shuffle_partitions,
)
from rosterlake.llm.workspace import Workspace
from rosterlake.operators.ordering import OrderedGroups

TOKENS_PER_FILE = 1 << 27

# Caps the size of the seek table, which both writers and readers hold in memory.
_DOCS_PER_FILE = 1 << 18
_TOKENS_PER_BATCH = 1 << 20

_FILE_METADATA_SCHEMA = """task int, number int, file string, n_docs long, n_tokens long,
    first_doc_id long, last_doc_id long"""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the result in ascending ``doc_id`` order.

    ``path`` must not already exist. Token ids use two bytes if the vocabulary fits, otherwise four.
    Documents are never split across files. Null or empty text is written as just ``end_id``. Rows
    that share an id are all written, ordered by text. Rows with a null id are dropped because they
    cannot be looked up. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists already: choose a new folder")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .filter("doc_id IS NOT NULL")
        .repartitionByRange(get_shuffle_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_metadata = map_batches(
        sorted_docs,
        _write,
        _FILE_METADATA_SCHEMA,
        uri=_arrow_uri(spark, path),
        tokenizer=broadcast_tokenizer(spark, tokenizer_file),
        end_id=end_id,
        tokens_per_file=tokens_per_file,
    )
    with Workspace(spark) as workspace:
        files = OrderedGroups.of(workspace.store(file_metadata), [], ["task", "number"])
        manifest = files.with_running_sums(
            including_own=False, first_token=F.col("n_tokens")
        )
        manifest.rows().drop("task", "number", "first_token_total").write.parquet(
            _manifest_path(path)
        )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document.

    ``start`` is the global token offset, and token ids are little-endian 32-bit integers. If
    ``doc_ids`` is given, files are pruned by id range and only matching frames are decompressed.
    Unknown ids produce no rows. Reading a corrupt frame fails the job.
    """
    manifest = spark.read.parquet(_manifest_path(path))
    return map_batches(
        manifest.repartition(get_shuffle_partitions(manifest)),
        _read,
        "doc_id long, start long, n_tokens long, token_ids binary",
        uri=_arrow_uri(spark, path),
        wanted=(
            None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))
        ),
    )


def _manifest_path(path: str) -> str:
    return f"{path}/manifest"


def _arrow_uri(spark: SparkSession, path: str) -> str:
    scheme, _, rest = storage.resolve_uri(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _encode_documents(
    batches: Batches, tokenizer: Broadcast, end_id: int
) -> Iterator[tuple]:
    for docs in chunk_batches(batches, "text"):
        tokens = get_worker_encoder(tokenizer).encode(docs["text"]).ended_by(end_id)
        yield from zip(
            docs["doc_id"].to_pylist(), np.split(tokens.ids, tokens.bounds[1:-1])
        )


def _write(
    batches: Batches, uri: str, tokenizer: Broadcast, end_id: int, tokens_per_file: int
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    documents = _encode_documents(batches, tokenizer, end_id)
    filesystem, path = FileSystem.from_uri(uri)
    for file_idx, first_doc in enumerate(documents):
        filename = f"part-{partition_id:07}-{file_idx:05}-{attempt_id}.zst"
        id_bytes = (
            2 if max(get_worker_encoder(tokenizer).largest_id, end_id) < 1 << 16 else 4
        )
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}", None, 1 << 20
        ) as stream:
            writer = FrameWriter(stream, id_bytes)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, token_ids)
                if (
                    writer.n_tokens >= tokens_per_file
                    or len(writer.doc_ids) >= _DOCS_PER_FILE
                ):
                    break
            writer.finish()
        yield {
            "task": [partition_id],
            "number": [file_idx],
            "file": [filename],
            "n_docs": [len(writer.doc_ids)],
            "n_tokens": [writer.n_tokens],
            "first_doc_id": writer.doc_ids[:1],
            "last_doc_id": writer.doc_ids[-1:],
        }


def _read(batches: Batches, uri: str, wanted: np.ndarray | None) -> Iterator[Columns]:
    filesystem, path = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and _no_ids_in_range(
            wanted, entry["first_doc_id"], entry["last_doc_id"]
        ):
            continue
        with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
            reader = FrameReader(stream)
            indices, lengths = np.arange(len(reader.doc_ids)), np.diff(
                reader.token_bounds
            )
            if wanted is not None:
                indices = indices[np.isin(reader.doc_ids, wanted)]
            boundaries = find_run_offsets(
                np.cumsum(lengths[indices]) // _TOKENS_PER_BATCH
            )[1:-1]
            for chunk in filter(len, np.split(indices, boundaries)):
                token_ids = np.concatenate(
                    list(map(reader.ids, chunk.tolist())), dtype="<u4"
                )
                yield {
                    "doc_id": reader.doc_ids[chunk],
                    "start": entry["first_token"] + reader.token_bounds[chunk],
                    "n_tokens": lengths[chunk],
                    "token_ids": to_binary_array(
                        token_ids, lengths_to_offsets(lengths[chunk])
                    ),
                }


def _no_ids_in_range(sorted_ids: np.ndarray, low: int, high: int) -> bool:
    return np.searchsorted(sorted_ids, low, "left") == np.searchsorted(
        sorted_ids, high, "right"
    )
