"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds a Parquet ``manifest`` with one row per part, and three little-endian files per part::

    <name>.tokens    concatenated token ids: uint16, or uint32 if the vocabulary requires it
    <name>.offsets   uint64: each document's start offset in the part, then the final end offset
    <name>.docs      int64: the id of each document

A part's ``base`` is the number of tokens in all preceding parts. Each task attempt writes under a
unique name, and the manifest is written last and lists only the attempts that Spark accepted, so a
lost executor leaves at most unreferenced files. The folder can be on any file system that both
Spark and PyArrow can access from every node.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from shelfline.llm.batches import iter_text_slices
from shelfline.llm.prefix_sums import with_prefix_sums
from shelfline.llm.tokenizing import ENCODING_SLICE_BYTES, Encoder, broadcast_encoder
from shelfline.sources.scratch import materialize
from shelfline.sources.storage import Location
from shelfline.sources.task_files import resolve_file_system

_PART_SCHEMA = (
    "part int, name string, id_type string, documents long, null_ids long, tokens long"
)
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each full ``text``, append ``eos_id``, and write to a new folder in ``doc_id`` order.

    A null or empty text produces only the EOS token. Rows with duplicate ids are all written,
    ordered by a hash of their text, and null ids sort first. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, folder).qualified()
    if target.exists():
        raise FileExistsError(folder)
    if not 0 <= eos_id < 1 << 32:
        raise ValueError(f"{eos_id} is not an unsigned 32-bit id")
    max_token_id = max(
        eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    folder_uri = str(target)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    target.make_folder()

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"{partition_id:06d}-{uuid.uuid4().hex}"
        all_batches = chain([first_batch], batches)
        counts = _write_files(
            all_batches, f"{folder_uri}/{name}", get_encoder(), id_type, eos_id
        )
        manifest_entry = {
            "part": np.int32(partition_id),
            "name": name,
            "id_type": id_type,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry | counts])

    sort_keys = ["doc_id", xxhash64("text")]
    projected_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    sorted_df = projected_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    parts = materialize(sorted_df.mapInArrow(write_part, _PART_SCHEMA), as_table=True)
    manifest = with_prefix_sums(
        parts, ["part"], base=col("tokens"), first_document=col("documents")
    )
    manifest.write.parquet(str(target / "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers.
    """
    folder_uri = str(Location(spark, folder).qualified())
    to_arrow = _to_binary_array if as_bytes else _to_list_array

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_files(f"{folder_uri}/{part['name']}", part, to_arrow)

    manifest = spark.read.parquet(f"{folder_uri}/manifest")
    partitioned_df = manifest.repartitionById(max(manifest.count(), 1), "part")
    ids_sql_type = "binary" if as_bytes else "array<long>"
    return partitioned_df.mapInArrow(
        read_parts, f"doc_id long, start long, n_tokens long, ids {ids_sql_type}"
    )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    path_prefix: str,
    encoder: Encoder,
    id_type: str,
    eos_id: int,
) -> dict[str, int]:
    fs, path = resolve_file_system(path_prefix)
    num_docs = num_null_ids = num_tokens = 0
    with (
        fs.open_output_stream(f"{path}.tokens") as token_file,
        fs.open_output_stream(f"{path}.offsets") as offset_file,
        fs.open_output_stream(f"{path}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            num_docs += len(batch)
            num_null_ids += batch["doc_id"].null_count
            for texts in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                token_file.write(np.insert(ids.astype(id_type), offsets[1:], eos_id))
                end_offsets = num_tokens + offsets[1:] + np.arange(1, len(offsets))
                offset_file.write(end_offsets.astype("<u8"))
                num_tokens = int(end_offsets[-1])
    return {"documents": num_docs, "null_ids": num_null_ids, "tokens": num_tokens}


def _read_files(
    path_prefix: str, part: dict, to_arrow: Callable
) -> Iterator[pa.RecordBatch]:
    """Read one part in batches. Local files are memory-mapped; object stores use range reads."""
    fs, path = resolve_file_system(path_prefix)
    bytes_per_id = np.dtype(part["id_type"]).itemsize
    with (
        fs.open_input_file(f"{path}.tokens") as token_file,
        fs.open_input_file(f"{path}.offsets") as offset_file,
        fs.open_input_file(f"{path}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8")
        actual_sizes = (len(doc_ids), len(offsets) - 1, token_file.size())
        if actual_sizes != (
            part["documents"],
            part["documents"],
            part["tokens"] * bytes_per_id,
        ):
            raise ValueError(
                f"the files of {path_prefix} do not have the sizes in the manifest"
            )
        start = 0
        while start < len(doc_ids):
            end = min(
                np.searchsorted(offsets, offsets[start] + _IDS_PER_BATCH), len(doc_ids)
            )
            batch_offsets = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                token_file.read_buffer(batch_offsets[-1] * bytes_per_id),
                part["id_type"],
            )
            is_null = np.arange(start, end) < part["null_ids"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:end], mask=is_null),
                    "start": part["base"] + offsets[start:end],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_arrow(ids, batch_offsets.astype(np.int32)),
                }
            )
            start = end


def _to_list_array(ids: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(borders, ids.astype(np.int64))


def _to_binary_array(ids: np.ndarray, borders: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(borders * 4), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, buffers)
