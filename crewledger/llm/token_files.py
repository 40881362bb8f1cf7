"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains three little-endian files per shard, plus a manifest:

- ``<name>.tokens``: the concatenated token ids; uint16, or uint32 for a large vocabulary.
- ``<name>.offsets``: uint64, each document's start offset in ``.tokens``, then the token count.
- ``<name>.doc_ids``: int64, one per document. The first ``n_null_ids`` entries represent nulls.
- ``manifest``: Parquet, one row per shard. ``token_base`` and ``doc_base`` are cumulative counts
  over the preceding shards, which convert shard-local offsets to global ones.
"""

import json
import os
import re
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from crewledger.llm.arrays import sizes_to_offsets, pack, iter_group_slices, unpack
from crewledger.llm.frames import (
    SLICE_SIZE,
    iter_slices,
    ship_package,
    text_fingerprint,
)
from crewledger.llm.segments import (
    SEGMENT_SLICE_SIZE,
    SegmentCache,
    concat_segments,
    valid_text,
    find_word_ends,
)
from crewledger.session import get_shuffle_partitions
from crewledger.sources import files
from crewledger.sources.scratch import materialize

_SHARD_SCHEMA = (
    "shard long, name string, dtype string, n_docs long, n_null_ids long, n_tokens long"
)
_SHARD_FILES = ("tokens", "offsets", "doc_ids")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: Path, end_id: int
) -> None:
    """Encode every ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` library definition and is read on the driver. The
    tokenizer adds no special tokens. Null document ids sort first, and ties are broken by text
    fingerprint. A null or empty text encodes to just ``end_id``. Other columns are not stored.

    One range shuffle sorts the documents, and each task streams one shard to ``folder``, which
    must be new and accessible to Arrow from every executor. Each task attempt writes uniquely named
    files and the manifest is written last, so readers never see output from a failed attempt.
    """
    spark = docs.sparkSession
    manifest_path = files.join(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    ship_package(spark)
    uri = files.qualify_path(spark, folder)
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    sort_keys = ["doc_id", text_fingerprint()]
    texts = docs.select(valid_text().alias("text"), col("doc_id").cast("long"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(
        lambda batches: _write_shard(batches, uri, encoder.value, end_id), _SHARD_SCHEMA
    )
    cumulative_window = Window.orderBy("shard")
    base_offsets = {
        "token_base": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
        "doc_base": F.sum("n_docs").over(cumulative_window) - col("n_docs"),
    }
    materialize(shards).withColumns(base_offsets).write.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset and token ``ids``.

    The ids are an array or, if ``packed``, one binary value of little-endian uint32. Files on a
    locally mounted file system are memory-mapped; others use range reads.
    """
    ship_package(spark)
    uri = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(uri, shard, packed)

    manifest = spark.read.parquet(files.join(folder, "manifest"))
    repartitioned = manifest.repartitionByRange(get_shuffle_partitions(spark), "shard")
    ids_type = "binary" if packed else "array<int>"
    return repartitioned.mapInArrow(
        read_shards, f"doc_id long, start long, ids {ids_type}"
    )


class Encoder:
    """A wrapper around a ``tokenizers`` tokenizer, initialised lazily once per worker."""

    def __init__(self, definition: str):
        self._definition = definition
        self._by_segment = _is_segment_safe(json.loads(definition))

    @cached_property
    def largest_id(self) -> int:
        """The largest id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a ragged array of token ids, returned as ``(ids, offsets)``."""
        data, offsets = unpack(texts)
        if self._by_segment:
            return unpack(
                self._cache.apply(data, offsets, find_word_ends(data)), np.uint32
            )
        return self._encode_whole(texts.fill_null("").to_pylist())

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, sizes_to_offsets(np.fromiter(map(len, encodings), np.int64))

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        ids, _ = self._encode_whole(concat_segments(segments))
        return pack(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), unpack(segments)[1]
            ),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(self.largest_id + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(self._encode_segments)


def _is_segment_safe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where per-segment and whole-text encoding are equivalent."""
    required_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        required_settings.items() <= (definition.get("pre_tokenizer") or {}).items()
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    slices = chain.from_iterable(
        iter_slices(batch.columns, SEGMENT_SLICE_SIZE) for batch in batches
    )
    first_slice = next(slices, None)
    if first_slice is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06}-{uuid4().hex}"
    dtype = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    counts = {"n_docs": 0, "n_null_ids": 0, "n_tokens": 0}

    file_system, folder = _open_folder(uri)
    file_system.create_dir(folder)
    with ExitStack() as stack:
        token_file, offset_file, id_file = [
            stack.enter_context(
                file_system.open_output_stream(f"{folder}/{name}.{extension}")
            )
            for extension in _SHARD_FILES
        ]
        offset_file.write(np.zeros(1, "<u8"))
        for texts, doc_ids in chain([first_slice], slices):
            ids, offsets = encoder.encode(texts)
            ends = counts["n_tokens"] + np.cumsum(np.diff(offsets) + 1)
            token_file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
            offset_file.write(ends.astype("<u8"))
            id_file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            counts["n_docs"] += len(doc_ids)
            counts["n_null_ids"] += doc_ids.null_count
            counts["n_tokens"] = int(ends[-1])
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "name": name, "dtype": dtype, **counts}]
    )


def _read_shard(uri: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    open_file = pa.memory_map if is_local else file_system.open_input_file
    dtype = np.dtype(shard["dtype"])
    with ExitStack() as stack:
        token_file, offset_file, id_file = [
            stack.enter_context(open_file(f"{folder}/{shard['name']}.{extension}"))
            for extension in _SHARD_FILES
        ]
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(id_file.read_buffer(), "<i8")
        for start, stop in iter_group_slices(offsets, SLICE_SIZE):
            slice_offsets = offsets[start : stop + 1] - offsets[start]
            ids = np.frombuffer(
                token_file.read_buffer(slice_offsets[-1] * dtype.itemsize), dtype
            )
            if packed:
                column = pack(ids.astype("<u4"), slice_offsets).cast(pa.binary())
            else:
                column = pa.ListArray.from_arrays(
                    slice_offsets.astype(np.int32), ids.astype(np.int32)
                )
            is_null = np.arange(start, stop) < shard["n_null_ids"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], mask=is_null),
                    "start": shard["token_base"] + offsets[start:stop],
                    "ids": column,
                }
            )
