"""On-disk format for a tokenized corpus: one stream of bit-packed token ids in ``doc_id`` order, with random access.

The stream is split into *shards*, one file each, and each shard into *blocks* of whole documents. A block is one row:

- ``shard``, ``offset`` and ``end``: the block's shard, and its start and end token offsets within that shard;
- ``first_doc_id`` and ``last_doc_id``;
- ``doc_ids``, and ``doc_offsets``: each document's start offset in the block, followed by the block's length;
- ``packed``: the token ids at the minimum bit width for the vocabulary (see :mod:`~laurelbeat.llm.bit_packing`).

Blocks are stored as uncompressed Parquet, so Spark can commit the files on any file system and readers can use row
group statistics to skip to the block they need. ``_manifest.json`` is written last and records the bit width and each
shard's start offset in the stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, spark_partition_id
from tokenizers import Tokenizer

from laurelbeat.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    row_indices_at,
)
from laurelbeat.llm.bit_packing import min_bit_width, pack, unpack
from laurelbeat.llm.documents import read_tokenizer_file, valid_text
from laurelbeat.llm.tasks import (
    Columns,
    WorkerSingleton,
    arrow_schema,
    iter_chunks,
    map_chunks,
)
from laurelbeat.llm.word_encoder import WordEncoder
from laurelbeat.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Target token ids per block, and the row group size, which roughly caps the bytes fetched to read one block.
BLOCK_IDS = 1 << 15
_ROW_GROUP_BYTES = 8 << 20

_MANIFEST = "_manifest.json"
_BLOCKS_SCHEMA = """
    shard int, offset bigint, end bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, doc_offsets array<bigint>, packed binary
"""


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files. The last entry of ``shard_starts`` is the total stream length."""

    spark: SparkSession
    path: str
    bits: int
    shard_starts: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        end_id: int,
        tokenizer_path: str | None = None,
        block_ids: int = BLOCK_IDS,
    ) -> TokenFiles:
        """Tokenize each text, append ``end_id``, and write the stream to a directory that must not already exist.

        The tokenizer is a ``tokenizers`` library file, by default :data:`DEFAULT_TOKENIZER` in ``TOKENIZER_DIR``.
        A null text is treated as empty and produces only ``end_id``. Every row is a document: null ids sort first,
        and rows with the same id are ordered by text.
        """
        spark = docs.sparkSession
        tokenizer_json = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER).decode()
        bits = min_bit_width(
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        encoder = WorkerSingleton(spark, WordEncoder, tokenizer_json)

        partitioned_docs = docs.select(
            col("doc_id").cast("bigint"), "text"
        ).repartitionByRange("doc_id")
        sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
        blocks = sorted_docs.select(
            spark_partition_id().alias("shard"), "doc_id", valid_text()
        ).mapInArrow(
            partial(
                _pack_shard,
                encoder,
                end_id,
                bits,
                block_ids,
                arrow_schema(_BLOCKS_SCHEMA),
            ),
            _BLOCKS_SCHEMA,
        )
        options = {
            "compression": "none",
            "parquet.enable.dictionary": "false",
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        blocks.write.options(**options).parquet(path)

        lengths = dict(
            spark.read.schema(_BLOCKS_SCHEMA)
            .parquet(path)
            .groupBy("shard")
            .max("end")
            .collect()
        )
        starts = lengths_to_offsets(
            [lengths.get(shard, 0) for shard in range(max(lengths, default=0) + 1)]
        ).tolist()
        files.create_file(
            spark,
            f"{path}/{_MANIFEST}",
            json.dumps({"bits": bits, "shard_starts": starts}),
        )
        return cls(spark, path, bits, starts)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenFiles:
        """Open the output directory of a completed :meth:`write`."""
        return cls(
            spark, path, **json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
        return self._documents(lit(True))

    def documents_between(self, first_doc_id: int, last_doc_id: int) -> DataFrame:
        """Return the :meth:`documents` in an inclusive ``doc_id`` range, reading only the blocks that overlap it."""
        predicate = (col("last_doc_id") >= first_doc_id) & (
            col("first_doc_id") <= last_doc_id
        )
        return self._documents(predicate).filter(
            col("doc_id").between(first_doc_id, last_doc_id)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, such as one training sequence, truncated at the stream's end."""
        predicate = lit(False)
        first_shard, last_shard = row_indices_at(
            self.shard_starts[:-1], [start, stop - 1]
        ).tolist()
        for shard in range(first_shard, last_shard + 1):
            base_offset = self.shard_starts[shard]
            predicate |= (
                (col("shard") == shard)
                & (col("end") > start - base_offset)
                & (col("offset") < stop - base_offset)
            )
        blocks = self._blocks(predicate).select(
            "start", col("end") - col("offset"), "packed"
        )
        parts = [
            unpack(
                bytes(packed),
                self.bits,
                max(start - base_offset, 0),
                min(stop - base_offset, length),
            )
            for base_offset, length, packed in sorted(blocks.collect())
        ]
        return np.concatenate([np.empty(0, np.uint32), *parts])

    def _blocks(self, predicate: Column) -> DataFrame:
        shard_start = from_json(lit(json.dumps(self.shard_starts)), "array<bigint>")[
            col("shard")
        ]
        blocks = (
            self.spark.read.schema(_BLOCKS_SCHEMA).parquet(self.path).filter(predicate)
        )
        return blocks.withColumn("start", shard_start + col("offset"))

    def _documents(self, predicate: Column) -> DataFrame:
        blocks = self._blocks(predicate).select(
            "start", "doc_ids", "doc_offsets", "packed"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_chunks(blocks, partial(_unpack_blocks, self.bits), schema)


def _pack_shard(
    encoder: WorkerSingleton[WordEncoder],
    end_id: int,
    bits: int,
    block_ids: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for chunk in iter_chunks(batches):
        token_ids, doc_ids = (
            encoder.get().encode(chunk["text"]).framed(after=[end_id]),
            chunk["doc_id"].to_pylist(),
        )
        blocks = []
        for start, stop in pairwise(
            [
                *np.flatnonzero(is_run_start(token_ids.offsets[:-1] // block_ids)),
                len(chunk),
            ]
        ):
            offsets = token_ids.offsets[start : stop + 1]
            non_null_doc_ids = [
                doc_id for doc_id in doc_ids[start:stop] if doc_id is not None
            ]
            blocks.append(
                {
                    "shard": chunk["shard"][0].as_py(),
                    "offset": tokens_written + offsets[0],
                    "end": tokens_written + offsets[-1],
                    "first_doc_id": min(non_null_doc_ids, default=None),
                    "last_doc_id": max(non_null_doc_ids, default=None),
                    "doc_ids": doc_ids[start:stop],
                    "doc_offsets": offsets - offsets[0],
                    "packed": pack(token_ids.values[offsets[0] : offsets[-1]], bits),
                }
            )
        tokens_written += len(token_ids.values)
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _unpack_blocks(bits: int, blocks: pa.RecordBatch) -> Columns:
    starts, lengths, token_ids = [], [], []
    for block in blocks.drop_columns("doc_ids").to_pylist():
        offsets = np.array(block["doc_offsets"])
        starts.append(block["start"] + offsets[:-1])
        lengths.append(np.diff(offsets))
        token_ids.append(unpack(block["packed"], bits, 0, offsets[-1]))
    documents = RaggedArray(
        np.concatenate(token_ids), lengths_to_offsets(np.concatenate(lengths))
    )
    return {
        "doc_id": blocks["doc_ids"].flatten(),
        "start": np.concatenate(starts),
        "n_tokens": documents.lengths,
        "ids": documents.to_bytes(),
    }
