"""Pack tokenised documents into training sequences, splitting only those that are too long.

``tokenize_and_chunk`` splits documents into pieces, ``pack_pieces`` assigns each piece a sequence
and offset, and ``assemble_sequences`` concatenates their token IDs. Packing shuffles every column,
so drop ``ids`` first if only the layout is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelyard.llm.arrays import sizes_to_offsets, concat_ranges
from parcelyard.llm.batches import arrow_schema, iter_text_chunks, to_record_batch
from parcelyard.llm.best_fit import PackingConstraints, pack_best_fit
from parcelyard.llm.tokens import select_encoder_class
from parcelyard.sources.scratch import materialize_and_count

PACKING_POOL_SIZE = 25_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_SORT_KEYS = [(name, "ascending") for name in ("doc_id", "piece", "length")]
_ID_BYTES = 4


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    constraints: PackingConstraints = PackingConstraints(),
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split the result into pieces that fit a sequence.

    Each output row has ``doc_id``, the ``piece`` index, the token offset ``start``, ``length``, and
    ``ids`` encoded as little-endian uint32. Only a document's first piece can be shorter than the
    maximum piece length. A null or empty text yields the single token ``eos_id``. Empty input
    returns no rows. The tokenizer file is read only on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = select_encoder_class(tokenizer_json)
    max_length = constraints.longest_piece
    schema = arrow_schema(_PIECES_SCHEMA)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for texts, rows in iter_text_chunks(batches):
            encoder = encoder or encoder_cls(tokenizer_json)
            ids, token_counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype("<u4")
            num_pieces = token_counts // max_length + 1
            doc_idx = np.repeat(np.arange(len(texts)), num_pieces)
            piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
            ends = (token_counts % max_length + 1)[doc_idx] + piece_idx * max_length
            lengths = np.minimum(ends, max_length)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(lengths * _ID_BYTES)),
                pa.py_buffer(ids),
            ]
            columns = {
                "doc_id": rows["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(piece_idx), buffers
                ),
            }
            yield to_record_batch(columns, schema)

    return documents.select("doc_id", "text").mapInArrow(
        chunk_partition, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    pool_pieces: int = PACKING_POOL_SIZE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Pieces are hash-partitioned into pools of about ``pool_pieces`` rows, so each pool reflects the
    corpus's length distribution even if one document is very long. Each task sorts and packs
    exactly one pool, which keeps assignments deterministic across retries. Duplicate pieces are
    all kept.
    """
    pieces, num_pieces = materialize_and_count(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )
    num_pools = num_pieces // pool_pieces + 1
    # Salt null document IDs with their row index in the materialised table to avoid skew.
    null_id_salt = F.when(F.col("row.doc_id").isNull(), F.col("_metadata.row_index"))
    pool_id = F.pmod(
        F.xxhash64("row.doc_id", "row.piece", null_id_salt), F.lit(num_pools)
    )

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table["row"].combine_chunks()
        rows = rows.take(pc.sort_indices(rows, _PIECE_SORT_KEYS))
        bins, offsets = pack_best_fit(
            rows.field("length").to_numpy(zero_copy_only=False), constraints
        )
        sequence_ids = bins * num_pools + key[0].as_py()
        return pa.table({"row": rows, "sequence_id": sequence_ids, "offset": offsets})

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return (
        pieces.withColumn("pool", pool_id.cast("int"))
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``lengths``.

    The lengths define the attention mask boundaries. The number of pieces collected per sequence
    is bounded by its token count.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
