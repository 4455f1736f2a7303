"""Serialisation format for parcels, which store slices of columns in the binary fields of a row.

Large parcels are compressed one at a time, column by column. Small parcels are not worth that overhead, so they are
stored as uncompressed fixed-width records, split and concatenated through Arrow offsets with no per-parcel work. The
`text` column holds strings.
"""

import ast
import math
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallywise.functions.arrays import lengths_to_offsets
from tallywise.llm.words import flatten, unflatten

Columns = dict[str, np.ndarray | pa.Array]

# `layout` is the record dtype of an uncompressed parcel, and empty for a compressed one.
PACKED_FIELDS = {"layout": pa.string(), "numbers": pa.binary(), "text": pa.binary()}
MIN_COMPRESS_BYTES = 16 << 10


def pack(columns: Columns, offsets: np.ndarray) -> list[pa.Array]:
    """Serialise the column slices delimited by `offsets` into `PACKED_FIELDS` arrays.

    Nulls are preserved in Arrow columns other than `text`.
    """
    text, text_offsets = b"", np.zeros_like(offsets)
    if "text" in columns:
        text, value_offsets = flatten(columns["text"])
        columns, text_offsets = (
            columns | {"text": np.diff(value_offsets)},
            value_offsets[offsets],
        )
    total_bytes = len(text) + sum(column.nbytes for column in columns.values())
    is_small = 0 < total_bytes < MIN_COMPRESS_BYTES * (len(offsets) - 1)
    if is_small and all(isinstance(column, np.ndarray) for column in columns.values()):
        records = np.empty(
            offsets[-1],
            [
                (name, column.dtype, column.shape[1:])
                for name, column in columns.items()
            ],
        )
        for name, column in columns.items():
            records[name] = column
        fields = unflatten(
            records.view(np.uint8), offsets * records.itemsize
        ), unflatten(text, text_offsets)
        return [
            pa.repeat(str(records.dtype.descr), len(offsets) - 1),
            *(field.cast(pa.binary()) for field in fields),
        ]
    compressor = zstandard.ZstdCompressor(level=1)
    column_blobs = [
        pickle.dumps(
            {
                name: _compress_column(column[start:stop], compressor)
                for name, column in columns.items()
            }
        )
        for start, stop in zip(offsets, offsets[1:])
    ]
    text_blobs = [
        compressor.compress(text[start:stop])
        for start, stop in zip(text_offsets, text_offsets[1:])
    ]
    return [
        pa.repeat("", len(column_blobs)),
        pa.array(column_blobs),
        pa.array(text_blobs),
    ]


def unpack(parcels: pa.Table, tags: np.ndarray) -> tuple[Columns, np.ndarray]:
    """Deserialise parcels of one kind. Return the concatenated columns and the tag of each entry's source row."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = []
    texts = []
    source_rows = []
    counts = []
    for layout in parcels["layout"].unique().to_pylist():
        rows = np.flatnonzero(pc.equal(parcels["layout"], layout))
        source_rows.append(rows)
        if layout:
            data, offsets = flatten(parcels["numbers"].take(rows).combine_chunks())
            records = np.frombuffer(data, ast.literal_eval(layout))
            chunks.append({name: records[name] for name in records.dtype.names})
            texts.append(flatten(parcels["text"].take(rows).combine_chunks())[0])
            counts.append(np.diff(offsets) // records.itemsize)
            continue
        for row in rows.tolist():
            compressed = pickle.loads(parcels["numbers"][row].as_buffer())
            chunks.append(
                {
                    name: _decompress_column(column, decompressor)
                    for name, column in compressed.items()
                }
            )
            texts.append(decompressor.decompress(parcels["text"][row].as_buffer()))
            counts.append([max(map(len, chunks[-1].values()), default=0)])
    columns = {}
    for name, first_chunk in list(chunks[0].items()):
        concat = (
            np.concatenate if isinstance(first_chunk, np.ndarray) else pa.concat_arrays
        )
        columns[name] = concat([chunk.pop(name) for chunk in chunks])
    if "text" in columns:
        columns["text"] = unflatten(
            b"".join(texts), lengths_to_offsets(columns["text"])
        )
    return columns, tags[np.concatenate(source_rows)].repeat(np.concatenate(counts))


def _compress_column(
    column: np.ndarray | pa.Array, compressor: zstandard.ZstdCompressor
) -> tuple | pa.Array:
    """Compress a NumPy column one byte plane at a time (byte shuffle). Arrow columns are left uncompressed.

    uint64 columns hold ascending keys with small differences, so they are delta-encoded first.
    """
    if not isinstance(column, np.ndarray):
        return pa.concat_arrays([column])
    storage_dtype = (
        np.min_scalar_type(column.view(np.uint64).max(initial=0))
        if column.dtype == np.int64
        else column.dtype
    )
    values = column.astype(storage_dtype, order="C")
    if column.dtype == np.uint64:
        values[1:] -= column[:-1]
    planes = (
        values.view(np.uint8)
        .reshape(len(column), values.itemsize * math.prod(column.shape[1:]))
        .T
    )
    chunks = [
        compressor.compress(plane) if np.count_nonzero(plane) else None
        for plane in planes.copy()
    ]
    return column.dtype.char, values.dtype.char, column.shape, chunks


def _decompress_column(
    column: tuple | pa.Array, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray | pa.Array:
    if not isinstance(column, tuple):
        return column
    dtype, storage_dtype, shape, chunks = column
    planes = np.zeros((shape[0], len(chunks)), np.uint8)
    for byte_index, chunk in enumerate(chunks):
        if chunk:
            planes[:, byte_index] = np.frombuffer(
                decompressor.decompress(chunk), np.uint8
            )
    values = (
        planes.reshape(-1).view(storage_dtype).reshape(shape).astype(dtype, copy=False)
    )
    return values.cumsum(axis=0) if values.dtype == np.uint64 else values
