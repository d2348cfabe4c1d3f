"""Pack many small integer records into a few binary rows to reduce shuffle size.

One Spark row per word of a corpus would be several times the size of the text. A packed row holds
all records from one block for one bucket, with each field stored in the fewest bytes that fit its
range.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.arrays import lengths_to_offsets, run_offsets, stable_argsort
from farelake.llm.tasks import Columns

PACKED_RECORDS_SCHEMA = (
    "bucket long, kind string, bases binary, widths binary, records binary"
)


def pack_records(kind: str, bucket_ids: np.ndarray, *fields: np.ndarray) -> Columns:
    """Pack the records into one row per non-empty bucket."""
    order = stable_argsort(bucket_ids)
    bounds = run_offsets(bucket_ids[order])
    values = np.stack([field[order].astype(np.int64) for field in fields], axis=1)
    bases = np.array([column.min(initial=2**63 - 1) for column in values.T], "<i8")
    offsets = (values - bases).astype("<u8")
    widths = bytes(
        (int(column.max(initial=1)).bit_length() + 7) // 8 for column in offsets.T
    )
    records = offsets.view(np.uint8).take(_used_byte_indices(widths), axis=1)

    num_rows = len(bounds) - 1
    buffers = [None, pa.py_buffer(bounds * sum(widths)), pa.py_buffer(records.ravel())]
    packed_records = pa.Array.from_buffers(pa.large_binary(), num_rows, buffers)
    metadata = (pa.repeat(value, num_rows) for value in (kind, bases.tobytes(), widths))
    return bucket_ids[order[bounds[:-1]]], *metadata, packed_records


def unpack_records(
    batch: pa.RecordBatch, kind: str, field_count: int
) -> list[np.ndarray]:
    """Unpack all records of one kind into an array per field. Record order is not guaranteed."""
    batch = batch.filter(pc.equal(batch["kind"], kind))
    field_chunks = [[np.empty(0, np.int64)] for _ in range(field_count)]
    for widths in pc.unique(batch["widths"]).to_pylist():
        group = batch.filter(pc.equal(batch["widths"], widths))
        counts = pc.binary_length(group["records"]).to_numpy() // sum(widths)
        records = b"".join([*group["records"].to_pylist(), bytes(8)])
        bases = np.frombuffer(b"".join(group["bases"].to_pylist()), "<i8").reshape(
            -1, field_count
        )
        for chunks, base, width, start in zip(
            field_chunks, bases.T, widths, lengths_to_offsets(list(widths))
        ):
            padded = np.ndarray(counts.sum(), "<u8", records, start, sum(widths))
            chunks.append(
                (padded & 256**width - 1).view(np.int64) + np.repeat(base, counts)
            )
    return [np.concatenate(chunks) for chunks in field_chunks]


def _used_byte_indices(widths: bytes) -> list[int]:
    return [
        8 * field + byte for field, width in enumerate(widths) for byte in range(width)
    ]
