"""Distributed sums of small matrices, for fitting models from aggregated statistics."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert an Arrow batch of double columns to a NumPy matrix, with nulls as NaN."""
    return batch.to_tensor(null_to_nan=True).to_numpy()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each reaches `min_bytes`. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def sum_over_blocks(
    df: DataFrame,
    columns: Sequence[str],
    summarise: Callable[[np.ndarray], np.ndarray],
    block_bytes: int = 0,
) -> np.ndarray:
    """Sum `summarise(block)` over all blocks of rows and return the result as a flat array.

    A block is a matrix of `columns` cast to double, with nulls as NaN. Each task sums its own
    blocks and Spark combines the partial sums, so only the final sum is collected to the driver.
    The result is empty if there are no rows. Batches smaller than `block_bytes` are coalesced.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            summarise(batch_to_matrix(batch)).ravel()
            for batch in coalesce_batches(batches, block_bytes)
        )
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(total.size), "part": total})

    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    partials = numeric_df.mapInArrow(sum_partition, "place long, part double")
    sums = np.array(
        [total for _, total in sorted(partials.groupBy("place").sum("part").collect())]
    )
    if not np.isfinite(sums).all():
        raise OverflowError(
            f"a value in {', '.join(columns)} is too large to fit a model to"
        )
    return sums
