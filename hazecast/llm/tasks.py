"""Run NumPy and Arrow code in Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.arrays import lengths_to_offsets, find_runs

Columns = Mapping[str, object]

# Sized so that arrays with one value per word of a block fit in a CPU core's cache.
BLOCK_BYTES = 1 << 19


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a table to a record batch with one contiguous array per column."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows whose total `text` size, excluding the last row, is under `block_bytes`."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, n_rows in zip(*find_runs(byte_offsets // block_bytes)):
            yield batch.slice(start, n_rows)


def map_blocks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of whole texts, without a shuffle."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield pa.record_batch(func(block), schema=output_schema)

    return texts.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_rows: int = 512,
) -> DataFrame:
    """Apply `func` to each slice of at most `n_rows` rows, without a shuffle."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), n_rows):
                yield pa.record_batch(
                    func(batch.slice(start, n_rows)), schema=output_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must keep groups small."""
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(to_record_batch(group)), schema=output_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)
