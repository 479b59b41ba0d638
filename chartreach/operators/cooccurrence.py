"""Pairwise column aggregations over a tall, sparse matrix, such as tracks by regions.

A self-join would emit every pair of regions once per track. Instead, each task converts a batch of tracks to
a dense block and multiplies its transpose by it, emitting one partial aggregate per pair for the whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# A batch is split in half if its dense block would exceed this many entries.
MAX_BLOCK_ENTRIES = 4_000_000

Block = Mapping[str, np.ndarray]
PRESENT = "_present"


def cross_products(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    products: Mapping[str, tuple[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``shared`` row count and sums of products for each ordered pair of co-occurring columns.

    ``cells`` must have one row per matrix row and column within each ``by`` group, and no nulls. ``products``
    maps each output column to the two values to multiply in every row, the first from column ``a`` and the
    second from column ``b``. Use ``PRESENT`` for the constant 1. Self-pairs are included.
    """
    values = sorted({name for pair in products.values() for name in pair} - {PRESENT})
    return _aggregate_pairs(
        cells,
        row_key,
        column_key,
        values,
        by,
        list(products),
        partial(_multiply, dict(products)),
    )


def precedence_counts(
    cells: DataFrame, row_key: str, column_key: str, value: str
) -> DataFrame:
    """Like ``cross_products``, but return ``a_first``: the number of shared rows where ``a`` has the lower value."""
    totals = _aggregate_pairs(
        cells,
        row_key,
        column_key,
        [value],
        (),
        ["a_first"],
        partial(_count_precedence, value),
    )
    return totals.withColumn("a_first", col("a_first").cast("long"))


def with_diagonal_totals(pairs: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Add ``<total>_of_a`` and ``<total>_of_b``, the diagonal (self-pair) totals for each side of a pair."""
    diagonal_totals = {
        f"{total}_of_{side}": F.max(when(col("a") == col("b"), col(total))).over(
            Window.partitionBy(side)
        )
        for side in ("a", "b")
        for total in total_cols
    }
    return pairs.withColumns(diagonal_totals)


def build_dense_block(
    cells: pd.DataFrame,
    rows: np.ndarray,
    columns: np.ndarray,
    num_columns: int,
    values: Sequence[str],
) -> Block:
    """Build a dense matrix for each value and for ``PRESENT`` from the cells' row and column indices."""
    block = {
        name: np.zeros((rows.max() + 1, num_columns)) for name in (PRESENT, *values)
    }
    for name, matrix in block.items():
        matrix[rows, columns] = (
            1.0 if name == PRESENT else cells[name].to_numpy(dtype=float)
        )
    return block


def _aggregate_pairs(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    values: Sequence[str],
    by: Sequence[str],
    output_cols: Sequence[str],
    kernel: Callable[[Block], Block],
) -> DataFrame:
    label_type = cells.schema[column_key].dataType
    schema = StructType(
        [
            *(StructField(name, cells.schema[name].dataType) for name in by),
            StructField("a", label_type),
            StructField("b", label_type),
            StructField("shared", LongType()),
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_subtotals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_cells in _split_into_blocks(_flatten(batch, by), by):
                subtotals = _subtotal(block_cells, values, kernel).assign(
                    **{name: block_cells[name].iloc[0] for name in by}
                )
                yield pa.RecordBatch.from_pandas(
                    subtotals, arrow_schema, preserve_index=False
                )

    cell = struct(col(column_key).alias("_label"), *values)
    matrix_rows = (
        cells.groupBy(*by, row_key)
        .agg(collect_list(cell).alias("_cells"))
        .drop(row_key)
    )
    grouped = matrix_rows.mapInArrow(compute_subtotals, schema).groupBy(*by, "a", "b")
    return grouped.agg(*(F.sum(name).alias(name) for name in ("shared", *output_cols)))


def _flatten(batch: pa.RecordBatch, by: Sequence[str]) -> pd.DataFrame:
    row_indices = pc.list_parent_indices(batch["_cells"])
    cells = pa.RecordBatch.from_struct_array(batch["_cells"].flatten()).to_pandas()
    return cells.assign(
        _row=row_indices.to_numpy(),
        **{name: batch[name].take(row_indices).to_pandas() for name in by},
    )


def _split_into_blocks(
    cells: pd.DataFrame, by: Sequence[str]
) -> Iterator[pd.DataFrame]:
    pending = [part for _, part in cells.groupby(list(by))] if by else [cells]
    while pending:
        part = pending.pop()
        rows = part["_row"].unique()
        num_columns = part["_label"].nunique()
        if (
            len(rows) > 1
            and max(len(rows), num_columns) * num_columns > MAX_BLOCK_ENTRIES
        ):
            first_half = part["_row"] < rows[len(rows) // 2]
            pending += [part[first_half], part[~first_half]]
        elif len(rows):
            yield part


def _subtotal(
    cells: pd.DataFrame, values: Sequence[str], kernel: Callable[[Block], Block]
) -> pd.DataFrame:
    columns, labels = pd.factorize(cells["_label"])
    block = build_dense_block(
        cells, pd.factorize(cells["_row"])[0], columns, len(labels), values
    )
    shared_counts = block[PRESENT].T @ block[PRESENT]
    a, b = np.nonzero(shared_counts)
    results = {name: matrix[a, b] for name, matrix in kernel(block).items()}
    return pd.DataFrame(
        {
            "a": labels[a],
            "b": labels[b],
            "shared": shared_counts[a, b].astype(np.int64),
            **results,
        }
    )


def _multiply(products: Mapping[str, tuple[str, str]], block: Block) -> Block:
    return {
        name: block[value_a].T @ block[value_b]
        for name, (value_a, value_b) in products.items()
    }


def _count_precedence(value: str, block: Block) -> Block:
    present = block[PRESENT] > 0
    values = np.where(present, block[value], -np.inf)
    counts = np.zeros((values.shape[1], values.shape[1]))
    for a in range(values.shape[1]):
        rows_with_a = values[present[:, a]]
        counts[a] = (rows_with_a[:, [a]] < rows_with_a).sum(axis=0)
    return {"a_first": counts}
