"""Sharded document storage, with resharding that minimizes data movement.

A shard is a list of Parquet files tracked in a manifest. Resharding solves a minimum-cost flow to plan how many
bytes each old shard transfers to each new one. Files are assigned whole where they fit these quotas, and the few
remaining files are split into small blocks to fill the rest. Only files with rows that change shard are
rewritten. Existing files are never modified or deleted, so the old manifest stays valid.

A document's size is the UTF-8 byte length of its text (0 for null) plus 1. Every row counts as a document,
including duplicates and rows with a null id, and identical texts may be in different shards. All columns are
preserved.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chartreach.llm.min_cost_flow import solve_min_cost_flow
from chartreach.llm.texts import make_unique_column_name
from chartreach.llm.workers import require_empty_folder
from chartreach.operators.joins import join_lookup
from chartreach.sources.filesystem import create_json, join_path, read_json
from chartreach.sources.scratch import MeasuredTable
from chartreach.sources.tables import small_table

MANIFEST = "manifest.json"
# Number of blocks to use when splitting a file across shards.
BLOCKS_PER_FILE = 512


class ShardFile(NamedTuple):
    uri: str
    shard: int
    rows: int
    size: int


def bytes_moved(old_shard: int, new_shard: int) -> int:
    """Return the per-byte cost for minimizing data movement: 1 if the shard changes, otherwise 0."""
    return int(old_shard != new_shard)


@dataclass(frozen=True)
class Shards:
    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def write(cls, documents_df: DataFrame, folder: str, shard_col: Column) -> Shards:
        """Write each document to the zero-based shard given by ``shard_col``. Null or negative values map to 0.

        Adaptive query execution splits large shards into files of the advisory partition size.
        """
        spark = documents_df.sparkSession
        shard_id = greatest(shard_col.cast("int"), lit(0)).alias("shard")
        assigned_df = documents_df.select(struct("*").alias("row"), shard_id).hint(
            "rebalance", "shard"
        )
        return cls(spark, documents_df.schema, ())._adding(
            assigned_df, require_empty_folder(spark, folder)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Shards:
        manifest = read_json(spark, join_path(folder, MANIFEST))
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            tuple(map(ShardFile._make, manifest["files"])),
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each shard in bytes, up to the last non-empty shard."""
        sizes = np.zeros(
            max((file.shard + 1 for file in self.files), default=0), np.int64
        )
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def equal_capacities(self, num_shards: int) -> list[int]:
        return [math.ceil(self.sizes().sum() / num_shards)] * num_shards

    def placed_rows(self) -> DataFrame:
        """Return each document as a ``row`` struct with its ``size``, ``shard`` and zero-based ``slot`` in the shard."""
        rows_per_shard = defaultdict(int)
        file_offsets = []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, rows_per_shard[file.shard]))
            rows_per_shard[file.shard] += file.rows
        joined_df = self._join_per_file(
            self._scan(self.files),
            file_offsets,
            "uri string, shard int, first_slot long",
        )
        return joined_df.select(
            "row", "size", "shard", (col("first_slot") + col("position")).alias("slot")
        )

    def transfers(
        self,
        capacities: Sequence[int],
        cost_fn: Callable[[int, int], int] = bytes_moved,
    ) -> np.ndarray:
        """Compute the bytes to transfer from each old shard to each new shard.

        ``cost_fn`` returns the per-byte cost of a transfer, such as the network cost between the two shards.
        """
        sizes = self.sizes()
        costs = np.array(
            [
                [cost_fn(old, new) for new in range(len(capacities))]
                for old in range(len(sizes))
            ]
        )
        return solve_min_cost_flow(
            sizes, np.array(capacities), costs.reshape(len(sizes), len(capacities))
        )

    def reshard(
        self,
        folder: str,
        capacities: Sequence[int],
        cost_fn: Callable[[int, int], int] = bytes_moved,
    ) -> Shards:
        """Reshard to the given capacities in bytes, saving the rewritten files and the manifest to a new folder.

        Documents are never split, so a shard can exceed its capacity by less than one block. Empty input produces
        shards with no files.
        """
        output_dir = require_empty_folder(self.spark, folder)
        quotas = self.transfers(capacities, cost_fn)
        destinations, files_to_split = _assign_whole_files(self.files, quotas)
        routes = [
            (file.uri, [shard])
            for file, shard in destinations.items()
            if shard != file.shard
        ]
        routes += _assign_blocks(self._block_sizes(files_to_split), quotas)

        affected_uris = {uri for uri, _ in routes}
        affected_df = self._scan(
            [file for file in self.files if file.uri in affected_uris]
        )
        routed_df = self._join_per_file(
            affected_df, routes, "uri string, shards array<int>"
        )
        assigned_df = routed_df.selectExpr(
            "row", "shards[int(position % size(shards))] AS shard"
        )
        unchanged_files = tuple(
            file for file in self.files if file.uri not in affected_uris
        )
        return Shards(self.spark, self.schema, unchanged_files)._adding(
            assigned_df, output_dir
        )

    def _block_sizes(self, files: Sequence[ShardFile]) -> dict[ShardFile, np.ndarray]:
        sizes = {file.uri: np.zeros(BLOCKS_PER_FILE, np.int64) for file in files}
        blocks_df = (
            self._scan(files)
            .groupBy("uri", col("position") % BLOCKS_PER_FILE)
            .sum("size")
        )
        for uri, block, size in blocks_df.collect():
            sizes[uri][block] = size
        return {file: sizes[file.uri] for file in files}

    def _adding(self, assigned_df: DataFrame, folder: str) -> Shards:
        """Write rows partitioned by shard and collect statistics for the new files. The manifest is written last."""
        partition_col = make_unique_column_name(self.schema.names, "shard")
        data_path = join_path(folder, "data")
        flat_df = assigned_df.select("row.*", col("shard").alias(partition_col))
        flat_df.write.partitionBy(partition_col).parquet(data_path, compression="zstd")

        written_df = _with_file_metadata(
            self.spark.read.schema(flat_df.schema).parquet(data_path)
        )
        file_stats_df = written_df.groupBy("uri", col("row")[partition_col]).agg(
            count("*"), F.sum("size")
        )
        files = self.files + tuple(
            sorted(map(ShardFile._make, file_stats_df.collect()))
        )
        create_json(
            self.spark,
            join_path(folder, MANIFEST),
            {"schema": self.schema.jsonValue(), "files": files},
        )
        return Shards(self.spark, self.schema, files)

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        return _with_file_metadata(
            self.spark.read.schema(self.schema).parquet(
                *(unquote(file.uri) for file in files)
            )
        )

    def _join_per_file(
        self, rows: DataFrame, entries: Sequence[tuple], lookup_schema: str
    ) -> DataFrame:
        estimated_bytes = sum(2 * len(repr(entry)) for entry in entries)
        lookup = MeasuredTable(
            small_table(self.spark, entries, lookup_schema),
            len(entries),
            estimated_bytes,
        )
        return join_lookup(rows, lookup, ["uri"], spread_by=["position"])


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("position"),
    )


def _assign_whole_files(
    files: Iterable[ShardFile], quotas: np.ndarray
) -> tuple[dict[ShardFile, int], list[ShardFile]]:
    """Assign whole files that fit a transfer quota, decrementing ``quotas`` in place.

    Return the destination shard of each assigned file and the list of files that must be split.
    """
    destinations, files_to_split = {}, []
    for file in sorted(files, key=lambda file: -file.size):
        remaining_bytes = quotas[file.shard]
        fits_current_shard = (
            file.shard < len(remaining_bytes)
            and remaining_bytes[file.shard] >= file.size
        )
        shard = file.shard if fits_current_shard else int(remaining_bytes.argmax())
        if remaining_bytes[shard] >= file.size:
            destinations[file] = shard
            remaining_bytes[shard] -= file.size
        else:
            files_to_split.append(file)
    return destinations, files_to_split


def _assign_blocks(
    block_sizes: dict[ShardFile, np.ndarray], quotas: np.ndarray
) -> list[tuple[str, list[int]]]:
    """Return the per-block destination shards for each file in which at least one block moves.

    Blocks are assigned greedily, largest first. Among shards with enough free capacity, each block goes to the one
    with the largest remaining quota from its source shard. Blocks with no such destination fall back to the shard
    with the most free capacity.
    """
    free_capacity = quotas.sum(axis=0)
    destinations = {file: [file.shard] * BLOCKS_PER_FILE for file in block_sizes}
    blocks = [
        (size, file, block)
        for file in block_sizes
        for block, size in enumerate(block_sizes[file].tolist())
        if size
    ]
    for size, file, block in sorted(blocks, key=lambda entry: -entry[0]):
        eligible_quotas = np.where(free_capacity >= size, quotas[file.shard], 0)
        destinations[file][block] = shard = int(
            eligible_quotas.argmax()
            if eligible_quotas.max() > 0
            else free_capacity.argmax()
        )
        quotas[file.shard, shard] -= size
        free_capacity[shard] -= size
    return [
        (file.uri, shards)
        for file, shards in destinations.items()
        if set(shards) != {file.shard}
    ]
