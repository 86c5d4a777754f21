"""Bloom filters on a table's primary keys, used to check new keys without a full table scan.

The table's files are grouped, in write order, into ranges of about a million keys. Each range has a filter, stored as a
partition of `<table>_key_filters`. A batch's keys are joined with the filters, and only ranges with a possible match
are read, to rule out false positives. There are no false negatives, however old a key is.

These are blocked Bloom filters (Putze, Sanders and Singler, 2007): a key sets one bit in each word of one block, and
each block is a row. Building is therefore a `bit_or` aggregate and probing is an equi-join. A full filter takes
5.3 bytes per key and has a false positive rate of about one in ten million.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import groupby
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, explode, expr, from_json, lit

from tillflow.schema import Table
from tillflow.sources.dated_tables import append_rows
from tillflow.sources.warehouse import (
    ROWS_PER_FILE,
    Snapshot,
    Transaction,
    version_path_prefix,
    table_folder,
    within_table,
)

KEYS_PER_FILTER = ROWS_PER_FILE

_FILTER_TABLE_SUFFIX = "_key_filters"
_KEYS_PER_BLOCK = 24
_WORD_COLUMNS = [f"word_{i}" for i in range(16)]


@dataclass
class _FileRanges:
    """Maps files to filters. Filter i covers `starts[i]` up to the next start; the last ends at `end`, exclusive."""

    capacity: int
    starts: list[str] = field(default_factory=list)
    end: str = ""
    n_keys_in_last: int = 0

    def add(self, file: str, n_keys: int) -> int:
        """Assign the next file to a filter and return the filter number."""
        if not self.starts or self.n_keys_in_last + n_keys > self.capacity:
            self.starts, self.n_keys_in_last = [*self.starts, file], 0
        self.n_keys_in_last += n_keys
        return len(self.starts) - 1

    def filters_of(self, path: str) -> range:
        """Return the numbers of the filters that cover a file, or the files in a folder."""
        first, last = (
            bisect_right(self.starts, within_table(path) + suffix) - 1
            for suffix in ("", "/~")
        )
        return range(first, last + 1)


def prune_by_key_filters(
    snapshot: Snapshot, table: Table, keys: DataFrame
) -> DataFrame:
    """Read a superset of the rows of `table` whose id is in the single-column DataFrame `keys`.

    Files not yet indexed by `update_key_filters` are always read, so without filters this returns the whole table.
    """
    filter_table = _filter_table_name(table)
    stored_table = snapshot.tables[table.name]
    if filter_table not in snapshot.marks:
        return snapshot[table.name]
    file_ranges = _FileRanges(**snapshot.marks[filter_table])
    probe_df = (
        keys.toDF("id")
        .distinct()
        .select(*_bloom_filter_bits(table, file_ranges, prefix="asked_"))
    )
    has_all_bits = reduce(
        and_,
        (col(word).bitwiseAND(col(f"asked_{word}")) != 0 for word in _WORD_COLUMNS),
    )
    matches_df = (
        snapshot[filter_table]
        .join(probe_df, "block")
        .filter(has_all_bits)
        .select("filter_no")
        .distinct()
    )
    matched_filters = {filter_no for (filter_no,) in matches_df.collect()}

    def should_scan(path: str) -> bool:
        return within_table(path) >= file_ranges.end or not matched_filters.isdisjoint(
            file_ranges.filters_of(path)
        )

    files = stored_table.files(
        snapshot.spark, list(filter(should_scan, stored_table.paths))
    )
    return stored_table.scan(snapshot.spark, list(filter(should_scan, files)))


def update_key_filters(txn: Transaction, table: Table) -> None:
    """Add the keys from all unindexed files of `table` to its filters, including this transaction's files.

    Only those files are read, and only the last existing filter may be rewritten.
    """
    txn.write_files()
    filter_table = _filter_table_name(table)
    stored_table = txn.tables[table.name]
    file_ranges = _FileRanges(
        **txn.marks.get(filter_table, {"capacity": KEYS_PER_FILTER})
    )
    unindexed_groups = groupby(
        (path for path in stored_table.paths if within_table(path) >= file_ranges.end),
        table_folder,
    )
    key_dfs = [
        stored_table.scan(txn.spark, list(paths)).select("id", "_metadata.file_path")
        for _, paths in unindexed_groups
    ]
    if not key_dfs:
        return
    keys_df = reduce(DataFrame.union, key_dfs)
    last_filter_no = len(file_ranges.starts) - 1
    key_counts = dict(keys_df.groupBy("file_path").count().collect())
    filter_by_file = {
        uri: file_ranges.add(within_table(unquote(uri)), key_counts[uri])
        for uri in sorted(key_counts, key=within_table)
    }
    file_ranges.end = version_path_prefix(txn.version + 1)

    mapping_df = txn.spark.range(1).select(
        explode(from_json(lit(json.dumps(filter_by_file)), "map<string, int>"))
    )
    bits_df = keys_df.join(
        mapping_df.toDF("file_path", "filter_no"), "file_path"
    ).select("filter_no", *_bloom_filter_bits(table, file_ranges))
    if last_filter_no in filter_by_file.values():
        last_filter_df = txn.before.partitions(
            filter_table, lambda filter_no: filter_no == str(last_filter_no)
        )
        bits_df = bits_df.unionByName(
            txn.take_out(filter_table, last_filter_df.inputFiles())
        )
    blocks_df = bits_df.groupBy("filter_no", "block").agg(
        *(bit_or(word).alias(word) for word in _WORD_COLUMNS)
    )
    append_rows(txn, filter_table, blocks_df, "filter_no")
    txn.marks[filter_table] = asdict(file_ranges)


def refresh_filters_after_rewrite(txn: Transaction, table: Table) -> None:
    """Index rewritten files and drop filters that no longer cover any file. No-op if the table has no filters."""
    if (filter_table := _filter_table_name(table)) not in txn.marks:
        return
    file_ranges = _FileRanges(**txn.marks[filter_table])
    indexed_paths = (
        path
        for path in txn.tables[table.name].paths
        if within_table(path) < file_ranges.end
    )
    active_filters = {len(file_ranges.starts) - 1}.union(
        *map(file_ranges.filters_of, indexed_paths)
    )
    if stale_files := txn.before.partitions(
        filter_table, lambda filter_no: int(filter_no) not in active_filters
    ).inputFiles():
        txn.take_out(filter_table, stale_files)
    update_key_filters(txn, table)


def is_filter_table(name: str) -> bool:
    """Return whether the named table stores the key filters of another table."""
    return name.endswith(_FILTER_TABLE_SUFFIX)


def _filter_table_name(table: Table) -> str:
    return table.name + _FILTER_TABLE_SUFFIX


def _bloom_filter_bits(
    table: Table, file_ranges: _FileRanges, prefix: str = ""
) -> list[Column]:
    """Return columns with the `block` that each `id` hashes to and its single-bit mask for each word."""
    # Cast to the declared type, because equal numbers of different widths hash differently.
    key_expr = f"CAST(id AS {table['id'].data_type})"
    # Six bits of a hash select a word's bit, so each hash is reused for eight words.
    masks = (
        f"shiftleft(1L, int(shiftright(xxhash64({key_expr}, {n // 8}), {n % 8 * 6}) & 63))"
        for n in range(len(_WORD_COLUMNS))
    )
    block = expr(
        f"pmod(xxhash64({key_expr}), {file_ranges.capacity // _KEYS_PER_BLOCK + 1}) AS block"
    )
    return [
        block,
        *(expr(mask).alias(prefix + word) for mask, word in zip(masks, _WORD_COLUMNS)),
    ]
