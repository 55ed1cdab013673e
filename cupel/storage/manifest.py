"""Build a manifest of output tables, with statistics computed from the written files."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.storage.folders import Folder
from cupel.storage.formats import read_files
from cupel.storage.store import TableStore


def build_manifest(
    store: TableStore,
    table_names: Sequence[str] | None = None,
    stale_tables: Sequence[str] = (),
) -> DataFrame:
    """Return each table's ``output_name``, ``path``, ``row_count``, ``size_bytes`` and ``status``.

    The status is ``success``, ``stale`` for tables in ``stale_tables``, or ``skipped`` for empty
    tables that were not written and have no path. The path of a multi-part table is the common
    parent folder of its parts. Rows are counted in a single job that reads no Parquet columns.
    """
    table_names = store.names if table_names is None else list(table_names)
    if not table_names:
        raise ValueError(f"nothing was written to {store.root}")
    paths, sizes = zip(*[_get_path_and_size(store, name) for name in table_names])
    zero_counts_df = store.spark.range(0, len(table_names), 1, 1).selectExpr(
        "int(id) AS place", "0L AS rows"
    )
    partial_counts_df = reduce(
        DataFrame.union, _count_rows(store, table_names), zero_counts_df
    )
    counts_df = partial_counts_df.groupBy("place").sum("rows")
    path = F.get(F.lit(list(paths)).cast("array<string>"), "place")
    name = F.get(F.lit(table_names), "place")
    status = F.when(name.isin(list(stale_tables)), "stale").when(
        path.isNull(), "skipped"
    )
    return (
        counts_df.coalesce(1)
        .sortWithinPartitions("place")
        .select(
            name.alias("output_name"),
            path.alias("path"),
            F.col("sum(rows)").alias("row_count"),
            F.get(F.lit(list(sizes)).cast("array<bigint>"), "place").alias(
                "size_bytes"
            ),
            status.otherwise("success").alias("status"),
        )
    )


def _count_rows(store: TableStore, table_names: Sequence[str]) -> Iterator[DataFrame]:
    """Yield DataFrames of (table index, partial row count). Plain Parquet tables share one scan."""
    parquet_locations = []
    for table_index, name in enumerate(table_names):
        if store.is_plain_parquet(name):
            parquet_locations += [
                (table_index, folder) for folder in store.locations(name)
            ]
        else:
            yield store.read(name).selectExpr(str(table_index), "1L")
    if parquet_locations:
        table_index_exprs = ", ".join(
            f"if(contains(file_path, '{folder.removeprefix(store.root)}/'), {table_index}, NULL)"
            for table_index, folder in parquet_locations
        )
        parquet_df = read_files(
            store.spark,
            sorted({folder for _, folder in parquet_locations}),
            StructType(),
        )
        file_counts_df = (
            parquet_df.select("_metadata.file_path").groupBy("file_path").count()
        )
        yield file_counts_df.selectExpr(
            f"explode(array_compact(array({table_index_exprs})))", "count"
        )


def _get_path_and_size(store: TableStore, table_name: str) -> tuple[str | None, int]:
    folders = store.locations(table_name)
    levels = zip(*[folder.split("/") for folder in folders])
    common_prefix = [
        level[0] for level in takewhile(lambda level: len(set(level)) == 1, levels)
    ]
    return "/".join(common_prefix) or None, sum(
        Folder(store.spark, folder).data_bytes() for folder in folders
    )
