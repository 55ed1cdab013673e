"""Write and read tables as Parquet, CSV or JSON Lines without corrupting values."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cupel.columns import column

PARQUET, CSV, JSON = "parquet", "csv", "json"

_NESTED_TYPES = (ArrayType, MapType, StructType)
_TIMESTAMP_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Rows with arrays, such as record blocks, are expensive to process for their size. Row groups are
# not splittable, so keep them small to let many tasks read a single task's output in parallel.
_SMALL_ROW_GROUP_BYTES = 4 * 1024**2

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group. At this limit, a task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 8
_limits_to_restore: dict[object, list[str]] = {}
_writer_limit_lock = Lock()

# By default, Spark escapes quotes with a backslash, trims CSV fields, rewrites embedded line
# breaks and omits null fields from JSON.
_FORMAT_OPTIONS = {
    PARQUET: {},
    CSV: {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    JSON: {
        "ignoreNullFields": False,
        "timestampFormat": _TIMESTAMP_SECONDS_FORMAT,
        "timestampNTZFormat": _TIMESTAMP_SECONDS_FORMAT,
    },
}


def validate_format(file_format: str) -> None:
    """Raise ``ValueError`` if the file format is unsupported."""
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {list(_FORMAT_OPTIONS)}"
        )


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Write rows to a new folder, one file per task. Fails if the folder already exists.

    Text formats write NaN as null. CSV also writes empty strings as null and serializes arrays,
    maps and structs as JSON strings. JSON truncates timestamps to whole seconds.
    """
    validate_format(file_format)
    options = dict(_FORMAT_OPTIONS[file_format])
    if file_format != PARQUET:
        rows = rows.select(
            [_format_for_text_file(field, file_format) for field in rows.schema]
        )
    elif any(isinstance(field.dataType, ArrayType) for field in rows.schema):
        options["parquet.block.size"] = _SMALL_ROW_GROUP_BYTES
    if file_format == CSV and len(rows.columns) == 1:
        # Unquoted, a single empty field would produce a blank line, which readers skip.
        options["quoteAll"] = True
    with (
        _enable_concurrent_writers(rows.sparkSession) if partition_by else nullcontext()
    ):
        rows.write.options(**options).partitionBy(*partition_by).format(
            file_format
        ).save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = PARQUET,
) -> DataFrame:
    """Recursively read the files written by :func:`write_files` under ``paths``."""
    validate_format(file_format)
    reader = spark.read.format(file_format)
    reader = reader.options(recursiveFileLookup=True, **_FORMAT_OPTIONS[file_format])
    nested_types = {
        f.name: f.dataType for f in schema if isinstance(f.dataType, _NESTED_TYPES)
    }
    if file_format != CSV or not nested_types:
        return reader.schema(schema).load(list(paths))
    flat_fields = [
        StructField(f.name, StringType()) if f.name in nested_types else f
        for f in schema
    ]
    df = reader.schema(StructType(flat_fields)).load(list(paths))
    return df.withColumns(
        {name: F.from_json(column(name), nested_types[name]) for name in nested_types}
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task stream its rows to one open file per output partition.

    Otherwise a task buffers all its rows, uncompressed, to sort them by partition. Spark exposes
    this only as a session-level setting, so when writes overlap, the last to finish restores it.
    """
    session = spark._jsparkSession
    with _writer_limit_lock:
        previous_limit = spark.conf.get(_MAX_OPEN_FILES_KEY)
        spark.conf.set(_MAX_OPEN_FILES_KEY, max(int(previous_limit), _MAX_OPEN_FILES))
        _limits_to_restore.setdefault(session, []).append(previous_limit)
    try:
        yield
    finally:
        with _writer_limit_lock:
            spark.conf.set(_MAX_OPEN_FILES_KEY, _limits_to_restore[session].pop())
            if not _limits_to_restore[session]:
                del _limits_to_restore[session]


def _format_for_text_file(field: StructField, file_format: str) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(value), value).alias(field.name)
    if file_format == CSV and isinstance(field.dataType, StringType):
        return F.nullif(value, F.lit("")).alias(field.name)
    if file_format == CSV and isinstance(field.dataType, _NESTED_TYPES):
        return F.to_json(value).alias(field.name)
    return value
