"""Metadata column names added by the layers, and a helper to safely reference any column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_ORDER = "_row_order"
INGESTED_AT = "_ingestion_timestamp"
SOURCE_SYSTEM = "_source_system"
SOURCE_FILE = "source_file"
LAYER = "layer"
IS_VALID = "is_valid_record"
ERROR_REASON = "error_reason"
STATUS = "status"
KEPT_ROW_ORDER = "kept_row_order"
EXPORTED_AT = "export_timestamp"

# One flag per header name in the unioned uploads: 1 if the record's source file had that column,
# otherwise 0. Distinguishes an empty value from a column that was missing from the file.
SOURCE_COLUMNS = "_sent_columns"

LINEAGE_COLUMNS = (INGESTED_AT, SOURCE_SYSTEM, SOURCE_FILE, LAYER)
METADATA_COLUMNS = (
    ROW_ORDER,
    *LINEAGE_COLUMNS,
    IS_VALID,
    ERROR_REASON,
    STATUS,
    KEPT_ROW_ORDER,
)

RAW_SUFFIX = "_raw"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from source headers."""
    return F.col("`" + name.replace("`", "``") + "`")
