"""Build, merge and partition sorted runs of digest records inside a task."""

import numpy as np
import pyarrow as pa

from cupel.llm import arrays

# A 32-byte digest, then two 8-byte collision checks: the text length and an independent hash.
IDENTITY_BYTES = 48

# Big-endian, so that comparing whole records as bytes orders them by identity, then by rank.
_RECORD_DTYPE = np.dtype(
    [
        ("identity", f"S{IDENTITY_BYTES}"),
        ("has_no_id", "u1"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("size", ">i8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)


def build_initial_runs(rows: pa.Table, prefix_bits: int) -> pa.Table:
    """Sort and deduplicate one leaf's records, then partition them into runs by digest prefix."""
    records = np.zeros(len(rows), _RECORD_DTYPE)
    records["identity"] = np.frombuffer(
        arrays.concat_bytes(rows["identity"]), _RECORD_DTYPE["identity"]
    )
    records["has_no_id"] = rows["rank"].is_null().to_numpy()
    records["rank"] = rows["rank"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
    records["row"] = rows["row"].to_numpy()
    records["size"] = 1
    return _split_by_prefix(
        _deduplicate_records(records), rows["node"][0].as_py(), prefix_bits
    )


def merge_runs(runs: pa.Table, prefix_bits: int) -> pa.Table:
    """Merge the runs of one digest range, then partition the result by digest prefix."""
    return _split_by_prefix(_merge(runs), runs["node"][0].as_py(), prefix_bits)


def repeated_texts(runs: pa.Table) -> pa.Table:
    """Merge the final runs of one digest range and return one row per duplicated text."""
    records = _merge(runs)
    records = records[records["size"] > 1]
    ranks = (records["rank"] ^ _SIGN_BIT).view(np.int64)
    return pa.table(
        {
            "identity": arrays.as_binary(
                np.arange(len(records) + 1), records["identity"]
            ),
            "keep_rank": pa.array(ranks, mask=records["has_no_id"] > 0),
            "keep_row": records["row"].astype(np.int64),
            "group_size": records["size"].astype(np.int64),
        }
    )


def _merge(runs: pa.Table) -> np.ndarray:
    return _deduplicate_records(
        np.frombuffer(arrays.concat_bytes(runs["run"]), _RECORD_DTYPE)
    )


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    """Keep the record with the smallest rank per ``identity``, and sum the group sizes.

    NumPy's stable sort detects presorted runs in its input, so it acts as a multiway merge.
    """
    sorted_records = np.sort(
        records.view(f"S{_RECORD_DTYPE.itemsize}"), kind="stable"
    ).view(_RECORD_DTYPE)
    starts = arrays.run_starts(sorted_records["identity"])
    unique_records = sorted_records[starts]
    unique_records["size"] = np.add.reduceat(sorted_records["size"], starts)
    return unique_records


def _split_by_prefix(records: np.ndarray, node: int, prefix_bits: int) -> pa.Table:
    prefixes = records["identity"].astype("S8").view(">u8") >> np.uint64(
        64 - prefix_bits
    )
    starts = arrays.run_starts(prefixes)
    return pa.table(
        {
            "node": np.full(len(starts), node),
            "prefix": prefixes[starts].astype(np.int64),
            "run": arrays.as_binary(np.append(starts, len(records)), records),
        }
    )
