"""Cupel refines raw business files into clean, report-ready tables on Apache Spark."""

from cupel.plans.refine import refine_separately, refine_tables, refine_uploads
from cupel.roles import Roles
from cupel.session import build_session
from cupel.sources.byte_blocks import assemble_files
from cupel.sources.folder import read_upload_folder
from cupel.storage.store import TableStore

__all__ = [
    "Roles",
    "TableStore",
    "assemble_files",
    "build_session",
    "read_upload_folder",
    "refine_separately",
    "refine_tables",
    "refine_uploads",
]
