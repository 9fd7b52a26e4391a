"""Input readers: landing tables, JSON folder trees and the JSON path list."""

from starmart.sources.raw import (
    NoInputFiles,
    documents,
    json_paths,
    key_paths,
    log_lines,
    scan_documents,
    scan_log_files,
)

__all__ = [
    "NoInputFiles",
    "documents",
    "json_paths",
    "key_paths",
    "log_lines",
    "scan_documents",
    "scan_log_files",
]
