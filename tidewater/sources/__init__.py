"""Sources: the landing data, the metrics log and the target catalog."""

from tidewater.sources.landing import (
    EmptySourceError, NoSourceFilesError, SourceMissingError, read_landing,
    require_rows, source_manifest, validate_source,
)
from tidewater.sources.metrics_log import read_metrics_log, scan_metrics

__all__ = [
    "EmptySourceError", "NoSourceFilesError", "SourceMissingError",
    "read_landing", "read_metrics_log",
    "require_rows", "scan_metrics", "source_manifest",
     "validate_source",
]
