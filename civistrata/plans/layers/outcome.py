"""Build results and status reporting for layer jobs."""

import logging
from dataclasses import dataclass
from enum import Enum

from civistrata.sources.table import Table

log = logging.getLogger(__name__)

# Commit metadata key that records which version of the upstream table a table was built from.
SOURCE_VERSION = "source_version"


class BuildStatus(Enum):
    BUILT = "built"
    KEPT = "already finished"
    MISSING_INPUT = "input is missing"


@dataclass(frozen=True)
class BuildResult:
    """Result of building one table; ``rows`` is its final row count, or None if the input was missing."""

    layer: str
    status: BuildStatus
    rows: int | None = None

    def __str__(self) -> str:
        detail = "nothing written" if self.rows is None else f"{self.rows:,} rows"
        return f"{self.layer}: {self.status.value}, {detail}"


def report_table(
    layer: str, table: Table, status: BuildStatus = BuildStatus.BUILT
) -> BuildResult:
    """Count the table's rows, then log and return the build result."""
    result = BuildResult(layer, status, table.read().count())
    log.info("%s", result)
    return result


def report_missing(layer: str, input_path: str) -> BuildResult:
    """Log a warning that the layer has no input and return a ``MISSING_INPUT`` result."""
    log.warning("%s: no input at %s, nothing written", layer, input_path)
    return BuildResult(layer, BuildStatus.MISSING_INPUT)


def version_number(table: Table) -> int | None:
    """Return the table's current version number, or None for a missing table or plain Parquet."""
    current_version = table.version()
    return current_version.number if current_version else None
