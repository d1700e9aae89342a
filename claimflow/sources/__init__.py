"""Table readers with declared schemas, and the run-scoped store that publishes tables."""

from claimflow.sources.tables import SCHEMAS, read_table, Sources
from claimflow.sources.store import TableStore

__all__ = ["SCHEMAS", "read_table", "Sources", "TableStore"]
