"""Table maintenance and run logging."""

from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import MissingColumnsError, Warehouse

__all__ = ["MissingColumnsError", "RunLog", "Warehouse"]
