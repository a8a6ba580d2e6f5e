"""Sources: stored tables, text folders, message logs and user-defined readers."""

from rillet.sources.tables import read_table, write_split

__all__ = ["read_table", "write_split"]
