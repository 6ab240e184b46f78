"""Table schemas, reads with declared types, and overwriting writes."""

from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import load, read_table, register_views, shared_dir, write_table

__all__ = ["SCHEMAS", "load", "read_table", "register_views", "shared_dir", "write_table"]
