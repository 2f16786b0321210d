"""Readers and writers for the project's tables."""

from tidemark.sources.tables import (read_optional, read_table, read_with_identity,
                                     write_partitioned, write_table)

__all__ = ["read_optional", "read_table", "read_with_identity", "write_partitioned",
           "write_table"]
