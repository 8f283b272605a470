"""Reading the book with declared schemas, literal rate cards and append sinks."""

from ledgerline.sources.book import SchemaMismatch, load_book, read_table, typed_scan
from ledgerline.sources.sinks import append_new_rows, write_snapshot

__all__ = ["SchemaMismatch", "append_new_rows", "load_book", "read_table", "typed_scan", "write_snapshot"]
