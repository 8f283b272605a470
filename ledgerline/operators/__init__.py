"""DataFrame operators over the book: lookups, views, table changes and postings."""
