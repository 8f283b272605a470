"""Row rules of the book.

Every rule returns each row's key with a ``reason`` code (null when the row
passes) and ``sqlstate``.  A rule tests for its violation, so an unknown
(null) value never fires.
"""
