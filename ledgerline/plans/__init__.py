"""End-to-end jobs: each reads a book folder, runs its operators and returns its result.

Jobs that change tables write every new snapshot to a fresh folder under the
session's shared checkpoint folder and return results read back from it.
"""
