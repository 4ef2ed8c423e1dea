"""Intermediate tables in the folder that all executors share.

A table that several later steps read is written once and read back, so a lost
executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from strata.sources.tables import stored, stored_by

__all__ = ["stored", "stored_by"]
