"""Transformations from statement records and card lines to entries, ledgers and their totals."""
