"""Validation, matching, auditing and suggestions for ordered category rules."""
