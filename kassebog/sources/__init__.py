"""Readers for statement tables, inbox folders and the files delivered through them."""
