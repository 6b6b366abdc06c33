"""Inputs: Parquet tables by name (``tables``) and readers for the raw text
layouts (``text_formats``)."""
