"""Readers for raw (bronze) tables and the CSV drop-folder pipeline."""
