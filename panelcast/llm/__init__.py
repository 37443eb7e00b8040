"""Text corpus preparation for language-model training: filtering, scanning, deduplication, scoring and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. No other columns are read, so
additional columns may have any name. Null text is treated as an empty string, and empty input produces empty output.
"""
