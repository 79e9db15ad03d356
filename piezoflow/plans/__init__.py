"""Query entry points: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the Parquet tables (instruments, inspections,
messages, photo_store, photo_catalog, webhook_log).
"""
