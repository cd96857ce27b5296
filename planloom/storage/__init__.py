"""Table storage for jobs: plain Parquet and JSON directories on a file system shared by all executors."""
