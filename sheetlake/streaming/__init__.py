"""Structured Streaming jobs: keep staged grids, decoded files and run counts current.

Each stream reads new Parquet files from a folder (or glob) as they arrive,
processes each micro-batch with `foreachBatch`, and writes the batch's output
to a folder named by its batch id with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it. The checkpoint
location records which input files each batch consumed.
"""


def exact_file_glob(folder: str, table: str) -> str:
    """A glob matching exactly `<folder>/<table>.parquet` (file sources need a directory or glob)."""
    return f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"
