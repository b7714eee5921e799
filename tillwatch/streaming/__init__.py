"""Structured Streaming jobs. Each module lists its jobs in ``__all__``.

Each job monitors one Parquet table in a data directory for new files and incrementally updates its
result in ``output_dir``. Restarting with the same ``output_dir`` resumes from the checkpoint. Late
data is never dropped, so there are no watermarks; state is stored off-heap in RocksDB.
"""
