"""Batch jobs. Each module lists its jobs in ``__all__``.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir`` and write to named subdirectories, which are overwritten on rerun. If ``output_dir``
is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
