"""Jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet folder per feed (``plays.parquet``,
``games.parquet``, ...). Jobs compose operators lazily; nothing runs until the
caller acts on the result, except where a job must write (a write-once
partition, a published table) or fit a model.
"""
