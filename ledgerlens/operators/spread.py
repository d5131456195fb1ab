"""Rows dealt to as many tasks as their volume needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Bytes of input files for each task: about half a million postings.
TASK_BYTES = 8 << 20


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; of many files, every so many are
    looked up.  It is 0 for rows that come from no file."""
    context = df.sparkSession.sparkContext
    files = df.inputFiles()
    chosen = files[::len(files) // 200 + 1]
    total = 0
    for name in chosen:
        path = context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(name))
        total += path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return total * len(files) // max(len(chosen), 1)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more tasks the more there is to read.

    Adaptive execution merges partitions until they have a size in bytes.  Postings
    compress so well that such a task would group many millions of them in memory."""
    size = input_bytes(df)
    if not size:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES)), *keys)
