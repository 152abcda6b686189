"""Console output of micro-batches."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A pipe takes so many bytes in one piece, so lines of tasks that share it stay whole.
WHOLE = 4096


def print_lines(batches):
    """Write the one binary column of Arrow batches to standard output, a line for each row."""
    out = sys.stdout.buffer
    for batch in batches:
        lines, size = [], 0
        for line in batch.column(0).to_pylist():
            if size + len(line) >= WHOLE and lines:
                out.write(b"".join(lines))
                out.flush()
                lines, size = [], 0
            lines.append(line)
            size += len(line)
        out.write(b"".join(lines))
        out.flush()
    return iter(())


def console_sink(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a batch, unordered, where it is: in the output of the task that holds it.

    Columns are parted by tabs and written as Spark casts them to text.  On a cluster the
    rows are in the executors' logs; in local mode they are on the terminal.  The batch's
    number and columns are printed by the driver.
    """
    print(f"-------- batch {batch_id}: " + "\t".join(batch.columns))
    names = [f"c{i}" for i in range(len(batch.columns))]  # names may repeat
    values = [F.coalesce(F.col(n).cast("string"), F.lit("null")) for n in names]
    lines = batch.toDF(*names).select(F.concat(F.concat_ws("\t", *values), F.lit("\n")).cast("binary").alias("line"))
    lines.mapInArrow(print_lines, lines.schema).write.format("noop").mode("overwrite").save()
