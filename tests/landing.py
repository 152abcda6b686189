"""Land DataFrames as numbered Parquet files, one file per future micro-batch."""

import glob
import os
import shutil
import tempfile
import time


def land(df, folder, index):
    """Write ``df`` as one file ``batch-<index>.parquet`` in ``folder``, newer than earlier ones."""
    os.makedirs(folder, exist_ok=True)
    tmp = tempfile.mkdtemp(prefix="land-", dir=os.path.dirname(folder))
    out = os.path.join(tmp, "out")
    df.coalesce(1).write.parquet(out)
    part = glob.glob(os.path.join(out, "part-*.parquet"))[0]
    target = os.path.join(folder, f"batch-{index:05d}.parquet")
    shutil.move(part, target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))
    return target
