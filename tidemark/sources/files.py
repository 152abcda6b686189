"""Small files on any file system that Spark reaches, published whole or not at all."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedFolder:
    """A folder on the file system that its path names, through Spark's own file access."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        conf = spark._jsc.hadoopConfiguration()
        folder = self._hadoop.Path(path)
        fs = folder.getFileSystem(conf)
        fs.mkdirs(folder)
        # The path may be a link to another file system, whose rules then hold.
        self._root = fs.resolvePath(folder)
        self._fs = self._root.getFileSystem(conf)
        self._context = self._hadoop.FileContext.getFileContext(self._root.toUri(), conf)
        self._text = spark._jvm.org.apache.commons.io.IOUtils
        self._renames = spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)

    def _path(self, name: str):
        return self._hadoop.Path(self._root, name)

    def names(self) -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(self._root)]

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._text.toString(stream, "UTF-8")
        finally:
            stream.close()

    def delete(self, name: str) -> None:
        """Remove a file or folder that the caller has written."""
        self._fs.delete(self._path(name), True)

    def publish(self, name: str, text: str) -> None:
        """Create ``name`` with its full content, or raise ``FileExistsError`` if there is one.

        The content is written under a name of its own first, so a reader or a crash
        never meets half a file.  On a mounted file system a hard link publishes it,
        which is atomic; elsewhere it is a rename that refuses to replace, as Spark's
        own streaming checkpoints use it.
        """
        draft = f".{name}.{uuid.uuid4().hex}"
        if self._root.toUri().getScheme() == "file":
            # Plain file calls: Hadoop starts a process for each file's permissions.
            folder = self._root.toUri().getPath()
            written = os.path.join(folder, draft)
            with open(written, "xb") as file:
                file.write(text.encode())
            try:
                os.link(written, os.path.join(folder, name))
            except FileExistsError:
                os.unlink(written)
                raise
            os.unlink(written)
            return
        stream = self._fs.create(self._path(draft), False)
        stream.write(text.encode())
        stream.close()
        try:
            self._context.rename(self._path(draft), self._path(name), self._renames)
        except Py4JJavaError as e:
            self.delete(draft)
            if "FileAlreadyExists" in e.java_exception.getClass().getName():
                raise FileExistsError(name) from None
            raise


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder, on any file system that Spark reaches."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile()
