"""Small file-system calls through Hadoop's FileSystem, so cluster paths work.

Only metadata goes through here (listings, tiny commit records, deletes of
folders a job made itself); table rows are always read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list(self, path: str) -> list[tuple[str, bool, int]]:
        """(name, is_dir, length) of each entry of a folder; [] if absent."""
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return [
            (s.getPath().getName(), bool(s.isDirectory()), int(s.getLen()))
            for s in self._fs.listStatus(p)
        ]

    def tree_size(self, path: str) -> tuple[int, int]:
        """(data files, bytes) under a folder, skipping hidden and marker files."""
        files = self._fs.listFiles(self._path(path), True)
        count = size = 0
        while files.hasNext():
            status = files.next()
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            count += 1
            size += int(status.getLen())
        return count, size

    def file_count(self, path: str) -> int:
        """All files under a folder, marker files included, in one call."""
        return int(self._fs.getContentSummary(self._path(path)).getFileCount())

    def total_size(self, path: str) -> int:
        """Bytes of all files under a folder, or of the file itself, in one call."""
        return int(self._fs.getContentSummary(self._path(path)).getLength())

    def data_files(self, path: str) -> list[str]:
        """Full paths of the data files under a folder (or of the file itself), sorted."""
        files, found = self._fs.listFiles(self._path(path), True), []
        while files.hasNext():
            p = files.next().getPath()
            if not p.getName().startswith(("_", ".")):
                found.append(str(p.toString()))
        return sorted(found)

    def write_new(self, path: str, text: str) -> bool:
        """Create a small file holding text; False if it already exists."""
        p = self._path(path)
        try:
            out = self._fs.create(p, False)
        except Exception as exc:
            if self._fs.exists(p):
                return False
            raise exc
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def glob(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._path(pattern))
        return [] if found is None else [str(st.getPath().toString()) for st in found]

    def last_number(self, folder: str, suffix: str) -> int | None:
        """The largest number that names a file with this suffix, if all numbers are padded alike."""
        found = self._fs.globStatus(self._path(f"{folder}/[0-9]*{suffix}"))  # in order of the names
        return int(found[len(found) - 1].getPath().getName()[:-len(suffix)]) if found else None

    def delete(self, path: str) -> bool:
        return bool(self._fs.delete(self._path(path), True))

    def set_mtime(self, path: str, millis: int) -> None:
        self._fs.setTimes(self._path(path), int(millis), -1)

    def qualify(self, path: str) -> str:
        return str(self._fs.makeQualified(self._path(path)).toString())
