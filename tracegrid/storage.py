"""File system helpers and scratch storage for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, accessed with the same Hadoop configuration as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toString()

    def arrow_uri(self) -> str:
        """Return the URI for PyArrow, which expects ``s3://`` instead of Hadoop's ``s3a://``."""
        return self.uri().replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def child_paths(self, name_filter: Callable[[str], bool]) -> list[str]:
        """Return the paths of entries matching ``name_filter``, escaped so Spark does not treat the names as globs."""
        escaped_names = (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", name)
            for name in self.children()
            if name_filter(name)
        )
        return [f"{self.path}/{name}" for name in escaped_names]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path)


class OwnedFolder(Location):
    """A uniquely named directory created by this process. This is the only location type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete any scratch directories created inside the ``with`` block when it exits."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application or its scope ends.

    Only a local session may leave the setting out; it then uses the machine's temporary folder.
    """
    folder = OwnedFolder(spark, _scratch_root(spark), prefix)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to shared scratch storage so that they are computed only once.

    This truncates lineage, survives executor loss, and gives the optimizer size statistics for join planning.
    """
    return save(rows, f"{create_scratch_folder(rows.sparkSession, prefix)}/rows")


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """:func:`materialize` the result of ``build_df``, then delete the intermediate scratch tables it created."""
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    with scratch_scope():
        return save(build_df(), path)
