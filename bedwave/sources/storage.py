"""Helpers for the cluster's shared directory and basic filesystem operations."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# The size Spark reports for a partitioned catalog table without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="bedwave-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_subdir(spark: SparkSession, purpose: str) -> str:
    """Return a unique subdirectory path under the shared directory."""
    return f"{get_shared_dir(spark)}/bedwave/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary subdirectory of the shared directory and delete it on exit."""
    scratch_dir = new_shared_subdir(spark, purpose)
    location = Location(spark, scratch_dir)
    location.make_folder()
    try:
        yield scratch_dir
    finally:
        location._files.delete(location._path, True)


def resolve_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return ``out_dir/name``, or a new shared subdirectory path if ``out_dir`` is not set."""
    return f"{out_dir}/{name}" if out_dir else new_shared_subdir(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _leaves(df: DataFrame, node_name: str) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == node_name
    ]


def _get_file_indexes(df: DataFrame) -> list:
    relations = (leaf.relation() for leaf in _leaves(df, "LogicalRelation"))
    return [
        relation.location() for relation in relations if "location" in dir(relation)
    ]


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the root paths of the plan's file sources without listing the files under them."""
    root_paths = (file_index.rootPaths() for file_index in _get_file_indexes(df))
    return [
        roots.apply(i).toString() for roots in root_paths for i in range(roots.size())
    ]


def get_input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the plan's input tables and checkpoints without running a job."""
    checkpoints = (leaf.rdd().getCheckpointFile() for leaf in _leaves(df, "LogicalRDD"))
    sizes = [
        Location(df.sparkSession, path.get()).size()
        for path in checkpoints
        if path.isDefined()
    ]
    sizes += [file_index.sizeInBytes() for file_index in _get_file_indexes(df)]
    return sum(size for size in sizes if size != _UNKNOWN_SIZE)


def estimate_row_groups(df: DataFrame) -> int:
    """Conservatively estimate a Parquet table's row groups from one footer; 0 for other plans."""
    if [leaf.relation().toString() for leaf in _leaves(df, "LogicalRelation")] != [
        "parquet"
    ]:
        return 0
    spark, (file_index,) = df.sparkSession, _get_file_indexes(df)
    if not (files := file_index.inputFiles()):
        return 0
    first_file = Location(spark, unquote(files[0]))
    reader_cls = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    try:
        with closing(
            reader_cls.open(first_file._files.getConf(), first_file._path)
        ) as reader:
            n_groups = reader.getRowGroups().size()
    except Py4JJavaError:
        # Let the actual read decide whether a corrupt file fails the job or is skipped.
        return 0
    return n_groups * min(len(files), file_index.sizeInBytes() // first_file.size())


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat paths as patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Location:
    """A path on any filesystem accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, without percent-encoding."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.absolute()} to {target.absolute()}")
