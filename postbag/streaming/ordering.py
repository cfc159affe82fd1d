"""Replay a stored table as a stream ordered by a position column.

A table's files are unordered, but a relay deduplicates events by keeping the first arrival. The
rows are therefore rewritten into files with consecutive positions and increasing modification
times.
"""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import xxhash64

from postbag.sources import files
from postbag.streaming.runner import Run

ROWS_PER_FILE_KEY = "spark.postbag.orderedRowsPerFile"

_DEFAULT_ROWS_PER_FILE = 1_000_000
_MILLIS_BETWEEN_FILES = 1000


def prepare_ordered_source(
    spark: SparkSession, table_path: str, schema: str, position_col: str, run: Run
) -> str:
    """Write a copy of the table sorted by `position_col` and return the path to stream it from.

    The copy is stored under the run's checkpoint. Later calls with the same checkpoint sort only
    newly added files and order them after the existing ones. Output is staged and becomes visible
    only when complete. The checkpoint's file system must support renaming directories and setting
    modification times, as HDFS does.

    If `run.interval` is set, `table_path` is returned as is and files are read in arrival order.
    """
    if run.interval:
        return table_path
    ordered_dir = f"{run.checkpoint}/ordered"
    manifests = files.glob_paths(spark, f"{ordered_dir}/layout-*/_sources")
    seen_files = {
        name
        for path in manifests
        for name in files.read(spark, path).decode().split("\n")
    }
    new_files = sorted(
        set(spark.read.schema(schema).parquet(table_path).inputFiles()) - seen_files
    )
    if new_files or not manifests:
        layout_id = uuid.uuid4().hex
        staging_dir = f"{ordered_dir}/draft-{layout_id}"
        df = spark.read.schema(schema).parquet(
            *files.to_escaped_globs(new_files) or [table_path]
        )
        # Rows sharing a position are duplicates. Hash their file location so they can span tasks.
        salt = xxhash64("_metadata.file_path", "_metadata.row_index")
        rows_per_file = spark.conf.get(ROWS_PER_FILE_KEY, str(_DEFAULT_ROWS_PER_FILE))
        df.orderBy(position_col, salt).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(staging_dir)
        _set_ordered_mtimes(
            spark,
            staging_dir,
            len(files.glob_paths(spark, f"{ordered_dir}/layout-*/part-*")),
        )
        files.write(spark, f"{staging_dir}/_sources", "\n".join(new_files).encode())
        fs, hadoop_path = files.get_fs_and_path(spark, staging_dir)
        if not fs.rename(
            hadoop_path,
            files.get_fs_and_path(spark, f"{ordered_dir}/layout-{layout_id}")[1],
        ):
            raise OSError(f"could not rename {staging_dir}")
    return f"{ordered_dir}/layout-*"


def _set_ordered_mtimes(
    spark: SparkSession, directory: str, num_existing_files: int
) -> None:
    """Set increasing mtimes by task and file index, since streams read the oldest file first."""

    def sort_key(path: str) -> tuple[int, int]:
        _, task_id, *_, file_index = (
            path.rpartition("/")[2].partition(".")[0].split("-")
        )
        return int(task_id), int(file_index.removeprefix("c"))

    part_files = sorted(files.glob_paths(spark, f"{directory}/part-*"), key=sort_key)
    for index, path in enumerate(part_files, num_existing_files + 1):
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, index * _MILLIS_BETWEEN_FILES, -1)
        if (
            fs.getFileStatus(hadoop_path).getModificationTime()
            != index * _MILLIS_BETWEEN_FILES
        ):
            raise OSError(
                f"files in {directory} cannot be dated; put the checkpoint elsewhere"
            )
