"""Parallel reads and writes of database tables over JDBC.

Queries use standard SQL, with column names double-quoted as Spark creates them. Table names are
used verbatim, so they may be schema-qualified or already quoted.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from postbag.functions.integers import floor_to_multiple
from postbag.session import is_local_mode
from postbag.sources.scratch import Scratch

DATABASE_URL_KEY = "spark.postbag.database.url"

# Default number of tasks that connect to a database concurrently.
CONNECTIONS = 8
# Maximum number of rows inserted into a live table per transaction.
CHUNK_ROWS = 2**16

_BUCKETS_PER_RANGE = 32
_STAGING_ATTEMPTS = 3
_CHUNK_COLUMN = "postbag_chunk"
# "Table not found" SQLSTATE codes, in order: ODBC/MySQL, PostgreSQL, Db2 and Derby (two codes).
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42P01", "42704", "42X05", "42Y07")
_UNQUALIFIED_NAME_PATTERN = re.compile(r'(?:"[^"]*")+$|[^."]+$')


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection properties, such as `user`, and Spark JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or subquery, with one partition per predicate."""
        # Without a fetch size, the PostgreSQL driver buffers a task's entire result set in memory.
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def write(self, rows: DataFrame, table: str, mode: str) -> None:
        """Write with Spark's built-in JDBC writer, where each task commits independently."""
        rows.write.jdbc(
            self.url, table, mode, {"batchsize": "10000", **self.properties}
        )

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists. Errors other than "table not found" are re-raised."""
        with self.transaction(spark) as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return False
                raise
        return True

    def count(self, spark: SparkSession, table: str, where: str = "1 = 1") -> int:
        """Count the matching rows with a query that runs in the database."""
        with self.transaction(spark) as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) FROM {table} WHERE {where}"
            )
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def get_configured_database(spark: SparkSession) -> Database:
    """The database named in `spark.postbag.database.url`.

    A local session without that setting gets an in-memory Derby database inside its own JVM. No
    other process can see one, so on a cluster the setting is required.
    """
    url = spark.conf.get(DATABASE_URL_KEY, None)
    if url:
        return Database(url)
    if not is_local_mode(spark):
        raise ValueError(
            f"set {DATABASE_URL_KEY} to a database that all executors can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database("jdbc:derby:memory:postbag;create=true")


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    keys: str | Sequence[str],
    num_ranges: int,
    where: str = "1 = 1",
) -> DataFrame:
    """Read a table in parallel as about `num_ranges` integer key ranges with similar row counts.

    Equal-width ranges would be heavily skewed for a sparse key, so the bounds are derived from row
    counts queried from the database. Keys may be null or duplicated. Any additional integer columns
    in `keys` are used to split hot keys that are too frequent for one range. Each row belongs to
    exactly one range, even if it was inserted after the bounds were computed.
    """
    keys = [keys] if isinstance(keys, str) else keys

    def run_query(query: str) -> list[Row]:
        return database.read(spark, f"({query}) answer").collect()

    total = database.count(spark, table, where)
    partitioner = _RangePartitioner(
        run_query, table, rows_per_range=max(-(-total // num_ranges), 1)
    )
    return database.read(
        spark, table, partitioner.split([quoted(key) for key in keys], f"({where})")
    )


def write_table(
    rows: DataFrame,
    database: Database,
    table: str,
    mode: str,
    writers: int = CONNECTIONS,
    index: Sequence[str] = (),
    chunk_rows: int = CHUNK_ROWS,
) -> None:
    """Write rows to a table, creating it if needed. `mode` is "append" or "overwrite".

    Tasks commit independently, and a task is retried if its executor is lost just after the commit.
    To avoid duplicates, rows go to a staging table first and are published only if the row count
    matches.

    To overwrite or create a table, the staging table is indexed on the `index` columns and renamed.
    The swap is atomic, and other indexes and grants are not preserved.
    An append copies the staged rows in parallel transactions of at most `chunk_rows` rows each. If
    it fails, some chunks may have been committed, but none is duplicated or partially written.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    exists = database.has(rows.sparkSession, table)
    with Scratch(rows.sparkSession) as scratch:
        if mode == "overwrite" or not exists:
            _stage_and_swap(
                scratch.keep(rows), database, table, writers, index, replaces=exists
            )
        else:
            chunk_id = floor_to_multiple(monotonically_increasing_id(), chunk_rows)
            _append_chunks(
                scratch.keep(rows.withColumn(_CHUNK_COLUMN, chunk_id)),
                database,
                table,
                writers,
            )


def quoted(column: str) -> str:
    """Quote a column name as a delimited SQL identifier."""
    return '"' + column.replace('"', '""') + '"'


def _stage_and_swap(
    rows: DataFrame,
    database: Database,
    table: str,
    writers: int,
    index: Sequence[str],
    replaces: bool,
) -> None:
    spark = rows.sparkSession
    expected_count = rows.count()
    is_derby = database.url.startswith("jdbc:derby")
    rename_sql = "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
    for _ in range(_STAGING_ATTEMPTS):
        with _staging_table(
            rows.repartition(writers), database, table, index
        ) as staging:
            if database.count(spark, staging) == expected_count:
                with database.transaction(spark) as statement:
                    if replaces:
                        statement.execute(f"DROP TABLE {table}")
                    statement.execute(
                        rename_sql.format(
                            staging, _UNQUALIFIED_NAME_PATTERN.search(table)[0]
                        )
                    )
                return
    raise RuntimeError(f"tasks kept repeating their rows; {table} is unchanged")


def _append_chunks(
    rows: DataFrame, database: Database, table: str, writers: int
) -> None:
    spark = rows.sparkSession
    columns = ", ".join(map(quoted, rows.drop(_CHUNK_COLUMN).columns))
    pending_counts = dict(rows.groupBy(_CHUNK_COLUMN).count().collect())
    attempts = 0

    def insert_chunk(staging: str, chunk_id: int) -> None:
        select_sql = f"SELECT {columns} FROM {staging} WHERE {quoted(_CHUNK_COLUMN)} = {chunk_id}"
        with database.transaction(spark) as statement:
            inserted = statement.executeLargeUpdate(
                f"INSERT INTO {table} ({columns}) {select_sql}"
            )
            if inserted != pending_counts[chunk_id]:
                statement.getConnection().rollback()
                return
        del pending_counts[chunk_id]

    while pending_counts:
        if attempts == _STAGING_ATTEMPTS:
            missing = sum(pending_counts.values())
            raise RuntimeError(
                f"tasks kept repeating their rows; {table} lacks {missing} of them"
            )
        remaining = (
            rows.filter(col(_CHUNK_COLUMN).isin(*pending_counts)) if attempts else rows
        )
        with _staging_table(
            remaining.repartition(writers), database, table, [_CHUNK_COLUMN]
        ) as staging:
            with ThreadPoolExecutor(writers) as pool:
                list(pool.map(partial(insert_chunk, staging), list(pending_counts)))
        attempts += 1


@contextmanager
def _staging_table(
    rows: DataFrame, database: Database, beside: str, index: Sequence[str]
) -> Iterator[str]:
    """Stage rows in a new table in the same schema as `beside`. Drop it on exit unless renamed."""
    spark = rows.sparkSession
    suffix = uuid.uuid4().hex
    staging = _UNQUALIFIED_NAME_PATTERN.sub(f"postbag_staging_{suffix}", beside)
    try:
        database.write(rows, staging, "append")
        if index:
            columns = ", ".join(map(quoted, index))
            with database.transaction(spark) as statement:
                statement.execute(
                    f"CREATE INDEX postbag_index_{suffix} ON {staging} ({columns})"
                )
        yield staging
    finally:
        if database.has(spark, staging):
            with database.transaction(spark) as statement:
                statement.execute(f"DROP TABLE {staging}")


@dataclass(frozen=True)
class _RangePartitioner:
    """Builds balanced partition predicates. Query result sizes grow only with the range count."""

    ask: Callable[[str], list[Row]]
    table: str
    rows_per_range: int

    def split(self, keys: Sequence[str], where: str) -> list[str]:
        """Return disjoint predicates that together cover every row matching `where`."""
        if not keys:
            return [where]
        key, *secondary_keys = keys
        [(low, high, non_null_count, total)] = self.ask(
            f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT({key}) AS k, COUNT(*) AS n "
            f"FROM {self.table} WHERE {where}"
        )
        if total <= self.rows_per_range:
            return [where]

        bounds, hot_keys, cumulative_rows = [], [], 0
        for min_key, _, count in self._buckets(key, where, low, high, non_null_count):
            if count > self.rows_per_range and secondary_keys:
                hot_keys.append(min_key)
                continue
            if cumulative_rows >= (len(bounds) + 1) * self.rows_per_range:
                bounds.append(min_key)
            cumulative_rows += min(count, self.rows_per_range)

        base_filter = " AND ".join(
            [where, f"{key} IS NOT NULL", *(f"{key} <> {v}" for v in hot_keys)]
        )
        predicates = [
            base_filter
            + ("" if start is None else f" AND {key} >= {start}")
            + ("" if end is None else f" AND {key} < {end}")
            for start, end in pairwise([None, *bounds, None])
        ]
        for value in hot_keys:
            predicates += self.split(secondary_keys, f"{where} AND {key} = {value}")
        return predicates + self.split(secondary_keys, f"{where} AND {key} IS NULL")

    def _buckets(
        self, key: str, where: str, low: int, high: int, count: int
    ) -> Iterator[tuple]:
        """Yield ascending (min, max, count) buckets, each one key or at most a third of a range."""
        if low == high or count * 3 <= self.rows_per_range:
            yield low, high, count
            return
        num_buckets = _BUCKETS_PER_RANGE * (count // self.rows_per_range + 1)
        width = max((high - low) // num_buckets, 1)
        buckets = self.ask(
            f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ("
            f"SELECT {key} AS k, {key} - MOD({key}, {width}) AS bucket FROM {self.table} "
            f"WHERE {where} AND {key} BETWEEN {low} AND {high}) bucketed GROUP BY bucket"
        )
        for bucket in sorted(buckets):
            yield from self._buckets(key, where, *bucket)
