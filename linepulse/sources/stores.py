"""Storage for the dashboard's two result tables, backed by shared storage or a SQL database.

Loads, streaming jobs and backfills all write to the same statistics table. The stored column names of both tables
are configurable; input and output DataFrames always use the library's canonical names.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when

from linepulse import schemas
from linepulse.functions.values import finite_or_null, all_not_null
from linepulse.schemas import ELEMENT_INTERVAL_KEYS
from linepulse.settings import DEFAULTS, Settings, SettingsError
from linepulse.sources.folders import Folder
from linepulse.sources.history import History
from linepulse.sources.sinks import SnapshotTable, read_folder
from linepulse.sources.tally import ObservedMetrics

STATISTICS_TABLE = "cdrstats"
SESSIONS_TABLE = "sessions"
RESULT_TABLES = {
    STATISTICS_TABLE: schemas.STATISTICS_SCHEMA,
    SESSIONS_TABLE: schemas.SESSION_COUNTS_SCHEMA,
}

# The declared widths of the text columns, in characters.
COLUMN_WIDTHS = {"bras": 20, "dslam": 40}

_TYPES = {
    table: dict(column.split() for column in schema.split(","))
    for table, schema in RESULT_TABLES.items()
}


def add_rejection_reason(df: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a row violates the declared column types, or null if it is valid."""
    length_checks = [
        when(length(name) > width, f"{name} is too long")
        for name, width in COLUMN_WIDTHS.items()
    ]
    finite_checks = [
        when(
            all_not_null(name) & finite_or_null(name).isNull(), f"{name} is not finite"
        )
        for name in schemas.METRIC_COLUMNS
        if name in df.columns
    ]
    return df.withColumn("reason", coalesce(*length_checks, *finite_checks))


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that can be written to a result table unchanged."""
    return add_rejection_reason(df).filter(col("reason").isNull()).drop("reason")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that cannot be written to a result table, with their rejection ``reason``."""
    return add_rejection_reason(df).filter(all_not_null("reason"))


class RowValidation:
    """Validates rows for a result table. Writing the valid rows (``fitting``) also detects if any were rejected."""

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        self._any_refused = ObservedMetrics(
            add_rejection_reason(df), F.max(all_not_null("reason"))
        )
        self.fitting = get_valid_rows(self._any_refused.rows)

    def refused(self) -> DataFrame:
        """Return the rejected rows with their ``reason``.

        Call this after writing ``fitting``. If that write observed no rejected rows, the input is not recomputed.
        """
        rejected_df = get_rejected_rows(self._rows)
        return (
            rejected_df.limit(0)
            if self._any_refused.figures() == [False]
            else rejected_df
        )


class ResultStore(ABC):
    """Storage backend for the statistics and the session snapshot. A failed write raises and is safe to retry."""

    limits_width: bool
    """Whether rows that violate the declared column types must be filtered out before writing."""

    def __init__(self, settings: Settings) -> None:
        configured = {
            STATISTICS_TABLE: settings.statistics_columns,
            SESSIONS_TABLE: settings.sessions_columns,
        }
        self._names = {
            table: dict(zip(_TYPES[table], names, strict=True))
            for table, names in configured.items()
        }

    @abstractmethod
    def exists(self, table: str) -> bool: ...

    @abstractmethod
    def create(self) -> None:
        """Create the tables if they do not exist."""

    @abstractmethod
    def drop(self) -> None:
        """Drop the tables if they exist."""

    def read(self, table: str, since_millis: int | None = None) -> DataFrame:
        """Read the whole table, or only the rows after ``since_millis`` if given."""
        df = self._scan(table, since_millis)
        df = df.select(
            *(
                col(self._names[table][c]).cast(dtype).alias(c)
                for c, dtype in _TYPES[table].items()
            )
        )
        return (
            df if since_millis is None else df.filter(col("time_millis") > since_millis)
        )

    @abstractmethod
    def replace(
        self,
        table: str,
        df: DataFrame,
        before_commit: Callable[[], object] = lambda: None,
    ) -> None:
        """Overwrite the table with ``df``, even if ``df`` is empty.

        ``before_commit`` runs once the rows are written but not yet visible. If it fails, the table is unchanged.
        """

    @abstractmethod
    def append_statistics(
        self, writer_id: str, batch_id: int, df: DataFrame, settled_millis: int
    ) -> None:
        """Idempotently append a batch from the stream ``writer_id``.

        Rows after ``settled_millis`` are pending and are replaced by the stream's next batch. Rows written by a load
        or by another stream are never modified, even if they have the same time and element.
        """

    @abstractmethod
    def upsert_statistics(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows with the same time and element."""

    @abstractmethod
    def delete_sessions_before(self, time_millis: int) -> None:
        """Delete older snapshots atomically, so that a failure cannot lose the newer ones."""

    @abstractmethod
    def _scan(self, table: str, since_millis: int | None) -> DataFrame:
        """Read the rows after ``since_millis`` with their stored column names. Earlier rows may be included."""

    def _schema(self, table: str) -> str:
        return ", ".join(
            f"{self._names[table][name]} {dtype}"
            for name, dtype in _TYPES[table].items()
        )

    def _as_stored(self, table: str, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                col(name).alias(stored_name)
                for name, stored_name in self._names[table].items()
            )
        )


def open_store(folder: Folder, settings: Settings) -> ResultStore:
    """Return a database store if a database URL is configured, otherwise a store backed by ``folder``."""
    return (
        DatabaseStore(folder.spark, settings)
        if settings.database_url
        else FolderStore(folder, settings)
    )


class FolderStore(ResultStore):
    """Parquet tables in a folder, with the statistics partitioned by day."""

    _COLUMNS = "_columns"

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS) -> None:
        super().__init__(settings)
        self.limits_width = settings.strict_columns
        self._spark = folder.spark
        self._tables = {
            name: SnapshotTable(folder / name, self._schema(name))
            for name in RESULT_TABLES
        }

    def exists(self, table: str) -> bool:
        version_dir = self._tables[table].current()
        return version_dir is not None and (version_dir / self._COLUMNS).exists()

    def create(self) -> None:
        for name in self._tables:
            if not self.exists(name):
                self._new_version(name, Folder.create)

    def drop(self) -> None:
        for name in filter(self.exists, self._tables):
            self._tables[name].replace_with(
                lambda path: Folder(self._spark, path).create()
            )
            self._tables[name].retire_outdated()

    def replace(
        self,
        table: str,
        df: DataFrame,
        before_commit: Callable[[], object] = lambda: None,
    ) -> None:
        def write_data(version_dir: Folder) -> None:
            if table == STATISTICS_TABLE:
                self._upsert(version_dir, df)
            else:
                self._as_stored(table, df).write.parquet(version_dir.path)
            before_commit()

        self._new_version(table, write_data)
        if table == STATISTICS_TABLE:
            self._tables[table].retire_outdated()

    def append_statistics(
        self, writer_id: str, batch_id: int, df: DataFrame, settled_millis: int
    ) -> None:
        is_pending = col(self._names[STATISTICS_TABLE]["time_millis"]) > settled_millis
        history = self._history(self._current(STATISTICS_TABLE))
        history.append(
            batch_id, self._as_stored(STATISTICS_TABLE, df), is_pending, writer_id
        )

    def upsert_statistics(self, df: DataFrame) -> None:
        self._upsert(self._current(STATISTICS_TABLE), df)

    def delete_sessions_before(self, time_millis: int) -> None:
        self.replace(SESSIONS_TABLE, self.read(SESSIONS_TABLE, time_millis - 1))
        self._tables[SESSIONS_TABLE].retire_outdated()

    def _scan(self, table: str, since_millis: int | None) -> DataFrame:
        if table == SESSIONS_TABLE:
            return read_folder(self._spark, self._current(table), self._schema(table))
        history = self._history(self._current(table))
        return (
            history.read() if since_millis is None else history.read_from(since_millis)
        )

    def _new_version(self, table: str, write_data: Callable[[Folder], None]) -> None:
        def write_version(path: str) -> None:
            write_data(version_dir := Folder(self._spark, path))
            self._signature(table, version_dir).create()

        self._tables[table].replace_with(write_version)

    def _current(self, table: str) -> Folder:
        version_dir = self._tables[table].current()
        if version_dir and self._signature(table, version_dir).exists():
            return version_dir
        if self.exists(table):
            raise SettingsError(
                f"the table {table} has the columns {(version_dir / self._COLUMNS).names()[0]}"
            )
        raise LookupError(f"table {table} does not exist")

    def _signature(self, table: str, version_dir: Folder) -> Folder:
        """Return the marker path that records a version's column names.

        Without this marker, reading Parquet with mismatched column names would silently return nulls.
        """
        return (
            version_dir / self._COLUMNS / ",".join(self._names[table].values()).lower()
        )

    def _history(self, version_dir: Folder) -> History:
        return History(
            version_dir,
            self._schema(STATISTICS_TABLE),
            col(self._names[STATISTICS_TABLE]["time_millis"]),
        )

    def _upsert(self, version_dir: Folder, df: DataFrame) -> None:
        key_columns = [
            self._names[STATISTICS_TABLE][name] for name in ELEMENT_INTERVAL_KEYS
        ]
        self._history(version_dir).upsert(
            self._as_stored(STATISTICS_TABLE, df), key_columns
        )


class DatabaseStore(ResultStore):
    """Tables in a SQL database, written and read in parallel through JDBC. Column names are case-insensitive."""

    limits_width = True

    # Holds each stream's latest batch ID and a copy of the pending rows that its next batch will replace.
    _PENDING = f"{STATISTICS_TABLE}_pending"

    def __init__(
        self, spark: SparkSession, settings: Settings, max_connections: int = 8
    ) -> None:
        super().__init__(settings)
        self._spark = spark
        self._options = {"url": settings.database_url, "numPartitions": max_connections}
        if settings.database_class:
            self._options["driver"] = settings.database_class

    def exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            ).next()

    def create(self) -> None:
        for table, names in self._names.items():
            self._create(
                table,
                self._schema(table),
                {names[name]: width for name, width in COLUMN_WIDTHS.items()},
            )
        pending_schema = f"writer string, batch_id bigint, {schemas.STATISTICS_SCHEMA}"
        self._create(self._PENDING, pending_schema, COLUMN_WIDTHS | {"writer": 32})

    def drop(self) -> None:
        for name in filter(self.exists, [*RESULT_TABLES, self._PENDING]):
            self._execute(f"DROP TABLE {name}")

    def replace(
        self,
        table: str,
        df: DataFrame,
        before_commit: Callable[[], object] = lambda: None,
    ) -> None:
        with self._staged(table, df) as staging:
            before_commit()
            self._execute(f"DELETE FROM {table}", self._insertion(table, staging))

    def append_statistics(
        self, writer_id: str, batch_id: int, df: DataFrame, settled_millis: int
    ) -> None:
        """Append a batch and remove the stream's previous pending rows in a single transaction.

        The table has no primary key, so pending rows cannot be deleted individually. Instead, all rows with the same
        time and element are deleted and reinserted, minus one copy of each pending row.
        """
        if not writer_id.isalnum():
            raise ValueError("a writer's name consists of letters and digits")
        table, pending = STATISTICS_TABLE, self._PENDING
        writer_col, batch_col, time_col = map(
            self._quoted, ("writer", "batch_id", "time_millis")
        )
        [last_batch_id] = self._load(
            query=f"SELECT MAX({batch_col}) AS newest FROM {pending} WHERE {writer_col} = '{writer_id}'"
        ).first()
        if last_batch_id == batch_id:
            return
        is_superseded = f"{writer_col} = '{writer_id}' AND {batch_col} <> {batch_id:d}"
        is_affected = f"EXISTS (SELECT 1 FROM {pending} WHERE {is_superseded} AND {self._same_key(pending)})"
        stored_cols = ", ".join(self._columns(table))
        canonical_cols = ", ".join(map(self._quoted, _TYPES[table]))
        with self._staged(table, df) as staging:
            self._execute(
                f"INSERT INTO {pending} ({writer_col}, {batch_col}) VALUES ('{writer_id}', {batch_id:d})",
                f"INSERT INTO {pending} SELECT '{writer_id}', {batch_id:d}, {canonical_cols} FROM {staging}"
                f" WHERE {time_col} > {settled_millis:d}",
                f"INSERT INTO {staging} SELECT {stored_cols} FROM {table} WHERE {is_affected}"
                f" EXCEPT ALL SELECT {canonical_cols} FROM {pending} WHERE {is_superseded}",
                f"DELETE FROM {table} WHERE {is_affected}",
                self._insertion(table, staging),
                f"DELETE FROM {pending} WHERE {is_superseded}",
            )

    def upsert_statistics(self, df: DataFrame) -> None:
        table = STATISTICS_TABLE
        with self._staged(table, df) as staging:
            is_matched = (
                f"EXISTS (SELECT 1 FROM {staging} WHERE {self._same_key(staging)})"
            )
            self._execute(
                f"DELETE FROM {table} WHERE {is_matched}",
                self._insertion(table, staging),
            )

    def delete_sessions_before(self, time_millis: int) -> None:
        self._execute(
            f"DELETE FROM {SESSIONS_TABLE} WHERE {self._columns(SESSIONS_TABLE)[0]} < {time_millis:d}"
        )

    def _scan(self, table: str, since_millis: int | None) -> DataFrame:
        time_col = self._columns(table)[0]
        where_clause = (
            "" if since_millis is None else f"WHERE {time_col} > {since_millis:d}"
        )
        low, high = self._load(
            query=f"SELECT MIN({time_col}) AS low, MAX({time_col}) AS high FROM {table} {where_clause}"
        ).first()
        partition_options = (
            {}
            if low == high
            else {"partitionColumn": time_col, "lowerBound": low, "upperBound": high}
        )
        return self._load(dbtable=table, **partition_options)

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a temporary staging table and yield its name.

        Tasks commit independently, and may commit twice if an executor is lost. They therefore write to a staging
        table, whose row count is validated before it is applied in a single transaction.
        """
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        try:
            self._create(staging, RESULT_TABLES[table], COLUMN_WIDTHS)
            df.select(*_TYPES[table]).write.save(
                format="jdbc", mode="append", dbtable=staging, **self._options
            )
            if (
                self._load(query=f"SELECT COUNT(*) AS staged FROM {staging}").first()[0]
                != df.count()
            ):
                raise RuntimeError(
                    f"a repeated task wrote some rows for {table} twice; nothing was changed"
                )
            yield staging
        finally:
            if self.exists(staging):
                self._execute(f"DROP TABLE {staging}")

    def _insertion(self, table: str, staging: str) -> str:
        return f"INSERT INTO {table} ({', '.join(self._columns(table))}) SELECT * FROM {staging}"

    def _same_key(self, other_table: str) -> str:
        pairs = zip(self._columns(STATISTICS_TABLE), ELEMENT_INTERVAL_KEYS)
        return " AND ".join(
            f"{STATISTICS_TABLE}.{stored_name} = {other_table}.{self._quoted(name)}"
            for stored_name, name in pairs
        )

    def _columns(self, table: str) -> list[str]:
        """Return the quoted stored column names in canonical order, using the database's casing."""
        db_names = {name.lower(): name for name in self._load(dbtable=table).columns}
        if missing := [
            name for name in self._names[table].values() if name.lower() not in db_names
        ]:
            raise SettingsError(
                f"the table {table} has no column {missing[0]}; it has {', '.join(db_names.values())}"
            )
        return [
            self._quoted(db_names[name.lower()]) for name in self._names[table].values()
        ]

    def _load(self, **options: object) -> DataFrame:
        return self._spark.read.load(format="jdbc", **self._options, **options)

    def _create(self, table: str, schema: str, widths: Mapping[str, int]) -> None:
        column_types = ", ".join(
            f"{name} VARCHAR({width})" for name, width in widths.items()
        )
        writer = read_folder(self._spark, None, schema).write
        writer.save(
            format="jdbc",
            mode="ignore",
            dbtable=table,
            createTableColumnTypes=column_types,
            **self._options,
        )

    def _quoted(self, column: str) -> str:
        return f"{self._quote_mark}{column}{self._quote_mark}"

    @cached_property
    def _quote_mark(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        driver_manager = getattr(
            self._spark.sparkContext._jvm, "java.sql.DriverManager"
        )
        with closing(driver_manager.getConnection(self._options["url"])) as connection:
            yield connection
