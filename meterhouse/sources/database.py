"""JDBC access to relational databases. Executors transfer the data; the driver only issues SQL statements."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from meterhouse.session import run_concurrently

SETTINGS_PREFIX = "spark.meterhouse.database"
DEFAULT_CONNECTIONS = 8
_SAMPLES_PER_CONNECTION = 100


@dataclass(frozen=True)
class SqlTable:
    """A table definition. The first column is the primary key, and `references` maps foreign keys to parent tables.

    Types are standard SQL, except `string` for unbounded text. A foreign key has the same name as its parent's key.
    """

    name: str
    columns: Mapping[str, str]
    references: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


@dataclass(frozen=True)
class Database:
    """A database accessed through a JDBC URL and connection `properties`, such as `user` and `password`."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession, fallback_dir: str) -> "Database":
        """Return the database from the session config, falling back to an embedded one in local mode."""
        url = spark.conf.get(f"{SETTINGS_PREFIX}.url", None)
        connections = int(
            spark.conf.get(f"{SETTINGS_PREFIX}.connections", str(DEFAULT_CONNECTIONS))
        )
        if url:
            config = {
                key: spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
                for key in ("user", "password", "driver")
            }
            return cls(
                spark,
                url,
                {key: value for key, value in config.items() if value},
                connections,
            )
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}.url to a database that all executors can reach."
            )
        return cls.embedded(spark, fallback_dir, connections)

    @classmethod
    def embedded(
        cls, spark: SparkSession, directory: str, connections: int = DEFAULT_CONNECTIONS
    ) -> "Database":
        """Use Spark's bundled Derby in a local directory. It opens no port, so only this process can access it."""
        db_dir = Path(urlparse(directory).path)
        db_dir.mkdir(parents=True, exist_ok=True)
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", str(db_dir / "derby.log")
        )
        return cls(
            spark,
            f"jdbc:derby:{db_dir / 'database'};create=true",
            connections=connections,
        )

    def read(
        self, table: str, split_by: str | None = None, condition: str = "1 = 1"
    ) -> DataFrame:
        """Read the rows matching the SQL `condition`, in parallel over ranges of the partition column `split_by`.

        The column must be numeric, a date or a timestamp. The outer ranges are unbounded and the first includes
        nulls, so every row is read exactly once.
        """
        # Derby's string comparison is not exact, so disable predicate pushdown for it and filter in Spark.
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": str(not self._is_derby),
            **self.properties,
        }
        ranges, column = ["1 = 1"], f'"{split_by}"'
        if split_by and (bounds := self._quantiles(table, column, condition)):
            inner_ranges = (
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            )
            ranges = [
                f"{column} IS NULL OR {column} < {bounds[0]}",
                *inner_ranges,
                f"{column} >= {bounds[-1]}",
            ]
        predicates = [f"({condition}) AND ({range_filter})" for range_filter in ranges]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _quantiles(self, table: str, column: str, condition: str) -> list[str]:
        """Return sampled quantiles as SQL literals, giving balanced partition bounds even for skewed values."""
        source = f"FROM {table} WHERE ({condition}) AND {column} IS NOT NULL"
        (count,) = self.read(f"(SELECT COUNT(*) AS total {source}) counted").first()
        fraction = _SAMPLES_PER_CONNECTION * self.connections / max(count, 1)
        if fraction >= 1:
            return []
        query = f"(SELECT {column}, CAST({column} AS CHAR(40)) AS spelled {source} AND RANDOM() < {fraction:e}) sample"
        samples = sorted(self.read(query).collect())
        bounds = (
            samples[len(samples) * i // self.connections]
            for i in range(1, self.connections)
        )
        return list(
            dict.fromkeys(
                str(val) if isinstance(val, int) else f"'{text.strip()}'"
                for val, text in bounds
            )
        )

    def write(self, rows: DataFrame, table: str, mode: str) -> None:
        """Write with Spark's standard JDBC writer. Retrying a task lost just after its commit duplicates its rows."""
        options = {
            "url": self.url,
            "dbtable": table,
            "batchsize": 10_000,
            **self.properties,
        }
        rows.write.save(
            format="jdbc", mode=mode, numPartitions=self.connections, **options
        )

    def ensure_table(self, table: SqlTable) -> None:
        """Create the table if it does not exist, with its column types and all constraints except foreign keys."""
        if not self.has_table(table.name):
            self.execute(self._create_statement(table))

    def apply_changes(
        self, tables: Sequence[SqlTable], changes: Mapping[str, DataFrame]
    ) -> None:
        """Delete the rows flagged `deletes` by key and insert those flagged `inserts`, in one transaction.

        `tables` must list parents first, and `changes` has an entry for each changed table. Foreign keys are added
        once their parent table exists and are checked at commit, so readers never see orphaned rows.
        Executors write to dedicated staging tables. If executor loss causes duplicate staged rows, the primary
        key rejects them, the transaction rolls back, and the load can be retried.
        """
        staged = [
            (table, f"{table.name}_{uuid.uuid4().hex[:12]}")
            for table in tables
            if table.name in changes
        ]

        def stage_changes(table: SqlTable, staging: str) -> None:
            self.write(
                changes[table.name].select(*table.columns, "deletes", "inserts"),
                staging,
                "errorifexists",
            )

        try:
            run_concurrently(
                self.spark, *(partial(stage_changes, *pair) for pair in staged)
            )
            self.execute(
                *(
                    statement
                    for pair in reversed(staged)
                    for statement in self._delete_statements(*pair)
                ),
                *(self._insert_statement(*pair) for pair in staged),
                *(
                    statement
                    for table in tables
                    for statement in self._missing_references(table)
                ),
            )
        finally:
            self.execute(
                *(
                    f"DROP TABLE {staging}"
                    for _, staging in staged
                    if self.has_table(staging)
                )
            )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for statement in statements:
                        jdbc_statement.execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def has_table(self, table: str) -> bool:
        try:
            self.read(table)
        except Py4JJavaError:
            return False
        return True

    def parent_tables(self, table: str) -> set[str]:
        """Return the lowercase names of the tables referenced by the foreign keys of `table`."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            parents = set()
            normalized_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            schema, _, name = normalized_name.rpartition(".")
            with closing(
                metadata.getImportedKeys(None, schema or None, name)
            ) as foreign_keys:
                while foreign_keys.next():
                    parents.add(foreign_keys.getString("PKTABLE_NAME").lower())
        return parents

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _indexed(self, table: SqlTable, column: str) -> str:
        """Return the column to index. Derby comparisons ignore trailing spaces, so its text keys get a terminator."""
        is_text = table.columns[column].startswith(("varchar", "string"))
        return f"terminated_{column}" if self._is_derby and is_text else column

    def _create_statement(self, table: SqlTable) -> str:
        definitions = []
        for name, data_type in table.columns.items():
            if data_type == "string":
                # Derby cannot index a CLOB, and this is its longest VARCHAR with room for the terminator.
                data_type = (
                    "TEXT"
                    if not self._is_derby
                    else "VARCHAR(32671)" if name in table.references else "CLOB"
                )
            definitions.append(
                f'"{name}" {data_type}{" NOT NULL" if name in table.required else ""}'
            )
        for name in (table.key, *table.references):
            if (index_column := self._indexed(table, name)) != name:
                expression = f"CAST(\"{name}\" || '.' AS VARCHAR(32672))"
                definitions.append(
                    f'"{index_column}" VARCHAR(32672) GENERATED ALWAYS AS ({expression})'
                )
        definitions.append(f'PRIMARY KEY ("{self._indexed(table, table.key)}")')
        if table.unique:
            definitions.append(f"UNIQUE ({_quote_identifiers(table.unique)})")
        return f"CREATE TABLE {table.name} ({', '.join(definitions)})"

    def _delete_statements(self, table: SqlTable, staging: str) -> Iterator[str]:
        """Yield SQL to apply staged deletes. Their keys are indexed so the database need not scan them per row."""
        key = table.key
        index_column = self._indexed(table, table.key)
        keys_table = f"{staging}_keys"
        yield self._create_statement(SqlTable(keys_table, {key: table.columns[key]}))
        yield f'INSERT INTO {keys_table} ("{key}") SELECT "{key}" FROM {staging} WHERE "deletes"'
        yield f'DELETE FROM {table.name} WHERE "{index_column}" IN (SELECT "{index_column}" FROM {keys_table})'
        yield f"DROP TABLE {keys_table}"

    @staticmethod
    def _insert_statement(table: SqlTable, staging: str) -> str:
        columns = _quote_identifiers(table.columns)
        return f'INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging} WHERE "inserts"'

    def _missing_references(self, table: SqlTable) -> Iterator[str]:
        """Yield DDL for missing foreign keys. Adding them after the first load builds and checks each in one pass."""
        existing_parents = self.parent_tables(table.name)
        for column, parent in table.references.items():
            if parent not in existing_parents and self.has_table(parent):
                constraint = f'FOREIGN KEY ("{self._indexed(table, column)}") REFERENCES {parent}'
                yield f"ALTER TABLE {table.name} ADD {constraint} DEFERRABLE INITIALLY DEFERRED"
                if not self._is_derby:
                    # Derby indexes foreign keys automatically.
                    yield f'CREATE INDEX {table.name.replace(".", "_")}_{column} ON {table.name} ("{column}")'
