"""Register the seven tables in the Spark SQL catalog under their source database names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.schema import TABLES, TABLES_BY_NAME, Field, Table
from tillflow.sources.files import Folder


@dataclass(frozen=True)
class SqlDatabase:
    """A database of external Parquet tables, each stored in a directory of the same name under `location`.

    The data files persist independently of the catalog. With an in-memory catalog, calling `create` in a new session
    registers the tables again with all existing rows.
    """

    spark: SparkSession
    name: str
    location: str

    def create(self, tables: Sequence[Table] = TABLES) -> list[Table]:
        """Create the database and any missing `tables` in the given order, and return the tables created.

        Declared column types and defaults apply to every insert. On Parquet, Spark enforces neither `NOT NULL` nor
        keys, and one overlong string would fail an entire insert, so lengths and keys are only recorded as metadata.
        """
        database_dir = Folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {_quote_literal(database_dir.path)}"
        )
        missing_tables = [
            table
            for table in tables
            if not self.spark.catalog.tableExists(self.identifier(table))
        ]
        for table in missing_tables:
            database_dir.make(table.source_name)
            key_property = f"{'primary_key' if table.has_primary_key else 'row_key'} = {_quote_literal(', '.join(table.row_key))}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.identifier(table)} ({', '.join(map(_column_ddl, table.fields))}) "
                f"USING parquet LOCATION {_quote_literal(database_dir / table.source_name)} TBLPROPERTIES ({key_property})"
            )
        return missing_tables

    def identifier(self, table: Table) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table.source_name)}"

    def read(self, table: Table) -> DataFrame:
        """Read the table, mapping source column names to this library's names."""
        df = self.spark.table(self.identifier(table))
        return df.select(
            *(col(field.source_name).alias(field.name) for field in table.fields)
        )

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert `df` into the table. Columns missing from `df` take their default values."""
        columns = ", ".join(
            _quote_identifier(table[name].source_name) for name in df.columns
        )
        self.spark.sql(
            f"INSERT INTO {self.identifier(table)} ({columns}) SELECT * FROM {{rows}}",
            rows=df,
        )


def _column_ddl(field: Field) -> str:
    comments = [f"at most {field.max_length} characters"] if field.max_length else []
    if field.parent:
        comments.append(
            f"references {TABLES_BY_NAME[field.parent].source_name} on delete {field.on_delete}"
        )
    clauses = [
        _quote_identifier(field.source_name),
        field.data_type,
        "NOT NULL" if field.required else "DEFAULT NULL",
        field.default and f"DEFAULT {field.default}",
        comments and f"COMMENT {_quote_literal('; '.join(comments))}",
    ]
    return " ".join(filter(None, clauses))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
