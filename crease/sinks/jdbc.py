"""Keyed upsert into a database table over JDBC.

Spark's JDBC writer appends or overwrites but cannot merge.  The updates are
written by the executors into a staging table, then one statement merges
the staging table into the target inside the database, in one transaction:

* ``standard``: ``MERGE INTO`` with a null-safe key match (SQL:2003; used by
  PostgreSQL 15+, Oracle, SQL Server, Db2, Derby);
* ``postgresql``: ``INSERT ... ON CONFLICT (keys) DO UPDATE`` (PostgreSQL
  9.5+), which needs a unique index on the keys and cannot match NULL keys.

Columns of the target that the updates do not supply keep their values on
update and are NULL on insert.  The staging table is made by this call and
dropped by it after the merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from crease.sinks.upsert import check_unique_keys


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                    dialect: str = "standard") -> str:
    """SQL text merging ``staging`` into ``target`` by ``keys``; ``columns``
    are the staging columns (keys included)."""
    keys, columns = list(keys), list(columns)
    values = [c for c in columns if c not in keys]
    cols = ", ".join(columns)
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in values)
        action = f"DO UPDATE SET {updates}" if values else "DO NOTHING"
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON CONFLICT ({', '.join(keys)}) {action}")
    if dialect != "standard":
        raise ValueError("dialect must be 'standard' or 'postgresql'")
    match = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    matched = f" WHEN MATCHED THEN UPDATE SET {sets}" if values else ""
    return (f"MERGE INTO {target} t USING {staging} s ON ({match}){matched} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({', '.join('s.' + c for c in columns)})")


def upsert_jdbc(updates: DataFrame, url: str, target: str, keys: Sequence[str],
                properties: dict[str, str], dialect: str = "standard") -> None:
    """Merge ``updates`` into the database table ``target`` by ``keys``."""
    check_unique_keys(updates, keys)
    staging = f"{target}_staging_{uuid.uuid4().hex[:12]}"
    updates.write.jdbc(url, staging, mode="errorifexists", properties=properties)
    statements = [merge_statement(target, staging, keys, updates.columns, dialect),
                  f"DROP TABLE {staging}"]
    spark = updates.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.executeUpdate(sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()
