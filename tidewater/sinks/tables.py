"""Destination tables: create-if-absent DDL, path warehouses and named catalogs.

Tables are plain Parquet tables by default (``provider``); a table format
plugin installed on the cluster can be named instead. Each table of a path
warehouse lives at ``<root>/<database>/<table>``, so it outlives the session
and can be registered again from its directory alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PROVIDER = "parquet"


def quote(name: str) -> str:
    """Quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def qualified(*parts: str) -> str:
    """A dotted, quoted multi-part name."""
    return ".".join(quote(p) for p in parts if p is not None)


def table_path(warehouse: str, database: str, table: str) -> str:
    """Directory of a table in a path warehouse."""
    return f"{warehouse.rstrip('/')}/{database}/{table}"


def create_database(spark: SparkSession, database: str, catalog: str | None = None,
                    location: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS; an existing database is left alone."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified(catalog, database)}{loc}")


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns: str,
    catalog: str | None = None,
    location: str | None = None,
    provider: str | None = DEFAULT_PROVIDER,
    partitioned_by: str | None = None,
) -> None:
    """CREATE TABLE IF NOT EXISTS with a column list (comments allowed).

    An existing table is left as it is, whatever columns it has; use
    :func:`check_columns` before loading to refuse mismatched types.
    """
    using = f" USING {provider}" if provider else ""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(catalog, database, table)} ({columns}){using}{part}{loc}"
    )


def create_path_table(
    spark: SparkSession,
    warehouse: str,
    database: str,
    table: str,
    columns: str,
    provider: str = DEFAULT_PROVIDER,
    partitioned_by: str | None = None,
) -> str:
    """Create database and table in a path warehouse if absent; return the table name."""
    create_database(spark, database, location=f"{warehouse.rstrip('/')}/{database}")
    create_table(spark, database, table, columns, location=table_path(warehouse, database, table),
                 provider=provider, partitioned_by=partitioned_by)
    return qualified(database, table)


def register_path_table(
    spark: SparkSession,
    warehouse: str,
    database: str,
    table: str,
    provider: str = DEFAULT_PROVIDER,
    columns: str | None = None,
) -> str:
    """Register an existing warehouse table over its directory without writing data.

    The schema is read from the files; ``columns`` declares it for a table that
    has none yet. Partitions found in the directory are registered too.
    Registering again adds only partitions that are new.
    """
    create_database(spark, database, location=f"{warehouse.rstrip('/')}/{database}")
    declared = f" ({columns})" if columns else ""
    name = qualified(database, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}{declared} USING {provider} "
        f"LOCATION '{table_path(warehouse, database, table)}'"
    )
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return name


def register_catalog(
    spark: SparkSession, name: str, plugin_class: str | None, options: Mapping[str, str]
) -> None:
    """Register a catalog from properties.

    ``plugin_class`` is the catalog implementation on the classpath; every
    option is passed through to it uninterpreted as
    ``spark.sql.catalog.<name>.<key>``. The catalog is loaded on first use. A
    name with a dot is refused: Spark would read it as an option.
    """
    if "." in name:
        raise ValueError(f"a catalog name cannot contain a dot: {name}")
    if plugin_class:
        spark.conf.set(f"spark.sql.catalog.{name}", plugin_class)
    for key, value in options.items():
        spark.conf.set(f"spark.sql.catalog.{name}.{key}", value)


@contextmanager
def registered_catalog(
    spark: SparkSession, name: str, plugin_class: str | None = None, options: Mapping[str, str] | None = None
):
    """Register a catalog and make it current for the block.

    Afterwards, also after an error, the catalog that was current is current
    again and the session's settings are as before, so no credential among the
    options outlives the load.
    """
    keys = [f"spark.sql.catalog.{name}", *(f"spark.sql.catalog.{name}.{k}" for k in options or {})]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        register_catalog(spark, name, plugin_class, options or {})
        with using_catalog(spark, name):
            yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def configured_catalogs(spark: SparkSession) -> list[str]:
    """Names of catalogs registered in the session configuration."""
    prefix = "spark.sql.catalog."
    names = set()
    for key, _ in spark.sparkContext.getConf().getAll():
        if key.startswith(prefix) and "." not in key[len(prefix):]:
            names.add(key[len(prefix):])
    jconf = spark._jsparkSession.conf().getAll()
    it = jconf.keySet().iterator()
    while it.hasNext():
        key = it.next()
        if key.startswith(prefix) and "." not in key[len(prefix):]:
            names.add(key[len(prefix):])
    return sorted(names)


def list_catalogs(spark: SparkSession) -> list[str]:
    """Catalogs known to the session: loaded ones (SHOW CATALOGS) and registered ones."""
    loaded = [r[0] for r in spark.sql("SHOW CATALOGS").collect()]
    return sorted(set(loaded) | set(configured_catalogs(spark)))


@contextmanager
def using_catalog(spark: SparkSession, name: str):
    """Make a catalog current for the block and restore the previous one after."""
    previous = spark.catalog.currentCatalog()
    previous_db = spark.catalog.currentDatabase()
    spark.catalog.setCurrentCatalog(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentCatalog(previous)
        spark.catalog.setCurrentDatabase(previous_db)


def add_columns(spark: SparkSession, name: str, columns: Mapping[str, str]) -> None:
    """Add the columns (name to type) that a table lacks; its stored rows have nulls there."""
    known = {c.lower() for c, _ in table_columns(spark, name)}
    new = ", ".join(f"{quote(c)} {kind}" for c, kind in columns.items() if c.lower() not in known)
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new})")
        spark.catalog.refreshTable(name)


def table_columns(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """(name, type) of a table's columns, in order."""
    return [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]


def check_columns(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Refuse a positional load whose column types differ from the destination's.

    Spark would otherwise cast silently (a BIGINT goes into a STRING column).
    """
    dest = table_columns(spark, name)
    src = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if len(dest) != len(src) or any(d[1] != s[1] for d, s in zip(dest, src)):
        raise ValueError(f"cannot load {src} into {name} with columns {dest}")


def describe(spark: SparkSession, name: str) -> list[tuple[str, str, str | None]]:
    """(column, type, comment) of a table as the catalog reports it."""
    return [(f.name, f.dataType.simpleString(), f.metadata.get("comment"))
            for f in spark.table(name).schema.fields]
