"""Register warehouse tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

from tillhouse.settings import Settings
from tillhouse.sources.files import StoragePath
from tillhouse.sources.schemas import quote_identifier
from tillhouse.sources.tables import MergedTable, SnapshotTable, VersionedTable
from tillhouse.telemetry.audit import COLUMN_COMMENTS, AuditTable
from tillhouse.telemetry.views import replace_views
from tillhouse.warehouse import LAYER_BY_TABLE, LAYERS, TABLE_SPECS, Warehouse


def publish_tables(warehouse: Warehouse, settings: Settings) -> None:
    """Register each existing table as `<environment>_<layer>.<table>`, plus the two views in the audit schema.

    Table comments hold descriptions, and column comments hold descriptions or data classifications. The tables are
    external, so dropping one never deletes its files. Republishing points each replaced table at its new version.
    """
    spark = warehouse.spark
    for layer, tables in LAYERS.items():
        schema = quote_identifier(f"{settings.environment}_{layer}")
        if existing_tables := [name for name in tables if warehouse[name].exists()]:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_to_sql_literal(warehouse.folder / layer)}"
            )
        for name in existing_tables:
            _register_table(warehouse, name, f"{schema}.{name}", settings)
        if "audit_logs" in existing_tables:
            replace_views(spark, f"{schema}.audit_logs", schema)


def unused_folders(warehouse: Warehouse) -> list[str]:
    """Return the folders of old table versions that no published table in any environment references."""
    spark, unused = warehouse.spark, []
    schemas = [schema.name for schema in spark.catalog.listDatabases()]
    for name, layer in LAYER_BY_TABLE.items():
        if isinstance(warehouse[name], VersionedTable) and (
            old_folders := warehouse[name].unused_folders()
        ):
            tables = (
                f"{quote_identifier(schema)}.{name}"
                for schema in schemas
                if schema.endswith(f"_{layer}")
            )
            files = (
                file
                for table in tables
                if spark.catalog.tableExists(table)
                for file in spark.table(table).inputFiles()
            )
            referenced_segments = {
                segment for file in files for segment in file.split("/")
            }
            unused += [
                folder
                for folder in old_folders
                if folder.rpartition("/")[2] not in referenced_segments
            ]
    return unused


def _register_table(
    warehouse: Warehouse, name: str, qualified_name: str, settings: Settings
) -> None:
    spark, table = warehouse.spark, warehouse[name]
    comments = {
        **(COLUMN_COMMENTS if isinstance(table, AuditTable) else {}),
        **settings.classifications,
    }
    schema = StructType(
        [
            _with_comment(field, comments.get(field.name))
            for field in table.read().schema
        ]
    )
    metadata_ddl = f"COMMENT {_to_sql_literal(TABLE_SPECS[name].description)} TBLPROPERTIES (layer = {_to_sql_literal(LAYER_BY_TABLE[name])})"
    if isinstance(table, MergedTable):
        _register_view(table, qualified_name, schema, metadata_ddl)
        return
    location = _to_sql_literal(
        table.current_folders()[0] if isinstance(table, SnapshotTable) else table.folder
    )
    # Only the audit log needs partition discovery, which recursiveFileLookup disables.
    source = f"parquet OPTIONS (recursiveFileLookup = {not isinstance(table, AuditTable)}) LOCATION {location}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toDDL()}) USING {source} {metadata_ddl}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    existing_columns = spark.table(qualified_name).columns
    if new_fields := [field for field in schema if field.name not in existing_columns]:
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )


def _register_view(
    table: MergedTable, qualified_name: str, schema: StructType, metadata_ddl: str
) -> None:
    """Register a view that unions the table's folders, since a catalog table can have only one location."""
    columns_ddl = ", ".join(
        f"{quote_identifier(field.name)} COMMENT {_to_sql_literal(field.metadata.get('comment', ''))}"
        for field in schema
    )
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    )
    paths = (
        StoragePath(table.spark, folder).as_pattern()
        for folder in table.current_folders()
    )
    selects = [
        f"SELECT {typed_nulls} WHERE false",
        *(f"SELECT * FROM parquet.{quote_identifier(path)}" for path in paths),
    ]
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} ({columns_ddl}) {metadata_ddl} AS {' UNION ALL '.join(selects)}"
    )


def _with_comment(field: StructField, comment: str | None) -> StructField:
    return StructField(
        field.name, field.dataType, metadata=comment and {"comment": comment}
    )


def _to_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
