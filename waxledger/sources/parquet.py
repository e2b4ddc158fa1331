"""Read and write Parquet tables, using a manifest to distinguish complete writes from interrupted ones."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waxledger.sources.files import HadoopFileClient, join_path, escape_glob

# Compression codec and rows per row group for all output tables.
WRITE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "70000"}

# Written last, so it serves as the commit marker. Parquet readers skip names with a leading underscore.
MANIFEST_FILE = "_receipt.json"
# Sibling folder that stores backups of overwritten tables.
BACKUP_FOLDER = "_replaced"


@dataclass(frozen=True)
class TableManifest:
    """Schema and tags of a committed table."""

    schema: StructType
    tags: dict


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def write_table(df: DataFrame, path: str, tags: Mapping | None = None) -> DataFrame:
    """Write `df` to `path` and return a DataFrame that reads the written table.

    The table is staged next to `path` and then moved into place, so a failed write leaves any existing
    table intact. An overwritten table is moved to `BACKUP_FOLDER`, where it can be restored or expired.
    """
    spark = df.sparkSession
    file_client = HadoopFileClient(spark)
    parent = file_client.parent(path)
    is_overwrite = file_client.exists(path)
    if is_overwrite:
        # Overwriting an input would remove files that its other readers still need.
        target_prefix = join_path(file_client.uri(path), "")
        if any(
            join_path(file, "").startswith(target_prefix) for file in df.inputFiles()
        ):
            raise ValueError(
                f"{path} cannot be replaced by a table that is computed from it"
            )
    with file_client.temporary_folder(parent) as temp_folder:
        staging_path = join_path(temp_folder, "draft")
        df.write.options(**WRITE_OPTIONS).parquet(staging_path)
        manifest = {"schema": df.schema.jsonValue(), "tags": dict(tags or {})}
        file_client.create_text(
            join_path(staging_path, MANIFEST_FILE), json.dumps(manifest)
        )
        if is_overwrite:
            backup_path = join_path(parent, BACKUP_FOLDER, uuid.uuid4().hex)
            file_client.make_folder(backup_path)
            file_client.move(
                path, join_path(backup_path, join_path(path).rpartition("/")[2])
            )
        file_client.move(staging_path, path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def read_manifest(spark: SparkSession, path: str) -> TableManifest | None:
    """Return the manifest of the table at `path`, or None if the table is missing or incomplete."""
    file_client = HadoopFileClient(spark)
    manifest_path = join_path(path, MANIFEST_FILE)
    if not file_client.exists(manifest_path):
        return None
    manifest = json.loads(file_client.read_text(manifest_path))
    return TableManifest(StructType.fromJson(manifest["schema"]), manifest["tags"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, using its manifest, if present, to avoid a schema inference job."""
    manifest = read_manifest(spark, path)
    reader = spark.read.schema(manifest.schema) if manifest else spark.read
    return reader.parquet(escape_glob(path))
