"""The JSON manifest that maps each warehouse table to its Parquet directories."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from orderloom.sources import files


@dataclass
class TableFolders:
    """A table's schema and the exact set of directories that make up its data."""

    columns: dict[str, str]
    parts: list[str]


@dataclass
class Manifest:
    """A committed version of a warehouse."""

    source: str
    """The source directory for tables that no job has modified yet."""
    version: int = 0
    tables: dict[str, TableFolders] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    """The progress checkpoint of each restartable step or stream."""
    arguments: dict[str, str] = field(default_factory=dict)
    """The arguments of each completed step, where they affect its result."""


def read_manifest(
    spark: SparkSession, root: str, version: int | None = None
) -> Manifest | None:
    """Read the given manifest version, or by default the latest (None if none is committed)."""
    if version is None:
        path = files.last_glob_match(spark, f"{root}/_manifests/*.json")
    else:
        path = _path(root, version)
    if path is None:
        return None
    fields = json.loads(files.read_text(spark, path))
    tables = {
        name: TableFolders(**metadata)
        for name, metadata in fields.pop("tables").items()
    }
    return Manifest(tables=tables, **fields)


def refresh_manifest(spark: SparkSession, root: str, current: Manifest) -> Manifest:
    """Return the latest manifest, probing versions after `current` to avoid a directory listing."""
    version = current.version
    while files.exists(spark, _path(root, version + 1)):
        version += 1
    return (
        current if version == current.version else read_manifest(spark, root, version)
    )


def write_manifest(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Commit a manifest version. Raise `FileExistsError` if another writer already committed it."""
    content = json.dumps(asdict(manifest), indent=1).encode()
    files.create(spark, _path(root, manifest.version), content)


def _path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:012d}.json"
