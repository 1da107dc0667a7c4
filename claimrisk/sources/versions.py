"""Versioned job output with atomic commits.

Each job run writes to a new numbered directory, such as ``<output>/_versions/v000002-3f9a2c1b``, and
creates a commit marker as its last step. Readers resolve the output to its latest committed version,
so a failed run leaves the previous output current, and concurrent runs never mix their files.

CSV tables are consumed by external tools, so after the commit each is moved to the stable path
``<output>/<name>.csv``. The previous table is archived under ``_superseded``. Nothing is ever deleted.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from claimrisk.sources.files import Location

_VERSIONS = "_versions"
_SUPERSEDED = "_superseded"
_NOTES = "_notes.json"
_COMMITTED = "_COMMITTED"
_VERSION_NAME_PATTERN = r"v[0-9]{6,}-[0-9a-f]{8}"


@dataclass(frozen=True)
class Version:
    """The output of a single run. ``notes`` holds its metadata, such as input lineage."""

    output: str
    name: str
    notes: dict

    @property
    def number(self) -> int:
        """The 1-based sequence number among all started runs."""
        return _parse_version_number(self.name)

    @property
    def path(self) -> str:
        """The directory of this version."""
        return get_version_path(self.output, self.name)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def stage_csv(self, table: str) -> str:
        """Register a CSV table and return its staging path. The table moves to ``published_csv`` after the commit."""
        self.notes.setdefault("csv_tables", []).append(table)
        return _staged(self, table)

    def published_csv(self, table: str) -> str:
        """Return the stable path at which a CSV table is published."""
        return f"{self.output}/{table}.csv"


def get_version_path(output: str, name: str) -> str:
    """Return the directory of the named version."""
    return f"{output}/{_VERSIONS}/{name}"


@contextmanager
def new_version(
    spark: SparkSession, output: str, after: int | None = None, **notes: object
) -> Iterator[Version]:
    """Yield a new version of ``output`` and commit it if the block succeeds.

    A single writer that knows the latest version number can pass it as ``after`` to avoid a directory listing.
    """
    if after is None:
        after = max(
            map(_parse_version_number, _list_version_names(spark, output)), default=0
        )
    version = Version(str(output), f"v{after + 1:06d}-{uuid.uuid4().hex[:8]}", notes)
    yield version
    Location(spark, version / _NOTES).write_json(version.notes)
    Location(spark, version / _COMMITTED).create()
    # If a later run has already committed, this version never becomes current and must not publish its tables.
    if (
        "csv_tables" in version.notes
        and get_current_version(spark, output).name == version.name
    ):
        publish_csv_tables(spark, version)


def publish_csv_tables(spark: SparkSession, version: Version) -> None:
    """Move a committed version's CSV tables to their published paths. Retrying completes an interrupted attempt."""
    for table in version.notes.get("csv_tables", ()):
        staged = Location(spark, _staged(version, table))
        published = Location(spark, version.published_csv(table))
        if not staged.exists():
            continue
        backup = Location(
            spark, f"{version.output}/{_SUPERSEDED}/by-{version.name}/{table}.csv"
        )
        try:
            if published.exists():
                published.move_to(backup)
            staged.move_to(published)
        finally:
            if backup.exists() and not published.exists():
                backup.move_to(published)


def get_committed_version(
    spark: SparkSession, output: str, name: str
) -> Version | None:
    """Return the named version, or None if it is uncommitted or no longer exists."""
    version_path = get_version_path(output, name)
    if not Location(spark, f"{version_path}/{_COMMITTED}").exists():
        return None
    return Version(
        str(output), name, Location(spark, f"{version_path}/{_NOTES}").read_json()
    )


def get_current_version(spark: SparkSession, output: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    newest_first = sorted(
        _list_version_names(spark, output),
        key=lambda name: (_parse_version_number(name), name),
        reverse=True,
    )
    return next(
        filter(
            None, (get_committed_version(spark, output, name) for name in newest_first)
        ),
        None,
    )


def find_version_for_path(spark: SparkSession, path: str) -> Version | None:
    """Return the current version of the output at ``path``, or of the output that published it as a CSV table."""
    path = str(path).rstrip("/")
    if version := get_current_version(spark, path):
        return version
    output, _, name = path.rpartition("/")
    version = get_current_version(spark, output) if output else None
    return (
        version
        if version and name.removesuffix(".csv") in version.notes.get("csv_tables", ())
        else None
    )


def resolve(spark: SparkSession, path: str) -> str:
    """Resolve a table path to the physical location of its data.

    ``path`` may be a plain file or directory, a versioned job output, or one of its tables as ``<output>/<table>``.
    """
    path = str(path).rstrip("/")
    if version := get_current_version(spark, path):
        csv_tables = version.notes.get("csv_tables", ())
        is_single_csv = (
            len(csv_tables) == 1 and not Location(spark, version.path).first_data_file()
        )
        return (
            _resolve_csv_path(spark, version, csv_tables[0])
            if is_single_csv
            else version.path
        )
    output, _, name = path.rpartition("/")
    if output and (version := get_current_version(spark, output)):
        if Location(spark, version / name).exists():
            return version / name
        if (table := name.removesuffix(".csv")) in version.notes.get("csv_tables", ()):
            return _resolve_csv_path(spark, version, table)
    if Location(spark, path).exists() and not _list_version_names(spark, path):
        return path
    raise FileNotFoundError(f"No table or finished output at {path}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the table at ``path``, based on each data file's name, size and modification time."""
    location = Location(spark, resolve(spark, path))
    if not location.is_folder():
        return f"{location.uri}: {location.total_bytes()} bytes written at {location.modified()}"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location.uri)
    )
    file_count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{location.uri}: {file_count} files with digest {digest}"


def _staged(version: Version, table: str) -> str:
    return version / f"_staged/{table}.csv"


def _resolve_csv_path(spark: SparkSession, version: Version, table: str) -> str:
    """Return the staging path if it exists, otherwise the published path.

    A run interrupted just after its commit may not have published all of its tables.
    """
    staging_path = _staged(version, table)
    return (
        staging_path
        if Location(spark, staging_path).exists()
        else version.published_csv(table)
    )


def _list_version_names(spark: SparkSession, output: str) -> list[str]:
    """List the names of all versions, committed or not."""
    names = Location(spark, f"{output}/{_VERSIONS}").names("v[0-9]*")
    return [name for name in names if re.fullmatch(_VERSION_NAME_PATTERN, name)]


def _parse_version_number(name: str) -> int:
    return int(name[1:].partition("-")[0])
