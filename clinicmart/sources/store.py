"""Versioned Parquet tables with atomic commits.

Parquet cannot be updated in place, and a partially failed overwrite loses the table. Each write
therefore goes to a new folder, and a small version file (a manifest) then lists the folders that make
up the table. Nothing is deleted, so readers of older versions are unaffected. A table supports only one
writer at a time.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from os import PathLike
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clinicmart.functions.columns import quoted
from clinicmart.sources.files import Folder
from clinicmart.sources.scratch import new_scratch_path
from clinicmart.sources.views import qualify_view_name, create_or_replace_view

Output = str | PathLike | None
"""A job's output folder; None means a new folder under the shared scratch folder."""

PARTS_PER_MERGE = 16

_NUMBER_WIDTH = 10
# A version with this tag prefix is visible only once the store's commits folder has a marker named after the tag.
_JOINT_TAG, _COMMITS = "together-", "_commits"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class Part:
    """A data folder, with an optional writer-supplied note on its contents and a compaction count."""

    folder: str
    note: str | None = None
    merges: int = 0

    @property
    def is_divided(self) -> bool:
        """Whether the data is partitioned, with the part covering either one or all of the partition folders."""
        return "=" in self.folder


@dataclass(frozen=True)
class Version:
    """The schema and parts of a table as of one commit."""

    schema: StructType
    parts: Sequence[Part]

    def to_json(self) -> str:
        """Serialize to the JSON stored in a version file."""
        return json.dumps(
            {
                "parts": [asdict(part) for part in self.parts],
                "schema": self.schema.jsonValue(),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Parse the JSON stored in a version file."""
        manifest = json.loads(text)
        return cls(
            StructType.fromJson(manifest["schema"]),
            [Part(**part) for part in manifest["parts"]],
        )


class PublishedTable:
    """A table whose writes are atomic and, when tagged, idempotent.

    A tag identifies the unit of work behind a write, such as a batch date. It is committed atomically
    with the data, so a restarted job can skip exactly the work it has already completed.
    ``commits`` pins which multi-table commits are visible; by default all completed ones are.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        commits: Collection[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._commits = commits
        self._versions = Folder(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._version_file(None) is not None

    def has(self, tag: str | None) -> bool:
        """Return whether a version with this tag has been published."""
        return tag is not None and self._version_file(tag) is not None

    def change_count(self) -> int:
        """Return the number of published versions."""
        return int((self._versions.last_name("*.json") or "0")[:_NUMBER_WIDTH])

    def tags(self) -> list[str]:
        """Return the tags of all committed, tagged versions, oldest first."""
        return [
            tag
            for tag in map(_parse_tag, self._versions.names("*.json"))
            if tag and self._is_committed(tag)
        ]

    def version(self, tag: str | None = None) -> Version:
        """Return the version with the given tag, or the latest version by default."""
        version_file = self._version_file(tag)
        if version_file is None:
            raise FileNotFoundError(
                f"{self.path} has no published version {tag or 'at all'}"
            )
        return Version.from_json(self._versions.read_text(version_file))

    def parts(self) -> list[Part]:
        """Return the parts of the latest version."""
        return list(self.version().parts) if self.exists() else []

    def folders(self) -> list[str]:
        """Return the data folders of the latest version, for readers that do not use this class."""
        return [self._folder_of(part) for part in self.parts()]

    def unused_folders(self) -> list[str]:
        """Return the folders left by superseded versions and failed writes, for retention cleanup."""
        used = {
            folder for part in self.parts() for folder in self.innermost_folders(part)
        }
        written = (
            self.innermost_folders(Part(name))
            for name in Folder(self.spark, self.path).names("rows?*")
        )
        return [
            f"{self.path}/{folder}"
            for folders in written
            for folder in folders
            if folder not in used
        ]

    def innermost_folders(self, part: Part) -> list[str]:
        """Return the leaf folders containing a part's files, relative to the table path."""
        if not part.is_divided or "/" in part.folder:
            return [part.folder]
        return [
            f"{part.folder}/{name}"
            for name in Folder(self.spark, self._folder_of(part)).names("*=*")
        ]

    def read(self, tag: str | None = None) -> DataFrame:
        """Read the tagged version, or the latest by default. Later writes do not affect the result."""
        version = self.version(tag)
        return self.read_parts(version.parts, version.schema)

    def appended_by(self, tag: str) -> DataFrame:
        """Read the rows appended by the write with this tag."""
        version = self.version(tag)
        return self.read_parts(version.parts[-1:], version.schema)

    def replace(self, rows: DataFrame, tag: str | None = None) -> "PublishedTable":
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if not self.has(tag):
            self.publish(rows.schema, [self.write_part(rows)], tag)
        return self

    def append(self, rows: DataFrame, tag: str | None = None) -> "PublishedTable":
        """Append rows as a new part, aligning them to the table schema by column name."""
        if not self.exists():
            return self.replace(rows, tag)
        if not self.has(tag):
            current = self.version()
            aligned = rows.select(*map(quoted, current.schema.names)).to(
                current.schema.toNullable()
            )
            self.publish(
                current.schema,
                [
                    *self.compact(current.parts, current.schema),
                    self.write_part(aligned),
                ],
                tag,
            )
        return self

    def compact(self, parts: Sequence[Part], schema: StructType) -> list[Part]:
        """Merge trailing parts once enough share a compaction level, and return the resulting parts.

        Both the part count and the write amplification grow only logarithmically with the number of
        appends. A merged part keeps the maximum note of its inputs.
        """
        parts = list(parts)
        while (
            len(parts) >= PARTS_PER_MERGE
            and parts[-PARTS_PER_MERGE].merges == parts[-1].merges
        ):
            parts_to_merge = parts[-PARTS_PER_MERGE:]
            folder = self.write_part(self.read_parts(parts_to_merge, schema)).folder
            note = max(
                (part.note for part in parts_to_merge if part.note), default=None
            )
            parts[-PARTS_PER_MERGE:] = [
                Part(folder, note, parts_to_merge[0].merges + 1)
            ]
        return parts

    def write_part(
        self,
        rows: DataFrame,
        *,
        note: str | None = None,
        partition_by: str | None = None,
    ) -> Part:
        """Write rows to a new folder, which is invisible to readers until a version references it."""
        part = Part(f"rows-{uuid4().hex}", note)
        writer = rows.write.options(**self._format.write_options)
        writer.save(self._folder_of(part), self._format.name, partitionBy=partition_by)
        return part

    def read_parts(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read the given parts, whether or not they have been published."""
        folders = [self._folder_of(part) for part in parts]
        options = {
            "recursiveFileLookup": any(part.is_divided for part in parts),
            **self._format.read_options,
        }
        return self.spark.read.load(folders, self._format.name, schema, **options)

    def publish(
        self, schema: StructType, parts: Sequence[Part], tag: str | None = None
    ) -> None:
        """Publish a new version to readers.

        Views are updated before the version file is written. A job that fails in between republishes on retry.
        """
        version = Version(schema, parts)
        if self._is_committed(tag or ""):
            self.update_views(version)
        version_file = f"{self.change_count() + 1:0{_NUMBER_WIDTH}d}-{quote(tag or '', safe='')}.json"
        self._versions.create_text(version_file, version.to_json())
        _log.info("Published %s as %s", self.path, version_file)

    def expose(self, name: str) -> str:
        """Register a catalog view that tracks the table's latest version, and return its qualified name."""
        view = qualify_view_name(self.spark, name)
        if view not in self._views():
            self._versions.create_text(f"{quote(view, safe='')}.view", "")
        self.update_views(self.version())
        return view

    def update_views(self, version: Version) -> None:
        """Point all views registered through ``expose`` at the given version."""
        for view in self._views():
            self.show_as(view, version)

    def show_as(self, view: str, version: Version) -> None:
        """Create or replace a catalog view over all parts of a version."""
        folders = [
            folder for part in version.parts for folder in self.innermost_folders(part)
        ]
        create_or_replace_view(self.spark, view, version.schema, self.path, folders)

    def _views(self) -> list[str]:
        return [
            unquote(name.removesuffix(".view"))
            for name in self._versions.names("*.view")
        ]

    def _folder_of(self, part: Part) -> str:
        return f"{self.path}/{part.folder}"

    def _version_file(self, tag: str | None) -> str | None:
        tag_pattern = "*" if tag is None else quote(tag, safe="")
        file_names = self._versions.names_backwards(
            f"{'?' * _NUMBER_WIDTH}-{tag_pattern}.json"
        )
        return next(
            (name for name in file_names if self._is_committed(_parse_tag(name))), None
        )

    def _is_committed(self, tag: str) -> bool:
        if not tag.startswith(_JOINT_TAG):
            return True
        if self._commits is not None:
            return tag in self._commits
        return Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/{_COMMITS}/{tag}"
        ).exists()


def _parse_tag(version_file: str) -> str:
    return unquote(version_file.removesuffix(".json").partition("-")[2])


class Store:
    """The output folder of a job, with one subfolder per table, model or stream checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        root: Output = None,
        commits: Collection[str] | None = None,
    ):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")
        self._commits = commits

    def path(self, name: str) -> str:
        """Return the path of a subfolder."""
        return f"{self.root}/{name}"

    def next_path(self, name: str) -> str:
        """Return the next unused numbered path in a subfolder, for output saved separately on each run."""
        return f"{self.path(name)}/{len(Folder(self.spark, self.path(name)).names()) + 1:06d}"

    def table(self, name: str, file_format: FileFormat = PARQUET) -> PublishedTable:
        """Return a handle to the named table, which need not exist yet."""
        return PublishedTable(self.spark, self.path(name), file_format, self._commits)

    def replace_together(
        self, rows_by_table: Mapping[PublishedTable, DataFrame]
    ) -> None:
        """Atomically overwrite several of the store's tables. One commit marker makes all new versions visible.

        Catalog views cannot be updated atomically as a group, so they are updated one by one after the commit.
        """
        tag = f"{_JOINT_TAG}{uuid4().hex}"
        for table, rows in rows_by_table.items():
            table.replace(rows, tag)
        Folder(self.spark, self.path(_COMMITS)).create_text(tag, "")
        for table in rows_by_table:
            table.update_views(table.version())

    def as_of_now(self) -> "Store":
        """Return a store pinned to the multi-table commits completed so far, for consistent reads across tables."""
        return Store(
            self.spark,
            self.root,
            frozenset(Folder(self.spark, self.path(_COMMITS)).names()),
        )
