"""The load specification: what to load, where, and how.

A spec names a target ``namespace.table``, a declared schema, a load mode
(append, truncate, rebuild or upsert), keys, layout and load options.  The
constructor checks the same things a configured load is checked for before
it runs; ``validate_spec_fields`` reports the first problem without raising.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from quayside.sources.schema_files import DeclaredSchema

LOAD_TYPES = ("append", "rebuild", "truncate", "upsert")
SCHEMA_LOCATIONS = ("s3", "local")
SORT_TYPES = ("compound", "interleaved")


class SpecError(ValueError):
    """A load spec that cannot run; ``field`` names the failed check."""

    def __init__(self, field_name: str, message: str):
        super().__init__(f"{field_name}: {message}")
        self.field = field_name


@dataclass
class ForeignKey:
    column_name: str
    reftable: str
    ref_column: str


@dataclass
class LoadOptions:
    """Load options: how text is read and what the load does besides writing.

    ``fmt`` and ``reader_options`` go straight to Spark's reader.  The flags
    follow the usual bulk-load switches: automatic JSON key matching,
    automatic time formats, cutting over-wide strings, and refreshing column
    statistics after the load.
    """

    fmt: str = "parquet"
    reader_options: dict[str, str] = field(default_factory=dict)
    json_auto: bool = False
    timeformat_auto: bool = False
    truncate_columns: bool = False
    stat_update: bool = True
    header_lines: int = 0

    @classmethod
    def from_copy_params(cls, params: list[str] | None) -> "LoadOptions":
        """Read the common bulk-load option words (case ignored).

        ``JSON 'auto'``, ``TIMEFORMAT 'auto'``, ``TRUNCATECOLUMNS``,
        ``STATUPDATE OFF``, ``GZIP``, ``DELIMITER 'c'``, ``IGNOREHEADER n``,
        ``FORMAT AS PARQUET|ORC|JSON|CSV``.  ``COMPUPDATE`` changes no rows and is
        passed over; any other word is refused, since it could change them.
        """
        opts = cls(fmt="json")
        for raw in params or []:
            word = " ".join(raw.strip().split())
            up = word.upper()
            if up.startswith("JSON"):
                opts.fmt, opts.json_auto = "json", "'AUTO'" in up
            elif up.startswith("TIMEFORMAT"):
                opts.timeformat_auto = "'AUTO'" in up
            elif up == "TRUNCATECOLUMNS":
                opts.truncate_columns = True
            elif up.startswith("STATUPDATE"):
                opts.stat_update = not up.endswith("OFF")
            elif up.startswith("DELIMITER"):
                opts.fmt = "csv"
                delim = word.split(None, 1)[1].strip().strip("'\"") if " " in word else ","
                opts.reader_options["sep"] = delim
            elif up.startswith("IGNOREHEADER"):
                count = up.removeprefix("IGNOREHEADER").removeprefix(" AS").strip()
                if not count.isdecimal():
                    raise SpecError("copy_params", f"{word!r} needs a number of lines")
                opts.header_lines = int(count)
                opts.reader_options["header"] = "true" if opts.header_lines else "false"
            elif up.startswith("FORMAT AS"):
                opts.fmt = up.split()[-1].lower()
            elif up == "GZIP":
                opts.reader_options["compression"] = "gzip"
            elif not up.startswith("COMPUPDATE"):
                raise SpecError("copy_params", f"unknown load option {word!r}")
        return opts


@dataclass
class LoadSpec:
    """A validated load of one batch into one table.

    With ``default_old_rows`` a column that the load adds reads as its declared
    default in rows stored before; otherwise it is NULL there.
    """

    namespace: str
    table: str
    schema: DeclaredSchema
    load_type: str = "append"
    primary_key: list[str] = field(default_factory=list)
    incremental_key: str | None = None
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    distkey: str | None = None
    buckets: int = 8
    sortkey: list[str] = field(default_factory=list)
    sort_type: str = "compound"
    options: LoadOptions = field(default_factory=LoadOptions)
    warehouse_dir: str | None = None
    default_old_rows: bool = False

    def __post_init__(self) -> None:
        self.namespace = self.namespace.lower()
        self.table = self.table.lower()
        self.load_type = (self.load_type or "").lower()
        self.sort_type = (self.sort_type or "").lower()
        if isinstance(self.primary_key, str):
            self.primary_key = [self.primary_key]
        if isinstance(self.sortkey, str):
            self.sortkey = [self.sortkey] if self.sortkey else []
        if self.load_type not in LOAD_TYPES:
            raise SpecError("load_type", f"must be one of {LOAD_TYPES}")
        if self.distkey and "," in self.distkey:
            raise SpecError("distkey", "only one distribution key may be given")
        if self.sort_type not in SORT_TYPES:
            raise SpecError("sort_type", f"must be one of {SORT_TYPES}")
        if not self.schema.columns:
            raise SpecError("schema", "a declared schema is required")
        if self.load_type == "upsert" and (not self.primary_key or not self.incremental_key):
            raise SpecError("keys", "upsert needs a primary key and an incremental key")
        for key in self.sortkey:
            if self.schema.column(key) is None:
                raise SpecError("sortkey_column", f"sort key {key!r} is not a declared column")
        if self.buckets < 1:
            raise SpecError("distkey", "bucket count must be positive")

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.table}"


def parse_key_list(text: str | None) -> list[str]:
    """A primary key given as one name or as a JSON list of names."""
    if text is None or text.strip() == "":
        return []
    stripped = text.strip()
    if stripped.startswith("["):
        value = json.loads(stripped)
        if not isinstance(value, list) or not all(isinstance(v, str) for v in value):
            raise SpecError("primary_key", "must be a name or a list of names")
        return value
    return [stripped]


def parse_sortkey(text: str | None) -> list[str]:
    """A sort key given as JSON text: a string or a list of strings."""
    if text is None:
        return []
    try:
        value = json.loads(text)
    except ValueError as exc:
        raise SpecError("sortkey", "is not JSON") from exc
    if isinstance(value, str):
        return [value] if value else []
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return [v for v in value if v]
    raise SpecError("sortkey", "must be a string or a list of strings")


def parse_foreign_keys(text: str | None) -> list[ForeignKey]:
    """Foreign keys given as JSON text: an object, a list of objects, or empty."""
    if text is None or text.strip() == "":
        return []
    try:
        value = json.loads(text)
    except ValueError as exc:
        raise SpecError("foreign_key", "is not JSON") from exc
    items = [value] if isinstance(value, dict) else value
    if not isinstance(items, list):
        raise SpecError("foreign_key", "must be an object or a list of objects")
    keys = []
    for item in items:
        if not isinstance(item, dict) or not item:
            if isinstance(item, dict):
                continue
            raise SpecError("foreign_key", "must be an object or a list of objects")
        try:
            keys.append(ForeignKey(item["column_name"], item["reftable"], item["ref_column"]))
        except KeyError as exc:
            raise SpecError("foreign_key", f"missing field {exc}") from exc
    return keys
