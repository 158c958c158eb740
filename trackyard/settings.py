"""Fixed vocabularies of the tracking format and per-project job settings."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

# The project whose rows the stored tables hold.
MAIN_PROJECT = 2

# Record types that describe a tracked action and are stored as events.
EVENT_TYPES = ("track", "track_signup")

# Record types that change a user profile.
PROFILE_TYPES = (
    "profile_set",
    "profile_set_once",
    "profile_increment",
    "profile_delete",
    "profile_append",
    "profile_unset",
)

# Top-level fields that only carry transport information; removed before any renaming.
TRANSPORT_FIELDS = (
    "_track_id",
    "_flush_time",
    "map_id",
    "lib",
    "extractor",
    "ver",
    "dtk",
    "process_time",
    "ngx_ip",
    "raw_original_id",
    "original_id",
    "otime",
    "_latest_pid",
    "original_type",
    "jssdk_error",
)

# Property keys renamed verbatim, checked before the dollar rule.
PROPERTY_RENAMES = {"recv_time": "d_receive_time"}

# Property keys dropped (exact, case-sensitive) when no earlier key rule applies.
DENIED_PROPERTIES = (
    "_latest_vcode",
    "islogin",
    "email",
    "distinct_id",
    "type",
    "time",
    "project_id",
    "properties",
)

# Names a property may not take; compared lower-cased. A clashing property gains "_".
RESERVED_NAMES = (
    "date",
    "datetime",
    "distinct_id",
    "event",
    "events",
    "first_id",
    "id",
    "original_id",
    "device_id",
    "properties",
    "second_id",
    "time",
    "user_id",
    "users",
    "type",
    "project",
    "project_id",
    "row_id",
    "source_pos",
    "synced_at",
    "seq",
)

# Envelope fields: top-level names that always keep their place in a flat record.
ENVELOPE_FIELDS = ("distinct_id", "type", "event", "time", "project_id", "project", "user_id")

# Columns the tables carry for bookkeeping rather than as record properties.
EVENT_SYSTEM_COLUMNS = ("source_pos", "synced_at", "seq", "user_id", "date")
USER_SYSTEM_COLUMNS = ("first_id", "second_id", "source_pos", "synced_at", "seq")

# Fields of a profile record that are not part of its payload.
NON_PAYLOAD_FIELDS = ("type", "time", "project_id", "project", "distinct_id", "user_id")

# Identity columns that profile changes can never write.
IDENTITY_COLUMNS = ("id", "first_id", "second_id")


@dataclass(frozen=True)
class ProjectSettings:
    """Job settings of one tracked project.

    ``time_offset_ms`` is subtracted from event times before storing them and
    ``zone`` gives the calendar day of the unshifted time.
    """

    project_id: int = 2
    project: str | None = None
    db_name: str = "dw"
    table_prefix: str = ""
    with_user_update: bool = True
    ids_only: bool = False
    time_offset_ms: int = 28_800_000
    zone: str = "Asia/Shanghai"
    property_renames: dict = field(default_factory=lambda: dict(PROPERTY_RENAMES))
    denied_properties: tuple = DENIED_PROPERTIES
    transport_fields: tuple = TRANSPORT_FIELDS

    def table_name(self, base: str) -> str:
        """Per-project table name from base name, prefix and project, skipping empty parts."""
        parts = [p for p in (self.table_prefix, base, self.project) if p]
        return "_".join(parts)


def load_settings(projects: DataFrame, project_id: int = 2) -> ProjectSettings:
    """Read one project's settings from the tracked-projects table (a small config table)."""
    row = projects.filter(F.col("project_id") == F.lit(project_id)).limit(1).collect()
    if not row:
        return ProjectSettings(project_id=project_id)
    r = row[0].asDict()
    return ProjectSettings(
        project_id=int(r["project_id"]),
        project=r.get("project"),
        db_name=r.get("db_name") or "dw",
        table_prefix=r.get("table_prefix") or "",
        with_user_update=bool(r.get("with_user_update")),
        ids_only=bool(r.get("ids_only")),
        time_offset_ms=int(r.get("time_offset_ms") or 0),
        zone=r.get("zone") or "UTC",
    )
