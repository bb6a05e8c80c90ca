"""Job settings and properties file parsing."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, replace
from pathlib import Path

from linepulse.schemas import ELEMENT_INTERVAL_KEYS, METRIC_COLUMNS

log = logging.getLogger(__name__)

SNAPSHOT_FORMATS = ("parquet", "json")

_STATISTICS_COLUMNS = (*ELEMENT_INTERVAL_KEYS, *METRIC_COLUMNS)
_SESSIONS_COLUMNS = (*ELEMENT_INTERVAL_KEYS, "sessions")


class SettingsError(ValueError):
    """Raised when a setting is missing, malformed or out of range."""


@dataclass(frozen=True)
class Settings:
    """Everything a job can be tuned with; ``conf/linepulse.properties`` explains each value."""

    interval_seconds: int = 120
    short_stop_seconds: int = 5
    min_records: int = 10
    lenient_lines: bool = False

    apply_thresholds: bool = False
    decrease_limit: float = -0.5
    increase_limit: float = 1.5
    short_stop_limit: float = 0.3
    start_limit: float = 0.2

    window_size: int = 3
    sigma_threshold: float = 1.3
    event_timeout_millis: int = 86_400_000
    debounce_events: bool = False

    file_delay_seconds: int = 300
    record_delay_seconds: int = 600
    idle_ticks: bool = True
    wall_clock: bool = False
    batch_megabytes: int = 2048
    max_file_age_days: int = 0
    time_format: str | None = None

    snapshot_format: str = "parquet"
    input_dir: str | None = None
    output_dir: str | None = None
    database_url: str | None = None
    database_class: str | None = None
    statistics_columns: tuple[str, ...] = _STATISTICS_COLUMNS
    sessions_columns: tuple[str, ...] = _SESSIONS_COLUMNS
    strict_columns: bool = False

    def __post_init__(self) -> None:
        for name in ("interval_seconds", "window_size"):
            if getattr(self, name) < 1:
                raise SettingsError(f"{name} must be at least 1")
        limit_fields = ("min_records", "batch_megabytes", "max_file_age_days")
        for name in (
            *limit_fields,
            "event_timeout_millis",
            "file_delay_seconds",
            "record_delay_seconds",
        ):
            if getattr(self, name) < 0:
                raise SettingsError(f"{name} must not be negative")
        if self.snapshot_format not in SNAPSHOT_FORMATS:
            raise SettingsError(
                f"snapshot_format must be one of {', '.join(SNAPSHOT_FORMATS)}"
            )
        for name, defaults in (
            ("statistics_columns", _STATISTICS_COLUMNS),
            ("sessions_columns", _SESSIONS_COLUMNS),
        ):
            columns = getattr(self, name)
            if (
                not len(columns)
                == len({col.lower() for col in columns if col.isidentifier()})
                == len(defaults)
            ):
                raise SettingsError(
                    f"{name} must give distinct, plain names for {', '.join(defaults)}"
                )

    @property
    def interval_millis(self) -> int:
        return self.interval_seconds * 1000

    @property
    def debounce_millis(self) -> int:
        """Debounce gap, 110% of the sliding baseline window. Events closer than this count as one incident."""
        return self.window_size * self.interval_seconds * 1100

    def updated_from(self, path: str | Path) -> Settings:
        """Return a copy with overrides from a properties file.

        Missing keys and empty values leave the setting unchanged. Unknown keys are logged and ignored.
        """
        if not Path(path).is_file():
            raise SettingsError(f"the settings file {path} does not exist")
        overrides = {}
        for key, text in parse_properties(
            Path(path).read_text(encoding="utf-8")
        ).items():
            if key not in _PROPERTIES:
                log.warning("%s: unknown setting %s is ignored", path, key)
            elif text:
                field_name, parser = _PROPERTIES[key]
                try:
                    overrides[field_name] = parser(text)
                except ValueError as error:
                    raise SettingsError(f"{path}: {key} cannot be {text!r}") from error
        return replace(self, **overrides)


def parse_properties(text: str) -> dict[str, str]:
    """Parse ``key = value`` lines, skipping comments. For duplicate keys, the last value is used."""
    return dict(_PROPERTY_LINE.findall("\n".join(text.splitlines())))


def comma_separated(text: str) -> tuple[str, ...]:
    return tuple(filter(None, map(str.strip, text.split(","))))


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(text)
    return text.lower() == "true"


_PROPERTY_LINE = re.compile(
    r"^[ \t]*([^\s#!=:][^\s=:]*)[ \t]*[=:]?[ \t]*(.*?)[ \t]*$", re.MULTILINE
)

# Maps each property key to its Settings field and value parser.
_PROPERTIES = {
    "batchSeconds": ("interval_seconds", int),
    "shortStopThresholdSeconds": ("short_stop_seconds", int),
    "minCDRThreshold": ("min_records", int),
    "lenientLines": ("lenient_lines", _parse_bool),
    "applyThresholds": ("apply_thresholds", _parse_bool),
    "totalCDRDecreaseThreshold": ("decrease_limit", float),
    "totalCDRIncreaseThreshold": ("increase_limit", float),
    "shortStopCDRRatioThreshold": ("short_stop_limit", float),
    "startCDRRatioThreshold": ("start_limit", float),
    "windowSize": ("window_size", int),
    "sigmaThreshold": ("sigma_threshold", float),
    "eventTimeoutMillis": ("event_timeout_millis", int),
    "debounceEvents": ("debounce_events", _parse_bool),
    "fileDelaySeconds": ("file_delay_seconds", int),
    "recordDelaySeconds": ("record_delay_seconds", int),
    "idleTicks": ("idle_ticks", _parse_bool),
    "arrivalByWallClock": ("wall_clock", _parse_bool),
    "batchMegabytes": ("batch_megabytes", int),
    "maxFileAgeDays": ("max_file_age_days", int),
    "dateFormat": ("time_format", str),
    "snapshotFormat": ("snapshot_format", str),
    "inputDirectory": ("input_dir", str),
    "outputDirectory": ("output_dir", str),
    "databaseURL": ("database_url", str),
    "databaseDriver": ("database_class", str),
    "statisticsColumns": ("statistics_columns", comma_separated),
    "sessionsColumns": ("sessions_columns", comma_separated),
    "strictColumns": ("strict_columns", _parse_bool),
}

DEFAULTS = Settings()
