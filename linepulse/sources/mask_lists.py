"""Read maintenance mask lists from a Parquet table or a manually edited text file."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from linepulse import schemas
from linepulse.settings import SettingsError, comma_separated, parse_properties
from linepulse.sources.folders import Folder
from linepulse.sources.sinks import read_folder

# Maps each property key in a list file to its mask kind.
_MASK_KIND_BY_PROPERTY = {
    "brokenVLAN": "vlan",
    "brokenBRAS": "bras",
    "brokenDSLAM": "dslam",
}
# A BRAS in this subnet may be listed by just the last octet of its IP address.
_BRAS_IP_PREFIX = "10.0.0."
_MAX_FILE_BYTES = 1 << 20
_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def read_masks(source: Folder) -> DataFrame:
    """Read the current mask lists. Folders and ``.parquet`` files are read as Parquet, anything else as text.

    A text file defines the comma-separated properties ``brokenVLAN``, ``brokenBRAS`` and ``brokenDSLAM``. Its entries
    are always active. Entries under an unknown key use that key as their kind, so that they get reported.
    """
    size = source.file_size()
    if size is None or source.path.endswith(".parquet"):
        return read_folder(source.spark, source, schemas.ELEMENT_MASKS_SCHEMA)
    if size > _MAX_FILE_BYTES:
        raise SettingsError(
            f"{source.path} is over {_MAX_FILE_BYTES} bytes; keep lists that long in a Parquet table"
        )
    text = "\n".join(
        line
        for (line,) in source.spark.read.text(source.path, wholetext=True).collect()
    )
    mask_lists = {
        _MASK_KIND_BY_PROPERTY.get(key, key): comma_separated(value)
        for key, value in parse_properties(text).items()
    }
    entries = [
        (kind, _expand_entry(kind, entry))
        for kind, mask_list in mask_lists.items()
        for entry in mask_list
    ]
    rows = [
        (mask_id, kind, entry, _UNIX_EPOCH, None)
        for mask_id, (kind, entry) in enumerate(entries, 1)
    ]
    return source.spark.createDataFrame(rows, schemas.ELEMENT_MASKS_SCHEMA).hint(
        "broadcast"
    )


def _expand_entry(kind: str, entry: str) -> str:
    return _BRAS_IP_PREFIX + entry if kind == "bras" and entry.isdigit() else entry
