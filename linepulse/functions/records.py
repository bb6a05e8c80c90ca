"""Column expressions that derive an accounting record's network location and record type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    shiftright,
    substring_index,
    unix_micros,
    when,
)

# Port layout: the VLAN ends at bit 23 and starts at bit 12, or at bit 16 for sessions marked as ATM.
_PORT_MASK = 0xFFFFFF
_ETHERNET_SHIFT = 12
_ATM_SHIFT = 16
_ATM_MARKER = "atm"

# Record states.
ACTIVE = "A"
CLOSED = "C"


def is_atm() -> Column:
    """Check whether the session id indicates an ATM line, which uses a different port layout."""
    return col("session_id").contains(_ATM_MARKER)


def vlan_number(port: Column) -> Column:
    """Extract the VLAN id from the port bits. Negative ports are interpreted as two's complement."""
    low_bits = port.bitwiseAND(_PORT_MASK).cast("int")
    return when(is_atm(), shiftright(low_bits, _ATM_SHIFT)).otherwise(
        shiftright(low_bits, _ETHERNET_SHIFT)
    )


def dslam_name(port: Column) -> Column:
    """Build the access node (DSLAM) name for a port, as ``<BRAS address>/<VLAN>``."""
    return concat(col("bras"), lit("/"), vlan_number(port).cast("string"))


def vlan_of_dslam() -> Column:
    """Extract the VLAN id from the DSLAM name, as a string."""
    return substring_index("dslam", "/", -1)


def is_active() -> Column:
    """Check for a start or interim update. Never null: a record in any other state closes its session."""
    return col("state").eqNullSafe(ACTIVE)


def is_start() -> Column:
    """Check for a session start record, excluding interim updates."""
    return (col("state") == ACTIVE) & (col("duration") == 0)


def is_stop() -> Column:
    """Check for a session stop record."""
    return col("state") == CLOSED


def is_clock_skew_within(max_skew_seconds: int) -> Column:
    """Check whether event time and arrival time differ by at most ``max_skew_seconds`` in either direction."""
    return (
        F.abs(unix_micros("arrived_at") - unix_micros("last_update"))
        <= max_skew_seconds * 1_000_000
    )


def is_short_stop(threshold_seconds: int) -> Column:
    """Check for a stop with a duration below the threshold, which may indicate a line fault."""
    return is_stop() & (col("duration") < threshold_seconds)


def is_long_stop(threshold_seconds: int) -> Column:
    """Check for a stop with a duration at or above the threshold. A null duration is neither short nor long."""
    return is_stop() & (col("duration") >= threshold_seconds)
