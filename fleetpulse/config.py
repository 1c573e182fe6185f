"""Job parameters shared by every operator.

The defaults describe the fleet-health job: three-minute windows sliding by
one minute, a ten-second out-of-order allowance, a fleet of 2000 devices,
heartbeat metric ``alive`` and fault reading ``2``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FleetParams:
    window_ms: int = 180_000
    slide_ms: int = 60_000
    delay_ms: int = 10_000
    fleet_size: int = 2000
    heartbeat_metric: str = "alive"
    fault_value: str = "2"
    join_tolerance_ms: int = 30_000

    def __post_init__(self) -> None:
        if self.window_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("window and slide must be positive")
        if self.slide_ms > self.window_ms:
            raise ValueError("slide may not exceed the window size")
        if self.delay_ms < 0:
            raise ValueError("delay may not be negative")

    @property
    def windows_per_event(self) -> int:
        """Largest number of windows that can contain one event time."""
        return -(-self.window_ms // self.slide_ms)

    def with_(self, **changes) -> "FleetParams":
        return replace(self, **changes)


DEFAULT_PARAMS = FleetParams()

HOURLY_PARAMS = FleetParams(window_ms=3_600_000, slide_ms=3_600_000)
