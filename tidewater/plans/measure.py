"""Host readings for the metrics log: CPU use over an interval and memory in use.

They describe the machine running the Spark driver and come from ``/proc``;
where that is not readable the readings are NULL, which the metrics schema
allows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass


def _cpu_times() -> tuple[int, int] | None:
    try:
        with open("/proc/stat") as fh:
            fields = [int(v) for v in fh.readline().split()[1:]]
    except (OSError, ValueError):
        return None
    idle = fields[3] + (fields[4] if len(fields) > 4 else 0)
    return idle, sum(fields)


def memory_used_mb() -> float | None:
    try:
        info = {}
        with open("/proc/meminfo") as fh:
            for line in fh:
                key, value = line.split(":", 1)
                info[key] = int(value.split()[0])
        return (info["MemTotal"] - info["MemAvailable"]) / 1024.0
    except (OSError, KeyError, ValueError):
        return None


@dataclass
class Interval:
    """Wall time and host CPU use between :meth:`start` and :meth:`stop`."""

    started: float = 0.0
    seconds: float = 0.0
    cpu_percent: float | None = None
    _cpu0: tuple[int, int] | None = None

    def start(self) -> Interval:
        self.started = time.time()
        self._cpu0 = _cpu_times()
        return self

    def stop(self) -> Interval:
        self.seconds = max(time.time() - self.started, 0.0)
        cpu1 = _cpu_times()
        if self._cpu0 and cpu1 and cpu1[1] > self._cpu0[1]:
            busy = (cpu1[1] - cpu1[0]) - (self._cpu0[1] - self._cpu0[0])
            self.cpu_percent = round(100.0 * busy / (cpu1[1] - self._cpu0[1]), 1)
        return self
