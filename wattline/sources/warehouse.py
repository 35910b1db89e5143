"""Where the stored tables of one installation live.

A warehouse is one shared folder (HDFS, S3, ABFS ...) with a sub-folder per
table. The scheduled jobs read and write through it, so a data team points
the whole pipeline at a new location by changing one path.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def readings(self) -> str:
        return self.path("readings")

    @property
    def replica_readings(self) -> str:
        return self.path("replica_readings")

    @property
    def landed_payloads(self) -> str:
        return self.path("payloads")

    @property
    def meters(self) -> str:
        return self.path("meters")

    @property
    def daily_summary(self) -> str:
        return self.path("daily_summary")

    @property
    def monthly_summary(self) -> str:
        return self.path("monthly_summary")

    @property
    def quarantine(self) -> str:
        return self.path("payload_rejects")

    @property
    def ingest_log(self) -> str:
        return self.path("ingest_log")

    @property
    def undated_readings(self) -> str:
        return self.path("readings_without_time")

    @property
    def compacted_readings(self) -> str:
        return self.path("readings_compacted")

    def checkpoint(self, job: str) -> str:
        return self.path(f"_checkpoints/{job}")
