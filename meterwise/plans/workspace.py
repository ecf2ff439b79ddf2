"""Where a job run keeps the tables it writes.

Tables go under the shared folder the session names in
``spark.checkpoint.dir``, which on a cluster every executor can reach. Each
run takes a fresh sub-folder, so runs never see each other's tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return folder.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        return cls(f"{shared_folder(spark)}/meterwise/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def landing(self) -> str:
        return self.path("landing")

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def rejected(self) -> str:
        return self.path("rejected_trips")

    @property
    def zones(self) -> str:
        return self.path("dim_zone")

    @property
    def marts(self) -> str:
        return self.path("marts")

    @property
    def state(self) -> str:
        return self.path("_state")
