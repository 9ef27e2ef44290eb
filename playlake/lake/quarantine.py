"""Parse valid raw log lines into typed events and quarantine the rest with a rejection reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake import schemas
from playlake.plans.plays import PLAY_PAGE
from playlake.sources.json_files import parse_lines, record_fields
from playlake.storage.tables import Table

_SOURCE_SCHEMA = "file_path string, line_no bigint"
_EVENT_SCHEMA = schemas.LOG_LINE.lower()
_REJECTION_SCHEMA = "reason string, body string"


def rejection_reason(record: Column) -> Column:
    """Return a parsed record's first validation error, or null if it is valid. Only plays have required fields."""
    is_play = record["page"] == PLAY_PAGE
    return (
        F.when(record.isNull(), "malformed")
        .when(is_play & record["ts"].isNull(), "no_ts")
        .when(is_play & record["userId"].isNull(), "no_user")
        .when(is_play & record["level"].isNull(), "no_level")
    )


@dataclass(frozen=True)
class Quarantine:
    """Tables of a batch's accepted and rejected lines, stored under a ``root`` that must not exist yet.

    The two tables are partitions of a single write, so lines are parsed once, no shuffle is needed
    and both are committed together.
    """

    root: str

    @property
    def accepted(self) -> Table:
        return Table(
            f"{self.root}/verdict=accepted", f"{_SOURCE_SCHEMA}, {_EVENT_SCHEMA}"
        )

    @property
    def rejected(self) -> Table:
        return Table(
            f"{self.root}/verdict=rejected", f"{_SOURCE_SCHEMA}, {_REJECTION_SCHEMA}"
        )

    def screen(self, lines_df: DataFrame) -> dict[str, int]:
        """Validate rows of ``file_path``, ``line_no`` and ``body``, write both tables and return their row counts."""
        spark = lines_df.sparkSession
        parsed_df = parse_lines(lines_df, schemas.LOG_LINE).withColumn(
            "reason", rejection_reason(F.col("record"))
        )
        is_valid = F.col("reason").isNull()
        classified_df = parsed_df.withColumns(
            {
                "verdict": F.when(is_valid, "accepted").otherwise("rejected"),
                "body": F.when(~is_valid, F.col("body")),
            }
        )
        output_table = Table(
            self.root,
            f"{_SOURCE_SCHEMA}, {_EVENT_SCHEMA}, {_REJECTION_SCHEMA}, verdict string",
            ("verdict",),
        )
        total_count = output_table.write_new(
            classified_df.select("*", *record_fields(classified_df)), arranged=True
        )
        self.accepted.create(spark)
        self.rejected.create(spark)
        rejected_count = self.rejected.read(spark).count()
        return {"accepted": total_count - rejected_count, "rejected": rejected_count}
