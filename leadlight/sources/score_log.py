"""Append-only score log that also tracks the batch number and high-water mark."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.schema import DATE, DOUBLE, LONG, TEXT, TIME, struct
from leadlight.sources.stored import StagedPart, StoredTable

# `reply_id` identifies the server response a score came from; `run_date` identifies its daily run.
LOG_SCHEMA = struct(
    id=LONG,
    lead_id=TEXT,
    score=DOUBLE,
    created_at=TIME,
    batch_no=LONG,
    reply_id=LONG,
    run_date=DATE,
)


def batch_name(batch_no: int) -> str:
    """Return the name that identifies a scoring run in requests and reports."""
    return f"batch-{batch_no}"


class ScoreLog:
    """Score log stored at `path`, created by its first load.

    Each load is one part of a `StoredTable`. Its commit metadata records the maximum id, batch
    number and timestamp so far, so a run never scans the log to get its batch number, and a run
    that fails before committing doesn't consume one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    @property
    def next_batch_no(self) -> int:
        """The batch number of the next scoring run."""
        return self.table.notes.get("last_batch_no", 0) + 1

    @property
    def mark(self) -> datetime | None:
        """The feed high-water mark, or the latest `created_at` before the first daily run."""
        timestamp = self.table.notes.get(
            "mark", self.table.notes.get("last_created_at")
        )
        return datetime.fromisoformat(timestamp) if timestamp else None

    def read(self, load_names: list[str] | None = None) -> DataFrame:
        """Read the given loads, or the whole log by default."""
        return self.table.read(load_names)

    def import_history(self, history: DataFrame) -> None:
        """Initialize the log from historical scores, preserving their ids."""
        if self.table.exists:
            raise FileExistsError(
                f"the log at {self.table.path} has already been started"
            )
        self.record(self._stage(history), "history")

    def store(self, scores: DataFrame) -> StagedPart:
        """Stage scores with ids above the current maximum. Call `record` to commit them."""
        first_id = self.table.notes.get("last_id", 0) + 1
        return self._stage(
            scores.withColumn("id", first_id + F.monotonically_increasing_id())
        )

    def record(
        self, staged_part: StagedPart, name: str | None = None, **notes: str
    ) -> str:
        """Atomically commit staged scores to the log and return the load name."""
        name = name or f"load-{self.table.version + 1}"
        if name in self.table.parts:
            raise FileExistsError(f"the log already holds the load {name}")
        max_values = {
            key: max(value, self.table.notes.get(key, value))
            for key, value in staged_part.measured.items()
            if value is not None
        }
        self.table.commit(staged_part, name, **max_values, **notes)
        return name

    def append(self, scores: DataFrame, name: str | None = None) -> DataFrame:
        """Stage and commit scores, then return the committed rows."""
        return self.read([self.record(self.store(scores), name)])

    def _stage(self, df: DataFrame) -> StagedPart:
        return self.table.stage(
            df.to(LOG_SCHEMA),
            last_id=F.max("id"),
            last_batch_no=F.max("batch_no"),
            last_created_at=F.max("created_at").cast("string"),
        )
