"""Streaming jobs that write to append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vouchbook.functions.dates import day_interval
from vouchbook.operators.normalize import (
    filter_dated_rows,
    get_malformed_rows,
    normalize,
)
from vouchbook.operators.people import (
    PERSON,
    key_referrals_by_person,
    key_subscriptions_by_person,
)
from vouchbook.operators.skew import lookup_join, ensure_parallelism, tiled_join
from vouchbook.operators.versions import deduplicate_by_key
from vouchbook.plans.uploads.stores import WorkbookStore
from vouchbook.schema import (
    CODE,
    CREATED,
    INSTALL_VALID,
    REFERRAL_ID,
    SHEET_COLUMNS,
    SUBSCRIPTION_ID,
    VALID,
)
from vouchbook.sources.batches import BUCKET, Batch, Table, id_range_partition_expr
from vouchbook.sources.compaction import ROWS_PER_FILE, compact
from vouchbook.streaming.job import StreamingJob
from vouchbook.workspace import materialize

# A subscription counts as a sign-up if it starts within this many days (24-hour periods) after a referral.
SIGNUP_WINDOW_DAYS = 30

_INSTALLS_TABLE = Table("installs", partition_by=id_range_partition_expr(REFERRAL_ID))
# Each period spans one sign-up window, so an event can only match in its own partition or the two adjacent ones.
_EVENTS_TABLE = Table(
    "events",
    partition_by=f"floor(unix_date(date(at)) / {SIGNUP_WINDOW_DAYS})",
    partition_column="period",
)
_SIGNUPS_TABLE = Table("signups")


class WorkbookFeed(StreamingJob):
    """Ingests a stream of uploads into ``store``, whose load log makes replays idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = WorkbookStore(spark, f"{path}/tables")

    def watch(self, folder: str, interval: str = "1 minute") -> StreamingQuery:
        """Poll ``folder`` and ingest new or modified files until the returned query is stopped.

        Spark's file source processes each path only once, so a rate source acts as a timer instead. Each trigger
        compares the whole folder with the files the store has already seen.
        """
        timer_df = self._spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        writer = timer_df.writeStream.foreachBatch(
            lambda *_: self.store.ingest_folder(folder)
        )
        return writer.trigger(processingTime=interval).start(
            checkpointLocation=f"{self._path}/checkpoints/clock"
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        self.store.compact(rows_per_file)

    def _writers(self, uploads_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "uploads": uploads_df.writeStream.foreachBatch(
                lambda batch_df, _: self.store.ingest(ensure_parallelism(batch_df))
            )
        }


class ValidInstallFeed(StreamingJob):
    """Emits each dated referral with a valid install exactly once, even though duplicate rows may arrive at any time.

    Each micro-batch is deduplicated against the output table, reading only the ID ranges present in that batch.
    """

    def installs(self) -> DataFrame:
        """Return all installs emitted so far."""
        return self._tables.read(_INSTALLS_TABLE).drop(BUCKET)

    def quarantine(self) -> DataFrame:
        """The rows with a malformed date, with the reason."""
        return self._from_files("quarantine")

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        compact(self._tables, _INSTALLS_TABLE, rows_per_file=rows_per_file)

    def _writers(self, sheet_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = normalize(sheet_df).where(
            F.col(CREATED).isNotNull() & (F.col(INSTALL_VALID) == VALID)
        )
        return {
            "installs": self._to_tables(
                valid_df.select(REFERRAL_ID, *SHEET_COLUMNS), self._emit
            ),
            "quarantine": self._to_files(get_malformed_rows(sheet_df), "quarantine"),
        }

    def _emit(self, batch_df: DataFrame, batch: Batch) -> None:
        new_df = deduplicate_by_key(batch_df, REFERRAL_ID)
        if self._tables.has_table(_INSTALLS_TABLE):
            new_df = materialize(new_df)
            new_df = new_df.join(
                self._tables.read(_INSTALLS_TABLE).where(
                    _INSTALLS_TABLE.is_near(new_df)
                ),
                REFERRAL_ID,
                "left_anti",
            )
        batch.write(_INSTALLS_TABLE, new_df)


class SignupFeed(StreamingJob):
    """Joins the referral and subscription streams by person, keeping subscriptions started within the sign-up window.

    Either side may arrive arbitrarily late, so all events are retained. They are stored in a table rather than in
    stream-stream join state, which would permanently pin a hot key, such as a heavily used phone number, to one task.
    """

    def signups(self) -> DataFrame:
        """Return all referral-subscription matches so far."""
        return self._tables.read(_SIGNUPS_TABLE)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        compact(
            self._tables, _EVENTS_TABLE, _SIGNUPS_TABLE, rows_per_file=rows_per_file
        )

    def _writers(
        self, sheet_df: DataFrame, subscriptions_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        referral_events_df = key_referrals_by_person(
            filter_dated_rows(sheet_df)
        ).select(F.lit(True), REFERRAL_ID, PERSON, CREATED, CODE)
        subscription_events_df = key_subscriptions_by_person(
            subscriptions_df.dropna(subset="started_at")
        ).select(F.lit(False), SUBSCRIPTION_ID, PERSON, "started_at", F.lit(None))
        events_df = referral_events_df.union(subscription_events_df).toDF(
            "is_referral", "id", PERSON, "at", CODE
        )
        return {"signups": self._to_tables(events_df, self._match)}

    def _match(self, events_df: DataFrame, batch: Batch) -> None:
        """Emit each matching pair exactly once, in the micro-batch where the second of its two events arrives."""
        if not self._tables.has_table(_EVENTS_TABLE):
            new_df = batch.write(_EVENTS_TABLE, events_df.distinct())
            batch.write(
                _SIGNUPS_TABLE, _join_referrals_to_subscriptions(new_df, new_df)
            )
            return
        # Prune to this batch's periods and the adjacent ones, and shuffle only the history for its person keys.
        events_df = materialize(events_df.distinct())
        lookup_time = F.explode(
            F.array(
                *(
                    F.col("at") + day_interval(offset * SIGNUP_WINDOW_DAYS)
                    for offset in (-1, 0, 1)
                )
            )
        )
        history_df = self._tables.read(_EVENTS_TABLE).where(
            _EVENTS_TABLE.is_near(events_df.select(lookup_time.alias("at")))
        )
        existing_df = materialize(
            lookup_join(
                history_df, events_df.select(PERSON).distinct(), PERSON, "left_semi"
            )
        )
        new_df = batch.write(
            _EVENTS_TABLE,
            events_df.join(existing_df, ["is_referral", "id"], "left_anti"),
        )
        batch.write(
            _SIGNUPS_TABLE,
            _join_referrals_to_subscriptions(
                new_df, existing_df.unionByName(new_df)
            ).union(_join_referrals_to_subscriptions(existing_df, new_df)),
        )


def _join_referrals_to_subscriptions(
    referral_events_df: DataFrame, subscription_events_df: DataFrame
) -> DataFrame:
    """Join on person within the sign-up window. The join key includes the period to avoid comparing distant events."""
    created_at = F.col(CREATED)
    started_at = F.col("started_at")
    period = F.col("period")
    referrals_df = referral_events_df.where("is_referral").withColumnsRenamed(
        {"id": REFERRAL_ID, "at": CREATED}
    )
    subscriptions_df = subscription_events_df.where(~F.col("is_referral")).select(
        F.col("id").alias(SUBSCRIPTION_ID),
        PERSON,
        F.col("at").alias("started_at"),
        F.explode(F.array(period - 1, period)).alias("period"),
    )
    return (
        tiled_join(referrals_df, subscriptions_df, [PERSON, "period"])
        .where(
            started_at.between(
                created_at, created_at + day_interval(SIGNUP_WINDOW_DAYS)
            )
        )
        .select(REFERRAL_ID, SUBSCRIPTION_ID, CODE, created_at, started_at)
    )
