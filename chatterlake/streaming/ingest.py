"""Streaming jobs that incrementally load the batch layer's tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.functions.clock import HOUR, time_bucket
from chatterlake.jobs.bronze import score_lines
from chatterlake.operators.joins import null_safe_join
from chatterlake.plans.parsing import chat_records
from chatterlake.plans.scoring import ChatScorer
from chatterlake.plans.silver import SILVER_KEY, anonymize, dedup_messages
from chatterlake.sources import files
from chatterlake.sources.drop_folder import CHAT_FILES, read_paths
from chatterlake.sources.stored import collect_partition_names
from chatterlake.streaming.job import BatchLog, StreamJob, cached


class ScoreFiles(StreamJob):
    """Score each chat file exactly once as it lands in the ``watched`` folder. The job takes no input stream.

    Spark's file source ignores folders such as '_inbox' at any depth. The job therefore lists the folder itself
    on every trigger, and records each micro-batch's files in a manifest before reading them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: ChatScorer, watched: str
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._watched = watched
        self._taken: set[str] | None = None
        schema = {**schemas.SCORED_CHAT, **schemas.REJECTED_LINE, "outcome": "string"}
        self._lines = BatchLog(spark, f"{folder}/chat_scored", schema, "outcome")

    def prepare(self) -> DataFrame:
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if paths := self._files_of(batch_id):
            self._lines.append(
                score_lines(read_paths(self.spark, self._watched, paths), self._scorer),
                batch_id,
            )

    def _files_of(self, batch_id: int) -> list[str]:
        manifest_dir = f"{self.folder}/taken"
        if manifest_json := files.read_text(
            self.spark, f"{manifest_dir}/{batch_id}.json"
        ):
            return json.loads(manifest_json)
        if self._taken is None:
            manifests = files.glob(
                self.spark, f"{files.escape_glob(manifest_dir)}/*.json"
            )
            self._taken = {
                path
                for manifest in manifests
                for path in json.loads(files.read_text(self.spark, manifest))
            }
        if new_paths := [
            path
            for path in CHAT_FILES.find(self.spark, self._watched)
            if path not in self._taken
        ]:
            files.write_text(
                self.spark, f"{manifest_dir}/{batch_id}.json", json.dumps(new_paths)
            )
            self._taken.update(new_paths)
        return new_paths

    def result(self) -> DataFrame:
        return self._lines.read(["scored"]).select(*schemas.SCORED_CHAT)

    def rejected(self) -> DataFrame:
        """Return the lines that could not be parsed, with their source file and rejection reason."""
        return self._lines.read(["rejected"]).select(*schemas.REJECTED_LINE)


class SilverFeed(StreamJob):
    """Append messages to the Silver table, keeping only the first delivery of each.

    Duplicates share a timestamp, so the table itself serves as permanent deduplication state: a micro-batch is
    compared only with stored rows in its own hourly partitions, between its minimum and maximum timestamps.
    Records must arrive in ``seq`` order.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: ChatScorer, salt: str):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._salt = salt
        schema = {"seq": "bigint", **schemas.SILVER_CHAT, "hour_s": "bigint"}
        self._silver = BatchLog(spark, f"{folder}/silver_chat", schema, "hour_s")

    def prepare(self, records: DataFrame) -> DataFrame:
        chat = (
            chat_records(records)
            .filter("text IS NOT NULL")
            .select("seq", *schemas.CHAT)
            .drop("display_name")
        )
        return chat.withColumn("hour_s", time_bucket("ts", HOUR))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            seen = self._stored_copies(batch, batch_id)
            deduped = anonymize(dedup_messages(batch, preference=["seq"]), self._salt)
            self._silver.append(
                self._scorer.score(
                    null_safe_join(deduped, seen, SILVER_KEY, "left_anti")
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._silver.read().drop("hour_s")

    def _stored_copies(self, batch: DataFrame, batch_id: int) -> DataFrame:
        stored_keys = self._silver.read(
            collect_partition_names(batch, "hour_s"), before=batch_id
        ).select(*SILVER_KEY)
        in_range = F.col("ts").isNull() | F.col("ts").between(
            *batch.selectExpr("min(ts)", "max(ts)").first()
        )
        # An anti join can only broadcast the stored side. This semi join lets Spark broadcast a small micro-batch.
        batch_keys = anonymize(batch, self._salt).select(*SILVER_KEY).distinct()
        return null_safe_join(
            stored_keys.filter(in_range), batch_keys, SILVER_KEY, "left_semi"
        )
