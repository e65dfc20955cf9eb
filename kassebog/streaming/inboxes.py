"""Run the account job or the card job on files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kassebog.plans.inbox_job import InboxJob
from kassebog.streaming.runner import start_batches


def watch_inbox(
    job: InboxJob, until_drained: bool = False, trigger_interval: str = "30 seconds"
) -> StreamingQuery:
    """Start a query that processes and archives files as they arrive in a job's inbox.

    Each trigger lists the inbox once, on executors. Spark's file source would list it a second time
    and skip files that are empty, old or reuse an earlier name. The job tracks processed files, so
    replaying a micro-batch is idempotent, and batch and streaming runs can alternate on the same
    directories. A failed file is retried once it has changed. Only add complete files to the inbox,
    for example with an atomic rename.
    """
    job.folders.create(job.spark)
    rate_stream = job.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        job.run(retry_failed=False)

    return start_batches(
        rate_stream,
        job.folders.output,
        process_batch,
        until_drained,
        every=trigger_interval,
    )
