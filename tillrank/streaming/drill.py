"""Fault injection: crash a job before its checkpoint commit to verify recovery on restart."""

from pyspark.errors import StreamingQueryException

from tillrank.streaming.job import Batch, TopicJob, process_available_batches


class InjectedFailure(Exception):
    """Raised to simulate a job crash."""


def run_until_crash(job: TopicJob) -> None:
    """Run the job, failing after its next batch is written but before the checkpoint commit."""
    crashed = False

    def write_and_crash(batch: Batch) -> None:
        nonlocal crashed
        job.store(batch)
        crashed = True
        raise InjectedFailure(
            f"failing on purpose after storing batch {batch.write_id}"
        )

    stream_df = job.transform(job.topic.stream())
    try:
        process_available_batches(
            stream_df, job.checkpoint.path, write_and_crash, job.output_mode
        )
    except StreamingQueryException:
        if not crashed:
            raise
