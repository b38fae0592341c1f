"""Consumer job that scores topic messages and writes the results to the SQL score table."""

from tillrank.operators.messages import message_lines
from tillrank.operators.scoring import score_lines
from tillrank.rules import DEFAULT_RULES, ScoringRules
from tillrank.sinks.score_table import ScoreTable, write_scores
from tillrank.sources.topics import Topic
from tillrank.storage import Folder, new_scratch_folder
from tillrank.streaming.job import Batch, process_available_batches


def score_topic(
    topic: Topic,
    checkpoint: Folder | None,
    table: ScoreTable,
    quarantine_folder: Folder,
    rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Score all messages since the checkpoint as one population, then stop.

    Scores are appended to ``table``, or to ``quarantine_folder`` if they don't fit its schema.
    Rerunning with the same checkpoint and no new messages appends nothing. With a new checkpoint
    or ``None``, all retained messages are scored.
    """

    def process_batch(batch: Batch) -> None:
        scores_df = score_lines(message_lines(batch.rows, rules.date_format), rules)
        write_scores(scores_df, table, quarantine_folder, batch.write_id)

    table.create()
    checkpoint = checkpoint or new_scratch_folder(topic.spark, "checkpoint")
    process_available_batches(topic.stream(), checkpoint.path, process_batch)
