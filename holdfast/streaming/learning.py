"""Online learning on the stream of student updates."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.linear import log_loss
from holdfast.learning.examples import Examples
from holdfast.learning.online import OnlineLogistic
from holdfast.plans import students
from holdfast.sources.storage import Journal, resolve_output_dir
from holdfast.sources.tables import FILES_PER_BATCH, create_local_df, stream_table
from holdfast.streaming.runner import drain, deduplicate_stream, skip_committed_batches

__all__ = ["stream_online_logistic"]


def stream_online_logistic(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update a logistic retention model on each micro-batch of outcomes, and report its weights and log loss.

    Only the report scans the full update history. Use `train_on_stream` to train without reporting.
    """
    updates_df = stream_table(spark, tables, "student_updates", files_per_batch)
    model = train_on_stream(
        updates_df, resolve_output_dir(spark, output, "online-logistic")
    ).model
    scored_df = model.score(
        _select_training_examples(students.read_updates(spark, tables))
    )
    losses_df = scored_df.selectExpr(
        "update_id", f"{log_loss('margin', 'label')} AS loss"
    ).distinct()
    ((mean_loss,),) = losses_df.selectExpr("avg(loss)").collect()
    rows = [(term, weight, model.n_rows, mean_loss) for term, weight in model.terms()]
    return create_local_df(
        spark, rows, "term string, weight double, n_updates bigint, log_loss double"
    )


def train_on_stream(updates_df: DataFrame, output: str) -> OnlineLogistic:
    """Train on each available update exactly once, saving the learner to `<output>/model` after each micro-batch."""
    journal = Journal(updates_df.sparkSession, f"{output}/model")

    def load_learner(state: dict | None) -> OnlineLogistic:
        return (
            OnlineLogistic.from_json(state)
            if state
            else OnlineLogistic.untrained(students.CORE_MEASURES)
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_learner = load_learner(
            journal.read(batch_id - 1) if batch_id else None
        )
        with Examples(batch_df, students.CORE_MEASURES) as examples:
            journal.write(previous_learner.learn(examples).to_json(), batch_id)

    outcomes_df = deduplicate_stream(_select_training_examples(updates_df), "update_id")
    drain(
        updates_df.sparkSession,
        outcomes_df.writeStream.foreachBatch(
            skip_committed_batches(journal, train_on_batch)
        ),
        output,
    )
    return load_learner(journal.last())


def _select_training_examples(updates_df: DataFrame) -> DataFrame:
    return students.filter_labelled_finite(
        updates_df, students.CORE_MEASURES
    ).selectExpr("update_id", "label", *students.CORE_MEASURES)
