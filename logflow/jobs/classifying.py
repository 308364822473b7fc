"""Job that trains, saves and evaluates the severity model."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from logflow.functions.times import time_literal
from logflow.jobs.result import JobResult, finalize_job
from logflow.operators.severity import SeverityModel
from logflow.sinks.files import output_folder, write_table


def classify_severity(messages: DataFrame, output: str) -> JobResult:
    """Train on all days but the last, then predict severity for the last day and all unlabeled messages.

    The model is saved to ``output/model`` and reloaded from there to produce ``output/predictions``.
    The report includes the accuracy on the held-out last day.
    """
    spark = messages.sparkSession
    folder = output_folder(spark, output)
    last_day = messages.agg(F.max("recvd").cast("date")).collect()[0][0]
    is_training_row = col("severity").isNotNull() & (
        col("recvd") < time_literal(last_day)
    )

    trained_model = SeverityModel.train(messages.filter(is_training_row))
    (folder / "model").replace(trained_model.save)
    model = SeverityModel.load(spark, (folder / "model").path)

    metrics = Observation()
    accuracy = avg((col("predicted") == col("severity")).cast("int")).alias(
        "last_day_accuracy"
    )
    predictions = model.predict(messages.filter(~is_training_row))
    output_df = write_table(
        predictions.observe(metrics, accuracy), folder / "predictions"
    )
    return finalize_job(folder, output_df, **metrics.get)
