"""Jobs that train a model, save it and evaluate it on held-out data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from textmatrix.cluster.filesystem import new_output
from textmatrix.cluster.scratch import materialize, write_table
from textmatrix.functions.text import WORD_PATTERN
from textmatrix.models.classifier import classify, train_classifier
from textmatrix.models.completion import LowRankModel, estimate_cells, fit_low_rank
from textmatrix.operators.matrix.cells import filter_valid_cells
from textmatrix.operators.matrix.tall import dense_positions
from textmatrix.sources.reports import write_report


def train_topic_classifier(
    files: DataFrame, held_out: Column, output_path: str
) -> DataFrame:
    """Train on labelled files that are not ``held_out`` and classify all other files with words.

    Writes the ``model``, the ``predictions`` and a report of the accuracy on labelled held-out
    files. Returns the predictions.
    """
    spark = files.sparkSession
    is_training = isnotnull("topic") & ~held_out
    with new_output(spark, output_path):
        train_df = files.filter(is_training & col("text").rlike(WORD_PATTERN))
        model = train_classifier(train_df).save(f"{output_path}/model")
        predictions = write_table(
            classify(model, files.filter(~is_training)), f"{output_path}/predictions"
        )
        metrics = predictions.join(
            files.select("file_id", "topic"), "file_id"
        ).selectExpr(
            "count(topic) AS held_out_files", "avg(int(predicted = topic)) AS accuracy"
        )
        write_report(spark, output_path, **metrics.first().asDict())
    return predictions


def complete_matrix(
    x: DataFrame, held_out: Column, output_path: str, rank: int = 8
) -> DataFrame:
    """Return ``(i, j, held_out, estimate)`` for the missing and ``held_out`` cells of a raw matrix.

    Writes the ``rows`` and ``columns`` factors, the ``estimates`` and a report of the RMSE on
    held-out cells. Cells summed from duplicate rows are excluded from the RMSE.
    """
    spark = x.sparkSession
    with new_output(spark, output_path):
        merged = (
            filter_valid_cells(x)
            .groupBy("i", "j")
            .agg(expr("sum(v) v"), expr("count(*) n"))
        )
        cells = materialize(merged.withColumn("hidden", held_out))
        fitted = fit_low_rank(
            cells.selectExpr("i", "j", "if(hidden, NULL, v) AS v"), rank
        )
        model = LowRankModel(
            write_table(fitted.rows, f"{output_path}/rows"),
            write_table(fitted.columns, f"{output_path}/columns"),
        )
        target_cells = (
            dense_positions(cells, cells)
            .join(cells, ["i", "j"], "left")
            .filter("hidden IS NOT FALSE")
            .selectExpr(
                "i",
                "j",
                "hidden IS NOT NULL AS held_out",
                "if(n = 1, v, NULL) AS actual",
            )
        )
        estimates = write_table(
            estimate_cells(model, target_cells), f"{output_path}/estimates"
        )
        metrics = estimates.selectExpr(
            "count(actual) AS held_out_cells",
            "sqrt(avg(pow(estimate - actual, 2))) AS rmse",
        )
        write_report(spark, output_path, **metrics.first().asDict())
    return estimates.drop("actual")
