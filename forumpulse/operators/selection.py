"""Accuracy, leaderboards and the choice of the model to serve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, by: Sequence[str] = (), label: str = "label", pred: str = "label_pred") -> DataFrame:
    """total_rows, matching_rows and accuracy_pct (null when there are no rows).

    One aggregate, optionally grouped by ``by``.
    """
    matching = F.count_if(F.col(pred) == F.col(label).cast("double"))
    aggs = [F.count(F.lit(1)).alias("total_rows"), matching.alias("matching_rows")]
    agg = predictions.groupBy(*by).agg(*aggs) if by else predictions.agg(*aggs)
    return agg.withColumn(
        "accuracy_pct", F.try_divide(F.col("matching_rows") * F.lit(100.0), F.col("total_rows"))
    )


def run_winners(evaluations: DataFrame, *within: str) -> DataFrame:
    """Per run: the most accurate candidate above 0, ties to the lowest candidate_order.

    Exact duplicate records count once. Runs whose accuracies are all 0 or
    null have no row. Each value of the columns ``within`` has winners of its own.
    """
    scored = evaluations.where(F.col("accuracy_pct") > 0)
    best = scored.groupBy(*within, "run_id").agg(
        F.max_by(
            F.struct("model", "candidate_order", "accuracy_pct", "model_path"),
            F.struct(F.col("accuracy_pct"), (-F.col("candidate_order")).alias("earlier")),
        ).alias("w")
    )
    return best.select(
        *within,
        "run_id",
        F.col("w.model").alias("model"),
        F.col("w.candidate_order").alias("candidate_order"),
        F.col("w.accuracy_pct").alias("accuracy_pct"),
        F.col("w.model_path").alias("model_path"),
    )


def current_winner(evaluations: DataFrame) -> DataFrame:
    """The winner of the latest run that has one: zero or one row."""
    return run_winners(evaluations).orderBy(F.desc("run_id")).limit(1).select(
        "run_id", "model", "accuracy_pct", "model_path"
    )


def winners_by_week(evaluations: DataFrame, weeks: DataFrame) -> DataFrame:
    """For each Monday in ``weeks`` (week_start), the model in service when that week ended.

    That is the winner of the latest run with one, among the evaluations
    recorded before the next Monday in UTC. Weeks before the first winner have no
    row. An evaluation counts for its own week and all later ones.
    """
    last = F.lit(weeks.agg(F.max("week_start")).first()[0]).cast("date")
    recorded = evaluations.withColumn("first", monday("evaluated_at")).where(F.col("first") <= last)
    week = F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week_start")
    rows = recorded.select(week, "run_id", "model", "candidate_order", "accuracy_pct", "model_path")
    latest = run_winners(rows, "week_start").groupBy("week_start").agg(F.max_by(F.struct("run_id", "model", "accuracy_pct"), "run_id").alias("w"))
    return latest.select("week_start", "w.run_id", "w.model", "w.accuracy_pct")


def monday(timestamp: str) -> Column:
    """The date on which the ISO week of ``timestamp`` began in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(timestamp) / 86_400_000_000)
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday


def mark_winners(board: DataFrame) -> DataFrame:
    """Add ``is_winner``: per run, the highest accuracy above 0, ties to the lowest order.

    A run whose accuracies are all 0 or null has no winner.
    """
    rank = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("accuracy_pct"), F.asc("candidate_order"))
    return board.withColumn(
        "is_winner", (F.row_number().over(rank) == 1) & F.coalesce(F.col("accuracy_pct") > 0, F.lit(False))
    )


class NoServingModel(RuntimeError):
    """No recorded run has a candidate scoring above zero."""
