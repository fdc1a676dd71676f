"""Predict a contact's department from the job title.

Predictions are a weighted vote between the labeled contacts with the same title and the title's most predictive word.
The contacts dominate for common titles; the word dominates for rare, misspelled or unseen ones. The model consists of
count tables and stays distributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from contactlake.functions.lexemes import WORD_CHAR
from contactlake.functions.text import null_if_empty
from contactlake.models.holdout import is_held_out
from contactlake.operators.grouping import stable_max_by
from contactlake.operators.joins import join_lookup
from contactlake.operators.ordering import top_per_group
from contactlake.sources.scratch import materialize

# The vote weight of a word that always maps to one department, and the pseudo-count that discounts rare words.
_WORD_VOTE_WEIGHT = 3.0
_SMOOTHING = 2.0


def predict_departments(contacts: DataFrame) -> DataFrame:
    """Return the known `department`, `held_out` flag and `predicted_department` per id and lowercased title."""
    examples = (
        contacts.filter("title != ''")
        .groupBy("id", lower("title").alias("title"))
        .agg(F.max(lower(null_if_empty("department"))).alias("department"))
        .withColumn("held_out", is_held_out("id"))
    )
    examples = materialize(examples, "examples")
    training_label = when(~col("held_out"), col("department")).alias("department")
    label_counts = materialize(
        examples.groupBy("title", training_label).agg(count("*").alias("votes")),
        "tallies",
    )
    title_votes = label_counts.dropna()

    all_votes = title_votes.unionByName(
        _compute_word_votes(label_counts.select("title").distinct(), title_votes)
    )
    vote_totals = all_votes.groupBy("title", "department").agg(
        F.sum("votes").alias("votes")
    )
    title_predictions = _get_top_department(vote_totals, "title").select(
        "title", col("department").alias("predicted_department")
    )
    department_totals = (
        title_votes.groupBy("department")
        .agg(F.sum("votes").alias("votes"))
        .orderBy(desc("votes"), "department")
    )
    fallback = department_totals.limit(1).select("department").scalar()
    predictions = join_lookup(examples, title_predictions, "title", "left")
    return predictions.withColumn(
        "predicted_department", coalesce("predicted_department", fallback)
    )


def _compute_word_votes(titles: DataFrame, title_votes: DataFrame) -> DataFrame:
    """Return the top department of each title's most predictive word, weighted by its squared smoothed confidence."""
    word = explode(
        array_distinct(regexp_extract_all("title", lit(f"{WORD_CHAR}++"), 0))
    ).alias("word")
    counts = (
        title_votes.select(word, "department", "votes")
        .groupBy("word", "department")
        .agg(F.sum("votes").alias("votes"))
    )
    word_votes = counts.groupBy("word").agg(
        stable_max_by("department", "votes").alias("department"),
        (
            _WORD_VOTE_WEIGHT * F.pow(F.max("votes") / (F.sum("votes") + _SMOOTHING), 2)
        ).alias("votes"),
    )
    return _get_top_department(
        join_lookup(titles.select("title", word), word_votes, "word").drop("word"),
        "title",
    )


def _get_top_department(votes: DataFrame, key: str) -> DataFrame:
    return top_per_group(votes, [key], [desc("votes"), "department"], 1).drop("rank")
