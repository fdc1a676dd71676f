"""Estimate a place's population from its level of government, parent, contact count and technologies."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from contactlake.models.holdout import is_held_out
from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import join_lookup
from contactlake.plans.places import deduplicate_places, with_contact_count
from contactlake.plans.technologies import place_technologies
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import Tables

# Ridge penalty, in equivalent training rows. With little data, estimates shrink toward the mean of their level.
_RIDGE_PENALTY = 10


def impute_populations(tables: Tables) -> DataFrame:
    """Return each place's `known_population` (if positive), `held_out` flag and `predicted_population`.

    Populations span orders of magnitude, so a ridge regression fits the residual of log population from the mean of
    the place's level. Predictions are clipped to the training range, and are null if there is no training data.
    """
    known_population = when(col("pop_estimate_2022") > 0, col("pop_estimate_2022"))
    places = deduplicate_places(tables["entities"]).select(
        "place_id",
        "parent_id",
        "sum_lev",
        known_population.alias("known_population"),
        is_held_out("place_id").alias("held_out"),
        when(~is_held_out("place_id"), log(known_population)).alias("label"),
    )
    technology_counts = count_rows(
        place_technologies(tables["techstacks"]), ["place_id"], "technology_count"
    )
    places = materialize(
        with_contact_count(
            places.join(technology_counts, "place_id", "left"), tables["contacts"]
        ),
        "places",
    )
    training_count, mean_label, min_label, max_label = places.agg(
        count("label"), avg("label"), F.min("label"), F.max("label")
    ).first()

    output_columns = ["place_id", "known_population", "held_out"]
    if not training_count:
        return places.select(
            *output_columns, lit(None).cast("double").alias("predicted_population")
        )

    features_df = materialize(_with_features(places, mean_label), "features")
    training_df = features_df.dropna(subset="label").withColumn(
        "label", col("label") - col("level_mean")
    )
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY / training_count
    ).fit(training_df)
    clipped_prediction = least(
        greatest(col("level_mean") + col("prediction"), lit(min_label)), lit(max_label)
    )
    return model.transform(features_df).select(
        *output_columns, exp(clipped_prediction).alias("predicted_population")
    )


def _with_features(places: DataFrame, mean_label: float) -> DataFrame:
    level_means = (
        places.groupBy("sum_lev")
        .agg(avg("label").alias("level_mean"))
        .fillna({"level_mean": mean_label})
    )
    with_level_mean = join_lookup(places, level_means, "sum_lev", nulls_match=True)
    parent_residuals = with_level_mean.select(
        "place_id", col("label") - col("level_mean")
    ).toDF("parent_id", "parent_excess")
    child_counts = count_rows(places, ["parent_id"], "child_count").withColumnRenamed(
        "parent_id", "place_id"
    )
    enriched = join_lookup(
        join_lookup(with_level_mean, parent_residuals, "parent_id", "left"),
        child_counts,
        "place_id",
        "left",
    )
    features = {
        "level": col("level_mean"),
        "parent": zeroifnull(
            when(col("parent_id") != col("place_id"), col("parent_excess"))
        ),
        "children": log1p(zeroifnull("child_count")),
        "contacts": log1p("contact_count"),
        "contacts_squared": F.pow(log1p("contact_count"), 2),
        "no_contacts": col("contact_count") == 0,
        "technologies": log1p(zeroifnull("technology_count")),
        "no_technologies": col("technology_count").isNull(),
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        enriched.withColumns(features)
    )
