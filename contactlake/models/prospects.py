"""Score places by their similarity to a tenant's existing accounts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    log,
    pmod,
    when,
    zeroifnull,
)

from contactlake.models.holdout import is_held_out
from contactlake.plans.places import (
    deduplicate_places,
    with_mapped_flag,
    normalize_state,
)
from contactlake.plans.technologies import place_technologies
from contactlake.schemas import Tenant
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import Tables

# Technologies and categories are feature-hashed, so the model size is fixed regardless of their cardinality.
_NUM_HASH_FEATURES = 1 << 13
# Ridge penalty that limits the influence of rare technologies. Its effect decreases as the training set grows.
_REGULARIZATION_PENALTY = 300.0
# Imputed for missing populations; a missing-value indicator lets the model adjust for it.
_TYPICAL_POPULATION = 5000


def score_prospects(tables: Tables, tenant: Tenant) -> DataFrame:
    """Return each place's logistic regression `score` for the tenant, with its `is_mapped` and `held_out` flags."""
    places = with_mapped_flag(_with_features(tables), tables, tenant).select(
        "place_id", "is_mapped", is_held_out("place_id").alias("held_out"), "features"
    )
    places = materialize(places, "features")
    training_df = places.filter("NOT held_out").select(
        "features", col("is_mapped").cast("double").alias("label")
    )
    training_count, positive_rate = training_df.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        return places.drop("features").withColumn("score", lit(0.5))
    model = LogisticRegression(
        regParam=_REGULARIZATION_PENALTY / training_count, maxIter=25, tol=1e-4
    ).fit(training_df)
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(places).select("place_id", "is_mapped", "held_out", score)


def _with_features(tables: Tables) -> DataFrame:
    hash_bucket = pmod(F.hash("technology"), lit(_NUM_HASH_FEATURES)).cast("string")
    tech_stacks = (
        place_technologies(tables["techstacks"])
        .groupBy("place_id")
        .agg(collect_set(hash_bucket).alias("stack"))
    )
    categories = [
        concat_ws("=", lit(name), name) for name in ("state_abbr", "sum_lev", "lsadc")
    ]
    log_population = when(
        col("pop_estimate_2022") > 0,
        log(col("pop_estimate_2022") / _TYPICAL_POPULATION),
    )
    places = (
        normalize_state(deduplicate_places(tables["entities"]))
        .join(tech_stacks, "place_id", "left")
        .select(
            "place_id",
            concat(array(*categories), coalesce("stack", array())).alias("traits"),
            zeroifnull(log_population).alias("population"),
            log_population.isNull().alias("no_population"),
        )
    )
    hashed = HashingTF(
        inputCol="traits",
        outputCol="hashed",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    ).transform(places)
    return VectorAssembler(
        inputCols=["population", "no_population", "hashed"], outputCol="features"
    ).transform(hashed)
