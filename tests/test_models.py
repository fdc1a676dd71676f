"""Holdout accuracy tests for the models on small synthetic datasets with a known signal. All people are fictional."""

import math
import random
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import pytest

from contactlake.models.departments import predict_departments
from contactlake.models.population import impute_populations
from contactlake.models.prospects import score_prospects
from contactlake.models.recommendations import (
    hold_out_last_technology,
    recommend_technologies,
)
from contactlake.models.titles import canonicalize_titles
from contactlake.plans.technologies import place_technologies
from contactlake.schemas import TENANT_A
from contactlake.sources.tables import create_inline_table
from tests.support import (
    assert_same_rows,
    create_cleaned_table,
    create_cleaned_tables,
    rows,
    make_technology_records,
    values,
)


def test_department_model_generalizes_to_unseen_titles(spark):
    rng = random.Random(0)
    departments = {
        "payroll": "finance",
        "budget": "finance",
        "patrol": "police",
        "sewer": "utilities",
    }
    topics = rng.choices(list(departments), k=700)
    contacts = [
        {
            "id": contact_id,
            "title": f"{topic} {rng.choice(['Clerk', 'Director'])} {rng.randrange(500)}",
            "department": (
                "held out"
                if contact_id % 7 == 0
                else rng.choice([departments[topic]] * 8 + [None, "Police"])
            ),
        }
        for contact_id, topic in enumerate(topics)
    ]
    contacts += [{"id": -1, "title": "???"}, {"id": -2, "title": " "}]
    predictions_df = predict_departments(
        create_cleaned_table(spark, "contacts", contacts)
    )
    predicted = dict(rows(predictions_df, "id", "predicted_department"))
    assert (
        mean(
            predicted[contact_id] == departments[topics[contact_id]]
            for contact_id in range(0, 700, 7)
        )
        >= 0.95
    )
    assert (
        predicted[-1] == "finance"
        and -2 not in predicted
        and "held out" not in predicted.values()
    )


def test_models_handle_empty_training_set(spark):
    tables = create_cleaned_tables(
        spark,
        contacts=[{"id": 7, "title": "Clerk", "department": "Finance"}],
        entities=[
            {"place_id": 7, "pop_estimate_2022": 500},
            {"place_id": 8, "pop_estimate_2022": -1},
        ],
        customera=[{"sfdc_id": "x", "place_id": 7}],
    )
    assert values(predict_departments(tables["contacts"]), "predicted_department") == [
        None
    ]
    assert rows(impute_populations(tables)) == [
        (7, 500, True, None),
        (8, None, False, None),
    ]
    assert len(set(values(score_prospects(tables, TENANT_A), "score"))) == 1


def test_population_model_beats_level_mean_baseline_without_holdout_leakage(spark):
    rng = random.Random(0)
    staff_counts = {key: rng.choice([1, 3, 9]) for key in range(350)}
    levels = {key: rng.choice([None, "050"]) for key in staff_counts}
    actual = {
        key: int(
            staff_counts[key]
            * (5000 if levels[key] else 300)
            * rng.lognormvariate(0, 0.2)
        )
        for key in staff_counts
    }
    contacts = [
        {"id": key * 10 + n, "place_id": key}
        for key, count in staff_counts.items()
        for n in range(count)
    ]

    def predict(populations):
        entities = [
            {
                "place_id": key,
                "parent_id": key // 2,
                "sum_lev": levels[key],
                "pop_estimate_2022": population,
            }
            for key, population in populations.items()
        ]
        tables = create_cleaned_tables(spark, contacts=contacts, entities=entities)
        return rows(impute_populations(tables), "place_id", "predicted_population")

    holdout_ids = range(0, 350, 7)
    predicted = predict(actual)
    baseline = {
        level: mean(
            math.log(actual[key])
            for key in staff_counts
            if key % 7 and levels[key] == level
        )
        for level in (None, "050")
    }
    log_mae = mean(
        abs(math.log(dict(predicted)[key] / actual[key])) for key in holdout_ids
    )
    assert log_mae < 0.5 * mean(
        abs(baseline[levels[key]] - math.log(actual[key])) for key in holdout_ids
    )
    assert_same_rows(predict(actual | dict.fromkeys(holdout_ids, 10**9)), predicted)


def test_prospect_scores_beat_population_baseline_without_holdout_leakage(spark):
    rng = random.Random(0)
    populations = {
        key: rng.choice([None, 0, *[int(rng.lognormvariate(8, 1.5))] * 18])
        for key in range(1400)
    }
    stacks = {key: rng.sample("abcdefgh", rng.randrange(4)) for key in populations}
    large_ids = {
        key for key, population in populations.items() if (population or 0) > 5000
    }
    mapped_ids = {
        key
        for key in stacks
        if rng.random() < 0.05 + 0.6 * ("a" in stacks[key]) + 0.2 * (key in large_ids)
    }

    def compute_scores(account_place_ids):
        tables = create_cleaned_tables(
            spark,
            entities=[
                {"place_id": key, "pop_estimate_2022": population}
                for key, population in populations.items()
            ],
            techstacks=make_technology_records(stacks),
            customera=[{"sfdc_id": "x", "place_id": key} for key in account_place_ids],
        )
        return rows(score_prospects(tables, TENANT_A), "place_id", "score")

    holdout_ids = set(range(0, 1400, 7))
    scores = compute_scores(mapped_ids)

    def compute_auc(score_by_id):
        pairs = product(holdout_ids & mapped_ids, holdout_ids - mapped_ids)
        return mean(
            (score_by_id[a] > score_by_id[b]) + (score_by_id[a] == score_by_id[b]) / 2
            for a, b in pairs
        )

    assert all(0 <= score <= 1 for _, score in scores) and len(scores) == 1400
    baseline_scores = {key: population or 0 for key, population in populations.items()}
    assert compute_auc(dict(scores)) > compute_auc(baseline_scores) + 0.1
    assert_same_rows(compute_scores(mapped_ids ^ holdout_ids), scores)


def test_recommendations_beat_popularity_baseline(spark):
    rng = random.Random(0)
    stacks = {}
    for key in range(1400):
        base_ids = set(rng.choices(range(25), [1 / rank for rank in range(1, 26)], k=2))
        names = [f"t{base}" for base in base_ids] + [
            f"t{base} add-on" for base in base_ids if rng.random() < 0.7
        ]
        stacks[key] = rng.sample(names, len(names))
    holdout = {
        key: names[-1]
        for key, names in stacks.items()
        if key % 7 == 0 and len(names) > 1
    }
    train = {key: set(names) - {holdout.get(key)} for key, names in stacks.items()}
    technologies_df = place_technologies(
        create_cleaned_table(spark, "techstacks", make_technology_records(stacks))
    )
    recommended = defaultdict(set)
    for key, _, name in rows(
        recommend_technologies(hold_out_last_technology(technologies_df))
    ):
        recommended[key].add(name)
    assert all(len(recommended[key] - names) == 5 for key, names in train.items())
    popular = [
        name
        for name, _ in Counter(
            name for names in train.values() for name in names
        ).most_common()
    ]
    baseline = mean(
        name in [tech for tech in popular if tech not in train[key]][:5]
        for key, name in holdout.items()
    )
    assert (
        mean(name in recommended[key] for key, name in holdout.items()) > baseline + 0.2
    )


def test_holdout_only_technology_is_never_recommended(spark):
    stacks = {7: ["A", "secret", "a", None], 8: ["b", " "], 9: ["a", "b"]}
    techstacks_df = create_cleaned_table(
        spark, "techstacks", make_technology_records(stacks)
    )
    assert rows(
        recommend_technologies(
            hold_out_last_technology(place_technologies(techstacks_df))
        )
    ) == [(7, 1, "b"), (8, 1, "a")]


def test_title_variants_map_to_canonical_titles(spark):
    variants_by_role = {
        "finance director": [
            "director of finances",
            "dir. finance",
            "finnance director",
            "directora de finanzas",
        ],
        "city clerk": [
            "acting city clerk ii (north office)",
            "clerk, city - ward 4",
            "city clerc",
            "city clk",
        ],
        "chief financial officer": ["cfo"],
        "treasurer": ["treas."],
        "fire chief": [],
        "firefighter": [],
        "deputy city clerk": ["dep. city clerk"],
        "public works technician": ["técnico de obras"],
        "information technology manager": ["it manager", "information technology mgr"],
        "manager": [],
        "parks manager": [],
        "parking manager": [],
        "assistant administrator": [],
        "administrative assistant": ["administrative asst", "adminstrative assistant"],
        "assistant to the administrator": [],
        "mayor": [],
        "major": [],
        "???": [],
        "senior": [],
    }
    titles = [
        title
        for role, variants in variants_by_role.items()
        for title in [role.upper()] * 25 + variants
    ]
    records = [
        {"id": contact_id, "title": title}
        for contact_id, title in enumerate([*titles, None, " "])
    ]
    contacts_df = create_cleaned_table(spark, "contacts", records)
    expected = {
        title: role
        for role, variants in variants_by_role.items()
        for title in [role, *variants]
    }
    spanish_to_english = dict(
        directora="director",
        de="of",
        finanzas="finance",
        Técnico="technician",
        obras="public works",
    )
    translations_df = create_inline_table(
        spark, spanish_to_english.items(), "word string, meaning string"
    )
    assert (
        dict(
            rows(
                canonicalize_titles(contacts_df, translations_df),
                "title",
                "canonical_title",
            )
        )
        == expected
    )
