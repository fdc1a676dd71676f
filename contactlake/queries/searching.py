"""Search queries.

Queries that persist nothing filter the search table's logical plan, so Spark pushes their predicates below the joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from contactlake.functions.lexemes import lexemes
from contactlake.functions.web_lexemes import web_lexemes
from contactlake.operators.grouping import count_rows
from contactlake.operators.ordering import count_and_preview
from contactlake.operators.predicates import comparison_predicate
from contactlake.plans import search
from contactlake.plans.cleaning import clean_tables, read_cleaned_tables
from contactlake.plans.indexes import SUBSTRING_INDEX, TEXT_INDEX
from contactlake.plans.saved_searches import answer_requests, matching_rows
from contactlake.plans.search_table import (
    SEARCH_TABLE,
    Analyzer,
    filter_by_places,
    document_text,
    search_rows,
)
from contactlake.plans.searches import filter_contact_text_requests
from contactlake.plans.user_sql import SqlSession, run_sql, stored_tables
from contactlake.queries.workspace import create_search_warehouse
from contactlake.schemas import MAPPING_TABLES, TENANT_A
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import read_table, read_tables

CONTACTS_PER_STATE_SQL = """
    SELECT e.state_abbr, count(DISTINCT c.id) AS contact_count, count(DISTINCT e.place_id) AS place_count
    FROM contacts c JOIN entities e ON c.place_id = e.place_id
    WHERE c.id IN (
        SELECT contact_id FROM flattened_data WHERE contains(title, :title) AND pop_estimate_2022 > :population
    )
    GROUP BY e.state_abbr
"""
EXAMPLE_STATEMENTS = (
    "SELECT contact_id FROM flattened_data WHERE title LIKE '%finance%' ORDER BY 1; -- remark",
    "DESCRIBE contacts",
    "EXPLAIN SELECT * FROM techstacks",
    "SELECT salary FROM contacts",
    "DROP TABLE entities",
    "SELECT place_id FROM entities EXCEPT SELECT place_id FROM customera ORDER BY 1 NULLS LAST",
)


def search_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose title contains `finance`."""
    return search.search_title(_load_search_rows(spark, data_dir), "finance")


def search_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose emails contain `bob`."""
    return search.search_emails(_load_search_rows(spark, data_dir), "bob")


def search_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose place name matches a wildcard pattern."""
    return search.search_field(
        _load_search_rows(spark, data_dir), "display_name", "C_ty of%or"
    )


def filter_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts at places with a population over 10,000."""
    return search.filter_range(
        _load_search_rows(spark, data_dir), "pop_estimate_2022", ">", 10_000
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search rows and contacts that match each kind of comparison predicate."""
    search_df = _load_search_rows(spark, data_dir)
    comparisons = {
        "equal": ("pop_estimate_2022", "=", 10_000),
        "not_equal": ("title", "<>", "mayor"),
        "in_list": ("title", "IN", ["mayor", "trustee", "city clerk"]),
        "pattern": ("hubspot_id", "LIKE", "%Q%"),
        "pattern_any_case": ("hubspot_id", "ILIKE", "%Q%"),
        "is_null": ("emails", "IS NULL"),
        "not_null": ("lat", "IS NOT NULL"),
        "negative": ("long", "<", -100.25),
        "two_columns": ("lat", "<", col("long")),
    }
    return search.count_matches(
        search_df,
        {
            label: comparison_predicate(search_df, *args)
            for label, args in comparisons.items()
        },
    )


def filter_email_tech_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose emails contain `bob`, at places that use Accela and have a population over 10,000."""
    return search.filter_contacts(
        _load_search_rows(spark, data_dir), "bob", "Accela", ">", 10_000
    )


def crm_tenant_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts at places in tenant A's CRM."""
    return search.filter_mapped_to_tenant(
        _load_mapped_search_rows(spark, data_dir, TENANT_A.table), TENANT_A.name
    )


def crm_any_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts at places in any tenant's CRM."""
    return search.filter_mapped_to_any_tenant(
        _load_mapped_search_rows(spark, data_dir, *MAPPING_TABLES)
    )


def search_count_and_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts whose title contains `finance` and preview the first ten."""
    return count_and_preview(materialize(search_title(spark, data_dir), "matches"))


def search_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clerks within 100 km of 39.5 N, 98 W."""
    return search.search_near(
        search.search_title(_load_search_rows(spark, data_dir), "clerk"),
        39.5,
        -98.0,
        100.0,
    )


def run_user_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized SQL query that counts the finance contacts at large places per state."""
    tables = read_cleaned_tables(spark, data_dir)
    queryable_tables = tables | {SEARCH_TABLE: search_rows(tables)}
    return run_sql(
        spark,
        queryable_tables,
        CONTACTS_PER_STATE_SQL,
        {"title": "finance", "population": 10_000},
    )


def run_sql_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of six statements on the warehouse tables, including an invalid query and a write attempt."""
    tables = stored_tables(
        create_search_warehouse(spark, data_dir, with_base=True).snapshot()
    )
    return SqlSession(spark, tables).run_all(EXAMPLE_STATEMENTS)


def document_lexemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search row's searchable text and its lexemes."""
    return _select_documents(_load_search_rows(spark, data_dir, lexemes))


def full_grammar_lexemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `document_lexemes`, but tokenize with the grammar that recognizes URLs, paths, markup and numbers."""
    return _select_documents(_load_search_rows(spark, data_dir, web_lexemes))


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full-text search for `The Finance Directors`, which also finds `director of financing`."""
    return search.search_text(
        _load_search_rows(spark, data_dir, lexemes), "The Finance Directors"
    ).drop("document")


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved search against the stored search table and return its match count and a preview."""
    return answer_requests(
        create_search_warehouse(spark, data_dir).snapshot(),
        read_table(spark, data_dir, "search_requests"),
    )


def search_text_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved full-text search using the stored text index."""
    snapshot = create_search_warehouse(spark, data_dir, indexes=[TEXT_INDEX]).snapshot()
    requests = read_table(spark, data_dir, "search_requests").filter("kind = 'text'")
    return matching_rows(
        snapshot, requests, ["contact_id", "emails", "title", "sfdc_id", "hubspot_id"]
    )


def search_substring_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved substring search on titles and emails using the stored trigram index."""
    snapshot = create_search_warehouse(
        spark, data_dir, indexes=[SUBSTRING_INDEX]
    ).snapshot()
    requests = filter_contact_text_requests(
        read_table(spark, data_dir, "search_requests")
    )
    return count_rows(
        matching_rows(snapshot, requests, ["contact_id"]),
        ["request_id", "contact_id"],
        "matches",
    )


def _select_documents(search_df: DataFrame) -> DataFrame:
    return search_df.select(
        "contact_id",
        "sfdc_id",
        "hubspot_id",
        document_text().alias("document_text"),
        "document",
    )


def _load_mapped_search_rows(
    spark: SparkSession, data_dir: str, *mapping_names: str
) -> DataFrame:
    """Build search rows for mapped places only, filtering out all other contacts before cleaning."""
    raw_tables = read_tables(spark, data_dir)
    return search_rows(
        clean_tables(
            filter_by_places(raw_tables, [raw_tables[name] for name in mapping_names])
        ),
        analyzer=None,
    )


def _load_search_rows(
    spark: SparkSession, data_dir: str, analyzer: Analyzer | None = None
) -> DataFrame:
    return search_rows(read_cleaned_tables(spark, data_dir), analyzer)
