"""Streaming ingestion that cleans and deduplicates incoming contact files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, struct, to_json, unhex, unix_micros
from pyspark.sql.streaming import StreamingQuery

from contactlake.operators.joins import flag_key_exists
from contactlake.plans.cleaning import clean_values
from contactlake.schemas import CONTACTS
from contactlake.sources.scratch import materialize
from contactlake.sources.warehouse import Warehouse
from contactlake.streaming.runner import StreamSource, start_stream, filter_new_rows

INGESTED_CONTACTS = "ingested_contacts"
INGESTED_DIGESTS = f"{INGESTED_CONTACTS}_digests"
_DIGEST_COLUMNS = ["digest_order", "digest"]


def start_contact_ingest(
    warehouse: Warehouse, inbox: StreamSource, entities: DataFrame
) -> StreamingQuery:
    """Append cleaned, deduplicated contact rows to `ingested_contacts` with a `known_place` flag.

    Duplicates are detected against a narrow table of SHA-256 digests, so micro-batches never scan the stored contacts.
    """
    return start_stream(
        warehouse,
        "contact_ingest",
        inbox,
        CONTACTS,
        _add_digest_columns,
        partial(_append_batch, warehouse, entities),
    )


def _add_digest_columns(raw: DataFrame) -> DataFrame:
    hash_inputs = [
        unix_micros(name).alias(name) if name == "created_at" else name
        for name in CONTACTS.names
    ]
    hashed = clean_values(raw).withColumn(
        "digest", unhex(sha2(to_json(struct(*hash_inputs)), 256))
    )
    return hashed.withColumn("digest_order", F.hash("digest"))


def _append_batch(warehouse: Warehouse, entities: DataFrame, batch: DataFrame) -> None:
    with warehouse.transaction() as transaction:
        new_rows = materialize(
            filter_new_rows(
                batch, transaction, INGESTED_DIGESTS, _DIGEST_COLUMNS, "digest_order"
            ),
            "new",
        )
        flagged = flag_key_exists(
            new_rows.drop(*_DIGEST_COLUMNS), entities.select("place_id"), "known_place"
        )
        transaction.append(INGESTED_CONTACTS, flagged)
        transaction.append(
            INGESTED_DIGESTS, new_rows.select(*_DIGEST_COLUMNS), sort_by="digest_order"
        )
