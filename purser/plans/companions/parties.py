"""Travel parties: connected components of passengers linked by shared tickets or cabins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    concat,
    explode,
    lit,
    regexp_extract_all,
    transform,
    upper,
)

from purser.operators.components import group_linked_members
from purser.plans.companions.tickets import ticket_key
from purser.plans.manifest.cleaning import typed_passengers
from purser.schema import ID

# A deck letter followed by a number, delimited by spaces or the string boundaries.
CABIN_CODE_PATTERN = "(?<![^ ])[A-Za-z][0-9]++(?![^ ])"


def travel_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's party ID (the smallest passenger ID in the party) and party size."""
    cabin_codes = regexp_extract_all(
        coalesce("cabin", lit("")), lit(CABIN_CODE_PATTERN), 0
    )
    # Prefix tickets with a space so they cannot collide with cabin codes, which never contain one.
    ticket = concat(lit(" "), ticket_key())
    link_keys = array_append(transform(cabin_codes, lambda code: upper(code)), ticket)
    passengers = typed_passengers(spark, data_dir).dropna(subset=ID)
    parties = group_linked_members(
        passengers.select(ID, explode(link_keys).alias("link")), ID, "link"
    )
    return parties.toDF(ID, "party_id", "party_size")
