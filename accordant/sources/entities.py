"""Load entity lists for label resolution from JSON, Parquet or the bundled ISO 3166 country list."""

import json
import unicodedata
from importlib.resources import files as package_files

from pyspark.sql import DataFrame, SparkSession

from accordant.errors import UnreadableInputError
from accordant.sources import files
from accordant.sources.tables import SCHEMAS

ENTITY_SCHEMA = SCHEMAS["country_aliases"]

_COUNTRY_FILE = "countries.txt"


def load_entities(spark: SparkSession, path: str) -> DataFrame:
    """Load entities from a Parquet table or a manually maintained JSON file.

    The JSON maps each canonical name to its ``iso_alpha2``, ``iso_alpha3`` and ``aliases``, either at the
    top level or under the key ``canonical``. Earlier entries take precedence for shared aliases.
    """
    if not files.exists(spark, path):
        raise UnreadableInputError(f"Entity list not found: {path}")
    if not path.endswith(".json"):
        return spark.read.schema(ENTITY_SCHEMA).parquet(path)
    try:
        document = json.loads(files.read_text(spark, path))
        entries = [
            (
                position,
                name,
                entry.get("iso_alpha2"),
                entry.get("iso_alpha3"),
                entry.get("aliases"),
            )
            for position, (name, entry) in enumerate(
                document.get("canonical", document).items(), start=1
            )
        ]
    except (ValueError, AttributeError) as error:
        raise UnreadableInputError(f"{path} is not an entity list: {error}") from error
    return spark.createDataFrame(entries, ENTITY_SCHEMA)


def iso_countries(spark: SparkSession) -> DataFrame:
    """Load all ISO 3166-1 countries from the bundled list, adding NFD aliases so names also match without accents."""
    lines = (
        package_files(__package__)
        .joinpath(_COUNTRY_FILE)
        .read_text("utf-8")
        .splitlines()
    )
    entries = []
    for position, line in enumerate(
        (line for line in lines if not line.startswith("#")), start=1
    ):
        alpha2, alpha3, *names = line.split("; ")
        nfd_aliases = [
            unicodedata.normalize("NFD", name) for name in names if not name.isascii()
        ]
        entries.append((position, names[0], alpha2, alpha3, names[1:] + nfd_aliases))
    return spark.createDataFrame(entries, ENTITY_SCHEMA)
