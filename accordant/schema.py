"""The canonical schema that every source is mapped to."""

KEY = "country_name"
YEAR = "year"
ISO_CODE_COLUMNS = ("iso_alpha2", "iso_alpha3")
METRICS = ("gdp", "population", "life_expectancy")

# The columns of a harmonized dataset and their types, in output order.
CANONICAL_TYPES = {
    "country_name": "string",
    "iso_alpha2": "string",
    "iso_alpha3": "string",
    "gdp": "double",
    "population": "double",
    "year": "int",
    "life_expectancy": "double",
}
CANONICAL_COLUMNS = tuple(CANONICAL_TYPES)

# The non-key columns and their numeric subset.
ATTRIBUTES = tuple(column for column in CANONICAL_COLUMNS if column != KEY)
NUMERIC_FIELDS = tuple(
    column for column in ATTRIBUTES if column not in ISO_CODE_COLUMNS
)

# Common source headers for each field, in priority order.
# A column that matches several fields is mapped to the one listed last.
ROLE_HEADERS = {
    "country_name": (
        "country name",
        "country",
        "country_name",
        "nation",
        "countryname",
    ),
    "year": ("year", "yyyy", "year_reported", "report_year"),
    "gdp": ("gdp_2023", "gdp", "gdp (trillions usd)", "gdp_usd", "gdp_usd_trillions"),
    "population": ("population", "pop", "population_millions"),
    "life_expectancy": ("life_expectancy", "life expectancy", "lifeexpectancy", "le"),
}
ROLES = tuple(ROLE_HEADERS)
