"""Declared schemas of the tables the jobs read, as Spark DDL.

Integers are ``bigint`` throughout: ANSI arithmetic raises on overflow, so
32-bit counts would be a liability.
"""

COUNTRIES = (
    "ord bigint, name string, iso string, calling_code string, area double, "
    "population bigint, capitol string"
)
CITIES = "ord bigint, name string, country string, area double, population bigint"
CITY_STRUCT = "struct<name:string, country:string, area:double, population:bigint>"
COUNTRIES_FULL = (
    "ord bigint, name string, iso string, calling_code string, area double, "
    f"population bigint, capitol {CITY_STRUCT}, cities array<{CITY_STRUCT}>"
)
READINGS = (
    "time timestamp, energy double, network_id string, reliability double, "
    "space_id string, uuid string, zone_id string, received_at timestamp"
)
RAW_ISSUES = "ord bigint, key string, fields string"
FIELD_CATALOG = "ord bigint, id string, name string"
BOARDS = "ord bigint, id bigint, name string"
BOOKS = "id bigint, title string, author string, genre string"
BOOK_CHANGES = (
    "seq bigint, op string, id bigint, title string, author string, genre string, "
    "changed_at timestamp"
)
DOCUMENTS = "doc_id bigint, text string"

TABLES = {
    "countries": COUNTRIES,
    "cities": CITIES,
    "countries_full": COUNTRIES_FULL,
    "readings": READINGS,
    "raw_issues": RAW_ISSUES,
    "field_catalog": FIELD_CATALOG,
    "boards": BOARDS,
    "books": BOOKS,
    "book_changes": BOOK_CHANGES,
    "documents": DOCUMENTS,
}
