"""Reading the listing tables and writing report tables."""

from kvartal.sources.tables import (
    KEYS,
    SCHEMAS,
    Listings,
    SchemaMismatch,
    load_listings,
    read_table,
)

__all__ = ["KEYS", "SCHEMAS", "Listings", "SchemaMismatch", "load_listings", "read_table"]
