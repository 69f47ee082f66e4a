"""The reports, each a function of the listing tables returning a DataFrame."""
