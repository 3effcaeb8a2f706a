"""Card design analyses. Each takes a ``Catalog`` and returns a DataFrame."""
