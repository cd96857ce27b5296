"""Request delivery to a metadata catalog, and reports on delivery outcomes."""
