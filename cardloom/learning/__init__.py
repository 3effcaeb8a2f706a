"""Machine learning models trained on the catalog."""
