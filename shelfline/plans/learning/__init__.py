"""Machine learning models trained on the catalogue and sales history."""
