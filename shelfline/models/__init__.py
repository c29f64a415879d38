"""Statistical models of the catalogue, trained and applied on Spark. They do not write tables."""
