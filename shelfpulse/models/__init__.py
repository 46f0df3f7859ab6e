"""Models fitted to the catalog and its price history, each with an evaluation metric."""
