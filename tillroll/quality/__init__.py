"""Data quality checks for the sources, the cleaning steps and the published fact table. Each returns a DataFrame."""
