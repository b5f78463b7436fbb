"""Brute-force DuckDB reference SQL for validating the exact corpus queries on small datasets."""

from importlib.resources import files


def get_corpus_sql(name: str) -> str:
    """Return the reference SQL for query ``name``. Each corpus table must be registered as a view of the same name."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
