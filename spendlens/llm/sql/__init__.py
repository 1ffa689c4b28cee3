"""Reference DuckDB queries used to test the exactly specified parts of the corpus jobs' output."""

from importlib.resources import files


def statement(name: str) -> str:
    """Return the contents of ``<name>.sql`` from this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
