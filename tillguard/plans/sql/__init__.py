"""Reference implementations of the named queries in plain DuckDB SQL, not designed to scale.

The statements share no code with the Spark jobs, which makes them an independent check. In a SQL
file, the placeholder ``$name`` expands to the statement in ``name.sql`` as a subquery.
"""

from importlib.resources import files
from string import Template


def build_statement(name: str) -> str:
    """Return the fully expanded SQL for ``name``, which expects views named after the tables."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {
        key: f"(\n{build_statement(key)})" for key in template.get_identifiers()
    }
    return template.substitute(subqueries)
