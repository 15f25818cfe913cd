"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps them in its `sql` directory, one file per result. They are written for clarity, not for
scale, and share no code with the Spark plans, so they serve as an independent test oracle.
A statement may select from any other by its file name.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_statements(*roots: Path) -> dict[str, str]:
    """Load every SQL statement under `roots`, keyed by name, with its dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: path.read_text().strip()
        for root in roots
        for path in sorted(root.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = [
            source
            for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql_by_name[name])
            if source in sql_by_name
        ]
        return [
            *(
                dependency
                for source in sources
                for dependency in resolve_dependencies(source)
            ),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{source} AS (\n{sql_by_name[source]}\n)"
            for source in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
