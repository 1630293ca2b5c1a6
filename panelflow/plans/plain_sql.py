"""DuckDB SQL reference implementations, used to check the queries without sharing code with them.

Each ``.sql`` file in the package contains one ``SELECT`` over the input tables. It can also reference
other files by name if it declares them in a ``-- uses: first, second`` line. A file that reads
``$input`` is declared with the file to substitute, as in ``reconciled(recent_cells)``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.rglob("*.sql")
    }


def _add_cte(ctes: dict[str, str], name: str, input_name: str = "") -> None:
    if input_name:
        _add_cte(ctes, input_name)
    for dependencies in re.findall(
        r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE
    ):
        for dependency, dependency_input in re.findall(
            r"(\w+)(?:\((\w+)\))?", dependencies
        ):
            _add_cte(ctes, dependency, dependency_input)
    ctes.setdefault(name, _load_sql_files()[name].replace("$input", input_name))


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a single SQL statement for ``name``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
