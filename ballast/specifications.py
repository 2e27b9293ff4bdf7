"""Reference SQL that specifies each query's result for the default month, for use by tests and auditors.

The files live in each package's ``sql/`` directory, run on DuckDB against the input tables, and are independent of
the Spark code. ``{{name}}`` includes another file. The files in ``sql/rules/`` are used only as includes;
``{{name(relation)}}`` includes a rule with ``relation`` substituted for its ``$rows`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PATHS = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}
_RULE_PATHS = {
    path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/rules/*.sql"))
}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def names() -> list[str]:
    """List the names of the queries that have reference SQL."""
    return list(_QUERY_PATHS)


def render_sql(name: str, relation: str | None = None) -> str:
    """Render a query, or a rule applied to ``relation``, expanding includes recursively."""
    template = (_QUERY_PATHS | _RULE_PATHS)[name].read_text(encoding="utf-8")
    if relation:
        template = template.replace("$rows", relation)
    return _INCLUDE_PATTERN.sub(lambda match: render_sql(*match.groups()), template)
