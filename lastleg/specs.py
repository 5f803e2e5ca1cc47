"""Reference DuckDB queries that specify each job's expected output.

Each query lives in the `sql` directory next to its job and favors readability over performance.
`${name}` expands to the contents of another SQL file, so shared definitions are written once.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    return name in _files()


def load_specification(name: str) -> str:
    """Return the fully expanded query for `name`. It reads views named after the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "\n" + load_specification(match[1]), template
    )
