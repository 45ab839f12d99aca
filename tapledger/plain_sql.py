"""Each exact query stated a second time, as straightforward DuckDB SQL that ignores scale.

The statements lie beside the code they describe, as ``<name>.sql``, and the tests compare the two.
``${name}`` includes another statement in place, where it sees the common table expressions around it.
"""

import re
from functools import cache
from pathlib import Path


@cache
def plain_sql(name: str) -> str:
    """The complete statement ``name``, which reads only the stored tables."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda include: f"\n{plain_sql(include[1])}",
        path.read_text(encoding="utf-8"),
    )
