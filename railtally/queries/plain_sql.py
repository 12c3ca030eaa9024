"""A second, independent statement of what the queries return, in DuckDB SQL. The tests compare the two.

Each file in ``sql/`` is named for what it computes. A line ``-- uses: a, b`` names the other files that it reads.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*more_folders: Path) -> dict[str, str]:
    """Each file's SQL by name, as one statement over the stored tables."""
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *more_folders)
        for path in sorted(folder.glob("*.sql"))
    }

    def with_inputs(name: str) -> list[str]:
        used = [
            each.strip()
            for line in _USES_PATTERN.findall(texts[name])
            for each in line.split(",")
        ]
        return list(
            dict.fromkeys(
                [*(step for each in used for step in with_inputs(each)), name]
            )
        )

    def statement(name: str) -> str:
        steps = ",\n".join(f"{step} AS (\n{texts[step]})" for step in with_inputs(name))
        return f"WITH {steps}\nSELECT * FROM {name}"

    return {name: statement(name) for name in texts}
