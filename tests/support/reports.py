"""Reading a stored metric report as a spreadsheet would."""

import csv
from pathlib import Path


def read_report(folder: Path) -> list[tuple[str, float]]:
    """The rows of the folder's only CSV file, after checking its header."""
    (file,) = folder.glob("*.csv")
    header, *rows = csv.reader(file.read_text(encoding="utf-8").splitlines())
    assert header == ["Metric", "Value"]
    return [(metric, float(value)) for metric, value in rows]
