"""Data products: tenant base layer, reporting marts, assessment extract and audits.

Some tables come with an independently written DuckDB statement of what they
return, stored beside the code as ``<table>.sql``; ``expected_results_sql`` lists them.
"""

from __future__ import annotations

from importlib import resources


def expected_results_sql() -> dict[str, str]:
    """Table name -> DuckDB SQL over the raw tables registered under their names."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
