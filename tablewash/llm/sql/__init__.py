"""Brute-force reference implementations in DuckDB SQL, used by the tests to verify query results."""

from importlib.resources import files

NEAREST_EMBEDDINGS = (files(__name__) / "nearest_embeddings.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_DOCUMENTS = (files(__name__) / "near_duplicate_documents.sql").read_text(
    encoding="utf-8"
)
BASE_LICENSE_FINDINGS = (files(__name__) / "base_license_findings.sql").read_text(
    encoding="utf-8"
)
