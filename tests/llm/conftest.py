"""Sessions for these tests; documents here are made up for the tests."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_words long"


@pytest.fixture
def documents(spark):
    """Builds documents; the extra column has the name of a computed one."""
    return lambda rows: spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], COLUMNS)
