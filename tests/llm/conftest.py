import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def short_batches(spark):
    """Reduce the Arrow batch size so even small tables span several batches per task."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        yield
