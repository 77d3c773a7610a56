import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
from ratewise.llm.shipping import ship_package

@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_package(spark)
