import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(
        os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    )
