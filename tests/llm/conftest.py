import os

import pytest

from coopwatch.llm.queries import get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return get_tokenizer_path()
