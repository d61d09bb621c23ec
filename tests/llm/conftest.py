import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tillbook.llm.queries import END_ID
from tillbook.llm.tokens import TOKENIZER_DIR_ENV_VAR


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str, list[str | None]], list[list[int]]]:
    """Return a reference encoder that runs ``tokenizers`` on full texts and appends ``END_ID``."""

    def encode(filename: str, texts: list[str | None]) -> list[list[int]]:
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)
        )
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False) for text in texts
        )
        return [[*encoding.ids, END_ID] for encoding in encodings]

    return encode
