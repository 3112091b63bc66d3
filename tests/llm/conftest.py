import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starwharf.llm.byte_bpe import DEFAULT_TOKENIZER
from tests.llm.corpora import DOCS_SCHEMA

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key row block size count counts score kept n_words n_tokens ids fold word node shard a.b".split()


@pytest.fixture
def cluttered(frame) -> Callable[..., DataFrame]:
    """Return a factory, `cluttered(rows)`, for DataFrames with extra columns that collide with operator column names."""
    return lambda rows, schema=DOCS_SCHEMA: frame(schema, *rows).select(
        "*", *(lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text into reference token ids using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
