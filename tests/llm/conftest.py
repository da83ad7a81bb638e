import pytest
from tokenizers import Tokenizer

from affinity.llm.tokenizing import Encoder, tokenizer_path

EOS_TOKEN_ID = 2


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder.load(spark, tokenizer_path("byte_bpe_50k.json"), EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoding function that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
