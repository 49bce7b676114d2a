import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from doorstep.llm.automaton import Automaton
from doorstep.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_path():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library(tokenizer_path):
    return Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="session")
def vocabulary(tokenizer_path):
    return Vocabulary.load(tokenizer_path)


@pytest.fixture(scope="session")
def automaton(vocabulary):
    return Automaton.compile(vocabulary)
