"""The shared session, prepared for workers that read whole texts."""

from __future__ import annotations

import os

import pytest

from acuity.llm.workers import ship_package


@pytest.fixture(autouse=True)
def workers(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
