import os
import random

import pytest

# invented words for small made-up texts
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll lagoon mesa north oasis".split()


@pytest.fixture(scope="session")
def prose():
    """Made-up prose of n words from a seed."""
    def make(n, seed=0, words=WORDS):
        rng = random.Random(seed)
        return " ".join(f"{rng.choice(words)}{rng.randrange(60)}" for _ in range(n))
    return make


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
