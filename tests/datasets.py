"""Where the test datasets live.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    """Path of one dataset folder (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_DIR, name)
