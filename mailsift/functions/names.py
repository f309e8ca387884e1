"""Column names as the cleaning jobs write them.

Only the standard library is imported, so tasks can take these functions along.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

_NON_WORD = re.compile(r"[^\w]")


def normalize_name(name: str) -> str:
    """Strip, turn each space into '_', then delete every non-word character."""
    return _NON_WORD.sub("", name.strip().replace(" ", "_"))


def clashing_names(names: Sequence[str]) -> list[str]:
    """The names that normalise to the same name as another one, compared without case."""
    keys = [normalize_name(n).casefold() for n in names]
    counts = Counter(keys)
    return sorted(n for n, k in zip(names, keys) if counts[k] > 1)
