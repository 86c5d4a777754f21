"""When two text keys are the same.

The source database ignores case, accents and Unicode form, though not spaces or punctuation. Its constraints therefore
hold for ids that differ here. Keys compare exactly unless a job is told otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate

EXACT, SOURCE = "exact", "source"
# The second is Unicode's root collation at primary strength.
_COLLATIONS = {EXACT: "UTF8_BINARY", SOURCE: "UNICODE_CI_AI"}


def collate_key(key: Column | str, equality: str) -> Column:
    """The text `key` with the collation under which groups and joins follow `equality`."""
    if equality not in _COLLATIONS:
        raise ValueError(
            f"The key equality must be {' or '.join(_COLLATIONS)}, not {equality!r}"
        )
    return collate(key, _COLLATIONS[equality])
