"""An inverted index over a task's queries, used to scan candidate blocks once the queries have score thresholds.

Indexing a block (see ``prefix_index``) costs as much as reading dozens of postings per entry, while two blocks of a
large table share only a few. The queries are therefore indexed once instead, and each block only looks up its keys.
Summing the same-sign terms gives an upper bound, and only pairs whose bound meets the threshold are fully scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Approximate cost of a prefix search for one entry, measured in postings read.
POSTINGS_PER_ENTRY = 100

ACCUMULATOR_SLOTS = 1 << 17
